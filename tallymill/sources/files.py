"""File and directory operations on any Hadoop-compatible file system."""

import json
import re
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Spark does not split files below this size, although much smaller inputs can be slow to parse.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 96 * 2**10


@dataclass(frozen=True)
class FileEntry:
    location: str
    is_file: bool
    modified_ms: int


class HadoopFileSystem:
    """A thin wrapper around the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, location: str) -> bool:
        return self._fs.exists(self._path(location))

    def size(self, location: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._path(location)).getLength()

    def entries(self, location: str) -> list[FileEntry]:
        """List a directory sorted by name, excluding entries that Spark treats as hidden."""
        if not self.exists(location):
            return []
        all_entries = [
            FileEntry(
                status.getPath().toString(),
                status.isFile(),
                status.getModificationTime(),
            )
            for status in self._fs.listStatus(self._path(location))
        ]
        visible = [
            e
            for e in all_entries
            if not e.location.rsplit("/", 1)[-1].startswith(("_", "."))
        ]
        return sorted(visible, key=lambda entry: entry.location)

    def matching(self, location: str, pattern: str) -> list[str]:
        """Return the paths under a directory that match a glob pattern."""
        escaped_location = re.sub(r"[][{}*?\\]", r"\\\g<0>", location)
        statuses = (
            self._fs.globStatus(self._path(f"{escaped_location}/{pattern}")) or []
        )
        return [status.getPath().toString() for status in statuses]

    def make_folder(self, location: str) -> None:
        self._fs.mkdirs(self._path(location))

    def parts(self, location: str) -> list[FileEntry]:
        """List the part files of a single Spark write in partition order."""
        return sorted(self.entries(location), key=lambda part: len(part.location))

    def date_in_order(self, location: str) -> None:
        """Give the part files increasing modification times in partition order.

        Streams read files by modification time, and parallel writers finish in arbitrary order.
        """
        parts = self.parts(location)
        earliest_ms = min(part.modified_ms for part in parts)
        for index, part in enumerate(parts):
            self.set_modified(part.location, earliest_ms + index)

    def set_modified(self, location: str, epoch_ms: int) -> None:
        self._fs.setTimes(self._path(location), epoch_ms, -1)

    def rename(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}.")

    def discard(self, location: str) -> None:
        """Recursively delete temporary files. Use only on paths the caller named and wrote."""
        self._fs.delete(self._path(location), True)

    def discard_at_exit(self, location: str) -> None:
        """Like `discard`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path(location))

    def read_json(self, location: str) -> Any:
        stream = self._fs.open(self._path(location))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, location: str, value: Any) -> None:
        self.write_bytes(location, json.dumps(value).encode())

    def write_bytes(self, location: str, content: bytes) -> None:
        """Create a small file atomically."""
        staging_path = _new_staging_path(location)
        stream = self._fs.create(self._path(staging_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.rename(staging_path, location)


def _new_staging_path(location: str) -> str:
    return f"{location.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"


def write_once(df: DataFrame, location: str, keep_order: bool = False) -> bool:
    """Write a Parquet directory atomically, or return False if it already exists.

    A replayed micro-batch thus keeps its original files, which a downstream stream may have read.
    With `keep_order`, downstream streams read the files in the DataFrame's partition order.
    """
    fs = HadoopFileSystem(df.sparkSession, location)
    if fs.exists(location):
        return False
    staging_path = _new_staging_path(location)
    df.write.parquet(staging_path)
    if keep_order:
        fs.date_in_order(staging_path)
    fs.rename(staging_path, location)
    return True


def repartition_small_scan(df: DataFrame, location: str) -> DataFrame:
    """Repartition an input too small for Spark to split, so its JSON is parsed in parallel.

    Larger inputs are returned unchanged, so this never shuffles more than a few megabytes per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = HadoopFileSystem(df.sparkSession, location).size(location)
    num_tasks = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < cores * _MIN_SPLIT_BYTES
        else df
    )
