"""The change log of streaming upserts to a `FolderTable` since its last compaction."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tallymill.operators.skew import first_per_key
from tallymill.sources.files import HadoopFileSystem, write_once
from tallymill.sources.layouts import TableLayout

# How long compacted deltas are retained for readers that have already listed them.
READER_GRACE_SECONDS = 3600

_RESTART_SUFFIX = "-restart"


class ChangeLog:
    """Versioned, immutable delta directories, written atomically. The latest row per key wins.

    A delta marked as a restart holds all uncompacted rows and supersedes earlier deltas.
    """

    def __init__(
        self, spark: SparkSession, table_path: str, layout: TableLayout
    ) -> None:
        self._spark, self._layout = spark, layout
        self._folder = f"{table_path}/_changes"
        self._files = HadoopFileSystem(spark, table_path)
        self._own: list[str] = []
        self._voided: list[tuple[float, list[str]]] = []

    def listed(self, since: Sequence[str] | None = None) -> list[str]:
        """List the active deltas, or those in the earlier listing `since` plus any newer ones."""
        delta_dirs = [entry.location for entry in self._files.entries(self._folder)]
        if since is not None:
            return [
                location for location in delta_dirs if not since or location >= since[0]
            ]
        return delta_dirs[len(find_superseded_changes(delta_dirs)) :]

    def read(self, delta_dirs: Sequence[str]) -> DataFrame | None:
        """Return the latest row for each key, or None if the deltas contain no files."""
        if not any(map(self._files.entries, delta_dirs)):
            return None
        versions_df = self.versions(delta_dirs)
        return first_per_key(versions_df, self._layout.key, [desc("_number")]).drop(
            "_number"
        )

    def versions(self, delta_dirs: Sequence[str]) -> DataFrame:
        """Read all rows, including superseded ones, with their delta version in `_number`."""
        return self._spark.read.schema(
            f"{self._layout.schema}, _number bigint"
        ).parquet(*delta_dirs)

    def add(self, df: DataFrame) -> None:
        self._write(df, "")

    def restart(self, remaining_df: DataFrame | None) -> None:
        """Supersede all deltas. Those written by this run are deleted after the grace period."""
        written_dirs, self._own = self._own, []
        self._write(remaining_df, _RESTART_SUFFIX)
        self._voided.append((time.monotonic(), written_dirs))
        while (
            self._voided
            and self._voided[0][0] + READER_GRACE_SECONDS <= time.monotonic()
        ):
            for location in self._voided.pop(0)[1]:
                self._files.discard(location)

    def _write(self, df: DataFrame | None, suffix: str) -> None:
        names = (
            location.rsplit("/", 1)[-1].removesuffix(_RESTART_SUFFIX)
            for location in self.listed()
        )
        version = max(map(int, names), default=0) + 1
        location = f"{self._folder}/{version:010d}{suffix}"
        if df is None:
            self._files.make_folder(location)
        else:
            write_once(df.withColumn("_number", lit(version).cast("bigint")), location)
        self._own.append(location)


def find_superseded_changes(delta_dirs: Sequence[str]) -> Sequence[str]:
    """Return the deltas before the last restart. `delta_dirs` must be sorted by version."""
    return delta_dirs[
        : max(
            (i for i, x in enumerate(delta_dirs) if x.endswith(_RESTART_SUFFIX)),
            default=0,
        )
    ]
