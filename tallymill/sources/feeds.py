"""File-based streaming sources, and replay of a stored table as a stream."""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tallymill.scratch import new_scratch_path
from tallymill.session import temporary_setting
from tallymill.sources.files import HadoopFileSystem, write_once
from tallymill.sources.tables import read_table, get_table_path

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_FILE_BYTES = 128 * 2**10
_MAX_FILE_BYTES = 128 * 2**20

# By default, Spark silently skips files more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads every file arriving in a directory, oldest first."""

    location: str
    files_per_batch: int | None = None
    format: str = "parquet"

    def stream(self, spark: SparkSession, schema: str, **options: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        reader = reader.option("maxFileAge", _UNLIMITED_FILE_AGE).options(**options)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.format(self.format).load(self.location)


def as_feed(source: Feed | str) -> Feed:
    return Feed(source) if isinstance(source, str) else source


@contextmanager
def replay(
    spark: SparkSession,
    data_dir: str,
    name: str,
    order: Sequence[str],
    batches: int = 3,
) -> Iterator[Feed]:
    """Yield a feed that replays a stored table in `order`, for streaming over historical data.

    The table is range-partitioned into temporary files, which are deleted on exit. They form
    `batches` micro-batches, or more if a batch would exceed one maximum-size file per core.
    """
    table_path = get_table_path(data_dir, name)
    size_bytes = HadoopFileSystem(spark, table_path).size(table_path)
    cores = spark.sparkContext.defaultParallelism
    files_per_batch = max(1, min(cores, size_bytes // (batches * _MIN_FILE_BYTES)))
    file_count = max(batches * files_per_batch, math.ceil(size_bytes / _MAX_FILE_BYTES))

    replay_dir = new_scratch_path(spark, f"replay-{name}")
    fs = HadoopFileSystem(spark, replay_dir)
    partitioned_df = read_table(spark, data_dir, name).repartitionByRange(
        file_count, *order
    )
    write_once(partitioned_df, replay_dir, keep_order=True)
    try:
        if any(
            a.modified_ms >= b.modified_ms for a, b in pairwise(fs.parts(replay_dir))
        ):
            raise OSError(
                f"A replay needs a file system that can set modification times: {replay_dir}"
            )
        with _cap_shuffle_partitions(spark, cores):
            yield Feed(replay_dir, files_per_batch)
    finally:
        fs.discard(replay_dir)


def _cap_shuffle_partitions(
    spark: SparkSession, cores: int
) -> AbstractContextManager[None]:
    """Cap shuffle partitions at the core count, unless they were configured explicitly.

    Each partition commits a state store in every micro-batch, even if it is empty.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None):
        return nullcontext()
    return temporary_setting(
        spark,
        _SHUFFLE_PARTITIONS_SETTING,
        str(min(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))),
    )
