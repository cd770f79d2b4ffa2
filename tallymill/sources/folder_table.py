"""Keyed writes to plain partitioned directories. Each table supports one writer at a time.

Batch jobs use copy-on-write: affected partitions are staged in full and swapped in by renaming.
The next writer completes any interrupted swap. Concurrent reads are not safe during a rewrite.

Streams would rewrite the same partitions on every trigger, so they use merge-on-read: `amend`
writes only the changed rows to a change log, and `read` merges them with the base partitions.
Readers always see complete micro-batches, and files are not deleted while they are being read.
"""

import logging
import random
import uuid
from collections.abc import Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, pmod, when
from pyspark.sql.types import StringType, StructField, StructType

from tallymill.functions.times import Period
from tallymill.scratch import materialize
from tallymill.sources.files import HadoopFileSystem
from tallymill.sources.layouts import TableLayout
from tallymill.sources.recent_changes import ChangeLog, find_superseded_changes
from tallymill.sources.time_slices import (
    SLICE_COL,
    enclosing_folders,
    is_month_slice,
    may_overlap,
    slice_label,
    get_slice_granularity,
)

logger = logging.getLogger(__name__)

_PENDING_FILE = "_pending.json"
_FINISHED_FILE = "_finished.json"

# A write touches few months, so salt each across several tasks. Spark splits large ones further.
_WRITERS_PER_MONTH = 8

# Once the change log exceeds this many deltas, finalized rows are compacted into the partitions.
DELTAS_PER_COMPACTION = 60


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*null_cols).limit(0)


def list_obsolete_folders(spark: SparkSession, table: str) -> list[str]:
    """List replaced partitions and compacted deltas that are retained but hidden from readers."""
    fs = HadoopFileSystem(spark, table)
    replaced, deltas = (
        fs.entries(f"{table}/{name}") for name in ("_replaced", "_changes")
    )
    return [
        *(x.location for x in replaced),
        *find_superseded_changes([x.location for x in deltas]),
    ]


def _partition_path_segment(column: str) -> Column:
    return concat(lit(f"{column}="), column)


class FolderTable:
    """A directory-backed table. Reads also support a single file or an unpartitioned export."""

    def __init__(self, spark: SparkSession, location: str, layout: TableLayout) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.layout = layout
        self._files = HadoopFileSystem(spark, location)
        self._changes = ChangeLog(spark, self.location, layout)
        self._schema = StructType.fromDDL(layout.schema)
        self.columns = self._schema.fieldNames()
        if layout.time:
            self._schema.add(StructField(SLICE_COL, StringType()))

    def exists(self) -> bool:
        return self._files.exists(self.location)

    def is_empty(self) -> bool:
        """Return whether the table has no partitions or data files yet."""
        return not self._files.entries(self.location)

    def create(self) -> None:
        """Create the table directory so it can be read before the first write."""
        self._files.make_folder(self.location)

    def can_hold(self) -> Column:
        """Return a predicate for rows whose key can be stored. Always true for files."""
        return lit(True)

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the current rows. `period` prunes partitions but is not an exact row filter."""
        # List deltas before and after the partitions, in case a compaction runs in between.
        delta_dirs = self._changes.listed()
        base_df = self._read_partitions(period)
        delta_dirs = self._changes.listed(since=delta_dirs)
        changes_df = self._changes.read(delta_dirs)
        if changes_df is None:
            return base_df.select(*self.columns)
        # A key never changes partition, so affected partitions can be found without deduplicating.
        is_affected = self._folder().isin(
            self._folders_of(self._changes.versions(delta_dirs))
        )
        unchanged_df = base_df.where(is_affected).join(
            changes_df, list(self.layout.key), "left_anti"
        )
        return (
            base_df.where(~is_affected)
            .unionByName(unchanged_df)
            .select(*self.columns)
            .union(changes_df)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicate keys."""
        self.fold()
        self._append(df)

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows whose key is not already in the table."""
        self.fold()
        if not self.is_empty():
            df = df.join(self.read(), list(self.layout.key), "left_anti")
        self._append(df)

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by key. `df` must have unique keys and is evaluated up to three times."""
        self.fold()
        self._merge(df)

    def amend(self, df: DataFrame, settled: Column) -> None:
        """Upsert a micro-batch with a single write of `df` to the change log.

        `settled` identifies rows that are not expected to change again. Periodic compaction appends
        them to the partitions, except for updates to existing rows, which wait for `fold`.
        """
        self._prepare()
        self._changes.add(df.select(*self.columns))
        delta_dirs = self._changes.listed()
        if len(delta_dirs) <= DELTAS_PER_COMPACTION:
            return
        changes_df = materialize(self._changes.read(delta_dirs))
        is_affected = self._folder().isin(self._folders_of(changes_df))
        base_df = self._read_partitions().where(is_affected).select(*self.columns)
        key_cols = list(self.layout.key)
        inserts_df = materialize(
            changes_df.where(settled).join(base_df, key_cols, "left_anti")
        )
        self._append(inserts_df)
        # Subtracting the base rows drops any that an interrupted compaction already appended.
        remaining_df = (
            changes_df.join(inserts_df, key_cols, "left_anti")
            .select(*self.columns)
            .subtract(base_df)
        )
        self._changes.restart(remaining_df)

    def fold(self) -> None:
        """Compact the entire change log into the partitions. Runs before every batch write."""
        self._prepare()
        changes_df = self._changes.read(self._changes.listed())
        if changes_df is not None:
            self._merge(materialize(changes_df))
            self._changes.restart(None)

    def replace(
        self, df: DataFrame, where: Column, period: Period | None = None
    ) -> None:
        """Replace the rows matching `where` with `df`. `period` prunes partitions as in `read`."""
        self.fold()
        matched_partitions = (
            [] if self.is_empty() else self._folders_of(self.read(period).where(where))
        )
        if not matched_partitions:
            return self._append(df)
        df = materialize(df.select(*self.columns))
        partitions = self._existing(
            sorted({*matched_partitions, *self._folders_of(df)})
        )
        unchanged_df = self._read_folders(partitions).where(
            ~coalesce(where, lit(False))
        )
        self._rewrite(partitions, unchanged_df, df)

    def replace_period(self, df: DataFrame, period: Period) -> None:
        """Overwrite a period with the rows of `df` that fall within it.

        The period determines the affected partitions, so `df` is evaluated only once, on write.
        """
        self.fold()
        in_period = period.contains(self.layout.time)
        if self.is_empty() or self.read(period).where(in_period).isEmpty():
            return self._append(df.where(in_period))
        partitions = self._existing(self._folders_of(self.read(period)))
        unchanged_df = self._read_folders(partitions).where(
            ~coalesce(in_period, lit(False))
        )
        self._rewrite(partitions, unchanged_df, df.where(in_period))

    def _read_partitions(self, period: Period | None = None) -> DataFrame:
        df = self._reader().load(self.location)
        for staging_dir, emptied_partitions in self._interrupted_changes():
            unchanged_df = df.where(
                ~self._folder().isin(
                    self._folders_under(staging_dir) + emptied_partitions
                )
            )
            df = unchanged_df.unionByName(self._reader().load(staging_dir))
        return df.where(may_overlap(period)) if period and self.layout.time else df

    def _append(self, df: DataFrame) -> None:
        # A unique attempt ID stops this commit from picking up files left by a killed write.
        attempt_id = str(random.randrange(1, 2**31))
        writer = self._writer(self._arranged(self._sliced(df))).mode("append")
        writer.option("mapreduce.job.application.attempt.id", attempt_id).save(
            self.location
        )

    def _merge(self, df: DataFrame) -> None:
        partitions = [] if self.is_empty() else self._existing(self._folders_of(df))
        if not partitions:
            return self._append(df)
        unchanged_df = self._read_folders(partitions).join(
            df, list(self.layout.key), "left_anti"
        )
        self._rewrite(partitions, unchanged_df, df)

    def _prepare(self) -> None:
        """Complete interrupted rewrites, and raise if the table is unexpectedly unpartitioned."""
        for staging_dir, emptied_partitions in self._interrupted_changes():
            logger.warning(
                "Finishing the interrupted change that is staged in %s", staging_dir
            )
            self._publish(staging_dir, emptied_partitions)
            self._files.write_json(f"{staging_dir}/{_FINISHED_FILE}", True)
        entries = self._files.entries(self.location)
        if self.layout.partition_columns and any(entry.is_file for entry in entries):
            raise ValueError(
                f"{self.location} is not partitioned by {self.layout.partition_columns}. "
                "Copy it with `tallymill copy-tables`, and write to the copy."
            )

    def _rewrite(self, partitions: list[str], kept: DataFrame, new: DataFrame) -> None:
        """Overwrite `partitions` with the union of their `kept` rows and the `new` rows.

        Oversized time slices are split during the rewrite, so later changes rewrite only
        the current day or hour rather than the whole month.
        """
        logger.info("Rewriting %d folders of %s", len(partitions), self.location)
        merged_df = kept.select(*self.columns).union(new.select(*self.columns))
        sliced_df = self._sliced(
            merged_df, dividing=[p for p in partitions if self._is_outgrown(p)]
        )
        staging_dir = f"{self.location}/_staged/{uuid.uuid4().hex}"
        self._writer(self._arranged(sliced_df)).save(staging_dir)
        emptied_partitions = sorted(
            set(partitions) - set(self._folders_under(staging_dir))
        )
        self._files.write_json(f"{staging_dir}/{_PENDING_FILE}", emptied_partitions)
        self._publish(staging_dir, emptied_partitions)
        # Delete the marker first, so a partially deleted staging directory is never republished.
        self._files.discard(f"{staging_dir}/{_PENDING_FILE}")
        self._files.discard(staging_dir)

    def _is_outgrown(self, partition: str) -> bool:
        max_bytes = self.layout.time and self.layout.max_slice_bytes.get(
            get_slice_granularity(partition)
        )
        return bool(max_bytes) and self._files.size(self._path(partition)) > max_bytes

    def _publish(self, staging_dir: str, emptied_partitions: list[str]) -> None:
        """Move staged partitions into place, archiving the old ones under `_replaced`."""
        archive_dir = f"{self.location}/_replaced/{staging_dir.rsplit('/', 1)[-1]}"
        staged_partitions = self._folders_under(staging_dir)
        for partition in self._existing([*staged_partitions, *emptied_partitions]):
            self._files.rename(self._path(partition), f"{archive_dir}/{partition}")
        for partition in staged_partitions:
            self._files.rename(f"{staging_dir}/{partition}", self._path(partition))

    def _interrupted_changes(self) -> list[tuple[str, list[str]]]:
        """Return the staging directory and emptied partitions of each unfinished rewrite."""
        return [
            (entry.location, self._files.read_json(f"{entry.location}/{_PENDING_FILE}"))
            for entry in self._files.entries(f"{self.location}/_staged")
            if self._files.exists(f"{entry.location}/{_PENDING_FILE}")
            and not self._files.exists(f"{entry.location}/{_FINISHED_FILE}")
        ]

    def _sliced(self, df: DataFrame, dividing: Sequence[str] = ()) -> DataFrame:
        """Select the table's columns, adding the slice label if it is partitioned by time."""
        if not self.layout.time:
            return df.select(*self.columns)
        split_partitions = set(dividing).union(
            *map(enclosing_folders, self._folders_under(self.location))
        )
        prefix = concat_ws(
            "/",
            *map(_partition_path_segment, self.layout.split_by),
            lit(f"{SLICE_COL}="),
        )
        label = slice_label(
            self.layout.time, self.layout.first_slice, prefix, split_partitions
        )
        return df.select(*self.columns, label.alias(SLICE_COL))

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance to avoid small files and skewed write tasks, and sort each file by key."""
        if not self.layout.time:
            return self._sorted(df.hint("rebalance", *self.layout.partition_columns))
        salt = pmod(F.hash(*self.layout.key), lit(_WRITERS_PER_MONTH))
        salted_df = df.withColumn("_share", when(is_month_slice(), salt))
        rebalanced_df = salted_df.hint(
            "rebalance", *self.layout.partition_columns, "_share"
        )
        return self._sorted(rebalanced_df.drop("_share"))

    def _sorted(self, df: DataFrame) -> DataFrame:
        sort_cols = dict.fromkeys([*self.layout.partition_columns, *self.layout.key])
        return df.sortWithinPartitions(*sort_cols)

    def _folder(self) -> Column:
        if not self.layout.partition_columns:
            raise ValueError(f"The table {self.layout.name} is append-only.")
        return concat_ws(
            "/", *map(_partition_path_segment, self.layout.partition_columns)
        )

    def _folders_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition paths of `df`. The date range bounds their number."""
        partitions_df = (
            self._sliced(df).select(*self.layout.partition_columns).distinct()
        )
        return sorted(
            partition for (partition,) in partitions_df.select(self._folder()).collect()
        )

    def _folders_under(self, root: str) -> list[str]:
        partition_cols = self.layout.partition_columns
        paths = self._files.matching(
            root, "/".join(f"{name}=*" for name in partition_cols)
        )
        return ["/".join(path.split("/")[-len(partition_cols) :]) for path in paths]

    def _existing(self, partitions: list[str]) -> list[str]:
        return [
            partition
            for partition in partitions
            if self._files.exists(self._path(partition))
        ]

    def _path(self, partition: str) -> str:
        return f"{self.location}/{partition}"

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.schema(self._schema)
        return reader.format(self.layout.format).options(**self.layout.options)

    def _read_folders(self, partitions: list[str]) -> DataFrame:
        return (
            self._reader()
            .option("basePath", self.location)
            .load(list(map(self._path, partitions)))
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.partitionBy(*self.layout.partition_columns)
        return writer.format(self.layout.format).options(**self.layout.options)
