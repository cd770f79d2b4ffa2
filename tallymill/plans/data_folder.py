"""Access to a data folder's tables and the derived DataFrames that many queries share."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.times import Period
from tallymill.jobs.migration import copy_table
from tallymill.operators.decoding import decode_log, filter_valid
from tallymill.operators.lateness import with_event_time_clock
from tallymill.operators.pricing import price_daily_usage
from tallymill.operators.windows import is_window_within
from tallymill.sources.feeds import Feed, replay
from tallymill.sources.files import repartition_small_scan
from tallymill.sources.folder_table import FolderTable
from tallymill.sources.layouts import TableLayout
from tallymill.sources.tables import read_table, get_table_path

_JSON_TABLES = {"submissions", "event_log", "pricing_plans", "plan_imports"}


@dataclass(frozen=True)
class DataFolder:
    """A folder with one `<table>.parquet` file or directory per table."""

    spark: SparkSession
    location: str

    def path(self, table: str) -> str:
        return get_table_path(self.location, table)

    def read(self, table: str, partition_period: Period | None = None) -> DataFrame:
        """Read a table. `partition_period` may prune partitions but is not an exact row filter."""
        df = read_table(self.spark, self.location, table, partition_period)
        return (
            repartition_small_scan(df, self.path(table))
            if table in _JSON_TABLES
            else df
        )

    def replay(
        self, table: str, order_cols: Sequence[str]
    ) -> AbstractContextManager[Feed]:
        return replay(self.spark, self.location, table, order_cols)

    def copy(self, layout: TableLayout, target_dir: str) -> FolderTable:
        """Create a writable copy of the layout's table under `target_dir`."""
        return copy_table(
            self.spark, self.location, f"{target_dir}/{layout.name}", layout
        )

    def invoices_to_parse(self) -> DataFrame:
        """Read the stored invoices, repartitioning a small scan to parallelize JSON parsing."""
        return repartition_small_scan(self.read("invoices"), self.path("invoices"))

    def logged_events(self) -> DataFrame:
        """Return the valid events decoded from the log's committed records."""
        return filter_valid(decode_log(self.read("event_log")))

    def clocked_events(self) -> DataFrame:
        """Return the audit log's events, each with the event-time clock as of its arrival."""
        return with_event_time_clock(self.read("usage_events"))

    def tenants_and_plans(self) -> tuple[DataFrame, DataFrame]:
        return self.read("tenants"), self.read("pricing_plans")

    def priced(
        self, period: Period | None = None, effective_only: bool = False
    ) -> DataFrame:
        """Return the stored daily aggregates with their price or pricing failure reason."""
        aggregates = self.read("usage_aggregates", period)
        if period is not None:
            aggregates = aggregates.where(is_window_within(period))
        return price_daily_usage(aggregates, *self.tenants_and_plans(), effective_only)
