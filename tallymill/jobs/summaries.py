"""Jobs that store compact sketches of the audit log so later queries can avoid scanning it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.analytics import sketches
from tallymill.functions.times import Period
from tallymill.sources.files import write_once
from tallymill.sources.folder_table import FolderTable
from tallymill.sources.layouts import AUDIT_LOG, TableLayout

RESOURCE_SKETCHES_LAYOUT = TableLayout(
    "resource_sketches",
    sketches.RESOURCE_SKETCHES_SCHEMA,
    ["tenant_id", "day"],
    time="day",
)


def store_resource_sketches(
    spark: SparkSession, audit_log: str, target: str, days: Period | None = None
) -> DataFrame:
    """Rebuild per-tenant resource sketches for `days` (default: all) and return the full table."""
    days = days and days.whole_days()
    events = FolderTable(spark, audit_log, AUDIT_LOG).read(days)
    if days:
        events = events.where(days.contains("occurred_at"))
    table = FolderTable(spark, target, RESOURCE_SKETCHES_LAYOUT)
    is_outdated = days.contains("day") if days else lit(True)
    table.replace(sketches.build_daily_resource_sketches(events), is_outdated, days)
    return table.read()


def store_id_filter(spark: SparkSession, audit_log: str, target: str) -> DataFrame:
    """Write a Bloom filter of all audit log ids to a new location and return the stored filter."""
    blocks = sketches.build_id_bloom_filter(
        FolderTable(spark, audit_log, AUDIT_LOG).read()
    )
    if not write_once(blocks, target):
        raise FileExistsError(
            f"{target} exists already. Each filter needs a location of its own."
        )
    return spark.read.schema(sketches.BLOOM_FILTER_SCHEMA).parquet(target)
