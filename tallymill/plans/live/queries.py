"""Named queries that replay a table through a streaming job and return the job's output."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.times import Period
from tallymill.plans.data_folder import DataFolder
from tallymill.schemas import (
    AUDIT_ARRIVAL_ORDER,
    LOG_ARRIVAL_ORDER,
    SUBMISSION_ARRIVAL_ORDER,
)
from tallymill.scratch import is_single_process, new_scratch_path
from tallymill.session import get_connector_options
from tallymill.sources import layouts
from tallymill.sources.database_table import Database
from tallymill.sources.folder_table import FolderTable
from tallymill.sources.tables import BillingTables, open_table
from tallymill.streaming import activity, daily_invoices, live_spend, live_usage
from tallymill.streaming.tier_alerts import TIER_ALERTS, start_tier_alerts

LOG_SETTING = "spark.tallymill.log"
DATABASE_SETTING = "spark.tallymill.database"

_RUNNING_MONTH = Period.month(2024, 1)


def _create_stream_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    scratch_dir = new_scratch_path(spark, label)
    return f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"


def stream_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream minute, hour and day totals. Events beyond the allowed lateness may be dropped."""
    output, checkpoint = _create_stream_paths(spark, "live-usage")
    with DataFolder(spark, data_dir).replay(
        "usage_events", AUDIT_ARRIVAL_ORDER
    ) as feed:
        live_usage.start_live_usage(spark, feed, output, checkpoint).awaitTermination()
    return FolderTable(spark, output, layouts.AGGREGATES).read().drop("updated_at")


def stream_timely_window_firing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's initial total, emitted once event time is 30 seconds past its end."""
    output, checkpoint = _create_stream_paths(spark, "firing")
    with DataFolder(spark, data_dir).replay("event_log", LOG_ARRIVAL_ORDER) as feed:
        live_usage.start_window_firing(
            spark, [feed], output, checkpoint
        ).awaitTermination()
    return live_usage.read_fired_windows(spark, output)


def stream_live_spend(
    spark: SparkSession, data_dir: str, month: Period = _RUNNING_MONTH
) -> DataFrame:
    """Return each tenant's month-to-date spend after all emitted totals and corrections."""
    output, checkpoint = _create_stream_paths(spark, "live-spend")
    tables = BillingTables.at(data_dir)
    with DataFolder(spark, data_dir).replay("window_updates", ["seq"]) as feed:
        query = live_spend.start_live_spend(
            spark, feed, tables, month, output, checkpoint
        )
        query.awaitTermination()
    return live_spend.read_spend(spark, output).drop("period_start")


def stream_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute sliding windows in which a tenant sent at least ten events."""
    output, checkpoint = _create_stream_paths(spark, "rate-spikes")
    with DataFolder(spark, data_dir).replay(
        "usage_events", AUDIT_ARRIVAL_ORDER
    ) as feed:
        activity.start_rate_spikes(spark, feed, output, checkpoint).awaitTermination()
    return FolderTable(spark, output, activity.RATE_SPIKES).read()


def stream_resource_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by resource and return both closed and open sessions."""
    output, checkpoint = _create_stream_paths(spark, "sessions")
    with DataFolder(spark, data_dir).replay(
        "usage_events", AUDIT_ARRIVAL_ORDER
    ) as feed:
        activity.start_resource_sessions(
            spark, feed, output, checkpoint
        ).awaitTermination()
    return activity.read_sessions(spark, output, checkpoint)


def stream_silent_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tenant inactivity periods of two days or more, with the resume time if any."""
    output, checkpoint = _create_stream_paths(spark, "silences")
    with DataFolder(spark, data_dir).replay(
        "usage_events", AUDIT_ARRIVAL_ORDER
    ) as feed:
        activity.start_silence_alerts(
            spark, feed, output, checkpoint
        ).awaitTermination()
    return FolderTable(spark, output, activity.SILENCES).read()


def invoice_during_metering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice every tenant at each noon in the log, from the table that metering is updating."""
    data = DataFolder(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "daily-invoices")
    aggregates_path = data.copy(layouts.AGGREGATES, scratch_dir).location
    tables = BillingTables(
        aggregates_path, data.path("tenants"), data.path("pricing_plans")
    )
    paths = [
        f"{scratch_dir}/{name}"
        for name in ("invoices", "late", "rejected", "checkpoint")
    ]
    with data.replay("event_log", LOG_ARRIVAL_ORDER) as feed:
        daily_invoices.start_daily_invoices(
            spark, feed, tables, *paths
        ).awaitTermination()
    return daily_invoices.read_runs(spark, paths[0])


def _get_configured_database(spark: SparkSession) -> Database:
    url = spark.conf.get(DATABASE_SETTING, None)
    if not url and not is_single_process(spark):
        raise RuntimeError(
            f"Set {DATABASE_SETTING} to a JDBC URL that all executors can reach."
        )
    run_id = f"run_{uuid.uuid4().hex[:12]}"
    url = url or f"jdbc:derby:memory:{run_id};create=true"
    return Database(
        url, get_connector_options(spark, "database"), table_prefix=f"{run_id}_"
    )
