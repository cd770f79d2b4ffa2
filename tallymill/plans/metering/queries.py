"""Named queries for windowed usage aggregates."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import metering_health
from tallymill.functions.amounts import is_summable
from tallymill.functions.times import Period, utc
from tallymill.jobs.aggregates import backfill, meter_audit_log, upsert_window_updates
from tallymill.operators import lateness
from tallymill.operators.decoding import decode_log, filter_valid
from tallymill.operators.windows import (
    BY_DAY,
    BY_HOUR,
    BY_MINUTE,
    merge_totals,
    aggregate_usage,
)
from tallymill.plans.data_folder import DataFolder
from tallymill.schemas import LOG_ARRIVAL_ORDER, SERIES_KEY
from tallymill.scratch import new_scratch_path
from tallymill.sources import layouts

_UPSERT_TIME = utc(2024, 1, 25)
_BACKFILL_TIME = utc(2024, 1, 22, 12)
_BACKFILL_DAYS = Period(utc(2024, 1, 15), utc(2024, 1, 20))
_AUDITED_DAYS = Period(utc(2023, 12), utc(2024, 1, 22))
_MINUTE_WINDOW_DAYS = Period(utc(2024, 1, 18), utc(2024, 1, 22))


def usage_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the audit log by tenant, event type and minute."""
    return aggregate_usage(
        DataFolder(spark, data_dir).read("usage_events"), [BY_MINUTE]
    )


def usage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the audit log by tenant, event type and hour."""
    return aggregate_usage(DataFolder(spark, data_dir).read("usage_events"), [BY_HOUR])


def usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the audit log by tenant, event type and day."""
    return aggregate_usage(DataFolder(spark, data_dir).read("usage_events"), [BY_DAY])


def usage_all_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the audit log by minute, hour and day, quarantining out-of-range quantities."""
    audit_log_path = DataFolder(spark, data_dir).path("usage_events")
    return meter_audit_log(
        spark, audit_log_path, new_scratch_path(spark, "absurd-events")
    )


def upsert_aggregates(
    spark: SparkSession, data_dir: str, now: datetime = _UPSERT_TIME
) -> DataFrame:
    """Return the stored aggregates after upserting each window's latest emitted total."""
    data = DataFolder(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "upsert")
    table = data.copy(layouts.AGGREGATES, scratch_dir)
    updates_path = data.path("window_updates")
    upsert_window_updates(
        spark, updates_path, table.location, f"{scratch_dir}/rejected", now=now
    )
    return table.read()


def backfill_aggregates(
    spark: SparkSession,
    data_dir: str,
    period: Period = _BACKFILL_DAYS,
    now: datetime = _BACKFILL_TIME,
) -> DataFrame:
    """Return the stored aggregates after backfilling a date range from the audit log."""
    data = DataFolder(spark, data_dir)
    table = data.copy(layouts.AGGREGATES, new_scratch_path(spark, "backfill"))
    backfill(spark, data.path("usage_events"), table.location, period, now=now)
    return table.read()


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that arrived after their window expired, one row per event and window size."""
    late_df = lateness.late_events(DataFolder(spark, data_dir).clocked_events())
    return late_df.select(
        "id",
        "window_duration",
        *SERIES_KEY,
        "quantity",
        "occurred_at",
        "window_end",
        "seen_until",
    )


def apply_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every emitted total: each window's initial result plus one update per late event."""
    return lateness.compute_window_emissions(
        DataFolder(spark, data_dir).clocked_events()
    )


def lateness_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each allowed-lateness threshold would drop."""
    return metering_health.compare_lateness_thresholds(
        DataFolder(spark, data_dir).clocked_events()
    )


def clock_jump_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find future-dated events that advanced the event-time clock and the events they made late."""
    return metering_health.find_clock_jumps(
        DataFolder(spark, data_dir).clocked_events()
    )


def metering_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tenants and days with unconsumed usage in the event log."""
    data = DataFolder(spark, data_dir)
    return metering_health.compute_backlog(
        data.logged_events(), data.read("log_positions")
    )


def reconcile_aggregates(
    spark: SparkSession, data_dir: str, period: Period = _AUDITED_DAYS
) -> DataFrame:
    """Reconcile daily totals with the audit log and return missing, extra or mismatched days."""
    data = DataFolder(spark, data_dir)
    events_df = data.read("usage_events", period.whole_days())
    return metering_health.reconcile(
        data.read("usage_aggregates", period), events_df, period
    )


def check_window_rollups(
    spark: SparkSession, data_dir: str, period: Period = _MINUTE_WINDOW_DAYS
) -> DataFrame:
    """Find hourly and daily aggregates whose count differs from the sum of their sub-windows."""
    aggregates_df = DataFolder(spark, data_dir).read("usage_aggregates", period)
    return metering_health.find_rollup_mismatches(aggregates_df, period)
