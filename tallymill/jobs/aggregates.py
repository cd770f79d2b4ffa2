"""Jobs that compute, upsert and backfill windowed usage aggregates."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from tallymill.functions.amounts import is_summable
from tallymill.functions.times import Period, instant
from tallymill.operators.decoding import set_aside, filter_valid
from tallymill.operators.windows import (
    ALL_DURATIONS,
    BY_MINUTE,
    has_series_key,
    get_latest_updates,
    aggregate_usage,
)
from tallymill.schemas import WINDOW_UPDATES
from tallymill.scratch import materialize
from tallymill.session import meanwhile
from tallymill.sources import layouts
from tallymill.sources.folder_table import FolderTable
from tallymill.sources.tables import Location, open_table


def meter_audit_log(
    spark: SparkSession,
    audit_log: Location,
    quarantine: str,
    durations: Sequence[str] = ALL_DURATIONS,
) -> DataFrame:
    """Aggregate the full audit log by window, quarantining events with invalid quantities."""
    events = open_table(spark, audit_log, layouts.AUDIT_LOG).read()
    return aggregate_usage(
        _quarantine_invalid_events(events, quarantine, lit(True)), durations
    )


def _quarantine_invalid_events(
    events: DataFrame, quarantine: str | None, is_storable: Column
) -> DataFrame:
    """Copy invalid events to `quarantine`, if set, and return the events with storable keys."""
    reason = when(~is_summable("quantity"), "absurd_quantity").when(
        ~is_storable, "unstorable_key"
    )
    validated = events.withColumn("window_duration", lit(BY_MINUTE)).withColumn(
        "reason", reason
    )
    if quarantine:
        quarantine_table = FolderTable(
            events.sparkSession, quarantine, layouts.REJECTED_EVENTS
        )
        quarantine_table.insert_missing(
            validated.where(~is_summable("quantity") | ~is_storable)
        )
    return validated.where(is_storable).select(*events.columns)


def upsert_window_updates(
    spark: SparkSession,
    updates: str,
    aggregates: Location,
    quarantine: str,
    *,
    now: datetime | None = None,
) -> None:
    """Upsert the latest emitted total for each window into the aggregates table.

    Updates with a null tenant or event type, or with a key that the table cannot store, are
    written to `quarantine`.
    """
    window_updates = spark.read.schema(WINDOW_UPDATES).parquet(updates)
    target = open_table(spark, aggregates, layouts.AGGREGATES)
    target.create()
    reason = when(~has_series_key(), "null_key").when(
        ~target.can_hold(), "unstorable_key"
    )
    validated = window_updates.withColumn("reason", reason)
    rejected = set_aside(validated).distinct()
    quarantine_table = FolderTable(spark, quarantine, layouts.REJECTED_UPDATES)

    updated_at = instant(now or datetime.now(UTC))
    latest = get_latest_updates(filter_valid(validated)).withColumn(
        "updated_at", updated_at
    )
    with meanwhile(spark, quarantine_table.insert_missing, rejected):
        target.upsert(materialize(latest))


def backfill(
    spark: SparkSession,
    audit_log: Location,
    aggregates: Location,
    period: Period,
    *,
    quarantine: str | None = None,
    now: datetime | None = None,
) -> None:
    """Recompute the windows that start in `period` from the audit log, including late events.

    Existing windows in the period with no events in the audit log are deleted. Events with an
    invalid quantity, or with a key that the table cannot store, are copied to `quarantine`.
    """
    scan_period = period.whole_days()
    events = open_table(spark, audit_log, layouts.AUDIT_LOG).read(scan_period)
    target = open_table(spark, aggregates, layouts.AGGREGATES)
    target.create()
    events = _quarantine_invalid_events(
        events.where(scan_period.contains("occurred_at")), quarantine, target.can_hold()
    )
    recomputed = aggregate_usage(events).withColumn(
        "updated_at", instant(now or datetime.now(UTC))
    )
    target.replace_period(recomputed, period)
