"""Metering health checks: freshness, backlog, late data loss and aggregate reconciliation."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from tallymill.functions.amounts import exact_sum
from tallymill.functions.columns import make_struct
from tallymill.functions.times import (
    DAY,
    HOUR,
    Period,
    floor_time,
    instant,
    add_duration,
    utc_date,
)
from tallymill.operators.lateness import DEFAULT_POLICY, LatenessPolicy
from tallymill.operators.log_records import mark_unread
from tallymill.operators.windows import (
    ALL_DURATIONS,
    BY_DAY,
    BY_HOUR,
    BY_MINUTE,
    filter_daily_windows,
    filter_meterable,
    aggregate_usage,
    window_end,
)
from tallymill.schemas import SERIES_KEY, WINDOW_KEY

ALLOWED_LATENESS_SECONDS = (0, 60, 300, 1800, 3600, 21600, 86400)


def check_table_freshness(
    aggregates: DataFrame, tenants: DataFrame, plans: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one summary row per billing table to detect empty or stale tables before invoicing.

    `newest_at` is the latest update, sign-up or plan effective time up to `as_of`. Future-dated
    rows, such as scheduled price changes, are counted in `future_rows` and do not affect freshness.
    """

    def summarize_table(
        table_name: str, df: DataFrame, tenant_col: str, time_col: str
    ) -> DataFrame:
        return df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(tenant_col).alias("tenant_count"),
            F.max(when(col(time_col) <= instant(as_of), col(time_col))).alias(
                "newest_at"
            ),
            count_if(col(time_col) > instant(as_of)).alias("future_rows"),
        )

    return (
        summarize_table("usage_aggregates", aggregates, "tenant_id", "updated_at")
        .union(summarize_table("tenants", tenants, "id", "created_at"))
        .union(summarize_table("pricing_plans", plans, "tenant_id", "effective_at"))
    )


def compute_backlog(logged_events: DataFrame, read_positions: DataFrame) -> DataFrame:
    """Summarize usage days that still have unread events and should not be invoiced yet."""
    is_unread = col("is_unread")
    return (
        mark_unread(filter_meterable(logged_events), read_positions)
        .groupBy(*SERIES_KEY, utc_date("occurred_at").alias("usage_date"))
        .agg(
            count_if(is_unread).alias("unread_events"),
            count_if(~is_unread).alias("read_events"),
            exact_sum(when(is_unread, col("quantity"))).alias("unread_quantity"),
            F.min(when(is_unread, col("logged_at"))).alias("oldest_unread_at"),
        )
        .where("unread_events > 0")
    )


def compare_lateness_thresholds(
    events_with_clock: DataFrame,
    thresholds: Sequence[int] = ALLOWED_LATENESS_SECONDS,
    policy: LatenessPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the events each allowed lateness threshold (in seconds) would drop, per window size.

    All scenarios are aggregated in a single pass to avoid replicating each event per scenario.
    """
    scenarios = {
        f"case{n}": scenario
        for n, scenario in enumerate(product(ALL_DURATIONS, thresholds))
    }
    dropped_counts = []
    for name, (duration, seconds) in scenarios.items():
        candidate_policy = replace(policy, lateness=timedelta(seconds=seconds))
        dropped_counts.append(
            count_if(candidate_policy.has_expired(f"end of {duration}")).alias(name)
        )
    with_window_ends = events_with_clock.withColumns(
        {f"end of {d}": window_end("occurred_at", d) for d in ALL_DURATIONS}
    )
    per_tenant = with_window_ends.groupBy("tenant_id").agg(
        count("*").alias("events"), *dropped_counts
    )
    results = [
        make_struct(
            window_duration=lit(duration),
            lateness_seconds=lit(seconds),
            lost_events=coalesce(F.sum(name), lit(0)),
            tenants_affected=count_if(col(name) > 0),
            lost_share=coalesce(F.sum(name) / F.sum("events"), lit(0.0)),
        )
        for name, (duration, seconds) in scenarios.items()
    ]
    return per_tenant.agg(array(*results).alias("results")).select(inline("results"))


def find_clock_jumps(
    events_with_clock: DataFrame, policy: LatenessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find future-dated events that advanced the event-time clock.

    Each row counts the late events dropped before the clock advanced again.
    """
    advances_clock = isnull("seen_until") | (col("occurred_at") > col("seen_until"))
    is_clock_jump = advances_clock & (
        col("occurred_at") > add_duration("ingested_at", policy.disorder)
    )
    late_flags = {
        f"late_for_{duration.split()[-1]}": policy.has_expired(
            window_end("occurred_at", duration)
        )
        for duration in ALL_DURATIONS
    }
    # An event that advances the clock shares its clock value with the events it makes late.
    per_tenant = (
        events_with_clock.where(is_clock_jump | late_flags["late_for_minute"])
        .groupBy(greatest("occurred_at", "seen_until").alias("clock"), "tenant_id")
        .agg(
            F.max(when(is_clock_jump, col("id"))).alias("id"),
            F.max(when(is_clock_jump, col("ingested_at"))).alias("ingested_at"),
            *[count_if(is_late).alias(name) for name, is_late in late_flags.items()],
        )
    )
    per_clock = per_tenant.groupBy(col("clock").alias("occurred_at")).agg(
        F.max("id").alias("id"),
        max_by("tenant_id", "id").alias("tenant_id"),
        F.max("ingested_at").alias("ingested_at"),
        *[F.sum(name).alias(name) for name in late_flags],
        count_if(col("late_for_minute") > 0).alias("tenants_affected"),
    )
    return per_clock.where(isnotnull("id")).select(
        "id", "tenant_id", "occurred_at", "ingested_at", *late_flags, "tenants_affected"
    )


def reconcile(
    aggregates: DataFrame, events: DataFrame, period: Period, tolerance: float = 5e-7
) -> DataFrame:
    """Compare stored daily totals with the audit log and return each mismatch with a `finding`."""
    join_key = [*SERIES_KEY, "window_start"]

    def select_daily_totals(totals: DataFrame, prefix: str) -> DataFrame:
        return filter_daily_windows(totals, period).select(
            *join_key,
            col("event_count").alias(f"{prefix}_count"),
            col("total_quantity").alias(f"{prefix}_quantity"),
        )

    audit_totals = aggregate_usage(
        events.where(period.whole_days().contains("occurred_at")), [BY_DAY]
    )
    comparison = select_daily_totals(aggregates, "stored").join(
        select_daily_totals(audit_totals, "audit"), join_key, "full"
    )
    # Spark orders NaN above every number, so a NaN total counts as a mismatch.
    exceeds_tolerance = (
        F.abs(col("stored_quantity") - col("audit_quantity")) > tolerance
    )
    finding = (
        when(isnull("stored_count"), "not_stored")
        .when(isnull("audit_count"), "not_audited")
        .when(col("stored_count") != col("audit_count"), "count_differs")
        .when(exceeds_tolerance, "quantity_differs")
    )
    metric_cols = ["stored_count", "audit_count", "stored_quantity", "audit_quantity"]
    return comparison.select(*join_key, finding.alias("finding"), *metric_cols).where(
        isnotnull("finding")
    )


def find_rollup_mismatches(aggregates: DataFrame, period: Period) -> DataFrame:
    """Find hourly and daily windows whose event count differs from their child windows' total."""
    duration = col("window_duration")

    def make_rollup_target(target_duration: str, interval: timedelta) -> Column:
        return make_struct(
            window_duration=lit(target_duration),
            window_start=floor_time("window_start", interval),
            is_child=duration != target_duration,
        )

    # Minutes roll up to hours and hours to days, so an hourly row is both a parent and a child.
    rollup_targets = (
        when(duration == BY_MINUTE, array(make_rollup_target(BY_HOUR, HOUR)))
        .when(
            duration == BY_HOUR,
            array(make_rollup_target(BY_HOUR, HOUR), make_rollup_target(BY_DAY, DAY)),
        )
        .when(duration == BY_DAY, array(make_rollup_target(BY_DAY, DAY)))
    )
    is_child = col("is_child")
    event_count = col("event_count")
    rollup_counts = (
        aggregates.where(period.contains("window_start"))
        .select(*SERIES_KEY, "event_count", inline(rollup_targets))
        .groupBy(*WINDOW_KEY)
        .agg(
            F.max(when(~is_child, event_count)).alias("stored_count"),
            count_if(is_child).alias("child_windows"),
            F.sum(when(is_child, event_count).otherwise(0)).alias("child_count"),
        )
    )
    finding = (
        when(isnull("stored_count"), "missing_parent")
        .when(col("child_count") < col("stored_count"), "children_short")
        .when(col("child_count") > col("stored_count"), "children_exceed")
    )
    return rollup_counts.withColumn("finding", finding).where(isnotnull("finding"))
