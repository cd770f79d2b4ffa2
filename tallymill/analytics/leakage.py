"""Revenue leakage reports: usage that was metered, or should have been, but was not invoiced."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    last_day,
    lit,
    when,
)

from tallymill.functions.amounts import (
    subtract_cents,
    exact_sum,
    to_long_cents,
    sum_cents,
    to_wide_integer,
)
from tallymill.functions.prices import plan_cents
from tallymill.functions.times import (
    DAY,
    Period,
    ceil_time,
    instant,
    month_start,
    add_duration,
    utc_date,
)
from tallymill.operators.catalog import parse_plans
from tallymill.operators.lateness import DEFAULT_POLICY, LatenessPolicy
from tallymill.operators.pricing import attach_seats, filter_charges
from tallymill.operators.stored_invoices import DRAFT, FINALIZED, finalized
from tallymill.operators.windows import BY_DAY, filter_daily_windows, window_end
from tallymill.schemas import SERIES_KEY


def find_unbilled_usage(
    aggregates: DataFrame, tenants: DataFrame, plans: DataFrame
) -> DataFrame:
    """Summarize daily usage that no plan version can price, by series, month and reason."""
    tenant_seats = tenants.select(col("id").alias("tenant_id"), "seats")
    daily_usage = (
        filter_daily_windows(aggregates)
        .join(tenant_seats, "tenant_id", "left")
        .join(parse_plans(plans), SERIES_KEY, "left")
        .groupBy(*SERIES_KEY, "window_start", "event_count", "total_quantity", "seats")
        .agg(
            count("effective_at").alias("versions"),
            count(plan_cents("total_quantity")).alias("lines"),
        )
    )
    reason = (
        when(isnull("seats"), "unknown_tenant")
        .when(col("versions") == 0, "no_plan")
        .otherwise("pricing_failed")
    )
    return (
        daily_usage.where("lines = 0")
        .withColumns({"month_start": month_start("window_start"), "reason": reason})
        .groupBy(*SERIES_KEY, "month_start", "reason")
        .agg(
            count("*").alias("usage_days"),
            F.sum("event_count").alias("event_count"),
            exact_sum("total_quantity").alias("total_quantity"),
        )
    )


def compute_late_usage_loss(
    events_with_clock: DataFrame,
    tenants: DataFrame,
    plans: DataFrame,
    policy: LatenessPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the revenue lost to dropped late events, per series and day."""
    is_dropped = policy.has_expired(window_end("occurred_at", BY_DAY))
    quantity = col("quantity")
    affected_days = (
        events_with_clock.groupBy(
            *SERIES_KEY, utc_date("occurred_at").alias("usage_date")
        )
        .agg(
            count_if(is_dropped).alias("lost_events"),
            count_if(~is_dropped).alias("counted_events"),
            exact_sum(when(is_dropped, quantity)).alias("lost_quantity"),
            exact_sum(when(~is_dropped, quantity)).alias("counted_quantity"),
            exact_sum(quantity).alias("full_quantity"),
        )
        .where("lost_events > 0")
    )
    billed_cents = when(col("counted_events") > 0, plan_cents("counted_quantity"))
    lost_cents = subtract_cents(
        sum_cents(plan_cents("full_quantity")), sum_cents(billed_cents)
    )
    return (
        affected_days.join(
            attach_seats(parse_plans(plans), tenants), SERIES_KEY, "left"
        )
        .groupBy(
            *SERIES_KEY, "usage_date", "lost_events", "counted_events", "lost_quantity"
        )
        .agg(lost_cents.alias("lost_cents"))
    )


def uninvoiced_days(
    priced_usage: DataFrame, invoices: DataFrame, cutoff: datetime
) -> DataFrame:
    """Find priced days up to `cutoff` not fully covered by a single draft or finalized invoice.

    A day is covered if the running maximum `period_end` of the invoices started by then is at or
    after the end of the day. This takes one window pass per tenant and avoids a range join.
    """
    charges = (
        filter_charges(priced_usage)
        .where(col("window_end") <= instant(cutoff))
        .select("tenant_id", "window_start", "total_cents")
    )
    invoice_periods = invoices.where(col("status").isin(DRAFT, FINALIZED)).select(
        "tenant_id", ceil_time("period_start", DAY).alias("window_start"), "period_end"
    )
    tenant_days = (
        charges.unionByName(invoice_periods, allowMissingColumns=True)
        .groupBy("tenant_id", "window_start")
        .agg(
            count("total_cents").alias("line_count"),
            F.sum(to_wide_integer("total_cents")).alias("total_cents"),
            F.max("period_end").alias("period_end"),
        )
    )
    max_period_end = F.max("period_end").over(
        Window.partitionBy("tenant_id").orderBy("window_start")
    )
    is_covered = coalesce(
        max_period_end >= add_duration("window_start", DAY), lit(False)
    )
    usage_date = utc_date("window_start")
    return (
        tenant_days.withColumn("covered", is_covered)
        .where("line_count > 0 AND NOT covered")
        .select(
            "tenant_id",
            "window_start",
            "line_count",
            to_long_cents("total_cents").alias("total_cents"),
            (usage_date == last_day(usage_date)).alias("is_month_end"),
        )
    )


def compute_true_up(
    priced_usage: DataFrame, invoices: DataFrame, tenants: DataFrame, period: Period
) -> DataFrame:
    """Compute each tenant's monthly adjustment: priced usage minus finalized invoice totals."""
    due = (
        filter_charges(priced_usage)
        .where(period.contains("window_start"))
        .withColumnsRenamed({"window_start": "at", "total_cents": "due"})
        .select("tenant_id", "at", "due")
    )
    billed = (
        finalized(invoices)
        .where(period.contains("period_start"))
        .withColumnsRenamed({"period_start": "at", "total_cents": "billed"})
        .select("tenant_id", "at", "billed")
    )
    adjustment = col("adjustment_cents")
    return (
        due.unionByName(billed, allowMissingColumns=True)
        .groupBy("tenant_id", month_start("at").alias("month_start"))
        .agg(
            count("billed").alias("invoice_count"),
            sum_cents("billed").alias("billed_cents"),
            sum_cents("due").alias("due_cents"),
        )
        .join(tenants.select(col("id").alias("tenant_id")), "tenant_id", "left_semi")
        .withColumn("adjustment_cents", subtract_cents("due_cents", "billed_cents"))
        .where(adjustment != 0)
        .withColumn("kind", when(adjustment > 0, "charge").otherwise("credit"))
    )
