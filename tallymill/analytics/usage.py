"""Usage statements, rankings, peaks and anomalies.

Stored aggregates have one row per series and window, so the arrays collected here are bounded
by the number of time windows, not by a tenant's event volume.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    isnotnull,
    lit,
    min_by,
    month,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    timestamp_micros,
    when,
    year,
)

from tallymill.functions.amounts import exact_sum, is_finite, is_summable
from tallymill.functions.times import (
    DAY,
    HOUR,
    Period,
    first_of_month,
    instant,
    interval_number,
    to_micros,
    month_before,
    month_start,
    utc_date,
)
from tallymill.operators.skew import top_n_per_key
from tallymill.operators.windows import (
    BY_HOUR,
    filter_daily_windows,
    is_window_within,
    filter_meterable,
)
from tallymill.schemas import SERIES_KEY


def filter_events_with_resource(events_df: DataFrame) -> DataFrame:
    """Return events with a non-null, non-empty `resource_id`."""
    return events_df.where(col("resource_id") != "")


def usage_by_tag(logged_events_df: DataFrame) -> DataFrame:
    """Aggregate usage by metadata tag for chargeback. An event counts once for each of its tags."""
    tags_df = filter_meterable(logged_events_df).select(
        *SERIES_KEY, "quantity", explode_outer("metadata")
    )
    return tags_df.groupBy(
        *SERIES_KEY,
        isnotnull("key").alias("tagged"),
        coalesce("key", lit("")).alias("tag_key"),
        coalesce("value", lit("")).alias("tag_value"),
    ).agg(
        count("*").alias("event_count"), exact_sum("quantity").alias("total_quantity")
    )


def build_month_to_date_statement(
    aggregates_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Compare usage for this month's completed days with the same days of the previous month."""
    in_current_period = is_window_within(Period.month_to_date(as_of))
    in_previous_period = is_window_within(
        Period(first_of_month(as_of, -1), month_before(as_of))
    )
    quantity = col("total_quantity")
    statement_df = (
        filter_daily_windows(aggregates_df)
        .where(is_summable(quantity) & (in_current_period | in_previous_period))
        .groupBy(*SERIES_KEY)
        .agg(
            count_if(in_current_period).alias("usage_days"),
            F.sum(when(in_current_period, col("event_count")).otherwise(0)).alias(
                "event_count"
            ),
            exact_sum(when(in_current_period, quantity)).alias("total_quantity"),
            exact_sum(when(in_previous_period, quantity)).alias("previous_quantity"),
        )
    )
    previous_quantity = col("previous_quantity")
    return statement_df.withColumn(
        "quantity_ratio", when(previous_quantity > 0, quantity / previous_quantity)
    )


def get_top_resources(events_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` resources by usage per tenant, event type and month."""
    totals_df = (
        filter_events_with_resource(filter_meterable(events_df))
        .groupBy(
            *SERIES_KEY, month_start("occurred_at").alias("month_start"), "resource_id"
        )
        .agg(
            exact_sum("quantity").alias("total_quantity"),
            count("*").alias("event_count"),
        )
    )
    partition_cols = [*SERIES_KEY, "month_start"]
    order_by = [desc("total_quantity"), "resource_id"]
    ranked_df = top_n_per_key(totals_df, partition_cols, order_by, top_n, "usage_rank")
    return ranked_df.select(
        *partition_cols, "usage_rank", "resource_id", "total_quantity", "event_count"
    )


def compute_hourly_peaks(aggregates_df: DataFrame, period: Period) -> DataFrame:
    """Compute peak and p95 hourly usage over an hour-aligned period. Missing hours count as 0."""
    num_hours = period.count(HOUR)
    quantity = col("total_quantity")
    hour = interval_number("window_start", HOUR)
    series_df = (
        aggregates_df.where(
            (col("window_duration") == BY_HOUR) & period.contains("window_start")
        )
        .where(is_summable(quantity))
        .groupBy(*SERIES_KEY)
        .agg(
            collect_list(quantity).alias("stored"),
            collect_list(when(quantity < 0, hour)).alias("negative_hours"),
            min_by(hour, struct(-quantity, hour)).alias("best_stored_hour"),
        )
    )
    zero_padding = array_repeat(lit(0.0), num_hours - size("stored"))
    sorted_quantities = col("ascending")
    first_hour = interval_number(instant(period.start), HOUR)
    first_zero_hour = array_min(
        array_except(sequence(first_hour, first_hour + num_hours - 1), "negative_hours")
    )
    peak_hour = coalesce(
        when(sorted_quantities[num_hours - 1] == 0, first_zero_hour), "best_stored_hour"
    )
    return series_df.withColumn(
        "ascending", sort_array(concat("stored", zero_padding))
    ).select(
        *SERIES_KEY,
        size("stored").cast("bigint").alias("active_hours"),
        sorted_quantities[math.ceil(num_hours * 95 / 100) - 1].alias("p95_quantity"),
        sorted_quantities[num_hours - 1].alias("peak_quantity"),
        timestamp_micros(peak_hour * to_micros(HOUR)).alias("peak_hour"),
    )


def detect_usage_anomalies(
    aggregates_df: DataFrame,
    lookback: timedelta = 28 * DAY,
    min_history: int = 7,
    factor: float = 8.0,
) -> DataFrame:
    """Return days whose usage exceeds `factor` times the trailing median over active days."""
    lookback_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(interval_number("window_start", DAY))
        .rangeBetween(-lookback.days, -1)
    )
    quantity = col("total_quantity")
    median = col("median_quantity")
    daily_df = filter_daily_windows(aggregates_df).where(is_finite(quantity))
    return (
        daily_df.withColumn(
            "history", sort_array(collect_list(quantity).over(lookback_window))
        )
        .select(
            *SERIES_KEY,
            "window_start",
            quantity,
            size("history").alias("history_days"),
            get("history", shiftright(size("history") - 1, 1)).alias("median_quantity"),
        )
        .where(
            (col("history_days") >= min_history)
            & (median > 0)
            & (quantity > factor * median)
        )
        .withColumn("ratio", quantity / median)
    )


def compute_cohort_retention(
    tenants_df: DataFrame, aggregates_df: DataFrame, period: Period
) -> DataFrame:
    """Compute the share of each monthly sign-up cohort with usage in each month of `period`."""
    activity_df = (
        filter_daily_windows(aggregates_df, period)
        .groupBy(col("tenant_id").alias("id"))
        .agg(collect_set(month_start("window_start")).alias("active_months"))
    )
    tenant_months_df = tenants_df.join(activity_df, "id", "left").select(
        month_start("created_at").alias("cohort_start"),
        explode(array(*map(instant, period.month_starts()))).alias("month_start"),
        "active_months",
    )

    def to_month_index(timestamp_col: str) -> Column:
        return year(utc_date(timestamp_col)) * 12 + month(utc_date(timestamp_col))

    age_months = to_month_index("month_start") - to_month_index("cohort_start")
    is_active = array_contains("active_months", col("month_start"))
    cohorts_df = (
        tenant_months_df.where("month_start >= cohort_start")
        .groupBy("cohort_start", "month_start", age_months.alias("age_months"))
        .agg(
            count("*").alias("cohort_size"),
            count_if(is_active).alias("active_tenants"),
        )
    )
    return cohorts_df.withColumn(
        "active_share", col("active_tenants") / col("cohort_size")
    )
