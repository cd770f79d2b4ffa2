"""What-if analyses of alternative prices and pricing methods."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    max_by,
    when,
)

from tallymill.functions.amounts import (
    subtract_cents,
    exact_sum,
    is_summable,
    to_long_cents,
    sum_cents,
    to_wide_integer,
)
from tallymill.functions.columns import with_columns_no_pushdown, integer_divide
from tallymill.functions.prices import PER_REQUEST, plan_cents, whole_units
from tallymill.functions.times import Period, instant, month_start
from tallymill.operators import ordered
from tallymill.operators.pricing import (
    attach_effective_plan,
    attach_seats,
    filter_charges,
    price_daily_usage,
    with_price,
)
from tallymill.operators.skew import first_per_key
from tallymill.operators.windows import filter_daily_windows
from tallymill.schemas import SERIES_KEY
from tallymill.scratch import materialize


def estimate_price_change_impact(
    aggregates: DataFrame,
    tenants: DataFrame,
    stored_plans: DataFrame,
    proposed_plans: DataFrame,
    usage_period: Period,
    change_at: datetime,
) -> DataFrame:
    """Reprice historical usage as of `change_at`, with and without the proposed plan versions.

    Returns only series whose effective plan would change. Unpriced days contribute 0.
    """
    is_new = col("is_new")
    plans = stored_plans.withColumn("is_new", lit(False)).unionByName(
        proposed_plans.withColumn("is_new", lit(True))
    )
    latest_plans = first_per_key(
        plans.where(col("effective_at") <= instant(change_at)),
        [*SERIES_KEY, "is_new"],
        [desc("effective_at")],
    )
    cents = col("total_cents")
    comparison = (
        price_daily_usage(
            filter_daily_windows(aggregates, usage_period), tenants, latest_plans
        )
        .groupBy(*SERIES_KEY)
        .agg(
            max_by(is_new, "effective_at").alias("changes"),
            count_if(is_new).alias("usage_days"),
            sum_cents(when(~is_new, cents)).alias("old_cents"),
            sum_cents(when(is_new, cents)).alias("new_cents"),
            count_if(is_new & cents.isNull()).alias("failed_days"),
        )
    )
    change_cents = subtract_cents("new_cents", "old_cents").alias("change_cents")
    return comparison.where("changes").select(
        *SERIES_KEY, "usage_days", "old_cents", "new_cents", change_cents, "failed_days"
    )


def compare_daily_and_monthly_pricing(
    aggregates: DataFrame, tenants: DataFrame, plans: DataFrame
) -> DataFrame:
    """Compare daily and monthly pricing under the plan in effect at the start of each month."""
    daily_usage = (
        filter_daily_windows(aggregates)
        .where(is_summable("total_quantity"))
        .select(
            *SERIES_KEY,
            month_start("window_start").alias("month_start"),
            col("total_quantity").alias("quantity"),
        )
    )
    monthly_totals = (
        with_price(
            attach_effective_plan(
                attach_seats(daily_usage, tenants), plans, "month_start"
            )
        )
        .groupBy(*SERIES_KEY, "month_start", "plan_type", "price_cents", "seats")
        .agg(
            any_value("tiers").alias("tiers"),
            exact_sum("quantity").alias("month_quantity"),
            F.sum(to_wide_integer("total_cents")).alias("daily_cents"),
            count("reason").alias("failed_days"),
        )
        .where("failed_days = 0")
    )
    priced_months = with_columns_no_pushdown(
        monthly_totals, monthly_cents=plan_cents("month_quantity")
    )
    return priced_months.where(isnotnull("monthly_cents")).select(
        *SERIES_KEY,
        "month_start",
        "plan_type",
        "month_quantity",
        to_long_cents("daily_cents").alias("daily_cents"),
        "monthly_cents",
        subtract_cents("daily_cents", "monthly_cents").alias("difference_cents"),
    )


def compute_version_overbilling(priced_usage: DataFrame) -> DataFrame:
    """Compute each tenant's monthly overbilling from charging plan versions not in effect."""
    has_started = col("effective_at") <= col("window_start")
    daily_totals = priced_usage.groupBy(*SERIES_KEY, "window_start").agg(
        count("total_cents").alias("lines"),
        F.sum(to_wide_integer("total_cents")).alias("cents"),
        max_by("total_cents", when(has_started, col("effective_at"))).alias("in_force"),
    )
    monthly_totals = daily_totals.groupBy(
        "tenant_id", month_start("window_start").alias("month_start")
    ).agg(
        F.sum("lines").alias("all_lines"),
        count("in_force").alias("effective_lines"),
        sum_cents("cents").alias("all_cents"),
        sum_cents("in_force").alias("effective_cents"),
    )
    return monthly_totals.where("all_lines > effective_lines").withColumn(
        "excess_cents", subtract_cents("all_cents", "effective_cents")
    )


def compute_free_allowances(
    priced_usage: DataFrame, budget_percent: int = 10
) -> DataFrame:
    """Compute the largest daily free allowance within budget for each event type.

    The budget is `budget_percent` of per-request revenue. Cost is piecewise linear between observed
    usage levels, so one prefix scan finds the first level over budget, and the allowance below it
    is solved by division rather than by search.
    """
    if not 0 <= budget_percent < 100:
        raise ValueError(
            "The budget must be at least 0 and less than 100 percent of revenue."
        )
    usage_levels = materialize(
        filter_charges(priced_usage)
        .where(
            (col("plan_type") == PER_REQUEST)
            & expr("quantity >= 1 AND total_cents > 0")
        )
        .groupBy("event_type", whole_units("quantity").alias("units"))
        .agg(
            count("*").alias("days"),
            to_wide_integer(F.sum(to_wide_integer("price_cents"))).alias("price"),
            to_wide_integer(F.sum(to_wide_integer("total_cents"))).alias("cents"),
        )
    )
    running_totals = ordered.prefix_scan(
        usage_levels,
        ["event_type"],
        ["units"],
        days_so_far=ordered.running_sum("days"),
        price_so_far=ordered.running_sum("price"),
        cents_so_far=ordered.running_sum("cents"),
        all_prices=ordered.group_sum("price"),
        revenue=ordered.group_sum("cents"),
    )
    # Days below this level are entirely free; each remaining day adds its price per free unit.
    base_cost = to_wide_integer(col("cents_so_far") - col("cents"))
    cost_per_unit = to_wide_integer(
        col("all_prices") - col("price_so_far") + col("price")
    )
    budget = integer_divide(col("revenue") * budget_percent, lit(100))
    free_units = integer_divide(budget - base_cost, cost_per_unit)
    over_budget_levels = running_totals.where(
        base_cost + cost_per_unit * col("units") > budget
    )
    return first_per_key(over_budget_levels, ["event_type"], ["units"]).select(
        "event_type",
        to_long_cents("revenue").alias("revenue_cents"),
        free_units.alias("free_units"),
        to_long_cents(base_cost + cost_per_unit * free_units).alias("cost_cents"),
        (col("days_so_far") - col("days")).alias("free_rows"),
    )
