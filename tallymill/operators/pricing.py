"""Join usage with tenants and plans, and price it.

The tenant and plan tables grow with the business, so no join here forces a broadcast. Each is
joined separately so Spark can choose a strategy from its size: a small table is broadcast, which
avoids shuffling usage, and a large one uses a shuffle join, where Spark splits skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, inline, isnotnull, isnull, lit, when

from tallymill.functions.columns import (
    ColumnOrName,
    as_column,
    with_columns_no_pushdown,
)
from tallymill.functions.prices import (
    TIERED,
    per_request_cents,
    plan_cents,
    split_quantity_by_tier,
)
from tallymill.operators.catalog import parse_plans, compute_plan_validity
from tallymill.operators.skew import prepare_skew_join_lookup
from tallymill.operators.windows import filter_daily_windows
from tallymill.schemas import SERIES_KEY


def attach_seats(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add the tenant's current `seats`. Rows with unknown tenants are dropped."""
    return df.join(tenants.select(col("id").alias("tenant_id"), "seats"), "tenant_id")


def attach_plans(usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Join each usage row to every parsed version of its plan. Usage without a plan is dropped.

    Invoices are billed with this join, which ignores `effective_at`: a plan with three versions
    charges the same usage three times, future versions included. Use `attach_effective_plan` to
    join only the effective version.
    """
    return usage.join(parse_plans(plans), SERIES_KEY)


def attach_effective_plan(
    usage: DataFrame, plans: DataFrame, time: ColumnOrName = "window_start"
) -> DataFrame:
    """Join each usage row to the plan version in effect at the start of the day of `time`.

    Usage that predates the first version is dropped. There is no fallback to an older version
    when the effective one is invalid.
    """
    joined = usage.join(
        parse_plans(prepare_skew_join_lookup(compute_plan_validity(plans))), SERIES_KEY
    )
    return joined.where(is_plan_effective_at(time)).drop("term_start", "term_end")


def is_plan_effective_at(time: ColumnOrName) -> Column:
    """Check whether `time` is within the row's validity interval from `compute_plan_validity`."""
    time = as_column(time)
    return (time >= col("term_start")) & (isnull("term_end") | (time < col("term_end")))


def with_price(usage_with_plans: DataFrame) -> DataFrame:
    """Add `total_cents` for the row's `quantity`, or the `reason` it could not be priced."""
    priced = with_columns_no_pushdown(
        usage_with_plans, total_cents=plan_cents("quantity")
    )
    reason = when(isnull("total_cents"), coalesce("error", lit("overflow")))
    return priced.withColumn("reason", reason).drop("error")


def price_daily_usage(
    aggregates: DataFrame,
    tenants: DataFrame,
    plans: DataFrame,
    effective_only: bool = False,
) -> DataFrame:
    """Price each daily total under every plan version, or only under the effective one.

    Days are priced independently: tiers reset daily, and seats are charged for every day and
    event type with usage. Rows that cannot be priced are retained with a `reason`.
    """
    daily_usage = filter_daily_windows(aggregates).withColumnRenamed(
        "total_quantity", "quantity"
    )
    join_plans = attach_effective_plan if effective_only else attach_plans
    return with_price(join_plans(attach_seats(daily_usage, tenants), plans))


def filter_charges(priced: DataFrame) -> DataFrame:
    """Return the rows that were priced successfully."""
    return priced.where(isnotnull("total_cents"))


def filter_pricing_failures(priced: DataFrame) -> DataFrame:
    """Return the rows excluded from invoices due to 'bad_config', 'unknown_type' or 'overflow'."""
    return priced.where(isnull("total_cents")).select(
        *SERIES_KEY, "window_start", "effective_at", "quantity", "reason"
    )


def split_charges_by_tier(priced: DataFrame) -> DataFrame:
    """Explode tiered charges by tier. Tier 0 holds usage beyond the last tier, which is free."""
    tiered = filter_charges(priced).where(col("plan_type") == TIERED)
    tier_quantities = tiered.select(
        *SERIES_KEY,
        "window_start",
        "effective_at",
        inline(split_quantity_by_tier("quantity", "tiers"))
    )
    return tier_quantities.withColumn(
        "tier_cents", per_request_cents("tier_quantity", "price_cents")
    )
