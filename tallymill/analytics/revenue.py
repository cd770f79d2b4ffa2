"""Revenue reports built from priced usage and finalized invoices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    trunc,
    when,
)

from tallymill.functions.amounts import to_long_cents, sum_cents, to_wide_integer
from tallymill.functions.columns import make_struct
from tallymill.functions.times import (
    DAY,
    Period,
    first_of_month,
    instant,
    month_start,
    utc_date,
)
from tallymill.operators import ordered
from tallymill.operators.pricing import filter_charges
from tallymill.operators.stored_invoices import finalized
from tallymill.scratch import materialize


def compute_daily_spend(priced_usage: DataFrame, period: Period) -> DataFrame:
    """Compute zero-filled daily spend and running totals per tenant with charges in `period`."""
    daily_spend = (
        filter_charges(priced_usage)
        .where(period.contains("window_start"))
        .groupBy("tenant_id", utc_date("window_start").alias("spent_on"))
        .agg(sum_cents("total_cents").alias("cents"))
    )
    # Fill date gaps: each row generates the missing dates after it, and a tenant's first row
    # also generates those before it.
    date_window = Window.partitionBy("tenant_id").orderBy("spent_on")
    first_date = utc_date(instant(period.start))
    last_date = utc_date(instant(period.end - DAY))
    date_ranges = daily_spend.withColumns(
        {
            "since": when(row_number().over(date_window) == 1, first_date).otherwise(
                col("spent_on")
            ),
            "until": coalesce(
                date_sub(lead("spent_on").over(date_window), 1), last_date
            ),
        }
    )
    gap_filled = date_ranges.withColumn(
        "usage_date", explode(sequence("since", "until"))
    ).withColumn(
        "day_cents",
        when(col("usage_date") == col("spent_on"), col("cents")).otherwise(0),
    )
    month_window = Window.partitionBy(
        "tenant_id", trunc("usage_date", "month")
    ).orderBy("usage_date")
    week_window = (
        Window.partitionBy("tenant_id").orderBy("usage_date").rowsBetween(-6, 0)
    )
    return gap_filled.select(
        "tenant_id",
        "usage_date",
        "day_cents",
        to_long_cents(F.sum(to_wide_integer("day_cents")).over(month_window)).alias(
            "month_to_date_cents"
        ),
        to_long_cents(F.sum(to_wide_integer("day_cents")).over(week_window)).alias(
            "trailing_week_cents"
        ),
    )


def build_revenue_cube(priced_usage: DataFrame) -> DataFrame:
    """Build a revenue cube by month, event type and plan type; null dimensions mark subtotals.

    Lines are pre-aggregated per tenant to reduce the rows replicated across the 8 grouping sets.
    """
    dimensions = ["month_start", "event_type", "plan_type"]
    per_tenant = (
        filter_charges(priced_usage)
        .withColumn("month_start", month_start("window_start"))
        .groupBy(*dimensions, "tenant_id")
        .agg(
            count("*").alias("lines"),
            F.sum(to_wide_integer(greatest("total_cents", lit(0)))).alias("charged"),
            F.sum(to_wide_integer(least("total_cents", lit(0)))).alias("credited"),
        )
    )
    cube = per_tenant.cube(*dimensions).agg(
        F.sum("lines").alias("line_count"),
        count_distinct("tenant_id").alias("tenant_count"),
        sum_cents("charged").alias("charge_cents"),
        sum_cents("credited").alias("credit_cents"),
    )
    return cube.withColumn("net_cents", col("charge_cents") + col("credit_cents"))


def get_paying_tenants(invoices: DataFrame) -> DataFrame:
    """Return finalized `revenue_cents` per month and tenant, keeping only positive totals."""
    return (
        finalized(invoices)
        .groupBy(month_start("period_start").alias("month_start"), "tenant_id")
        .agg(sum_cents("total_cents").alias("revenue_cents"))
        .where("revenue_cents > 0")
    )


def revenue_movements(invoices: DataFrame, period: Period) -> DataFrame:
    """Split monthly revenue changes into new, reactivation, expansion, contraction and churn."""

    def get_month_revenue(start: Column) -> Column:
        return F.max(
            when(col("month_start") == start, col("revenue_cents")).otherwise(0)
        )

    month_structs = [
        make_struct(
            month_start=instant(start),
            before=get_month_revenue(instant(first_of_month(start, -1))),
            now=get_month_revenue(instant(start)),
            is_first=F.min("month_start") == instant(start),
        )
        for start in period.month_starts()
    ]
    tenant_months = (
        get_paying_tenants(invoices)
        .groupBy("tenant_id")
        .agg(array(*month_structs).alias("steps"))
        .select(inline("steps"))
    )
    month_spine = invoices.sparkSession.range(1).select(
        explode(array(*map(instant, period.month_starts()))).alias("month_start")
    )
    previous = col("before")
    current = col("now")
    is_first_month = col("is_first")
    return (
        tenant_months.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("month_start")
        .agg(
            sum_cents(previous).alias("opening_cents"),
            sum_cents(when(is_first_month, current)).alias("new_cents"),
            sum_cents(when((previous == 0) & ~is_first_month, current)).alias(
                "returning_cents"
            ),
            sum_cents(
                when((previous > 0) & (current > previous), current - previous)
            ).alias("expansion_cents"),
            sum_cents(
                when((current > 0) & (current < previous), previous - current)
            ).alias("contraction_cents"),
            sum_cents(when(current == 0, previous)).alias("lost_cents"),
            sum_cents(current).alias("closing_cents"),
        )
    )


def compute_revenue_concentration(invoices: DataFrame) -> DataFrame:
    """Rank paying tenants by monthly revenue, with individual and cumulative revenue shares."""
    ranked = ordered.prefix_scan(
        materialize(get_paying_tenants(invoices)),
        ["month_start"],
        [-col("revenue_cents"), "tenant_id"],
        revenue_rank=ordered.position(),
        so_far=ordered.running_sum(to_wide_integer("revenue_cents")),
        total=ordered.group_sum(to_wide_integer("revenue_cents")),
    )
    total_revenue = col("total").cast("double")
    return ranked.select(
        "month_start",
        "tenant_id",
        "revenue_cents",
        "revenue_rank",
        (col("revenue_cents") / total_revenue).alias("revenue_share"),
        (col("so_far").cast("double") / total_revenue).alias("cumulative_share"),
    )
