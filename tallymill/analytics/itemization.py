"""Allocate charges to individual events and resources, exact to the cent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, isnull, lit, split, when

from tallymill.functions.amounts import (
    subtract_cents,
    to_decimal_quantity,
    from_billionths,
    to_long_cents,
    sum_cents,
    to_billionths,
    to_wide_integer,
)
from tallymill.functions.columns import (
    with_columns_no_pushdown,
    make_struct,
    integer_divide,
)
from tallymill.functions.prices import plan_cents
from tallymill.functions.times import Period, utc_midnight, utc_date
from tallymill.operators import ordered
from tallymill.operators.pricing import (
    attach_effective_plan,
    attach_seats,
    filter_charges,
)
from tallymill.operators.skew import prepare_skew_join_lookup
from tallymill.operators.windows import filter_meterable
from tallymill.schemas import SERIES_KEY
from tallymill.scratch import materialize


def rate_events(events: DataFrame, tenants: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute each event's incremental charge in cents under the plan in effect that day.

    A day's charges sum to the price of its total usage. A day is excluded entirely if any of its
    running totals cannot be priced. The previous price is derived from the running total minus
    the event's quantity, which avoids a lag and lets a skewed day span multiple tasks.
    """
    day_key = [*SERIES_KEY, "usage_date"]
    usage_events = (
        filter_meterable(events)
        .join(plans, SERIES_KEY, "left_semi")
        .select(
            "id",
            *SERIES_KEY,
            utc_date("occurred_at").alias("usage_date"),
            "occurred_at",
            to_decimal_quantity("quantity").alias("quantity"),
        )
    )
    running_totals = ordered.prefix_scan(
        usage_events,
        day_key,
        ["occurred_at", "id"],
        so_far=ordered.running_sum("quantity"),
        place=ordered.position(),
    )
    previous_total = when(col("place") > 1, col("so_far") - col("quantity"))
    totals = running_totals.select(
        "id",
        *day_key,
        col("so_far").cast("double").alias("running_quantity"),
        previous_total.cast("double").alias("quantity_before"),
    )
    with_plan = attach_effective_plan(
        attach_seats(totals, tenants), plans, utc_midnight("usage_date")
    )
    priced_events = materialize(
        with_plan.where(isnull("error")).select(
            "id",
            *day_key,
            "running_quantity",
            plan_cents("running_quantity").alias("running_cents"),
            coalesce(plan_cents("quantity_before"), lit(0)).alias("cents_before"),
        )
    )
    failed_days = (
        priced_events.where(isnull("running_cents")).select(*day_key).distinct()
    )
    return priced_events.join(
        prepare_skew_join_lookup(failed_days), day_key, "left_anti"
    ).select(
        "id",
        *day_key,
        "running_quantity",
        "running_cents",
        subtract_cents("running_cents", "cents_before").alias("charge_cents"),
    )


def allocate_to_resources(
    priced_usage: DataFrame, events: DataFrame, period: Period
) -> DataFrame:
    """Allocate each series' charge for `period` to its resources, pro rata by positive usage.

    Uses the largest remainder method, so allocations always sum to the charge. Usage without a
    resource and charges without usage are assigned to resource ''.
    """
    weights = materialize(
        filter_meterable(events)
        .where(period.contains("occurred_at") & (col("quantity") > 0))
        .groupBy(*SERIES_KEY, coalesce("resource_id", lit("")).alias("resource_id"))
        .agg(to_wide_integer(F.sum(to_billionths("quantity"))).alias("weight"))
        .where("weight > 0")
    )
    total_weights = weights.groupBy(*SERIES_KEY).agg(
        to_wide_integer(F.sum("weight")).alias("total_weight")
    )
    series_charges = materialize(
        filter_charges(priced_usage)
        .where(period.contains("window_start"))
        .groupBy(*SERIES_KEY)
        .agg(sum_cents("total_cents").alias("charge"))
        .join(total_weights, SERIES_KEY, "left")
    )

    abs_charge = F.abs(to_wide_integer("charge"))
    shares = with_columns_no_pushdown(
        weights.join(series_charges, SERIES_KEY),
        share=_multiply_divide(abs_charge, col("weight"), col("total_weight")),
    ).select(
        *SERIES_KEY,
        "resource_id",
        "weight",
        "charge",
        "share.quotient",
        (col("total_weight") - col("share.remainder")).alias("short_of_a_cent"),
    )
    ranked = ordered.prefix_scan(
        materialize(shares),
        SERIES_KEY,
        ["short_of_a_cent", "resource_id"],
        place=ordered.position(),
        handed_out=ordered.group_sum("quotient"),
    )
    cents = col("quotient") + (col("place") <= abs_charge - col("handed_out")).cast(
        "int"
    )
    allocated = ranked.select(
        *SERIES_KEY,
        "resource_id",
        from_billionths("weight").alias("weight"),
        to_long_cents(when(col("charge") < 0, -cents).otherwise(cents)).alias(
            "allocated_cents"
        ),
    )
    unattributed = series_charges.where(isnull("total_weight"))
    return allocated.union(
        unattributed.select(*SERIES_KEY, lit(""), lit(0.0), "charge")
    )


def _multiply_divide(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return the `quotient` and `remainder` of amount * numerator / denominator.

    Inputs must be integers with numerator <= denominator. If the product could overflow Spark's
    38-digit precision, long multiplication processes `amount` digit by digit, dividing at each step.
    """

    def divide_and_accumulate(quotient: Column, dividend: Column) -> Column:
        return make_struct(
            quotient=to_wide_integer(
                quotient + to_wide_integer(integer_divide(dividend, denominator))
            ),
            remainder=to_wide_integer(dividend % denominator),
        )

    def process_digit(acc: Column, digit: Column) -> Column:
        return divide_and_accumulate(
            acc["quotient"] * 10, acc["remainder"] * 10 + numerator * digit.cast("int")
        )

    zero = to_wide_integer(lit(0))
    digitwise_result = aggregate(
        split(amount.cast("string"), ""),
        make_struct(quotient=zero, remainder=zero),
        process_digit,
    )
    fits_precision = (amount < 10**15) & (numerator.cast("double") < 1e21)
    return when(
        fits_precision, divide_and_accumulate(zero, amount * numerator)
    ).otherwise(digitwise_result)
