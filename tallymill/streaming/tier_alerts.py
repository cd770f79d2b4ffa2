"""Streaming alerts raised when a tenant's daily usage exceeds a pricing tier threshold."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    get,
    greatest,
    lit,
    posexplode,
    size,
    try_element_at,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.amounts import (
    QUANTITY_TOTAL_TYPE,
    to_decimal_quantity,
    is_summable,
)
from tallymill.functions.columns import with_columns_no_pushdown, make_struct
from tallymill.functions.times import DAY, floor_time, add_duration, utc_date
from tallymill.operators import ordered
from tallymill.operators.catalog import parse_plans, compute_plan_validity
from tallymill.operators.lateness import DEFAULT_POLICY, LatenessPolicy
from tallymill.operators.pricing import is_plan_effective_at
from tallymill.operators.skew import first_per_key
from tallymill.operators.windows import filter_meterable
from tallymill.schemas import AUDIT_ARRIVAL_ORDER, SERIES_KEY, USAGE_EVENTS
from tallymill.scratch import materialize
from tallymill.sources import layouts
from tallymill.sources.feeds import Feed, as_feed
from tallymill.sources.tables import Location, open_table
from tallymill.streaming.micro_batches import Step, start_steps

TIER_ALERTS = (
    "tenant_id string, event_type string, usage_date date, tier_no int, threshold double, "
    "trigger_id bigint, running_quantity double"
)

_DAY_KEY = [*SERIES_KEY, "day"]
_OPEN_DAYS_SCHEMA = f"tenant_id string, event_type string, day timestamp, total {QUANTITY_TOTAL_TYPE}, alerted int"


def start_tier_alerts(
    spark: SparkSession,
    events: Feed | str,
    plans: Location,
    alerts: str,
    checkpoint: str,
    *,
    policy: LatenessPolicy = DEFAULT_POLICY,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Append one alert per tenant, event type, day and tier, identifying the triggering event.

    A day accepts events that arrive within `policy.grace` of its end, after which its state is
    evicted. Dropping below a threshold and crossing it again does not raise a second alert. Plans
    are reloaded for every batch.
    """
    day_end = add_duration("day", DAY)

    def process_batch(batch: DataFrame, step: Step) -> None:
        min_ingested_at = batch.agg(F.min("ingested_at")).scalar()
        open_days = step.carried(_OPEN_DAYS_SCHEMA).where(
            ~policy.has_expired(day_end, min_ingested_at)
        )
        daily_totals = materialize(_update_daily_totals(open_days, batch))
        candidate_days = _find_candidate_days(
            daily_totals, open_table(spark, plans, layouts.PLANS).read()
        )
        new_alerts = step.append(_find_first_crossings(batch, candidate_days), alerts)
        highest_tiers = new_alerts.groupBy(*_DAY_KEY).agg(
            F.max("tier_no").alias("highest")
        )
        step.carry(
            daily_totals.join(highest_tiers, _DAY_KEY, "left").select(
                *_DAY_KEY, "total", greatest("alerted", "highest").alias("alerted")
            )
        )

    accepted_events = (
        filter_meterable(as_feed(events).stream(spark, USAGE_EVENTS))
        .withColumn("day", floor_time("occurred_at", DAY))
        .where(~policy.has_expired(day_end, "ingested_at"))
        .select(
            *_DAY_KEY,
            *AUDIT_ARRIVAL_ORDER,
            to_decimal_quantity("quantity").alias("quantity"),
        )
    )
    return start_steps(
        accepted_events, process_batch, checkpoint, interval, outputs=[alerts]
    )


def _update_daily_totals(open_days: DataFrame, events: DataFrame) -> DataFrame:
    """Return each day's `opening` total, new `total` and running-total upper bound (`ceiling`)."""

    def sum_or_zero(amount: Column) -> Column:
        return coalesce(F.sum(amount), lit(0)).cast(QUANTITY_TOTAL_TYPE)

    combined = events.unionByName(
        open_days.withColumnRenamed("total", "opening"), allowMissingColumns=True
    )
    return combined.groupBy(*_DAY_KEY).agg(
        sum_or_zero(col("opening")).alias("opening"),
        sum_or_zero(coalesce("opening", "quantity")).alias("total"),
        sum_or_zero(coalesce("opening", greatest("quantity", lit(0)))).alias("ceiling"),
        coalesce(F.max("alerted"), lit(0)).alias("alerted"),
    )


def _tier_thresholds(tiers_col: str) -> Column:
    """Return cumulative tier widths, stopping at the first non-positive or unbounded tier."""

    def append_threshold(acc: Column, tier: Column) -> Column:
        is_bounded = acc["open"] & (tier["up_to"] > 0) & is_summable(tier["up_to"])
        lower_bound = coalesce(try_element_at(acc["sums"], lit(-1)), lit(0))
        sums = array_append(
            acc["sums"],
            (lower_bound + to_decimal_quantity(tier["up_to"])).cast(
                QUANTITY_TOTAL_TYPE
            ),
        )
        return when(is_bounded, make_struct(sums=sums, open=lit(True))).otherwise(
            make_struct(sums=acc["sums"], open=lit(False))
        )

    initial = make_struct(
        sums=array().cast(f"array<{QUANTITY_TOTAL_TYPE}>"), open=lit(True)
    )
    return aggregate(tiers_col, initial, append_threshold, lambda acc: acc["sums"])


def _find_candidate_days(daily_totals: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the days that may have crossed their next threshold. Only their events need sorting."""
    tiered_plans = parse_plans(compute_plan_validity(plans)).where(size("tiers") > 0)
    plan_thresholds = with_columns_no_pushdown(
        tiered_plans, thresholds=_tier_thresholds("tiers")
    )
    return (
        daily_totals.join(plan_thresholds, SERIES_KEY)
        .where(
            is_plan_effective_at("day")
            & (col("ceiling") > get("thresholds", "alerted"))
        )
        .select(*_DAY_KEY, "opening", "alerted", "thresholds")
    )


def _find_first_crossings(events: DataFrame, candidate_days: DataFrame) -> DataFrame:
    running_totals = ordered.prefix_scan(
        materialize(events.join(candidate_days, _DAY_KEY)),
        _DAY_KEY,
        AUDIT_ARRIVAL_ORDER,
        so_far=ordered.running_sum("quantity"),
    ).withColumn("running", col("opening") + col("so_far"))
    above_threshold = running_totals.select(
        "*", posexplode("thresholds").alias("place", "threshold")
    ).where("place >= alerted AND running > threshold")
    return first_per_key(
        above_threshold.drop("thresholds"), [*_DAY_KEY, "place"], AUDIT_ARRIVAL_ORDER
    ).select(
        *_DAY_KEY,
        utc_date("day").alias("usage_date"),
        (col("place") + 1).alias("tier_no"),
        col("threshold").cast("double"),
        col("id").alias("trigger_id"),
        col("running").cast("double").alias("running_quantity"),
    )
