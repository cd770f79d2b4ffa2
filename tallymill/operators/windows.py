"""Aggregate usage into tumbling event-time windows in UTC."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lit,
)

from tallymill.functions.amounts import (
    QUANTITY_TOTAL_TYPE,
    to_decimal_quantity,
    is_summable,
)
from tallymill.functions.columns import ColumnOrName, make_struct
from tallymill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    Period,
    floor_time,
    instant,
    add_duration,
)
from tallymill.operators.skew import first_per_key
from tallymill.schemas import SERIES_KEY, WINDOW_KEY

BY_MINUTE = "1 minute"
BY_HOUR = "1 hour"
BY_DAY = "1 day"
WINDOW_SIZES = {BY_MINUTE: MINUTE, BY_HOUR: HOUR, BY_DAY: DAY}
ALL_DURATIONS = tuple(WINDOW_SIZES)


def window_end(time_col: ColumnOrName, duration: str) -> Column:
    return add_duration(
        floor_time(time_col, WINDOW_SIZES[duration]), WINDOW_SIZES[duration]
    )


def assign_windows(
    df: DataFrame,
    time_col: str = "occurred_at",
    durations: Sequence[str] = ALL_DURATIONS,
) -> DataFrame:
    """Explode each row by duration, adding `window_duration`, `window_start` and `window_end`."""
    windows = [
        make_struct(
            window_duration=lit(duration),
            window_start=floor_time(time_col, WINDOW_SIZES[duration]),
            window_end=window_end(time_col, duration),
        )
        for duration in durations
    ]
    return df.select("*", inline(array(*windows)))


def filter_meterable(events: DataFrame) -> DataFrame:
    """Return the events whose quantity can be summed."""
    return events.where(is_summable("quantity"))


def aggregate_usage(
    events: DataFrame, durations: Sequence[str] = ALL_DURATIONS
) -> DataFrame:
    """Compute `total_quantity` and `event_count` per tenant, event type and window.

    Late events are always included. Events are shuffled once, as totals of the smallest window;
    larger windows are rolled up from those. Empty windows produce no rows.
    """
    min_duration, *rollup_durations = sorted(set(durations), key=WINDOW_SIZES.get)
    slice_start = floor_time("occurred_at", WINDOW_SIZES[min_duration]).alias(
        "slice_start"
    )
    slices = (
        filter_meterable(events)
        .groupBy(*SERIES_KEY, slice_start)
        .agg(
            F.sum(to_decimal_quantity("quantity")).alias("total"),
            count("*").alias("event_count"),
        )
    )
    totals = assign_windows(slices, "slice_start", [min_duration]).drop("slice_start")
    if rollup_durations:
        totals = totals.unionByName(
            assign_windows(slices, "slice_start", rollup_durations)
            .groupBy(*WINDOW_KEY, "window_end")
            .agg(
                F.sum("total").alias("total"), F.sum("event_count").alias("event_count")
            )
        )
    total_quantity = col("total").cast("double").alias("total_quantity")
    return totals.select(*WINDOW_KEY, "window_end", total_quantity, "event_count")


def merge_totals(*partials: DataFrame) -> DataFrame:
    """Merge partial aggregates by window. `sources` counts the inputs that contain each window.

    A total may be larger than any single event's quantity. Non-finite totals contribute zero.
    """
    columns = [*WINDOW_KEY, "window_end", "total_quantity", "event_count"]
    total = F.sum(col("total_quantity").try_cast(QUANTITY_TOTAL_TYPE))
    return (
        reduce(DataFrame.union, [partial.select(*columns) for partial in partials])
        .groupBy(*WINDOW_KEY)
        .agg(
            F.max("window_end").alias("window_end"),
            coalesce(total.cast("double"), lit(0.0)).alias("total_quantity"),
            F.sum("event_count").alias("event_count"),
            count("*").cast("int").alias("sources"),
        )
    )


def has_series_key() -> Column:
    return isnotnull("tenant_id") & isnotnull("event_type")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each window's latest emission, whose cumulative total supersedes earlier ones."""
    latest_first = [desc("emitted_at"), desc("seq")]
    return first_per_key(updates.where(has_series_key()), WINDOW_KEY, latest_first)


def filter_daily_windows(
    aggregates: DataFrame, starting_in: Period | None = None
) -> DataFrame:
    """Return the daily windows, which are the only ones billed."""
    daily_windows = aggregates.where(col("window_duration") == BY_DAY)
    return (
        daily_windows.where(starting_in.contains("window_start"))
        if starting_in
        else daily_windows
    )


def is_window_within(period: Period) -> Column:
    """Check whether the row's window is fully within `period`. An incomplete day is excluded."""
    return period.contains("window_start") & (col("window_end") <= instant(period.end))
