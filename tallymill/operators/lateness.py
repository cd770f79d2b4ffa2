"""Classify events as on time, late, or too late for their window.

The event-time clock, `seen_until`, is the maximum event time among all earlier arrivals, across
all tenants. A window first fires when the clock is `disorder` past the window end. It fires again
for each late event until the clock advances by a further `lateness`, at which point it expires.

Lateness is measured against the window end, so an event can be dropped from its minute window and
still count toward its daily window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from tallymill.functions.amounts import QUANTITY_TOTAL_TYPE, to_decimal_quantity
from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.functions.times import add_duration
from tallymill.operators import ordered
from tallymill.operators.windows import ALL_DURATIONS, assign_windows, filter_meterable
from tallymill.schemas import AUDIT_ARRIVAL_ORDER, SERIES_KEY, WINDOW_KEY
from tallymill.scratch import materialize


@dataclass(frozen=True)
class LatenessPolicy:
    """Out-of-order tolerance before a window first fires, and allowed lateness after that."""

    disorder: timedelta = timedelta(seconds=30)
    lateness: timedelta = timedelta(minutes=5)

    def __str__(self) -> str:
        return f"{self.disorder.total_seconds():g},{self.lateness.total_seconds():g}"

    @property
    def grace(self) -> timedelta:
        """How long after its end a window can still be updated."""
        return self.disorder + self.lateness

    def has_fired(
        self, window_end: ColumnOrName, clock: ColumnOrName = "seen_until"
    ) -> Column:
        return _has_reached(clock, add_duration(window_end, self.disorder))

    def has_expired(
        self, window_end: ColumnOrName, clock: ColumnOrName = "seen_until"
    ) -> Column:
        return _has_reached(clock, add_duration(window_end, self.grace))


DEFAULT_POLICY = LatenessPolicy()


def _has_reached(clock: ColumnOrName, threshold: Column) -> Column:
    return coalesce(as_column(clock) >= threshold, lit(False))


def with_event_time_clock(
    events: DataFrame,
    arrival_cols: Sequence[str] = AUDIT_ARRIVAL_ORDER,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `seen_until` to meterable events, keeping only the metering columns and `extra_cols`."""
    projected = filter_meterable(events).select(
        *arrival_cols, *SERIES_KEY, "quantity", "occurred_at", *extra_cols
    )
    return ordered.prefix_scan(
        projected, [], arrival_cols, seen_until=ordered.preceding_max("occurred_at")
    )


def late_events(
    events_with_clock: DataFrame,
    policy: LatenessPolicy = DEFAULT_POLICY,
    durations: Sequence[str] = ALL_DURATIONS,
) -> DataFrame:
    """Return one row per event and window that had expired when the event arrived.

    Expects the output of `with_event_time_clock`.
    """
    return assign_windows(events_with_clock, durations=durations).where(
        policy.has_expired("window_end")
    )


def counted_events(
    events_with_clock: DataFrame,
    policy: LatenessPolicy = DEFAULT_POLICY,
    durations: Sequence[str] = ALL_DURATIONS,
) -> DataFrame:
    """Return one row per event and window that had not expired when the event arrived.

    Expects the output of `with_event_time_clock`.
    """
    return assign_windows(events_with_clock, durations=durations).where(
        ~policy.has_expired("window_end")
    )


def compute_window_emissions(
    events_with_clock: DataFrame,
    policy: LatenessPolicy = DEFAULT_POLICY,
    durations: Sequence[str] = ALL_DURATIONS,
    arrival_cols: Sequence[str] = AUDIT_ARRIVAL_ORDER,
) -> DataFrame:
    """Return every total that each window emits, flagging the last one as `is_final`.

    Emission 0 covers the on-time events and is omitted if there are none. Each accepted late
    event triggers another emission with the window's cumulative total.
    """
    # On-time events get null arrival columns, so they aggregate into one row that sorts first.
    late_arrival_cols = [
        when(policy.has_fired("window_end"), col(name)).alias(name)
        for name in arrival_cols
    ]
    increments = materialize(
        counted_events(events_with_clock, policy, durations)
        .groupBy(*WINDOW_KEY, *late_arrival_cols)
        .agg(
            F.sum(to_decimal_quantity("quantity"))
            .cast(QUANTITY_TOTAL_TYPE)
            .alias("quantity"),
            count("*").alias("events"),
        )
    )
    emissions = ordered.prefix_scan(
        increments,
        WINDOW_KEY,
        arrival_cols,
        emission=ordered.running_sum(isnotnull(arrival_cols[0]).cast("int")),
        total=ordered.running_sum("quantity"),
        event_count=ordered.running_sum("events"),
        final_count=ordered.group_sum("events"),
    )
    return emissions.select(
        *WINDOW_KEY,
        "emission",
        col("total").cast("double").alias("total_quantity"),
        "event_count",
        (col("event_count") == col("final_count")).alias("is_final"),
    )
