"""Tests for on-time, late and too-late events in one series, with hand-computed results."""

import pytest

from tallymill.operators import lateness
from tallymill.operators.windows import merge_totals, aggregate_usage
from tallymill.schemas import USAGE_EVENTS
from tests.support import at, make_dataframe, collect_sorted_rows

TIMES = "10:00:10 10:30:00 10:30:01 10:00:20 11:05:29 11:05:29 10:10:00 11:05:30 10:10:00 10:10:00"


def clock(time):
    return at(f"2024-01-01T{time}")


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (n, "t", str(n), "api", 2.0**n, None, clock(time), clock("12:00"))
        for n, time in enumerate(TIMES.split())
    ]
    oversized_future_event = (
        -1,
        "t",
        "x",
        "api",
        1e19,
        None,
        clock("23:00"),
        clock("09:00"),
    )
    return make_dataframe(spark, USAGE_EVENTS, [oversized_future_event, *rows])


def test_event_can_be_too_late_for_minute_and_hour_windows_but_not_day(events):
    late_df = lateness.late_events(lateness.with_event_time_clock(events))
    assert collect_sorted_rows(late_df, "window_duration", "id") == [
        *[("1 hour", n) for n in (8, 9)],
        *[("1 minute", n) for n in (3, 6, 8, 9)],
    ]


def test_late_event_reemits_full_window_total(events):
    with_clock_df = lateness.with_event_time_clock(events)
    emissions_df = lateness.compute_window_emissions(
        with_clock_df, durations=["1 hour", "1 day"]
    )
    assert collect_sorted_rows(emissions_df.drop("tenant_id", "event_type")) == [
        ("1 day", clock("00:00"), 0, 1023.0, 10, True),
        ("1 hour", clock("10:00"), 0, 15.0, 4, False),
        ("1 hour", clock("10:00"), 1, 79.0, 5, True),
        ("1 hour", clock("11:00"), 0, 176.0, 3, True),
    ]


def test_merged_partial_aggregates_match_full_aggregate(events):
    partial_dfs = [
        aggregate_usage(events.where(predicate)) for predicate in ("id < 5", "id >= 5")
    ]
    assert collect_sorted_rows(
        merge_totals(*partial_dfs).drop("sources")
    ) == collect_sorted_rows(aggregate_usage(events))


def test_merged_total_can_exceed_per_event_quantity_limit(spark):
    rows = [
        (n, "t", str(n), "api", 9e18, None, clock("10:00"), clock("10:00"))
        for n in (1, 2)
    ]
    daily_df = aggregate_usage(make_dataframe(spark, USAGE_EVENTS, rows), ["1 day"])
    assert collect_sorted_rows(
        merge_totals(daily_df, daily_df), "total_quantity", "event_count"
    ) == [(3.6e19, 4)]
