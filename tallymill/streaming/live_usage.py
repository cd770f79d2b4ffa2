"""Dashboard window totals: lightweight watermark-based aggregation and on-time window firing."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, now, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.amounts import exact_sum
from tallymill.functions.times import DAY, format_interval, add_duration
from tallymill.operators.decoding import decode_log, filter_valid
from tallymill.operators.lateness import DEFAULT_POLICY, LatenessPolicy
from tallymill.operators.windows import ALL_DURATIONS, assign_windows, filter_meterable
from tallymill.schemas import USAGE_EVENTS, WINDOW_KEY, WINDOW_TOTALS
from tallymill.sources import layouts
from tallymill.sources.event_log import LogLocation
from tallymill.sources.feeds import Feed, as_feed
from tallymill.sources.folder_table import FolderTable
from tallymill.sources.tables import Location, open_table
from tallymill.streaming.log_steps import start_log_steps
from tallymill.streaming.micro_batches import Step, read_appended, start_updates
from tallymill.streaming.open_windows import (
    add_to_windows,
    as_time,
    as_totals,
    continue_clock,
    open_windows,
)

# Spark's watermark starts at 1970 and would drop earlier events, so event times are shifted forward.
_WATERMARK_OFFSET = 1_000_000 * DAY


def aggregate_with_watermark(
    events: DataFrame, delay: timedelta, durations: Sequence[str] = ALL_DURATIONS
) -> DataFrame:
    """Aggregate a stream by window, evicting state once event time is `delay` past the window end."""
    shifted = filter_meterable(events).withColumn(
        "occurred_at", add_duration("occurred_at", _WATERMARK_OFFSET)
    )
    watermarked = shifted.withWatermark("occurred_at", format_interval(delay))
    # Copying the column metadata applies the watermark to `window_end`. All durations then share one
    # scan, one shuffle and one state store, whereas `F.window` would need one of each per duration.
    windows = assign_windows(watermarked, durations=durations).drop("occurred_at")
    return (
        windows.withMetadata("window_end", watermarked.schema["occurred_at"].metadata)
        .groupBy(*WINDOW_KEY, "window_end")
        .agg(
            exact_sum("quantity").alias("total_quantity"),
            count("*").alias("event_count"),
        )
        .withColumns(
            {
                bound: add_duration(bound, -_WATERMARK_OFFSET)
                for bound in ("window_start", "window_end")
            }
        )
    )


def start_live_usage(
    spark: SparkSession,
    events: Feed | str,
    aggregates: Location,
    checkpoint: str,
    *,
    policy: LatenessPolicy = DEFAULT_POLICY,
    durations: Sequence[str] = ALL_DURATIONS,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Upsert a window's full total whenever a typed event changes it, until the window expires.

    The watermark only advances between micro-batches, so this counts every event that exact
    metering counts, plus some that it would reject as too late. Dropped events are not recorded.
    Totals whose key cannot be stored in a database go to the `quarantine` folder under `checkpoint`.
    """
    target = open_table(spark, aggregates, layouts.AGGREGATES)
    target.create()
    quarantine_table = FolderTable(
        spark, f"{checkpoint}/quarantine", layouts.REJECTED_TOTALS
    )
    event_stream = as_feed(events).stream(spark, USAGE_EVENTS)
    totals = aggregate_with_watermark(event_stream, policy.grace, durations)

    def upsert_totals(updated_totals: DataFrame) -> None:
        max_window_start = updated_totals.agg(F.max("window_start")).scalar()
        timestamped = updated_totals.withColumn("updated_at", now())
        is_expired = policy.has_expired("window_end", max_window_start)
        if not (rejected := timestamped.where(~target.can_hold())).isEmpty():
            quarantine_table.amend(
                rejected.withColumn("reason", lit("unstorable_key")), is_expired
            )
        target.amend(timestamped.where(target.can_hold()), is_expired)

    return start_updates(totals, upsert_totals, checkpoint, interval)


def start_window_firing(
    spark: SparkSession,
    logs: Sequence[LogLocation],
    fired: str,
    checkpoint: str,
    *,
    policy: LatenessPolicy = DEFAULT_POLICY,
    durations: Sequence[str] = ALL_DURATIONS,
    max_clock_lead: timedelta | None = None,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Append each window's first total as soon as event time is `policy.disorder` past its end.

    The total includes exactly the events that had arrived by then, regardless of micro-batch
    boundaries. A single clock tracks the maximum event time across all logs and partitions, so an
    idle input never delays a window. If `max_clock_lead` is set, events whose event time exceeds
    their arrival time by more than that are ignored, so they cannot make windows fire early.
    """

    def decode_events(records: DataFrame) -> DataFrame:
        events = filter_valid(decode_log(records, for_metering=True)).drop(
            "metadata", "resource_id"
        )
        if max_clock_lead is None:
            return events
        return events.where(
            col("occurred_at") <= add_duration("logged_at", max_clock_lead)
        )

    def process_batch(events: DataFrame, step: Step) -> None:
        previous_clock = as_time(step.noted().get("clock"))
        (clock,) = events.agg(
            unix_micros(greatest(F.max("occurred_at"), previous_clock))
        ).first()
        was_pending = ~policy.has_fired("window_end", previous_clock)
        is_due = was_pending & policy.has_fired("window_end", as_time(clock))

        window_state = open_windows(step)
        windowed_events = assign_windows(
            continue_clock(events, previous_clock), durations=durations
        )
        on_time_events = windowed_events.where(~policy.has_fired("window_end"))
        changed = window_state.write(
            add_to_windows(window_state, on_time_events), still_needed=was_pending
        )
        unchanged = window_state.read(lambda df: df.where(is_due)).join(
            changed, WINDOW_KEY, "left_anti"
        )
        step.append(as_totals(changed.where(is_due).unionByName(unchanged)), fired)
        step.note(clock=clock)

    return start_log_steps(
        spark, logs, process_batch, checkpoint, interval, [fired], decode_events
    )


def read_fired_windows(spark: SparkSession, fired: str) -> DataFrame:
    return read_appended(spark, fired, WINDOW_TOTALS)
