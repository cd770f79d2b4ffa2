"""Streaming monitors of tenant activity: rate spikes, resource sessions and inactivity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lead,
    lit,
    session_window,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.times import (
    MINUTE,
    floor_time,
    format_interval,
    to_micros,
    micros_between,
)
from tallymill.operators.lateness import DEFAULT_POLICY, LatenessPolicy
from tallymill.schemas import USAGE_EVENTS
from tallymill.session import temporary_setting
from tallymill.sources.feeds import Feed, as_feed
from tallymill.sources.folder_table import FolderTable
from tallymill.sources.layouts import FREQUENT_UPDATE_SLICE_BYTES, TableLayout
from tallymill.streaming.micro_batches import (
    Step,
    has_committed,
    progress_folder,
    start_steps,
    start_updates,
    stream_writer,
)

RATE_SPIKES = TableLayout(
    "rate_spikes",
    "tenant_id string, window_start timestamp, window_end timestamp, event_count bigint, "
    "delayed_events bigint",
    ["tenant_id", "window_start"],
    time="window_start",
    max_slice_bytes=FREQUENT_UPDATE_SLICE_BYTES,
)

SILENCES = TableLayout(
    "silences",
    "tenant_id string, silent_since timestamp, resumed_at timestamp",
    ["tenant_id", "silent_since"],
    time="silent_since",
    max_slice_bytes=FREQUENT_UPDATE_SLICE_BYTES,
)

SESSIONS = (
    "tenant_id string, resource_id string, first_at timestamp, last_at timestamp, "
    "event_count bigint"
)

_MERGE_BEFORE_SHUFFLE_SETTING = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def start_rate_spikes(
    spark: SparkSession,
    events: Feed | str,
    spikes: str,
    checkpoint: str,
    *,
    min_events: int = 10,
    length: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
    policy: LatenessPolicy = DEFAULT_POLICY,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Upsert every sliding ingestion-time window in which a tenant sent at least `min_events`.

    Spikes are written while their window is still open. `delayed_events` counts events ingested
    more than `policy.disorder` after they occurred, to distinguish a backlog from a real spike.
    """
    target = FolderTable(spark, spikes, RATE_SPIKES)
    target.create()
    is_delayed = micros_between("occurred_at", "ingested_at") > to_micros(
        policy.disorder
    )
    spikes_df = (
        as_feed(events)
        .stream(spark, USAGE_EVENTS)
        .withWatermark("ingested_at", format_interval(policy.disorder))
        .groupBy(
            "tenant_id",
            window("ingested_at", format_interval(length), format_interval(slide)),
        )
        .agg(
            count("*").alias("event_count"),
            count_if(is_delayed).alias("delayed_events"),
        )
        .where(col("event_count") >= min_events)
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )

    def upsert_spikes(updates_df: DataFrame) -> None:
        stream_time = updates_df.agg(F.max("window_start")).scalar()
        target.amend(updates_df, settled=policy.has_fired("window_end", stream_time))

    return start_updates(spikes_df.drop("window"), upsert_spikes, checkpoint, interval)


def start_resource_sessions(
    spark: SparkSession,
    events: Feed | str,
    sessions: str,
    checkpoint: str,
    *,
    gap: timedelta = 30 * MINUTE,
    tolerance: timedelta = DEFAULT_POLICY.grace,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Sessionize each resource's events with a timeout of `gap`, appending sessions as they close.

    Only events whose event time is within `tolerance` of their ingestion time are included. These
    are out of order by at most twice `tolerance`, so a slightly longer watermark delay neither
    drops events nor closes sessions early.
    """
    eligible_df = (
        as_feed(events)
        .stream(spark, USAGE_EVENTS)
        .where(col("resource_id") != "")
        .where(
            F.abs(micros_between("occurred_at", "ingested_at")) <= to_micros(tolerance)
        )
    )
    sessions_df = (
        eligible_df.withWatermark(
            "occurred_at", format_interval(2 * tolerance + timedelta(seconds=1))
        )
        .groupBy(
            "tenant_id",
            "resource_id",
            session_window("occurred_at", format_interval(gap)),
        )
        .agg(
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
            count("*").alias("event_count"),
        )
        .drop("session_window")
    )
    # Without this setting, every event of a hot resource is shuffled to one task.
    with temporary_setting(spark, _MERGE_BEFORE_SHUFFLE_SETTING, "true"):
        return (
            stream_writer(sessions_df, checkpoint, interval)
            .format("parquet")
            .start(sessions)
        )


def read_sessions(
    spark: SparkSession, sessions: str, checkpoint: str | None = None
) -> DataFrame:
    """Read the closed sessions, plus the open ones if given the stopped job's checkpoint."""
    closed_df = spark.read.schema(SESSIONS).parquet(sessions)
    if checkpoint is None or not has_committed(spark, checkpoint):
        return closed_df
    state_df = (
        spark.read.format("statestore")
        .load(progress_folder(checkpoint))
        .select("value.*")
    )
    # The last state columns are the running aggregates, in the order the query defines them.
    return closed_df.union(
        state_df.select("tenant_id", "resource_id", *state_df.columns[-3:])
    )


def start_silence_alerts(
    spark: SparkSession,
    events: Feed | str,
    silences: str,
    checkpoint: str,
    *,
    after: timedelta = timedelta(hours=48),
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Open an alert when a tenant has been inactive for `after`, and close it when events resume.

    Stream time is the latest ingestion time across all tenants, so alerts do not wait for the
    inactive tenant's next event, and a historical replay produces the same alerts as a live run.
    """
    target = FolderTable(spark, silences, SILENCES)

    def is_silent_at(timestamp: Column) -> Column:
        return coalesce(
            micros_between("silent_since", timestamp) >= to_micros(after), lit(False)
        )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        previous_time = timestamp_micros(lit(step.noted().get("clock")).cast("bigint"))
        (stream_time_micros,) = batch_df.agg(
            unix_micros(greatest(F.max("ingested_at"), previous_time))
        ).first()
        stream_time = timestamp_micros(lit(stream_time_micros).cast("bigint"))

        is_open = isnull("resumed_at")
        last_seen_df = step.carried(SILENCES.schema).where(is_open)
        gaps_df = _find_activity_gaps(last_seen_df, batch_df, after)
        gaps_df = step.carry(gaps_df.where(is_open | is_silent_at(col("resumed_at"))))
        target.amend(
            gaps_df.where(
                ~is_open | (is_silent_at(stream_time) & ~is_silent_at(previous_time))
            ),
            ~is_open,
        )
        step.note(clock=stream_time_micros)

    events_df = (
        as_feed(events).stream(spark, USAGE_EVENTS).select("tenant_id", "ingested_at")
    )
    return start_steps(
        events_df, process_batch, checkpoint, interval, outputs=[silences]
    )


def _find_activity_gaps(
    last_seen_df: DataFrame, events_df: DataFrame, after: timedelta
) -> DataFrame:
    """Return candidate inactivity gaps. Each tenant's latest gap has a null `resumed_at`.

    A gap of at least `after` cannot fit inside a time bucket of that length, so only the first and
    last ingestion time of each bucket are needed, regardless of event volume.
    """
    bucket = floor_time("ingested_at", after).alias("stretch")
    buckets_df = events_df.groupBy("tenant_id", bucket).agg(
        F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last")
    )
    activity_df = buckets_df.drop("stretch").union(
        last_seen_df.select("tenant_id", "silent_since", "silent_since")
    )
    tenant_window = Window.partitionBy("tenant_id").orderBy("first", "last")
    return activity_df.select(
        "tenant_id",
        F.max("last").over(tenant_window).alias("silent_since"),
        lead("first").over(tenant_window).alias("resumed_at"),
    )
