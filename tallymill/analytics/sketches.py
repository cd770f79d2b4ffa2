"""Approximate analytics using mergeable, bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    from_json,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from tallymill.analytics.usage import filter_events_with_resource
from tallymill.functions.columns import all_of
from tallymill.functions.times import (
    DAY,
    Period,
    micros_between,
    utc_midnight,
    month_start,
    utc_date,
)
from tallymill.operators.windows import filter_daily_windows
from tallymill.schemas import EVENT_KEY
from tallymill.scratch import materialize

# 2^13 HyperLogLog registers: at most 8 KiB, and a standard error of about 1.2%.
_REGISTER_BITS = 13

RESOURCE_SKETCHES_SCHEMA = (
    "tenant_id string, day timestamp, event_count bigint, resources binary"
)

_BLOOM_WORD_COLUMNS = [f"word{i}" for i in range(8)]
BLOOM_FILTER_SCHEMA = ", ".join(
    f"{name} bigint" for name in ["block", "block_count", *_BLOOM_WORD_COLUMNS]
)


def _build_hll_sketch(column_name: str) -> Column:
    """Aggregate a column into an HLL sketch, hashing first because the sketch skips empty strings."""
    return hll_sketch_agg(xxhash64(column_name), _REGISTER_BITS)


def _estimate_distinct_count(sketch_col: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col, True))


def build_daily_resource_sketches(events_df: DataFrame) -> DataFrame:
    """Build an HLL sketch of resource IDs per tenant and day, mergeable over any date range."""
    return (
        filter_events_with_resource(events_df)
        .groupBy("tenant_id", utc_midnight(utc_date("occurred_at")).alias("day"))
        .agg(
            count("*").alias("event_count"),
            _build_hll_sketch("resource_id").alias("resources"),
        )
    )


def estimate_monthly_active_resources(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct resources per tenant and month from `build_daily_resource_sketches` output."""
    return sketches_df.groupBy(
        "tenant_id", month_start("day").alias("month_start")
    ).agg(
        F.sum("event_count").alias("event_count"),
        _estimate_distinct_count(col("resources")).alias("active_resources"),
    )


def get_rolling_lookback_period(period: Period) -> Period:
    """Return the input period that `estimate_rolling_active_tenants` reads."""
    return Period(period.start - 27 * DAY, period.end)


def estimate_rolling_active_tenants(
    aggregates_df: DataFrame, period: Period
) -> DataFrame:
    """Estimate rolling 7-day and 28-day distinct tenant counts per event type and day.

    Rows are pre-aggregated into daily sketches, so only the sketches are exploded into 28 windows.
    """
    sketches_df = (
        filter_daily_windows(aggregates_df, get_rolling_lookback_period(period))
        .groupBy("event_type", utc_date("window_start").alias("active_on"))
        .agg(_build_hll_sketch("tenant_id").alias("tenants"))
    )
    return (
        sketches_df.withColumn("age", explode(sequence(lit(0), lit(27))))
        .withColumn("usage_date", date_add("active_on", "age"))
        .where(period.contains(utc_midnight("usage_date")))
        .groupBy("event_type", "usage_date")
        .agg(
            _estimate_distinct_count(when(col("age") < 7, col("tenants"))).alias(
                "tenants_7d"
            ),
            _estimate_distinct_count(col("tenants")).alias("tenants_28d"),
        )
    )


def estimate_delay_quantiles(events_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate ingestion delay percentiles per event type, with rank error within 1/`accuracy`."""
    quantiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    delay = col("delay")
    delays_df = events_df.withColumn(
        "delay", micros_between("occurred_at", "ingested_at")
    )
    estimates = percentile_approx(delay, list(quantiles.values()), accuracy)
    summary_df = materialize(
        delays_df.groupBy("event_type").agg(
            count("*").alias("event_count"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
            F.max(delay).alias("max_delay_us"),
        )
    )

    # The sketch stores doubles, which lose microsecond precision for delays of about 285 years
    # or more. Map those rounded estimates back to actual delay values.
    precision_limit = 2**53
    if summary_df.where(greatest(*map(F.abs, quantiles)) >= precision_limit).isEmpty():
        return summary_df
    large_delays_df = delays_df.where(F.abs(delay) >= precision_limit).select(
        "event_type", delay
    )
    corrected_quantiles = [
        coalesce(
            F.min(when(delay.cast("double") == col(name).cast("double"), delay)),
            F.min(name),
        ).alias(name)
        for name in quantiles
    ]
    return (
        summary_df.join(large_delays_df, "event_type")
        .unionByName(summary_df, allowMissingColumns=True)
        .groupBy("event_type", "event_count", "max_delay_us")
        .agg(*corrected_quantiles)
        .select(*summary_df.columns)
    )


def find_frequent_resources(
    events_df: DataFrame, min_share: float = 0.001, merge_tasks: int = 256
) -> DataFrame:
    """Find resources that account for approximately `min_share` or more of all events.

    The count error is below `min_share`/4 of all events. Only frequent-item sketches are shuffled,
    never raw resource IDs. They are merged in two stages so that no task receives a sketch from
    every input partition.
    """
    # A sketch with m slots has an error of at most 3.5/m of all events, and m >= 4/3 of this value.
    max_items_tracked = math.ceil(10.5 / min_share)
    resource_key = to_json(array("tenant_id", "resource_id"))
    partial_sketches_df = (
        filter_events_with_resource(events_df)
        .select(
            resource_key.alias("resource"),
            (spark_partition_id() % merge_tasks).alias("task"),
        )
        .groupBy("task")
        .agg(
            count("*").alias("events"),
            expr(f"approx_top_k_accumulate(resource, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Without a grouping key, an empty partition would yield an empty sketch, which Spark cannot merge.
    merged_sketch_df = partial_sketches_df.groupBy(lit("all")).agg(
        F.sum("events").alias("total_events"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_items = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    key_parts = from_json("item", "array<string>")
    return (
        merged_sketch_df.select("total_events", inline(top_items))
        .where(col("count") >= col("total_events") * (0.75 * min_share))
        .select(
            key_parts[0].alias("tenant_id"),
            key_parts[1].alias("resource_id"),
            col("count").alias("estimated_events"),
            "total_events",
        )
    )


def _hash_event_key() -> Column:
    return xxhash64(length("tenant_id"), *EVENT_KEY)


def _bloom_bit_mask(word_index: int) -> Column:
    """Return an ID's single-bit mask for one word of its block, using six bits of a second hash."""
    bit_position = (
        shiftrightunsigned(xxhash64("id_hash"), 6 * word_index)
        .bitwiseAND(63)
        .cast("int")
    )
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)


def build_id_bloom_filter(events_df: DataFrame, bits_per_id: int = 14) -> DataFrame:
    """Build a blocked Bloom filter of event IDs, with one row per 512-bit block.

    All bits for an ID fall in one block (Putze, Sanders and Singler, 2007), so the filter is built
    with a group-by, probed with an equi-join and never has to fit on a single node. The false
    positive rate is about 0.2% at the default size.
    """
    block_count = max(1, math.ceil(events_df.count() * bits_per_id / 512))
    hashes_df = events_df.select(_hash_event_key().alias("id_hash"))
    return (
        hashes_df.withColumn("block", pmod("id_hash", lit(block_count)))
        # IDs are unique, so map-side aggregation would not help; shuffling the hashes is cheapest.
        .repartition("block")
        .groupBy("block")
        .agg(
            *[
                bit_or(_bloom_bit_mask(i)).alias(name)
                for i, name in enumerate(_BLOOM_WORD_COLUMNS)
            ]
        )
        .withColumn("block_count", lit(block_count).cast("bigint"))
    )


def probe_id_bloom_filter(
    events_df: DataFrame, bloom_filter_df: DataFrame
) -> DataFrame:
    """Add `maybe_seen`, which is true for every ID inserted by `build_id_bloom_filter`."""
    first_block = bloom_filter_df.select("block_count").first()
    block_count = first_block["block_count"] if first_block else 1
    all_bits_set = all_of(
        *[
            col(name).bitwiseAND(_bloom_bit_mask(i)) != 0
            for i, name in enumerate(_BLOOM_WORD_COLUMNS)
        ]
    )
    return (
        events_df.withColumn("id_hash", _hash_event_key())
        .withColumn("block", pmod("id_hash", lit(block_count)))
        .join(bloom_filter_df, "block", "left")
        .select(
            *events_df.columns, coalesce(all_bits_set, lit(False)).alias("maybe_seen")
        )
    )
