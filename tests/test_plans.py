"""Tests for the physical plans of core operators, which determine how they scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_micros, when

from tallymill.operators.pricing import attach_effective_plan
from tallymill.operators.skew import bloom_prefilter
from tallymill.plans.registry import discover_queries
from tallymill.schemas import PRICING_PLANS
from tests.support import at, make_dataframe


def get_explain_output(df, mode="simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def get_shuffle_keys(df) -> list[str]:
    """Return the first partitioning column of each hash shuffle in the physical plan."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_explain_output(df))


@pytest.fixture
def query(spark, data_root):
    return lambda name, session=spark: discover_queries()[name](
        session, str(data_root / "sf0.01")
    )


def test_invoicing_pushes_down_filters_and_shuffles_only_totals(query):
    totals_df = query("invoice_totals")
    plan = get_explain_output(totals_df, "formatted")
    assert (
        "EqualTo(window_duration,1 day)" in plan
        and "GreaterThanOrEqual(window_start" in plan
    )
    assert "event_count" not in plan and "updated_at" not in plan
    assert get_shuffle_keys(totals_df) == ["tenant_id"]


def test_invoice_requests_price_only_requested_months_and_tenants(query):
    plan = get_explain_output(query("answer_invoice_requests"), "formatted")
    assert "GreaterThanOrEqual(window_start,2023-12-01" in plan and "LeftSemi" in plan


@pytest.mark.parametrize(
    "name", ["price_usage", "attach_effective_plan", "build_invoices"]
)
def test_tenants_and_plans_are_broadcast_only_if_small(query, strained_spark, name):
    assert "BroadcastExchange" in get_explain_output(query(name))
    assert "BroadcastExchange" not in get_explain_output(query(name, strained_spark))


def test_filtering_decoded_events_does_not_reparse_json(query):
    unfiltered_plan = get_explain_output(query("load_raw_events"))
    filtered_plan = get_explain_output(query("usage_by_tag"))
    assert filtered_plan.count("from_json") == unfiltered_plan.count("from_json") > 0


def test_event_time_clock_uses_single_balanced_shuffle(query, strained_spark):
    late_df = query("late_events", strained_spark)
    assert get_shuffle_keys(late_df) == []
    late_df.collect()
    executed_plan = get_explain_output(late_df).split("== Initial Plan ==")[0]
    assert executed_plan.count("FileScan") == executed_plan.count("ReusedExchange") == 1
    assert late_df.select(spark_partition_id()).distinct().count() == 3


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 90,000 rows, a third on one hot key, in a session tuned to treat them as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_id = col("id")
    return session.range(0, 90_000, numPartitions=8).select(
        row_id.alias("seq"),
        when(row_id % 3 == 0, 0)
        .otherwise(row_id % 1000)
        .cast("string")
        .alias("tenant_id"),
        lit("api").alias("event_type"),
        lit("e").alias("event_id"),
        timestamp_micros(F.abs(F.hash(row_id))).alias("ingested_at"),
    )


def assert_partitions_balanced(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 9_000


def test_skewed_join_key_is_split_when_plans_are_too_large_to_broadcast(skewed):
    rows = [(str(tenant), "api", "{}", at("1970-01-01")) for tenant in range(1000)]
    plans_df = make_dataframe(skewed.sparkSession, PRICING_PLANS, rows)
    assert_partitions_balanced(attach_effective_plan(skewed, plans_df, "ingested_at"))


def test_bloom_prefilter_matches_large_batch_without_shuffling_probe_side(spark):
    filtered_df = bloom_prefilter(
        spark.range(4_000_000), spark.range(2_000_000), ["id"]
    )
    assert get_shuffle_keys(filtered_df) == ["_groupingexpression"]
    assert filtered_df.where("id < 2000000").count() == 2_000_000
    assert filtered_df.where("id >= 2000000").count() < 4_000
