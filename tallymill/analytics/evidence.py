"""Audit log extracts for disputes, audits and fraud checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, least, lit, xxhash64

from tallymill.analytics.usage import filter_events_with_resource
from tallymill.functions.times import Period, month_start
from tallymill.operators import ordered
from tallymill.operators.components import connected_components
from tallymill.operators.skew import prepare_skew_join_lookup, top_n_per_key
from tallymill.scratch import materialize


def get_top_tenant_by_event_count(events: DataFrame) -> str | None:
    """Return the tenant with the most events (lowest id on ties), or None for empty input."""
    top_tenant = (
        events.groupBy("tenant_id").count().orderBy(desc("count"), "tenant_id").first()
    )
    return top_tenant["tenant_id"] if top_tenant else None


def get_tenant_event_history(
    events: DataFrame, tenant_id: str | None, period: Period
) -> DataFrame:
    """Return a tenant's events in `period`, with a 1-based `line_no` by event time, then id."""
    tenant_events = events.where(
        (col("tenant_id") == lit(tenant_id)) & period.contains("occurred_at")
    )
    numbered = ordered.prefix_scan(
        tenant_events, [], ["occurred_at", "id"], line_no=ordered.position()
    )
    return numbered.select(
        "id", "line_no", *[name for name in events.columns if name != "id"]
    )


def audit_sample(
    events: DataFrame, samples_per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Return a sample stratified by tenant and month, with weights that sum to the event count.

    Sampling is uniform within each stratum and uses a seeded hash of the event id, so it is
    deterministic regardless of row order or task retries.
    """
    stratum_key = ["tenant_id", "month_start"]
    population = events.select(
        "id", "tenant_id", month_start("occurred_at").alias("month_start")
    )
    hashed = population.withColumn("ticket", xxhash64(lit(seed).cast("bigint"), "id"))
    sampled = top_n_per_key(
        hashed, stratum_key, ["ticket", "id"], samples_per_stratum, "draw"
    )
    stratum_counts = population.groupBy(*stratum_key).agg(
        count("*").alias("stratum_events")
    )
    stratum_size = col("stratum_events")
    weight = stratum_size / least(stratum_size, lit(samples_per_stratum))
    return sampled.join(stratum_counts, stratum_key).select(
        "id", *stratum_key, stratum_size, weight.alias("weight")
    )


def find_connected_tenants(
    events: DataFrame, max_tenants_per_resource: int = 10
) -> DataFrame:
    """Assign every tenant to a connected component based on shared resource ids.

    Ids used by more than `max_tenants_per_resource` tenants are ignored as generic names.
    """
    tenant_resources = materialize(events.select("tenant_id", "resource_id").distinct())
    shared_resources = (
        filter_events_with_resource(tenant_resources)
        .groupBy("resource_id")
        .agg(F.min("tenant_id").alias("first_sharer"), count("*").alias("sharers"))
        .where(col("sharers").between(2, max_tenants_per_resource))
    )
    # Edges to each resource's lowest tenant id give the same components as all-pairs edges.
    edges = tenant_resources.join(
        prepare_skew_join_lookup(shared_resources), "resource_id"
    ).select("tenant_id", "first_sharer")
    components = connected_components(edges).toDF("tenant_id", "group_id")
    component_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        tenant_resources.select("tenant_id")
        .distinct()
        .join(components, "tenant_id", "left")
        .withColumn("group_id", coalesce("group_id", "tenant_id"))
        .join(prepare_skew_join_lookup(component_sizes), "group_id", "left")
        .select(
            "tenant_id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
        )
    )
