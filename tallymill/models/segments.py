"""Cluster tenants into segments by their hour-of-day usage profile."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    lit,
    sqrt,
    zip_with,
)

from tallymill.functions.times import utc_hour
from tallymill.scratch import materialize

_HOURS = range(24)
_TENANTS_PER_TASK = 200_000


def segment_tenants(
    events: DataFrame,
    num_segments: int = 4,
    min_events: int = 50,
    num_restarts: int = 4,
) -> DataFrame:
    """Run k-means on each tenant's 24 hourly event shares, keeping the best of `num_restarts` fits.

    Segments are numbered in order of their peak hour. `distance` is the Euclidean distance from a
    tenant to its segment's centroid.
    """
    hourly_shares = [count_if(col("hour") == hour) / count("*") for hour in _HOURS]
    profiles = materialize(
        events.select("tenant_id", utc_hour("occurred_at").alias("hour"))
        .groupBy("tenant_id")
        .agg(count("*").alias("event_count"), array(*hourly_shares).alias("profile"))
        .where(col("event_count") >= min_events)
    )
    clustered = _with_cluster(profiles, num_segments, num_restarts)

    mean_profile = array(*[avg(col("profile")[hour]) for hour in _HOURS])
    centroid_rows = clustered.groupBy("cluster").agg(mean_profile).collect()
    centroids = {
        cluster: [round(share, 12) for share in centroid]
        for cluster, centroid in centroid_rows
    }
    clusters = sorted(
        centroids, key=lambda c: (centroids[c].index(max(centroids[c])), centroids[c])
    )
    segment = array_position(lit(clusters).cast("array<int>"), col("cluster")).cast(
        "int"
    )
    sorted_centroids = lit([centroids[cluster] for cluster in clusters]).cast(
        "array<array<double>>"
    )
    squared_diffs = zip_with(
        "profile", element_at(sorted_centroids, segment), lambda x, y: F.pow(x - y, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.select(
        "tenant_id", "event_count", segment.alias("segment"), distance.alias("distance")
    )


def _with_cluster(
    profiles: DataFrame, num_segments: int, num_restarts: int
) -> DataFrame:
    distinct_profiles = [
        profile
        for (profile,) in profiles.select("profile").distinct().take(num_segments + 1)
    ]
    if len(distinct_profiles) <= num_segments:
        centroids = lit(distinct_profiles).cast("array<array<double>>")
        return profiles.withColumn("cluster", array_position(centroids, col("profile")))

    # Seeded initialization depends on partitioning and row order, so make both deterministic.
    training_data = materialize(
        profiles.repartition(
            math.ceil(profiles.count() / _TENANTS_PER_TASK), "tenant_id"
        )
        .sortWithinPartitions("tenant_id")
        .withColumn("features", array_to_vector(col("profile")))
    )
    models = [
        KMeans(k=num_segments, seed=seed, maxIter=50, predictionCol="cluster").fit(
            training_data
        )
        for seed in range(num_restarts)
    ]
    return min(
        models, key=lambda model: round(model.summary.trainingCost, 9)
    ).transform(training_data)
