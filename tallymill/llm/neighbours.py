"""Approximate nearest neighbour search by Euclidean distance, using one LSH forest per shard.

Vectors are hash-partitioned into shards by id, which spreads duplicate embeddings evenly. Queries
are partitioned into blocks. Each task searches one shard for one query block, and the per-shard top
results are merged. No task holds more than one shard and one block, and LSH candidate pairs are
never shuffled.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tallymill.llm.batches import ship_package
from tallymill.llm.prefix_forest import (
    LshForest,
    ForestSettings,
    distances,
    select_top_k,
)
from tallymill.operators.skew import top_n_per_key

# (shard ids, shard vectors, query vectors, k) -> nearest ids and distances for each query.
ShardSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, int], Iterable[tuple]]


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours.

    Both inputs have `vec_id` and `embedding`. Output columns: `query_id`, `rank`, `vec_id` and
    `score` (the exact distance). A query never matches its own id. Ties go to the smaller id, and
    if there are fewer than `k` other rows, all are returned. Rows are ignored if their id is null
    or their vector is null, empty, all zeros, or contains a null or non-finite value. Only vectors
    of the same dimension are compared. Duplicate ids count once, with their minimum distance.
    Empty inputs give an empty result.
    """

    def search_lsh(
        ids: np.ndarray,
        embeddings: np.ndarray,
        query_embeddings: np.ndarray,
        top_k: int,
    ) -> Iterable:
        return LshForest(ids, embeddings, settings).search(query_embeddings, top_k)

    return _search_shards(vectors, queries, k, settings, search_lsh)


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> float:
    """Compute recall@k of `search` against brute-force ground truth."""

    def search_exact(
        ids: np.ndarray,
        embeddings: np.ndarray,
        query_embeddings: np.ndarray,
        top_k: int,
    ) -> Iterable:
        return (
            select_top_k(ids, distances(embeddings, query), top_k)
            for query in query_embeddings
        )

    ground_truth = _search_shards(vectors, queries, k, settings, search_exact).drop(
        "rank", "score"
    )
    joined = ground_truth.join(
        search(vectors, queries, k, settings), ["query_id", "vec_id"], "left"
    )
    n_found, n_expected = joined.agg(count("rank"), count("*")).first()
    return n_found / n_expected if n_expected else 1.0


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector with no null elements.

    Spark sorts NaN above infinity, so the min and max are enough to detect non-finite values.
    """
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    return df.select(col("vec_id").cast("long"), "embedding").where(
        col("vec_id").isNotNull()
        & (size(array_compact("embedding")) == size("embedding"))
        & (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )


def _search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings,
    search_fn: ShardSearch,
) -> DataFrame:
    n_shards = max(math.ceil(vectors.count() / settings.shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / settings.block_queries), 1)

    def assign_groups(df: DataFrame, is_query: bool) -> DataFrame:
        axes = [("shard", n_shards), ("block", n_blocks)]
        (bucket_column, n_buckets), (replica_column, n_replicas) = (
            reversed(axes) if is_query else axes
        )
        return _filter_valid_vectors(df).select(
            "*",
            lit(is_query).alias("is_query"),
            size("embedding").alias("dimensions"),
            pmod(xxhash64("vec_id"), n_buckets).cast("int").alias(bucket_column),
            explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_column),
        )

    def search_group(group: pa.Table) -> pa.Table:
        ids, embeddings = _as_arrays(group.filter(pc.invert(group["is_query"])))
        query_ids, query_embeddings = _as_arrays(group.filter(group["is_query"]))
        results = (
            list(search_fn(ids, embeddings, query_embeddings, k + 1))
            if len(ids) and len(query_ids)
            else []
        )
        match_counts = [len(match_ids) for match_ids, _ in results] or 0
        return pa.table(
            {
                "query_id": np.repeat(query_ids, match_counts),
                "vec_id": np.concatenate(
                    [ids[:0], *(match_ids for match_ids, _ in results)]
                ),
                "score": np.concatenate(
                    [np.empty(0), *(scores for _, scores in results)]
                ),
            }
        )

    ship_package(vectors.sparkSession)
    combined = assign_groups(vectors, False).unionByName(assign_groups(queries, True))
    group_keys = ["shard", "block", "dimensions"]
    # Groups are small but CPU-heavy, so set the partition count to stop AQE coalescing them by size.
    matches = (
        combined.repartition(2 * n_shards * n_blocks, *group_keys)
        .groupBy(group_keys)
        .applyInArrow(search_group, "query_id long, vec_id long, score double")
        .where("query_id != vec_id")
    )
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_n_per_key(deduplicated, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(
        len(table), -1 if len(table) else 0
    )
