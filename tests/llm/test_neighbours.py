import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymill.llm import neighbours, prefix_forest, queries
from tallymill.llm.prefix_forest import LshForest, ForestSettings


def table(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return vectors_df.withColumns(
        {name: lit("extra") for name in ("shard", "score", "rank")}
    )


def exact_nearest_neighbours(vectors, query_id):
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    return set(np.argsort(distances)[1:11].tolist())


@pytest.mark.parametrize("shape", ["sphere", "clusters", "uneven lengths"])
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(4000, 32))
    points = {
        "sphere": points / np.linalg.norm(points, axis=1, keepdims=True),
        "clusters": points + 100 + 5 * rng.normal(size=(40, 32)).repeat(100, axis=0),
        "uneven lengths": points * rng.lognormal(size=(4000, 1)),
    }[shape]
    vectors_df = table(spark, list(enumerate(points.tolist())))
    queries_df = vectors_df.where("vec_id % 50 = 0")
    settings = ForestSettings(shard_rows=1500, block_queries=30)
    matches = neighbours.search(vectors_df, queries_df, 10, settings).collect()
    recall = np.mean(
        [
            row.vec_id in exact_nearest_neighbours(points, row.query_id)
            for row in matches
        ]
    )
    assert len(matches) == 800 and recall >= 0.9
    assert neighbours.measure_recall(
        vectors_df, queries_df, 10, settings
    ) == pytest.approx(recall)


def test_clustered_vectors_need_few_candidates(monkeypatch):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(5000, 32)) + 5 * rng.normal(size=(100, 32)).repeat(
        50, axis=0
    )
    candidate_counts = []
    original_distances = prefix_forest.distances
    monkeypatch.setattr(
        prefix_forest,
        "distances",
        lambda rows, q: candidate_counts.append(len(rows))
        or original_distances(rows, q),
    )
    list(LshForest(np.arange(5000), points, ForestSettings()).search(points[::100], 11))
    assert max(candidate_counts[-50:]) < 250


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    rows = [(n, [1.0, 2.0] if n % 3 == 0 else [float(n), 0.5]) for n in range(900)]
    vectors_df = table(spark, rows)
    settings = ForestSettings(shard_rows=200)
    matches = neighbours.search(
        vectors_df, vectors_df.where("vec_id = 6"), 4, settings
    ).collect()
    assert sorted(matches) == [
        (6, 1, 0, 0.0),
        (6, 2, 3, 0.0),
        (6, 3, 9, 0.0),
        (6, 4, 12, 0.0),
    ]


def test_search_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 9.0]),
        (None, [3.0, 0.0]),
    ]
    vectors_df = table(
        spark, [*rows, (3, [1.0, 1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    assert sorted(neighbours.search(vectors_df, vectors_df).collect()) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]
    assert neighbours.search(vectors_df.limit(0), vectors_df).count() == 0
    assert neighbours.search(vectors_df, vectors_df.limit(0)).count() == 0


def test_recall_and_scores_on_the_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = sorted(spark.read.parquet(f"{data_dir}/embeddings.parquet").collect())
    points = np.array([row.embedding for row in rows])
    result_df = queries.find_nearest_neighbours(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    matches = result_df.collect()
    assert len(matches) == 10 * len(points[::100])
    assert (
        np.mean(
            [
                row.vec_id in exact_nearest_neighbours(points, row.query_id)
                for row in matches
            ]
        )
        >= 0.9
    )
    exact_distances = [
        np.linalg.norm(points[row.query_id] - points[row.vec_id]) for row in matches
    ]
    assert [row.score for row in matches] == pytest.approx(exact_distances, rel=1e-12)
