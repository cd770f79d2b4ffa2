import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import jaccard, queries, sparse_product
from tallymill.llm.ragged import RaggedArray
from tallymill.llm.shingles import SimilarityConfig
from tests.llm.corpus import documents, to_sorted_tuples, generate_text, split_words


def brute_force_components(texts, similarity):
    """Return (doc_id, n_shingles, component_id, n_links) per document by comparing all pairs."""
    shingle_size = similarity.shingle_words
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        )

    adjacency = {
        i: [j for j in shingles if i != j and is_similar(shingles[i], shingles[j])]
        for i in shingles
    }
    component_ids = {}
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root_id
                stack += adjacency[node]
    return [
        (i, len(shingles[i]), component_ids[i], len(adjacency[i])) for i in shingles
    ]


def generate_near_duplicates():
    """Generate clusters of texts a few edits apart, near the similarity threshold and band limits."""
    rng, texts = random.Random(7), []
    for cluster_id, length in enumerate(
        [1, 2, 4, 9, 18, 20, 33, 36, 66, 70, 130, 135, 260]
    ):
        words = generate_text(cluster_id, length).split()
        for _ in range(22):
            position = rng.choice([len(words), rng.randrange(len(words) + 1)])
            inserted = generate_text(rng.randrange(10**9), rng.randrange(2)).split()
            words[position : position + rng.randrange(2)] = inserted
            texts.append(rng.choice([" ", "\n"]).join(words))
    rng.shuffle(texts)
    return dict(enumerate(texts, -50))


@pytest.mark.parametrize(
    "similarity, block_rows",
    [
        (SimilarityConfig(3, 90), 512),
        (SimilarityConfig(5, 80), 3),
        (SimilarityConfig(1, 40), 20),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, similarity, block_rows):
    texts = generate_near_duplicates()
    docs = documents(spark, list(texts.items()))
    expected = brute_force_components(texts, similarity)
    for count_links, n_columns in [(True, 4), (False, 3)]:
        actual = jaccard.find_connected_components(
            docs, similarity, count_links, block_rows
        ).collect()
        assert to_sorted_tuples(actual) == to_sorted_tuples(
            row[:n_columns] for row in expected
        )


def test_tile_count_is_linear_in_near_duplicate_cluster_size(spark, monkeypatch):
    words = generate_text(0, 200).split()
    tile_counts = []
    original_multiply = jaccard._multiply_tiles

    def multiply_tiles_spy(tiles_df, similarity):
        tile_counts.extend(
            a * b for a, b in tiles_df.select("leading", "blocks").distinct().collect()
        )
        return original_multiply(tiles_df, similarity)

    monkeypatch.setattr(jaccard, "_multiply_tiles", multiply_tiles_spy)
    rows = [
        (n, " ".join([*words[: n % 200], str(n), *words[n % 200 :]]))
        for n in range(3000)
    ]
    components_df = jaccard.find_connected_components(
        documents(spark, rows), block_rows=32
    )
    assert components_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(tile_counts) == 94


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 600),
    st.sampled_from([30, 50, 80, 90, 100]),
    st.floats(0, 1),
    st.integers(0),
)
def test_sets_exactly_at_the_threshold_share_a_signature(
    overlap, percent, split_ratio, seed
):
    rng = np.random.default_rng(seed)
    similarity = SimilarityConfig(3, percent)
    keys = rng.integers(-(2**63), 2**63, overlap * 100 // percent)
    split_index = overlap + int(split_ratio * (len(keys) - overlap))
    key_sets = keys[:split_index], np.concatenate([keys[:overlap], keys[split_index:]])
    a, b = (similarity.signatures(key_set, key_set % 3 > 0) for key_set in key_sets)
    assert np.intersect1d(a, b).size


def test_count_shared_keys_sums_dense_and_sparse_columns(monkeypatch):
    monkeypatch.setattr(sparse_product, "_PAIRS_AT_ONCE", 50)
    monkeypatch.setattr(sparse_product, "_PANEL_CELLS", 500)
    rng = np.random.default_rng(8)
    key_sets = [np.unique(rng.zipf(1.3, 40)) for _ in range(110)]
    actual = sparse_product.count_shared_keys(
        RaggedArray.of_rows(key_sets[:50]), RaggedArray.of_rows(key_sets[50:])
    )
    assert actual.tolist() == [
        [len(np.intersect1d(a, b)) for b in key_sets[50:]] for a in key_sets[:50]
    ]


def test_shared_boilerplate_does_not_create_large_candidate_groups(spark):
    docs = documents(
        spark,
        [(n, f"{generate_text(n, 90)}\n{generate_text(0, 50)}") for n in range(1, 400)],
    )
    candidates_df = jaccard._find_candidate_groups(
        jaccard._compute_shingle_profiles(docs.select("text"), SimilarityConfig())
    )
    assert candidates_df.groupBy("neighbourhood").count().where("count > 10").isEmpty()


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    docs = odd_docs.union(
        documents(
            spark,
            [(7, "ONE"), (8, generate_text(8, 30)), (9, generate_text(9, 59_000))],
        )
    )
    actual = (
        jaccard.find_connected_components(docs, count_links=True)
        .drop("n_shingles")
        .collect()
    )
    singletons = [(n, n, 0) for n in (1, 2, 3, 6, 6, 8, None, -(2**63))]
    linked = [(4, 4, 1), (7, 4, 1), (5, 5, 1), (5, 5, 1), (9, 9, 1), (2**63 - 1, 9, 1)]
    assert to_sorted_tuples(actual) == to_sorted_tuples(singletons + linked)
    deduplicated_df = jaccard.deduplicate(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = [1, 2, 3, 4, 5, 6, 8, 9, None, -(2**63)]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id").collect()
    ) == to_sorted_tuples([n] for n in expected_ids)
    assert jaccard.deduplicate(no_docs).count() == 0


def test_sample_document_components_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = brute_force_components(texts, SimilarityConfig(3, 90))
    assert to_sorted_tuples(
        queries.count_similarity_links(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)
    components = queries.find_similar_documents(spark, data_dir).collect()
    assert to_sorted_tuples(components) == to_sorted_tuples(row[:3] for row in expected)
