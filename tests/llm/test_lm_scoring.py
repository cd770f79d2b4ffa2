import math
import random
import runpy
import tracemalloc
import zlib
from dataclasses import replace
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallymill.llm import attention, lm_scoring, queries
from tallymill.llm.attention import CONTEXT_LENGTH, STRIDE
from tallymill.llm.lm_scoring import Model, TrainingConfig
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_text,
    split_words,
)
from tests.llm.gradients import assert_gradients_match


@pytest.fixture(scope="module")
def model():
    """Return a model with random weights over 20 tokens plus an end-of-sequence token."""
    rng = np.random.default_rng(5)
    token_counts = rng.integers(50, size=21).astype(float)
    base_model = Model.untrained(
        token_counts, TrainingConfig(classes=5, embedding_rows=16)
    )
    weights = {
        name: w + rng.normal(0, 0.3, w.shape) for name, w in base_model.weights.items()
    }
    return replace(base_model, weights=weights)


def next_token_probabilities(model, context):
    """Compute the next-token distribution for one context without batching, windowing or masking."""
    weights = model.weights
    embeddings = weights["embedding"][model.embedding_row[context]]
    distance_bias = weights["distance_bias"][: len(embeddings)][::-1]
    attention_weights = 2 ** (
        embeddings @ (embeddings[-1] @ weights["query"]) + distance_bias
    )
    hidden = (
        np.concatenate(
            [embeddings[-1], attention_weights @ embeddings / attention_weights.sum()]
        )
        @ weights["hidden"]
    )
    class_scores = 2 ** (
        np.maximum(hidden, 0) @ weights["output"] + weights["output_bias"]
    )
    return (
        (class_scores / class_scores.sum())[model.token_class]
        * 10**model.log10_in_class
    )[:-1]


@pytest.mark.parametrize("length", [0, 1, STRIDE - 1, STRIDE, 100])
def test_windows_score_each_token_once_from_preceding_context(model, length):
    token_ids = np.random.default_rng(length).integers(20, size=length).astype(np.uint8)
    pad_length = CONTEXT_LENGTH - STRIDE + 1
    tokens = [*[20] * pad_length, *token_ids, 20]
    expected = 0
    for position in range(length + 1):
        probabilities = next_token_probabilities(
            model, tokens[position // STRIDE * STRIDE : pad_length + position]
        )
        assert probabilities.sum() == pytest.approx(1)
        expected += math.log10(probabilities[tokens[pad_length + position]])
    actual = model.log10_probabilities(pa.array([b"\x03\x04", token_ids.tobytes()]))
    assert actual[1] == pytest.approx(expected)


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(6)
    inputs = rng.integers(16, size=(3, CONTEXT_LENGTH))
    targets = rng.integers(5, size=(3, STRIDE))
    loss_mask = rng.random(targets.shape) < 0.8

    def cross_entropy_bits(weights):
        log_probs = attention.log10_probabilities(weights, inputs, targets)
        return -log_probs[loss_mask].mean() * math.log2(10)

    assert_gradients_match(
        model.weights,
        cross_entropy_bits,
        lambda w: attention.gradients(w, inputs, targets, loss_mask),
    )


@pytest.mark.parametrize("has_vector_powers", [False, True])
@pytest.mark.parametrize("sharpness", [1, 100])
def test_float32_distribution_matches_float64_with_and_without_simd_exp2(
    model, monkeypatch, has_vector_powers, sharpness
):
    monkeypatch.setattr(attention, "_HAS_VECTOR_POWERS", has_vector_powers)
    float64_weights = model.weights | {"output": model.weights["output"] * sharpness}
    float32_weights = {
        name: array.astype(np.float32) for name, array in float64_weights.items()
    }
    inputs = np.tile(np.random.default_rng(7).integers(16, size=CONTEXT_LENGTH), (5, 1))
    targets = np.repeat(np.arange(5)[:, None], STRIDE, axis=1)
    expected, actual = (
        10 ** attention.log10_probabilities(weights, inputs, targets)
        for weights in (float64_weights, float32_weights)
    )
    np.testing.assert_allclose(actual.sum(0), 1, rtol=1e-5)
    np.testing.assert_allclose(actual, expected, rtol=1e-3 * sharpness)


@pytest.mark.parametrize(
    ("current", "available", "expected"),
    [
        ("AVX512_SKX", "AVX512_SKX baseline(SSE SSE2 SSE3)", True),
        ("baseline(SSE SSE2 SSE3)", "AVX512_SKX baseline(SSE SSE2 SSE3)", False),
        ("baseline(NEON ASIMD)", "baseline(NEON ASIMD)", False),
    ],
)
def test_simd_exp2_is_enabled_only_on_supported_cpus(
    monkeypatch, current, available, expected
):
    # Mock NumPy's CPU dispatch info.
    dispatch_info = {"exp2": {"ff": {"current": current, "available": available}}}
    monkeypatch.setattr("numpy.lib.introspect.opt_func_info", lambda *_: dispatch_info)
    assert runpy.run_path(attention.__file__)["_HAS_VECTOR_POWERS"] is expected


def make_random_batch(rng, batch_size):
    inputs = rng.integers(16, size=(batch_size, CONTEXT_LENGTH))
    targets = rng.integers(5, size=(batch_size, STRIDE))
    return inputs, targets, rng.random(targets.shape) < 0.8


def test_state_does_not_leak_between_training_steps(model):
    rng = np.random.default_rng(8)
    network = attention.AttentionNetwork(model.weights)
    for batch_size in (32, 32, 3, 32, 6, 1, 3):
        inputs, targets, loss_mask = make_random_batch(rng, batch_size)
        actual = network.gradients(inputs, targets, loss_mask)
        per_window_grads = [
            attention.gradients(
                network.weights, inputs[[n]], targets[[n]], loss_mask[[n]]
            )
            for n in range(batch_size)
        ]
        np.testing.assert_array_equal(
            network.log10_probabilities(inputs, targets),
            attention.log10_probabilities(network.weights, inputs, targets),
        )
        for name, weight in network.weights.items():
            expected = np.average(
                [grads[name] for grads in per_window_grads], 0, loss_mask.sum(1)
            )
            np.testing.assert_allclose(actual[name], expected, atol=1e-12)
            weight -= 0.1 * actual[name]


def test_training_steps_reuse_buffers(model):
    network = attention.AttentionNetwork(model.weights)
    batch = make_random_batch(np.random.default_rng(9), 64)
    peak_bytes = []
    for _ in range(2):
        tracemalloc.start()
        network.gradients(*batch)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < peak_bytes[0] / 5


def test_replicas_learn_to_use_context_regardless_of_partitioning(
    spark, tokenizer_file, monkeypatch
):
    def generate_pair_text(seed, matching):
        rng = random.Random(seed)
        colours = ["red", "blue", "green", "black"]
        first_words = rng.choices(colours, k=300)
        return " ".join(
            f"{x} and {x if matching else rng.choice(colours)} so" for x in first_words
        )

    monkeypatch.setattr(lm_scoring, "_REPLICAS_PER_SUM", 2)
    docs = documents(
        spark, [(n, generate_pair_text(n, matching=n > 0)) for n in range(600)]
    )
    config = TrainingConfig(round_ends=(0.5, 1.0), tokens_per_replica=150_000)
    scores, repartitioned_scores = (
        dict(
            lm_scoring.score(df, col("doc_id") < 2, tokenizer_file, config)
            .select("doc_id", "score")
            .collect()
        )
        for df in (docs, docs.repartition(3))
    )
    assert scores[1] > -300 * 1.3 * math.log10(4) > -300 * 2 * math.log10(4) > scores[0]
    assert repartitioned_scores == pytest.approx(scores, rel=1e-3)


def assert_baseline_matches_sql(scored_df, documents_table):
    actual = scored_df.toPandas().sort_values("doc_id")
    connection = duckdb.connect().register("documents", documents_table)
    connection.register("folds", actual[["doc_id", "held_out"]])
    query = files("tallymill.llm").joinpath("unigram_scores.sql").read_text()
    expected = connection.sql(query).order("doc_id").df()
    np.testing.assert_allclose(actual[expected.columns], expected, rtol=1e-11)
    return actual


@pytest.mark.parametrize("broadcast_keys", [0, 20])
def test_unigram_baseline_matches_sql_regardless_of_broadcast_limit(
    spark, broadcast_keys
):
    texts = [*(generate_text(n, 5 * n) for n in range(30)), None, "BA É é"]
    docs = documents(spark, list(enumerate(texts)))
    docs = docs.select("doc_id", "text", (col("doc_id") % 3 == 0).alias("held_out"))
    scored_df = lm_scoring.unigram_scores(
        docs, docs.where("NOT held_out"), broadcast_keys
    )
    assert_baseline_matches_sql(scored_df, docs.drop("held_out").toArrow())


def test_baseline_and_held_out_perplexity_on_the_sample_documents(spark, sample_dir):
    documents_table = pq.read_table(f"{sample_dir}/documents.parquet")
    scores = assert_baseline_matches_sql(
        queries.score_documents(spark, sample_dir), documents_table
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 10 == 0 for n in scores.doc_id
    ]
    held_out = scores[scores.held_out]
    assert 10 ** (-held_out.score.sum() / held_out.n_subwords.sum()) < 150


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, tokenizer_file):
    scored_rows = lm_scoring.score(
        odd_docs, col("doc_id") == 4, tokenizer_file
    ).collect()
    expected = [
        (doc_id, doc_id == 4, len(split_words(text)) + 1)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(row[:3] for row in scored_rows) == to_sorted_tuples(
        expected
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    assert lm_scoring.score(no_docs, lit(False), tokenizer_file).count() == 0


def test_empty_training_set_yields_uniform_token_distribution(spark, tokenizer_file):
    row = lm_scoring.score(
        documents(spark, [(1, "a b")]), lit(True), tokenizer_file
    ).first()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(50_258))
