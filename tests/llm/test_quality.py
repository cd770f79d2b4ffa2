import math
from collections import Counter, defaultdict

import pytest

from tallymill.llm import kneser_ney, quality, queries
from tallymill.llm.quality import QualityPolicy
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_text,
    split_words,
)


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, using its recursive definition."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for ngram_order in range(order, 0, -1):
            counts_of_counts = [list(counts.values()).count(n) for n in (1, 2, 3, 4)]
            self.discounts[ngram_order] = (
                0,
                *kneser_ney.estimate_discounts(*counts_of_counts),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [*range(self.order - 1), *split_words(text), None]
        return [
            tuple(tokens[n : n + self.order])
            for n in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        next_word_counts = self.followers.get(ngram[:-1])
        if not next_word_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_word_counts.get(ngram[-1], 0)
        discount_mass = sum(
            discounts[min(word_count, 3)] for word_count in next_word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_word_counts.values())


TRAINING_TEXTS = [generate_text(seed, 80, "ba ne ri to") for seed in range(30)] + [
    "",
    "Ba",
]


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_discounts(100, 50, 20, 10) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert kneser_ney.estimate_discounts(5, 0, 0, 0) == kneser_ney.FALLBACK_DISCOUNTS


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(TRAINING_TEXTS, 3)
    for context in [(0, 1), ("ba", "ne"), ("never", "seen")]:
        vocabulary = [*model.followers[()], "unknown"]
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, broadcast_keys", [(1, 10**6), (3, 0), (4, 300)])
def test_scores_match_reference_model_regardless_of_broadcast_limit(
    spark, order, broadcast_keys
):
    model = kneser_ney.train(documents(spark, list(enumerate(TRAINING_TEXTS))), order)
    texts = [
        TRAINING_TEXTS[0],
        generate_text(99, 200, "ba ne ri to"),
        "BA zzz ne",
        "",
        None,
    ]
    docs = documents(spark, list(enumerate(texts))).select("doc_id", "text")
    reference_model = ReferenceKneserNeyModel(TRAINING_TEXTS, order)
    for row in kneser_ney.score(docs, model, broadcast_keys).collect():
        ngrams = reference_model.grams(texts[row.doc_id])
        log_probs = [math.log10(reference_model.probability(ngram)) for ngram in ngrams]
        assert (row.n_tokens, row.log10_probability) == (
            len(log_probs),
            pytest.approx(sum(log_probs)),
        )
        assert row.perplexity == pytest.approx(10 ** (-sum(log_probs) / len(log_probs)))


def test_perplexity_threshold_is_computed_per_language(spark):
    simple_syllables = "ba ne"
    varied_syllables = "ka mi so de fa lu ri to"
    rows = [(n, generate_text(n, 150, simple_syllables), "plain") for n in range(40)]
    rows += [(n, generate_text(n, 150, varied_syllables), None) for n in range(40, 80)]
    rows += [
        (80, generate_text(80, 150, varied_syllables), "plain"),
        (81, generate_text(81, 150, "#x %y &z"), None),
    ]
    results = quality.classify(
        documents(spark, rows), spark.range(80).toDF("doc_id")
    ).collect()
    assert {row.doc_id for row in results if not row.kept} == {80, 81}
    assert all(row.kept == (row.perplexity <= row.threshold) for row in results)
    thresholds = {row.lang: row.threshold for row in results}
    assert thresholds["plain"] < thresholds[None]


def test_large_trusted_set_rejects_low_quality_text_in_noisy_corpus(spark):
    rows = [(n, generate_text(n, 40, "ba ne ri")) for n in range(500)]
    # Synthetic low-quality text.
    rows += [(n, generate_text(n, 40, "#x %y &z")) for n in range(500, 1000)]
    results = quality.classify(
        documents(spark, rows), spark.range(500).toDF("doc_id")
    ).collect()
    accepted_ids = {row.doc_id for row in results if row.kept}
    assert max(accepted_ids) < 500 and len(accepted_ids) >= 495


def test_duplicates_do_not_inflate_corpus_or_trusted_quantiles(spark):
    rows = [(n, generate_text(n, 150, "ba ne")) for n in range(40)]
    rows += [(n, generate_text(n, 40, "ba ne"), "many") for n in range(100, 700)]
    mislabelled_ids = [
        row.id for row in spark.range(1000, 1100).where("xxhash64(id) >= 0").collect()
    ]
    trusted_ids = [(row[0],) for row in rows] + [(n,) for n in mislabelled_ids]
    # Synthetic low-quality text.
    low_quality_text = generate_text(0, 150, "#x %y &z")
    rows += [(n, low_quality_text) for n in range(2000, 2020)] + [
        (n, low_quality_text, "many") for n in mislabelled_ids
    ]
    docs, trusted_ids = documents(spark, rows), spark.createDataFrame(
        trusted_ids, "doc_id long"
    )
    accepted_ids = {
        row.doc_id for row in quality.classify(docs, trusted_ids).collect() if row.kept
    }
    assert max(accepted_ids) < 1000 and len(accepted_ids) >= 630


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    policy = QualityPolicy(order=2, corpus_quantile=1.0, max_training_documents=None)
    non_blank_rows = [row for row in odd_docs.collect() if split_words(row.text)]
    assert to_sorted_tuples(
        quality.filter_by_quality(odd_docs, odd_docs, policy).collect()
    ) == to_sorted_tuples(non_blank_rows)
    results_without_trusted = quality.classify(
        odd_docs, no_docs, QualityPolicy(order=2)
    ).collect()
    assert len(results_without_trusted) == len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in results_without_trusted if not row.kept} == {1, 2, 3}
    assert quality.classify(no_docs, odd_docs, policy).count() == 0


def test_accepts_high_quality_and_rejects_low_quality_sample_documents(
    spark, sample_dir
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    results = (
        queries.classify_document_quality(spark, sample_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    acceptance_rates = results.groupby("quality").kept.mean()
    assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.3
