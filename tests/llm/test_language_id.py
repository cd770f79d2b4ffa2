import zlib

import numpy as np
import pytest

from tallymill.llm import byte_cnn, language_id, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples, generate_text
from tests.llm.gradients import assert_gradients_match

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES_BY_LANGUAGE = {"aa": "bak tor nil", "bb": "kab rot lin", "cc": "да ни ро"}


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["aa"] * 60 + ["bb"] * 20 + ["cc"] * 4
    return documents(
        spark,
        [
            (n, generate_text(n, 50, SYLLABLES_BY_LANGUAGE[lang]), lang)
            for n, lang in enumerate(languages)
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language_id.train(labelled, max_documents=30, steps=200)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    windows = rng.integers(257, size=(6, byte_cnn.WINDOW_SIZE))
    labels = rng.integers(3, size=6)
    weights = byte_cnn.init_weights(3, rng)
    weights |= {name: weights[name] + 0.1 for name in ("filter_bias", "output_bias")}
    assert_gradients_match(
        weights,
        lambda w: -np.log(
            byte_cnn.predict_probabilities(w, windows)[np.arange(6), labels]
        ).mean(),
        lambda w: byte_cnn.gradients(w, windows, labels),
    )


def test_predicts_language_of_unseen_texts_regardless_of_label(spark, model):
    rows = [
        (n, generate_text(900 + n, 12, SYLLABLES_BY_LANGUAGE[lang]).upper(), "cc")
        for n, lang in enumerate(SYLLABLES_BY_LANGUAGE)
    ]
    predictions = sorted(language_id.predict(documents(spark, rows), model).collect())
    assert [row.lang_pred for row in predictions] == list(SYLLABLES_BY_LANGUAGE)
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_prediction_uses_entire_text(spark, model):
    text = f"{generate_text(1, 3000, SYLLABLES_BY_LANGUAGE['aa'])} {generate_text(2, 9000, SYLLABLES_BY_LANGUAGE['bb'])}"
    _, language, score = language_id.predict(
        documents(spark, [(1, text)]), model
    ).first()
    assert (language, score) == ("bb", pytest.approx(0.75, abs=0.03))


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = language_id.train(
        labelled.repartition(3), max_documents=30, steps=200
    )
    np.testing.assert_array_equal(
        retrained_model.weights["output"], model.weights["output"]
    )


def test_duplicates_and_invalid_rows_do_not_shrink_training_sample(
    spark, labelled, model
):
    duplicate_text = labelled.where("lang = 'cc'").first().text
    rows = [(0, duplicate_text, "cc"), (0, "123", "bb"), (0, None, "dd")] * 2000
    retrained_model = language_id.train(
        labelled.union(documents(spark, rows)), max_documents=30, steps=200
    )
    assert retrained_model.languages == list(SYLLABLES_BY_LANGUAGE)
    np.testing.assert_array_equal(
        retrained_model.weights["output"], model.weights["output"]
    )


@pytest.mark.parametrize("limit, expected", [(2, 2), (10, 10), (None, 20)])
def test_windows_per_document_is_configurable(spark, monkeypatch, limit, expected):
    monkeypatch.setattr(byte_cnn, "fit", lambda windows, *_: {"windows": windows})
    docs = documents(spark, [(1, "a" * 20 * byte_cnn.STRIDE)])
    assert (
        len(language_id.train(docs, windows_per_document=limit).weights["windows"])
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    model = language_id.train(odd_docs, steps=20)
    assert model.languages == ["en", "xx"]
    docs = odd_docs.union(documents(spark, [(9, "12 + 3 😀")]))
    predictions = language_id.predict(docs, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    undetermined = [row for row in predictions if row.lang_pred == "und"]
    assert to_sorted_tuples(undetermined) == [(n, "und", 0.0) for n in (1, 2, 3, 9)]
    assert language_id.predict(no_docs, model).count() == 0


def test_empty_training_set_yields_undetermined_predictions(odd_docs, no_docs):
    predictions = language_id.predict(odd_docs, language_id.train(no_docs)).collect()
    assert {row[1:] for row in predictions} == {("und", 0.0)}


def test_held_out_accuracy_on_the_sample_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.predict_languages(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
