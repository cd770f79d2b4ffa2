"""Document language identification using a byte-level convolutional network."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit, pmod, when, xxhash64

from tallymill.llm import byte_cnn
from tallymill.llm.batches import map_column_batches
from tallymill.llm.frames import materialize_lookup
from tallymill.llm.optimizer import Weights
from tallymill.llm.ragged import RaggedArray

UNDETERMINED = "und"

_HASH_RANGE = 2**40


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: Weights


def train(
    labelled_docs: DataFrame,
    max_documents: int = 8000,
    steps: int = 1200,
    seed: int = 0,
    windows_per_document: int | None = 4,
) -> LanguageModel:
    """Train a classifier on (`text`, `lang`) rows, skipping those with no language or no letters.

    Training uses at most `max_documents` distinct texts, with an equal quota per language. Sampling
    is hash-based, so it is unaffected by row order and duplicates. Each text contributes up to
    `windows_per_document` evenly spaced windows of `byte_cnn.WINDOW_SIZE` bytes (all if None).
    """
    if windows_per_document is not None and windows_per_document < 1:
        raise ValueError("windows_per_document must be positive.")
    valid_docs = labelled_docs.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    digest = xxhash64("text", lit(seed))
    language_counts = materialize_lookup(
        valid_docs.groupBy("lang").agg(count_distinct(digest).alias("count")),
        "languages",
    )
    docs_per_language = max_documents / max(language_counts.count(), 1)
    approx_rank = pmod(digest, _HASH_RANGE) / _HASH_RANGE * col("count")
    sampled_docs = (
        valid_docs.select("lang", "text")
        .join(language_counts, "lang")
        .withColumn("place", approx_rank)
    )
    sampled_docs = sampled_docs.where(col("place") < docs_per_language).select(
        "place", "lang", "text"
    )
    sample_windows = partial(_sample_evenly_spaced_windows, limit=windows_per_document)
    sample = map_column_batches(
        sampled_docs, "text", sample_windows, "windows binary"
    ).distinct()
    sample = sample.orderBy("place", "lang", "windows").limit(max_documents).toArrow()
    if not sample.num_rows:
        return LanguageModel([], {})

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows = RaggedArray.of_bytes(sample["windows"].combine_chunks(), np.uint16)
    labels = np.repeat(labels, windows.lengths // byte_cnn.WINDOW_SIZE)
    weights = byte_cnn.fit(
        windows.values.reshape(-1, byte_cnn.WINDOW_SIZE), labels, steps, seed
    )
    return LanguageModel(list(languages), weights)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict (`doc_id`, `lang_pred`, `score`) for each row independently, using its full `text`.

    `score` is the language's mean probability across windows, weighted by byte count. Ties are
    broken by language name. Texts that are null or have no letters get `und` with score 0, as do
    all texts if the model had no training data.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    text = when(col("text").rlike(r"\p{L}"), col("text")).alias("text")
    return map_column_batches(
        docs.select("doc_id", text),
        "text",
        lambda texts: _predict_batch(texts, broadcast_model.value),
        "lang_pred string, score double",
    )


def _predict_batch(texts: pa.Array, model: LanguageModel) -> tuple:
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    windows, row_indices = _windows(texts)
    byte_counts = (windows[:, : byte_cnn.STRIDE] != byte_cnn.PAD_ID).sum(
        1, keepdims=True
    )
    scores = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        scores,
        row_indices,
        byte_cnn.predict_probabilities(model.weights, windows) * byte_counts,
    )
    totals = scores.sum(1)
    predictions = np.where(
        totals > 0, np.array(model.languages, object)[scores.argmax(1)], UNDETERMINED
    )
    return predictions, scores.max(1) / np.where(totals > 0, totals, 1)


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text_bytes = RaggedArray.of_bytes(pc.utf8_lower(texts))
    token_ids = RaggedArray(text_bytes.values.astype(np.uint16), text_bytes.offsets)
    return token_ids.windows(byte_cnn.WINDOW_SIZE, byte_cnn.STRIDE, byte_cnn.PAD_ID)


def _sample_evenly_spaced_windows(texts: pa.Array, limit: int | None) -> list:
    """Sample up to `limit` windows from each text, evenly spaced across its length."""
    windows, row_indices = _windows(texts)
    window_indices = RaggedArray.of_lengths(
        np.arange(len(row_indices)), np.bincount(row_indices, minlength=len(texts))
    )
    strides = (
        -(-window_indices.lengths // limit)
        if limit
        else np.ones_like(window_indices.lengths)
    )
    sampled_indices = window_indices.where(
        window_indices.places % strides[row_indices] == 0
    )
    return [
        RaggedArray(
            windows[sampled_indices.values].ravel(),
            sampled_indices.offsets * byte_cnn.WINDOW_SIZE,
        ).to_bytes()
    ]
