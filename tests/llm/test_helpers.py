import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lpad, xxhash64

from tallymill.llm import batches, frames
from tallymill.llm.key_tables import BloomFilter, find_frequency_threshold
from tallymill.llm.ngrams import (
    ngram_key,
    ngram_keys,
    normalize_word_spacing,
    word_keys,
)
from tallymill.llm.ragged import RaggedArray
from tests.llm.corpus import split_words

ROWS_STRATEGY = st.lists(
    st.lists(st.integers(1, 9), max_size=12), min_size=1, max_size=6
)


def make_ragged(rows):
    return RaggedArray.of_lists(pa.array(rows, pa.list_(pa.int64())))


@given(ROWS_STRATEGY)
def test_ragged_array_operations_match_python_lists(rows):
    ragged = make_ragged(rows)
    assert ragged.framed([7, 8], [9]).to_lists().tolist() == [
        [7, 8, *row, 9] for row in rows
    ]
    filtered_rows = [[value for value in row if value > 4] for row in rows]
    assert ragged.where(ragged.values > 4).to_lists().tolist() == filtered_rows
    assert RaggedArray.joined([ragged, ragged]).to_lists().tolist() == [
        row + row for row in rows
    ]
    assert ragged.sums().tolist() == [sum(row) for row in rows]
    assert (
        RaggedArray.of_bytes(ragged.to_bytes()[1:], np.int64).to_lists().tolist()
        == rows[1:]
    )


@given(ROWS_STRATEGY)
def test_windows_reconstruct_rows_after_dropping_overlap(rows):
    windows, row_indices = make_ragged(rows).windows(width=5, stride=3, pad=0)
    for row_index, row in enumerate(rows):
        row_windows = windows[row_indices == row_index].tolist()
        assert [
            v
            for n, window in enumerate(row_windows)
            for v in window[2 * (n > 0) :]
            if v
        ] == row


@given(st.lists(st.none() | st.text(" \t\n\x0b\x1f\u00a0aBÄ", max_size=12), min_size=1))
def test_words_are_split_on_ascii_whitespace_only(texts):
    column = pa.array(texts, pa.string())
    word_lists = [split_words(text) for text in texts]
    assert normalize_word_spacing(column).tolist() == [
        " ".join(["", *words]) for words in word_lists
    ]
    assert word_keys(column).lengths.tolist() == [len(words) for words in word_lists]


def test_word_hashes_are_distinct_and_case_insensitive():
    words = {
        "a" * n + char + "a" * m
        for n in range(30)
        for m in range(30)
        for char in "ab\x00"
    }
    keys = word_keys(pa.array([" ".join(words), "\n\t".join(words).upper()]))
    assert keys[0].tolist() == keys[1].tolist() and len(set(keys[0])) == len(words)


def test_ngram_keys_match_between_numpy_and_spark(spark):
    word_hashes = word_keys(pa.array(["a b", "x y z", ""]))
    trigram_df = spark.createDataFrame(
        [word_hashes[1].tolist()], "x long, y long, z long"
    )
    (key,) = trigram_df.select(ngram_key(["x", "y", "z"])).first()
    assert ngram_keys(word_hashes, 3).to_lists().tolist() == [[], [key], []]


def test_batches_are_split_by_bytes_at_row_boundaries():
    texts = ["aaaa", None, "bbbbbb", "c" * 50, "d"]
    split_batches = batches.split_batches_by_bytes(
        [pa.record_batch({"text": texts})], "text", limit=10
    )
    assert [batch["text"].tolist() for batch in split_batches] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]


def test_materialize_limits_arrow_batch_size_and_restores_config(spark):
    def get_batch_sizes(arrow_batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in arrow_batches)

    original_conf = spark.conf.getAll
    text_bytes = 2**20
    texts_df = spark.range(30, numPartitions=1).select(lpad(col("id"), text_bytes, "x"))
    sizes_df = frames.materialize(
        texts_df.mapInArrow(get_batch_sizes, "size long"), "sizes"
    )
    max_bytes, total_bytes = sizes_df.agg(F.max("size"), F.sum("size")).first()
    assert (
        max_bytes <= frames.ARROW_BATCH_BYTES + text_bytes
        and total_bytes >= 30 * text_bytes
    )
    assert spark.conf.getAll == original_conf


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).select(xxhash64("id").alias("key"))
    matches = BloomFilter.of(keys_df.limit(10_000)).may_hold(
        keys_df.toArrow()["key"].to_numpy()
    )
    assert matches[:10_000].all() and matches[10_000:].mean() < 0.001


@pytest.mark.parametrize("count", [0, 5, 40, 1000])
def test_frequency_threshold_selects_at_most_requested_key_count(spark, count):
    frequencies_df = spark.range(1, 101).select((col("id") % 50 + 1).alias("frequency"))
    selected_count = frequencies_df.where(
        col("frequency") > find_frequency_threshold(frequencies_df, count)
    ).count()
    assert min(count, 100) - 6 <= selected_count <= count


def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 10)
    lookup_dfs = [
        frames.materialize_lookup(spark.range(count), "ids") for count in (10, 11)
    ]
    plans = [df._jdf.queryExecution().analyzed() for df in lookup_dfs]
    assert ["broadcast" in plan.toString() for plan in plans] == [True, False]
