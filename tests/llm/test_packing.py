import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import packing, queries, segments
from tallymill.llm.vocabularies import SubwordTokenizer, resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples, generate_text
from tests.llm.test_bpe import EDGE_CASE_CHARS


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    hf_tokenizer = Tokenizer.from_file(tokenizer_file)
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


@pytest.fixture(scope="module")
def encode_batch(tokenizer):
    return SubwordTokenizer(tokenizer.to_str()).encode


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(chunks, sequence_length):
    position = 0
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (chunk.sequence_id, chunk.offset) == divmod(position, sequence_length)
        assert 0 < chunk.length <= sequence_length - chunk.offset
        position += chunk.length


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.none() | st.text(EDGE_CASE_CHARS, max_size=30), min_size=1, max_size=4)
)
def test_segment_encoding_matches_full_text_encoding(tokenizer, encode_batch, texts):
    actual = encode_batch(pa.array(texts, pa.string())).to_lists().tolist()
    assert actual == [encode_text(tokenizer, text) for text in texts]


def test_cache_collisions_and_overflow_do_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(segments, "_CACHE_SLOTS", 64)
    monkeypatch.setattr(segments, "_CACHE_BYTES", 20_000)
    encode = SubwordTokenizer(tokenizer.to_str()).encode
    for text in (generate_text(seed, 300) for seed in range(12)):
        assert encode(pa.array([text])).values.tolist() == encode_text(tokenizer, text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_tokenizer = Tokenizer.from_file(resolve_vocabulary_path("word_bpe_49k.json"))
    actual = SubwordTokenizer(word_tokenizer.to_str()).encode(
        pa.array(["Hello  there, World", None])
    )
    assert actual.to_lists().tolist() == [
        encode_text(word_tokenizer, "Hello  there, World"),
        [],
    ]


def test_packs_each_edge_case_document_exactly_once(
    odd_docs, tokenizer, tokenizer_file
):
    chunks = packing.pack_documents(
        odd_docs.repartition(5), tokenizer_file, sequence_length=64
    ).collect()
    assert_contiguous(chunks, 64)
    reconstructed = []
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        if chunk.start == 0:
            reconstructed.append((chunk.doc_id, chunk.doc_tokens, []))
        assert chunk.start == len(reconstructed[-1][2])
        reconstructed[-1][2].extend(np.frombuffer(chunk.ids, "<u4").tolist())
    expected = [
        (doc_id, [*encode_text(tokenizer, text), 1])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(reconstructed) == to_sorted_tuples(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )


def test_offsets_are_contiguous_across_batches_within_a_task(spark, tokenizer_file):
    docs = documents(
        spark, [(n, generate_text(0, 100) * 2000) for n in range(4)]
    ).coalesce(1)
    assert_contiguous(
        packing.pack_documents(docs, tokenizer_file).drop("ids").collect(), 2048
    )


@pytest.mark.parametrize("words, last", [(8, [1, 1]), (9, [257, 1, 1, 0, 0, 0, 0, 0])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer_file, words, last
):
    docs = documents(spark, [(7, " a" * words), (8, None)]).coalesce(1)
    first, second = sorted(
        packing.build_sequences(
            packing.pack_documents(docs, tokenizer_file, 8), 8
        ).collect()
    )
    assert (first.input_ids, second.input_ids) == ([257] * 8, last)
    assert list(map(tuple, second.boundaries)) == [
        (0, words - 7, 7, 8),
        (words - 7, 1, 8, 0),
    ]


def test_empty_input_yields_no_sequences(no_docs, tokenizer_file):
    assert (
        packing.build_sequences(packing.pack_documents(no_docs, tokenizer_file)).count()
        == 0
    )


def test_sample_document_checksums_match_reference_tokenizer(
    spark, sample_dir, sample_texts, tokenizer
):
    chunks = queries.compute_packing_boundaries(spark, sample_dir).collect()
    token_counts = defaultdict(int)
    assert_contiguous(chunks, 2048)
    tokens_by_doc = {
        i: np.array([*encode_text(tokenizer, text), 1], "<u4")
        for i, text in sample_texts.items()
    }
    for chunk in sorted(chunks):
        assert chunk.start == token_counts[chunk.doc_id]
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
