import hashlib
import time
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import bpe, queries
from tallymill.llm.segments import SPLIT_PATTERN
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples

EDGE_CASE_CHARS = " \n\t\r\x0b\x1c\x1f\x85\xa0\u1680\u2003\u2028\u205f\u3000'stlvd aZ09.,!éàè日😀\x00\x7f²"


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks(ranks_file):
    return bpe.parse_ranks(Path(ranks_file).read_bytes())


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoding(ranks).encode_ordinary


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.BpeCodec(ranks)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), min_size=1, max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.tolist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).tolist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_assigned_code_points(codec, expected_ids):
    characters = map(chr, range(0x34000))
    texts = [
        f"{char}'s"
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    assert codec.encode(pa.array(texts)).tolist() == [
        expected_ids(text) for text in texts
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1),
)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, piece):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert bpe.BpeCodec(ranks).encode_piece(piece) == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(piece)


def test_encode_piece_scales_near_linearly(codec):
    def time_encoding(repeats):
        start = time.process_time()
        codec.encode_piece("aaab" * repeats)
        return time.process_time() - start

    assert time_encoding(100_000) < 30 * time_encoding(10_000)


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.BpeCodec({b"a": 0})


def test_edge_case_rows_round_trip(odd_docs, no_docs, ranks_file, expected_ids):
    encoded = bpe.encode(odd_docs, ranks_file)
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert to_sorted_tuples(encoded.collect()) == to_sorted_tuples(
        (i, expected_ids(text)) for i, text in texts
    )
    decoded = bpe.decode(encoded, ranks_file).collect()
    assert to_sorted_tuples(decoded) == to_sorted_tuples(
        (i, text.encode()) for i, text in texts
    )
    assert bpe.round_trip(no_docs, ranks_file).count() == 0


def test_invalid_token_ids_decode_to_null(spark, ranks_file):
    rows = [(1, None), (2, [None]), (3, [-1]), (4, [10**6]), (5, []), (6, [64])]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), ranks_file
    )
    assert dict(decoded.collect()) == {
        1: None,
        2: None,
        3: None,
        4: None,
        5: b"",
        6: b"a",
    }


def test_sample_document_digests_match_reference(
    spark, sample_dir, sample_texts, expected_ids
):
    def make_expected_row(doc_id, text):
        ids = expected_ids(text)
        digests = [
            hashlib.sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, ids)), text)
        ]
        return doc_id, len(ids), *digests

    actual = queries.compute_token_digests(spark, sample_dir).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        make_expected_row(*item) for item in sample_texts.items()
    )
