"""Linear-time byte-level BPE encoding and decoding.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair, encoded
alone, yields the same pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
The encoder therefore never runs merges over a whole piece. It greedily takes the longest token
compatible with the previous one, and backtracks if there is none. Every prefix has a unique
encoding, so each position is reached at most once and each match is tried at most once.
"""

import base64
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path
from struct import pack

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tallymill.llm.batches import map_column_batches
from tallymill.llm.segments import SPLIT_PATTERN, SegmentEncoder

_PAIR_CACHE_SIZE = 2**18
_NO_TOKEN = -1


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Tokenize each row's `text` using a `.tiktoken` rank file and return (`doc_id`, `ids`).

    Null or empty text yields no ids. Special tokens are treated as ordinary text. Letters and
    digits are defined by the Unicode version of the `regex` package.
    """
    get_codec = _broadcast_codec(docs, ranks_file)
    texts = docs.select("doc_id", "text")
    return map_column_batches(
        texts, "text", lambda batch: [get_codec().encode(batch)], "ids array<int>"
    )


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode each row's `ids` to bytes and return (`doc_id`, `decoded`).

    The bytes may end mid-character. The result is null if `ids` is null, or contains a null or
    an out-of-vocabulary id.
    """
    get_codec = _broadcast_codec(encoded, ranks_file)
    ids = encoded.select("doc_id", "ids")
    return map_column_batches(
        ids, "ids", lambda batch: [get_codec().decode(batch)], "decoded binary"
    )


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode and then decode each text in a single pass and return (`doc_id`, `ids`, `decoded`)."""
    get_codec = _broadcast_codec(docs, ranks_file)

    def encode_and_decode(texts: pa.Array) -> tuple:
        ids = get_codec().encode(texts)
        return ids, get_codec().decode(ids)

    return map_column_batches(
        docs.select("doc_id", "text"),
        "text",
        encode_and_decode,
        "ids array<int>, decoded binary",
    )


class BpeCodec:
    """BPE codec for one vocabulary. Stores bytes as Latin-1 strings, as the automaton requires."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._tokens: list[str | None] = [None] * (max(ranks.values()) + 1)
        self._shorter = [_NO_TOKEN] * len(self._tokens)
        self._matcher = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._tokens[rank] = token
            self._shorter[rank] = self._longest_proper_prefix(token)
            self._matcher.add_word(token, (len(token) - 1, rank))
        self._matcher.make_automaton()
        self._bytes = pa.array(
            [token and token.encode("latin-1") for token in self._tokens]
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._survives_merging)
        self._encode_texts = SegmentEncoder(self._encode_segments)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encode_texts(texts).to_lists()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self._bytes))
        )
        tokens = self._bytes.take(pc.if_else(in_range, ids.values, None))
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b"")
        return pc.if_else(ids.is_valid(), joined, None)

    def encode_piece(self, piece: str) -> list[int]:
        """Return the token ids for one match of the split pattern, given as a Latin-1 string."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        # Track the longest untried token at each position. Matches are ordered by end offset.
        candidates = [_NO_TOKEN] * len(piece)
        for end, (distance_to_start, token) in self._matcher.iter(piece):
            candidates[end - distance_to_start] = token
        tokens = self._tokens
        longest_prefix = self._shorter
        is_compatible = self._compatible
        ids, position, size = [_NO_TOKEN], 0, len(piece)
        while position < size:
            token = candidates[position]
            if token == _NO_TOKEN:
                position -= len(tokens[ids.pop()])
                continue
            candidates[position] = longest_prefix[token]
            if is_compatible(ids[-1], token):
                ids.append(token)
                position += len(tokens[token])
        return ids[1:]

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        packed = []
        for segment in segments.view(pa.string()).to_numpy(zero_copy_only=False):
            ids = []
            for piece in self._split(segment):
                ids += self.encode_piece(piece.encode().decode("latin-1"))
            packed.append(pack(f"<{len(ids)}I", *ids))
        return pa.array(packed)

    def _longest_proper_prefix(self, token: str) -> int:
        prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks),
            _NO_TOKEN,
        )

    def _survives_merging(self, left: int, right: int) -> bool:
        """Check whether merging a token pair's bytes, lowest rank first, yields the same pair."""
        expected = [
            self._tokens[token] for token in (left, right) if token != _NO_TOKEN
        ]
        parts = list("".join(expected))
        get_rank = self._ranks.get
        sentinel_rank = len(self._tokens)
        ranks = [get_rank(a + b, sentinel_rank) for a, b in zip(parts, parts[1:])]
        while (min_rank := min(ranks, default=sentinel_rank)) != sentinel_rank:
            merge_index = ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
            del ranks[merge_index]
            for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(ranks))):
                ranks[i] = get_rank(parts[i] + parts[i + 1], sentinel_rank)
        return parts == expected


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@dataclass(frozen=True)
class _RankFile:
    content: bytes

    @cached_property
    def codec(self) -> BpeCodec:
        return BpeCodec(parse_ranks(self.content))


def _broadcast_codec(df: DataFrame, ranks_file: str) -> Callable[[], BpeCodec]:
    """Broadcast the rank file and return a getter for its codec.

    The codec is built once per worker and released along with the broadcast variable.
    """
    ranks_broadcast = df.sparkSession.sparkContext.broadcast(
        _RankFile(Path(ranks_file).read_bytes())
    )
    return lambda: ranks_broadcast.value.codec
