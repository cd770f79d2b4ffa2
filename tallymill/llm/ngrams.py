"""Hash words and word n-grams to 64-bit keys.

Words are split on ASCII whitespace and ASCII-lowercased. An n-gram key combines its word hashes
with bit rotation and XOR, which give identical results in NumPy and Spark SQL.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col, shiftleft, shiftrightunsigned
from xxhash import xxh3_64_intdigest

from tallymill.llm.ragged import RaggedArray

_ROTATION_BITS = 23
_SPACE = ord(" ")
_SHORT_WORD_BYTES = 24
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# (shift, multiplier) pairs from the SplitMix64 mixing function.
_HASH_MIX_STEPS = [
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
]


def normalize_word_spacing(texts: pa.Array) -> pa.Array:
    """Rewrite each text as its ASCII-lowercased words, each preceded by a single space.

    Null text becomes an empty string.
    """
    data = _to_padded_lowercase_bytes(texts)
    in_word = _is_word_byte(data.values)
    normalized = np.maximum(data.values, ~in_word * np.uint8(_SPACE))
    keep_mask = in_word | np.append(in_word[1:], False)[: len(in_word)]
    offsets = data.offsets - np.searchsorted(np.flatnonzero(~keep_mask), data.offsets)
    return (
        RaggedArray(normalized[keep_mask], offsets).to_bytes().view(pa.large_string())
    )


def word_keys(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text. Null text yields an empty row."""
    data = _to_padded_lowercase_bytes(texts)
    boundaries = np.flatnonzero(np.diff(_is_word_byte(data.values))) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    return RaggedArray(
        hash_spans(data.values, starts, lengths), np.searchsorted(starts, data.offsets)
    )


def _to_padded_lowercase_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each text, ASCII-lowercased and padded with a space on both sides."""
    lowered = pc.ascii_lower(texts).cast(pa.string())
    return RaggedArray.of_bytes(pc.binary_join_element_wise(" ", lowered, " ", ""))


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != _SPACE) & (data - ord("\t") > ord("\r") - ord("\t"))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans: short ones vectorized in 8-byte chunks, long ones individually with XXH3."""
    chunks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(7, np.uint8)), strides=1
    )

    def mix_chunk(
        hashes: np.ndarray, positions: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        hashes ^= chunks[positions] & _BYTE_MASKS.take(remaining, mode="clip")
        for shift, multiplier in _HASH_MIX_STEPS:
            hashes ^= hashes >> shift
            hashes *= multiplier
        return hashes ^ hashes >> 31

    hashes = mix_chunk(lengths.view(np.uint64) * _HASH_MIX_STEPS[0][1], starts, lengths)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > offset)
        hashes[active] = mix_chunk(
            hashes[active], starts[active] + offset, lengths[active] - offset
        )
    for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[i] = xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes.view(np.int64)


def ngram_keys(words: RaggedArray, n: int) -> RaggedArray:
    """Return the key of every word n-gram within each row."""
    values = words.values.view(np.uint64)
    count = max(len(values) - n + 1, 0)
    keys = values[:count]
    for shift in range(1, n):
        keys = (keys << _ROTATION_BITS | keys >> (64 - _ROTATION_BITS)) ^ values[
            shift : shift + count
        ]
    within_row = np.ones(count, bool)
    cross_row_starts = (words.offsets[:, None] - np.arange(1, n)).ravel()
    within_row[
        cross_row_starts[(cross_row_starts >= 0) & (cross_row_starts < count)]
    ] = False
    return RaggedArray.of_lengths(
        keys[within_row].view(np.int64), np.maximum(words.lengths - n + 1, 0)
    )


def ngram_key(word_columns: Sequence[str]) -> Column:
    """Compute the same key as `ngram_keys` in Spark SQL, from columns of word hashes."""

    def combine_hashes(key: Column, word_hash: Column) -> Column:
        rotated = shiftleft(key, _ROTATION_BITS).bitwiseOR(
            shiftrightunsigned(key, 64 - _ROTATION_BITS)
        )
        return rotated.bitwiseXOR(word_hash)

    return reduce(combine_hashes, map(col, word_columns))
