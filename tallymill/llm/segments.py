"""Encode each distinct word once, for byte-level tokenizers that split on `SPLIT_PATTERN`.

Texts are split into segments at boundaries that no match or lookahead can cross, so a text's token
ids are the concatenation of its segments' ids. Most segments are one word with its leading space.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.ngrams import hash_spans
from tallymill.llm.ragged import RaggedArray

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_DTYPE = np.dtype("<u4")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_MARKER_BYTES = [0x80, 0x81, 0x9A, 0xC2]

_CACHE_SLOTS = 2**22
_CACHE_BYTES = 40 * 2**20


def segment_offsets(texts: RaggedArray) -> np.ndarray:
    """Return the UTF-8 byte offset of each segment in `texts`, followed by the final end offset."""
    data = texts.values
    is_letter = (data | 0x20) - ord("a") < 26
    is_space = (data == 0x20) | (data == 0x0A)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[1:-1] |= (data[:-1] > 0x20) & is_space[1:]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _UNICODE_SPACE_MARKER_BYTES
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class SegmentEncoder:
    """A caching text encoder that calls `encode` for the packed token ids of uncached segments.

    Cached segments and their ids are stored in two Arrow arrays. A segment's hash maps to a single
    row, whose bytes are then compared, so a hash collision only causes a cache miss.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]) -> None:
        self._encode = encode
        self._forget()

    def __call__(self, texts: pa.Array) -> RaggedArray:
        data = RaggedArray.of_bytes(texts)
        offsets = segment_offsets(data)
        segments = (
            RaggedArray(data.values, offsets)
            .to_bytes()
            .cast(pa.binary())
            .dictionary_encode()
        )
        rows = self._rows_of(segments.dictionary)
        ids = RaggedArray.of_bytes(
            self._ids.take(rows).take(segments.indices), ID_DTYPE
        )
        if self._known.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(offsets, data.offsets)]
        )

    def _rows_of(self, segments: pa.Array) -> np.ndarray:
        data = RaggedArray.of_bytes(segments)
        slots = hash_spans(data.values, data.offsets[:-1], data.lengths) % _CACHE_SLOTS
        rows = self._rows[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._known.take(rows), segments)
        ).to_numpy()
        if len(misses):
            self._rows[slots[misses]] = rows[misses] = len(self._known) + np.arange(
                len(misses)
            )
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(segments.take(misses))]
            )
            self._known = pa.concat_arrays([self._known, segments.take(misses)])
        return rows

    def _forget(self) -> None:
        self._rows = np.zeros(_CACHE_SLOTS, np.int32)
        self._known = self._ids = pa.array([b""])
