"""Shingle sets and size-based bounds for a Jaccard similarity join."""

import math
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallymill.llm.ngrams import ngram_keys, word_keys
from tallymill.llm.ragged import RaggedArray

# Use more buckets than the pigeonhole bound requires, so the most selective can be chosen.
_SPARE_PARTS = 1.25
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `percent`. A text with fewer words is treated as a single shingle.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100."
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle keys. A text without words has none."""
        words = word_keys(texts)
        pad_lengths = np.where(
            words.lengths > 0, np.maximum(self.shingle_words - words.lengths, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
        keys = ngram_keys(
            RaggedArray.of_lengths(padded, words.lengths + pad_lengths),
            self.shingle_words,
        )
        return [_sorted_distinct(keys[row]) for row in range(len(keys))]

    def least_overlap(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that sets of these sizes must share to match."""
        return -(-self.percent * (sizes + other_sizes) // (100 + self.percent))

    def bands(self, size: int) -> range:
        """Return the one or two size bands covering a set and its largest possible match.

        A pair is compared only in the larger set's band, to which the smaller may be replicated.
        """
        return range(self._band(size), self._band(size * 100 // self.percent) + 1)

    def signatures(self, shingles: np.ndarray, is_rare: np.ndarray) -> np.ndarray:
        """Return signatures such that matching sets share at least one (Arasu et al., VLDB 2006).

        Shingles are hash-partitioned into buckets, and each signature hashes one bucket's contents.
        Matching sets differ in at most d shingles, and so in at most d buckets. Given a global
        signature order, each set only needs to emit its first d + 1 (prefix filtering). Buckets
        with the most rare shingles come first, so texts sharing only boilerplate are seldom paired.
        """
        keys, prefixes = shingles.view(np.uint64), []
        for band in self.bands(len(keys)):
            max_size = self._band_ratio**band
            max_diff = 2 * max_size * (100 - self.percent) // (100 + self.percent)
            n_buckets = math.ceil(_SPARE_PARTS * (max_diff + 1))
            bucket_ids = ((keys >> 32) * np.uint64(n_buckets) >> 32).astype(np.intp)
            hashes = (
                np.arange(n_buckets, dtype=np.uint64) + np.uint64(band << 40)
            ) * _ODD_MULTIPLIER
            np.add.at(hashes, bucket_ids, keys)
            selectivity = np.bincount(bucket_ids, is_rare + 2.0**-20, n_buckets)
            max_diff = min(max_diff, len(keys) * (100 - self.percent) // self.percent)
            prefixes.append(
                hashes[np.argsort(-selectivity, kind="stable")[: max_diff + 1]]
            )
        return np.concatenate(prefixes).view(np.int64)

    @property
    def _band_ratio(self) -> int:
        return max(2, math.ceil(100 / self.percent))

    def _band(self, size: int) -> int:
        return bisect_left(range(64), size, key=self._band_ratio.__pow__)


def _sorted_distinct(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    is_first = np.ones(len(keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_first[1:])
    return sorted_keys[is_first]
