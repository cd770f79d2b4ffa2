"""A hash-prefix forest over one shard of vectors (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree gives a vector a long string of bits, one per random hyperplane, and keeps the strings
sorted, so the vectors that share a prefix are one range. A query descends every tree to its longest
matching prefix. Then all trees ascend together, a bit at a time, until their ranges hold enough
candidates. Dense regions thus get long prefixes and sparse ones short prefixes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallymill.llm.ragged import Ragged, ranges

HASH_BITS = 48

_BATCH = 512
_PROBES = 64


@dataclass(frozen=True)
class ForestSettings:
    """A shard fits its candidate budget so that 64 of its own vectors, searched for by brute force,
    would find `target_recall` of their neighbours. `shard_rows` and `block_queries` are the mean
    numbers of vectors and queries that one task holds.
    """

    trees: int = 64
    target_recall: float = 0.98
    shard_rows: int = 16_384
    block_queries: int = 16_384
    seed: int = 0


class Forest:
    """Equal vectors are one entry with a list of ids, so copies cannot crowd out other rows."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings
    ) -> None:
        as_bytes = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
        _, firsts, entries = np.unique(as_bytes, return_index=True, return_inverse=True)
        members = np.unique(np.stack([entries, ids], axis=1), axis=0)
        self._vectors = vectors[firsts]
        self._ids = Ragged.of_lengths(members[:, 1], np.bincount(members[:, 0]))
        self._settings = settings

        random = np.random.default_rng(settings.seed)
        self._centre = np.median(self._vectors, axis=0)
        self._planes = random.standard_normal(
            (vectors.shape[1], settings.trees * HASH_BITS), "f4"
        )
        self._probes = random.permutation(len(firsts))[:_PROBES]
        batches = np.array_split(self._vectors, len(firsts) // _BATCH + 1)
        strings = np.concatenate([self._hash(batch) for batch in batches]).ravel()
        order = np.argsort(strings)
        self._strings = strings[order]
        self._entries = (order // settings.trees).astype(np.int32)

    def search(
        self, queries: np.ndarray, count: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the ids and distances of the `count` nearest among its candidates."""
        budget = self._fit_budget(count)
        for start in range(0, len(queries), _BATCH):
            batch = queries[start : start + _BATCH]
            strings = self._hash(batch)
            depths = self._ascend(strings, self._descend(strings), budget)
            for query, own_strings, depth in zip(batch, strings, depths, strict=True):
                yield self._nearest(
                    query, self.candidates(own_strings, depth, count), count
                )

    def candidates(self, strings: np.ndarray, depth: int, at_least: int) -> np.ndarray:
        """The entries that share `depth` bits in any tree, or fewer bits if they are too few."""
        found = np.zeros(len(self._vectors), bool)
        for level in range(depth, -1, -1):
            found[self._entries[ranges(*self._ranges(strings, np.array(level)))]] = True
            if np.count_nonzero(found) >= at_least:
                break
        return np.flatnonzero(found)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """One string per vector and tree, led by the tree's number so that all sort as one."""
        centred = vectors - self._centre
        centred /= np.maximum(
            np.abs(centred).max(1, keepdims=True), np.finfo(float).tiny
        )
        bits = np.packbits(centred.astype(np.float32) @ self._planes > 0, axis=1)
        strings = np.zeros((len(vectors), self._settings.trees, 8), np.uint8)
        strings[..., : HASH_BITS // 8] = bits.reshape(len(vectors), -1, HASH_BITS // 8)
        trees = np.arange(self._settings.trees, dtype=np.uint64) << HASH_BITS
        return strings.view("<u8")[..., 0] | trees

    def _descend(self, strings: np.ndarray) -> np.ndarray:
        """Each query's longest match in any tree. It is with a neighbour in sorted order."""
        places = np.searchsorted(self._strings, strings)
        around = self._strings.take(np.stack([places - 1, places]), mode="clip")
        return _shared_bits((around ^ strings).min(axis=(0, 2)))

    def _ascend(
        self, strings: np.ndarray, depths: np.ndarray, budget: float
    ) -> np.ndarray:
        """The first depths, going up, at which the ranges of all trees exceed the budget."""
        rising = np.flatnonzero(depths)
        while len(rising):
            rising = rising[self._hits(strings[rising], depths[rising]) <= budget]
            depths[rising] -= 1
            rising = rising[depths[rising] > 0]
        return depths

    def _ranges(
        self, strings: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        free = (
            np.uint64(1) << (HASH_BITS - depths[..., None]).astype(np.uint64)
        ) - np.uint64(1)
        starts = np.searchsorted(self._strings, strings & ~free)
        return (
            starts,
            np.searchsorted(self._strings, strings | free, side="right") - starts,
        )

    def _hits(self, strings: np.ndarray, depths: np.ndarray) -> np.ndarray:
        return self._ranges(strings, depths)[1].sum(-1)

    def _fit_budget(self, count: int) -> float:
        """A true neighbour is found if the search still goes on one level below its match."""
        needed = []
        for probe in self._vectors[self._probes]:
            strings = self._hash(
                self._vectors[np.argsort(distances(self._vectors, probe))[:count]]
            )
            below = _shared_bits((strings[1:] ^ strings[0]).min(1)) + 1
            needed.extend(self._hits(strings[0], np.minimum(below, HASH_BITS)))
        return np.quantile(needed, self._settings.target_recall) if needed else 0

    def _nearest(self, query: np.ndarray, entries: np.ndarray, count: int) -> tuple:
        scores = distances(self._vectors[entries], query)
        close = scores <= np.sort(scores)[:count][-1]
        members = self._ids.take(entries[close])
        return nearest(members.values, np.repeat(scores[close], members.lengths), count)


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def nearest(
    ids: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """The `count` distinct ids with the least scores, ties going to the smaller id."""
    order = np.lexsort((ids, scores))
    best = order[np.sort(np.unique(ids[order], return_index=True)[1])[:count]]
    return ids[best], scores[best]


def _shared_bits(differences: np.ndarray) -> np.ndarray:
    """The lengths of common prefixes, from the xor of two strings of one tree."""
    return HASH_BITS - np.frexp(differences.astype(np.float64))[1]
