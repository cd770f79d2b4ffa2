"""Variable-length rows stored in one flat NumPy array, using the same layout as Arrow."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(lengths.sum())


@dataclass(frozen=True)
class RaggedArray:
    """Row `i` is `values[offsets[i]:offsets[i + 1]]`, and the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray]) -> Self:
        return cls.of_lengths(np.concatenate(rows), [len(row) for row in rows])

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> Self:
        """Read the bytes of a string or binary column as `dtype`. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> Self:
        """Build a ragged array from a numeric list column. Nulls become empty rows."""
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().fill_null(0)
        )

    @classmethod
    def joined(cls, arrays: Sequence[Self]) -> Self:
        """Concatenate corresponding rows of `arrays`, which must have the same row count."""
        order = np.argsort(
            np.concatenate([array.owners for array in arrays]), kind="stable"
        )
        values = np.concatenate([array.values for array in arrays])
        return cls(values[order], sum(array.offsets for array in arrays))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def take(self, rows: np.ndarray) -> Self:
        lengths = self.lengths[rows]
        return self.of_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def framed(self, before: ArrayLike = (), after: ArrayLike = ()) -> Self:
        """Prepend `before` and append `after` to every row."""
        n_before, n_after = len(before), len(after)
        offsets = self.offsets + (n_before + n_after) * np.arange(len(self) + 1)
        prefix_idx = offsets[:-1, None] + np.arange(n_before)
        suffix_idx = offsets[1:, None] + np.arange(-n_after, 0)
        values = np.empty(offsets[-1], self.values.dtype)
        is_content = np.ones(offsets[-1], bool)
        is_content[prefix_idx] = is_content[suffix_idx] = False
        values[prefix_idx], values[suffix_idx], values[is_content] = (
            before,
            after,
            self.values,
        )
        return type(self)(values, offsets)

    def windows(
        self, width: int, stride: int, pad: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fewest right-padded sliding windows covering each row, with row indices."""
        counts = np.maximum(
            -((width - stride - self.lengths) // stride), self.lengths > 0
        )
        rows = np.repeat(np.arange(len(self)), counts)
        starts = self.offsets[rows] + stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        padded = np.append(self.values, np.full(width, pad, self.values.dtype))
        windows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        windows[np.arange(width) >= (self.offsets[rows + 1] - starts)[:, None]] = pad
        return windows, rows

    def sums(self) -> np.ndarray:
        return np.bincount(self.owners, self.values, len(self)).astype(np.float64)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )
