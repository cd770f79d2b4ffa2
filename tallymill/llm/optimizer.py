"""Shared utilities for the small NumPy networks: named weights, embedding gradients and Adam."""

from functools import lru_cache

import numpy as np

Weights = dict[str, np.ndarray]

_BETA1 = 0.9
_BETA2 = 0.99
_CACHE_LINE_BYTES = 64


def copy_aligned(array: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that SIMD accesses do not straddle cache lines."""
    buffer = np.empty(array.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        array.shape, array.dtype.type, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[...] = array
    return aligned


def scatter_add_rows(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Scatter-add `values` at indices `rows` into an embedding gradient with `n_rows` rows.

    `values` must have even width: adjacent floats are added as one complex number, which halves
    the number of scattered writes.
    """
    pairs = values.view(np.result_type(values, np.complex64))
    sums = np.zeros((n_rows, pairs.shape[-1]), pairs.dtype)
    indices = _flat_indices(*sums.shape).take(rows, axis=0)
    np.add.at(sums.reshape(-1), indices.ravel(), pairs.ravel())
    return sums.view(values.dtype)


@lru_cache(4)
def _flat_indices(rows: int, width: int) -> np.ndarray:
    return np.arange(rows * width).reshape(rows, width)


class Adam:
    """Adam optimizer with decoupled weight decay (AdamW; Loshchilov and Hutter, 2019).

    Updates `weights` in place. `weight_decay` applies only to matrices.
    """

    def __init__(self, weights: Weights, weight_decay: float = 0.0) -> None:
        self._weights = weights
        self._weight_decay = weight_decay
        self._steps = 0
        # Flatten the state across all weights, since per-array overhead dominates for small arrays.
        self._work = copy_aligned(np.concatenate(list(weights.values()), axis=None))
        self._mean, self._square = (
            copy_aligned(np.zeros_like(self._work)) for _ in range(2)
        )
        end_offsets = np.cumsum([array.size for array in weights.values()])
        self._changes = np.split(self._work, end_offsets[:-1])

    def step(self, gradients: Weights, lr: float) -> None:
        """Apply one optimizer step, given the `gradients` of all weights."""
        self._steps += 1
        # Moments are stored as unnormalized decayed sums; these normalizers also correct the bias.
        first_normalizer, second_normalizer = (
            (1 - beta**self._steps) / (1 - beta) for beta in (_BETA1, _BETA2)
        )
        first_moment = self._mean
        second_moment = self._square
        work = self._work
        np.concatenate([gradients[name].ravel() for name in self._weights], out=work)
        # Without this epsilon, the moments of unused rows would decay into slow subnormal floats.
        work += 1e-15
        first_moment *= _BETA1
        first_moment += work
        second_moment *= _BETA2
        second_moment += np.square(work, out=work)
        np.sqrt(second_moment, out=work)
        work += 1e-7
        np.divide(first_moment, work, out=work)
        work *= lr * second_normalizer**0.5 / first_normalizer
        for param, update in zip(self._weights.values(), self._changes, strict=True):
            param -= update.reshape(param.shape)
            if param.ndim > 1:
                param *= 1 - lr * self._weight_decay
