"""A small causal self-attention network in NumPy that predicts the class of the next token.

A window holds `CONTEXT_LENGTH` tokens. Each of its last `STRIDE` positions attends to itself and
all earlier positions, with a learned relative position bias, and predicts the next token. Windows
advance by `STRIDE`, so they overlap but every token is predicted exactly once. With a single head,
the key and value projections are absorbed into adjacent weights and need no separate matrices.

Arrays have shape (window, position, feature). At these sizes an elementwise pass costs as much as
a matmul, so logits use base 2, sums are computed as matmuls, and biases are applied as factors.
Buffers are aligned and reused, which keeps each step within the CPU cache.
"""

import math
from functools import lru_cache, partial

import numpy as np
from numpy.lib.introspect import opt_func_info

from tallymill.llm.optimizer import Weights, copy_aligned, scatter_add_rows

CONTEXT_LENGTH = 32
STRIDE = 24
EMBEDDING_DIM = 16
HIDDEN_DIM = 32

# Distance from each query back to each key. Keys after the query are masked out.
_RELATIVE_POSITIONS = np.arange(CONTEXT_LENGTH - STRIDE, CONTEXT_LENGTH)[
    :, None
] - np.arange(CONTEXT_LENGTH)
_CAUSAL_MASK = (_RELATIVE_POSITIONS >= 0).astype(np.float32)
_POSITION_BIAS_INDICES = np.abs(_RELATIVE_POSITIONS)

# BLAS is fastest on a few windows at a time.
_WINDOWS_PER_MATMUL = 16

# A matmul with ones repeats each position's sum across columns, faster than broadcasting it.
_SUM_KEYS = copy_aligned(np.ones((CONTEXT_LENGTH, EMBEDDING_DIM), np.float32))
_SUM_FEATURES = copy_aligned(np.ones((EMBEDDING_DIM, CONTEXT_LENGTH), np.float32))

# The hidden layer's input is a position's embedding concatenated with its attention output.
_OWN = slice(EMBEDDING_DIM)
_ATTENDED = slice(EMBEDDING_DIM, None)

# Weight decay keeps base-2 logits within this bound, and clipping ensures that no sum overflows.
_MAX_EXPONENT = 40

# NumPy has a SIMD implementation of exp2 on some CPUs only. On the others, a lookup table is
# twice as fast and accurate to within 0.04%.
_HAS_VECTOR_POWERS = any(
    not targets["current"].startswith("baseline")
    for targets in opt_func_info("^exp2$", "float32").get("exp2", {}).values()
)
_STEPS_PER_BIT = 1024
_EXP2_TABLE = np.exp2(
    np.arange(0.5 / _STEPS_PER_BIT - _MAX_EXPONENT, _MAX_EXPONENT, 1 / _STEPS_PER_BIT),
    dtype=np.float32,
)


def init_weights(
    num_embeddings: int, class_priors: np.ndarray, rng: np.random.Generator
) -> Weights:
    """Initialize weights so that the untrained network predicts the class priors."""
    weights = {
        "embedding": rng.normal(0, 0.3, (num_embeddings, EMBEDDING_DIM)),
        "query": rng.normal(0, 0.05, (EMBEDDING_DIM, EMBEDDING_DIM)),
        "distance_bias": -0.4 * np.abs(np.arange(CONTEXT_LENGTH) - 1),
        "hidden": rng.normal(0, EMBEDDING_DIM**-0.5, (2 * EMBEDDING_DIM, HIDDEN_DIM)),
        "output": np.zeros((HIDDEN_DIM, len(class_priors))),
        "output_bias": np.log2(class_priors),
    }
    return {name: array.astype(np.float32) for name, array in weights.items()}


def log10_probabilities(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return log10 probabilities of the `STRIDE` targets for each window of embedding indices."""
    return AttentionNetwork(weights).log10_probabilities(inputs, targets)


def gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
) -> Weights:
    """Return gradients of the mean cross-entropy, in bits, over targets selected by `loss_mask`."""
    return AttentionNetwork(weights).gradients(inputs, targets, loss_mask)


class AttentionNetwork:
    """Network that reuses buffers across batches. `weights` are copied for in-place training."""

    def __init__(self, weights: Weights) -> None:
        self.weights = {name: copy_aligned(array) for name, array in weights.items()}
        self._pass_for = lru_cache(2)(partial(_BatchBuffers, self.weights))

    def log10_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        buffers = self._pass_for(len(inputs))
        buffers.forward(inputs)
        target_probs = (
            buffers.odds.take(buffers.cells + targets)
            * buffers.priors.take(targets)
            / buffers.totals
        )
        return np.log10(np.maximum(target_probs, 1e-30))

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> Weights:
        buffers = self._pass_for(len(inputs))
        buffers.forward(inputs)
        return buffers.back_through_output(
            targets, loss_mask
        ) | buffers.back_through_attention(inputs)


class _BatchBuffers:
    """Preallocated buffers for a batch of size `windows`. The backward pass overwrites them.

    Attention weights are `attention / sums`, and class probabilities are `odds * priors / totals`.
    """

    def __init__(self, weights: Weights, windows: int) -> None:
        num_classes = len(weights["output_bias"])
        dtype = weights["output"].dtype

        def zeros(*shape: int) -> np.ndarray:
            return copy_aligned(np.zeros(shape, dtype))

        group_size = math.gcd(windows, _WINDOWS_PER_MATMUL)
        self.weights = weights
        self.grouped = (windows // group_size, group_size * STRIDE, -1)
        self.values = zeros(windows, CONTEXT_LENGTH, EMBEDDING_DIM)
        self.keys = zeros(windows, EMBEDDING_DIM, CONTEXT_LENGTH)
        self.own, self.queries, self.sums, self.attended = zeros(
            4, windows, STRIDE, EMBEDDING_DIM
        )
        self.attention = zeros(windows, STRIDE, CONTEXT_LENGTH)
        self.hidden = zeros(windows, STRIDE, HIDDEN_DIM)
        self.priors = zeros(num_classes)
        self.totals = zeros(windows, STRIDE)
        self.ones = copy_aligned(np.ones(windows * STRIDE, dtype))
        # Zeros for the ReLU: NumPy compares against an array faster than against a scalar.
        self.floor = zeros(group_size * STRIDE, HIDDEN_DIM)
        # Start offset of each position in the flattened `odds`.
        self.cells = np.arange(windows * STRIDE).reshape(windows, STRIDE) * num_classes
        # Buffers with non-overlapping lifetimes share memory.
        workspace = zeros(
            max(num_classes, HIDDEN_DIM, EMBEDDING_DIM, 2 * CONTEXT_LENGTH),
            windows * STRIDE,
        )
        self.from_own, self.odds, self.d_attended, self.d_scores = (
            workspace[:width].reshape(windows, STRIDE, width)
            for width in (HIDDEN_DIM, num_classes, EMBEDDING_DIM, CONTEXT_LENGTH)
        )
        self.d_means = workspace[CONTEXT_LENGTH : 2 * CONTEXT_LENGTH].reshape(
            self.d_scores.shape
        )
        self.query_back = zeros(EMBEDDING_DIM, EMBEDDING_DIM)
        self.output_back = zeros(num_classes, HIDDEN_DIM)
        self.hidden_back = zeros(2, HIDDEN_DIM, EMBEDDING_DIM)

    def forward(self, inputs: np.ndarray) -> None:
        weights = self.weights
        # Indices are always in bounds. "clip" avoids the copy of `out` made in the default mode.
        weights["embedding"].take(inputs, axis=0, mode="clip", out=self.values)
        self.keys[:], self.own[:] = self.values.mT, self.values[:, -STRIDE:]
        self._product(self.own, weights["query"], self.queries)
        _exp2_inplace(np.matmul(self.queries, self.keys, out=self.attention))
        self.attention *= (
            np.exp2(weights["distance_bias"]).take(_POSITION_BIAS_INDICES)
            * _CAUSAL_MASK
        )
        np.matmul(self.attention, self.values, out=self.attended)
        self.attended /= self._product(self.attention, _SUM_KEYS, self.sums)

        self._product(self.attended, weights["hidden"][_ATTENDED], self.hidden)
        self.hidden += self._product(self.own, weights["hidden"][_OWN], self.from_own)
        groups = self.hidden.reshape(self.grouped)
        np.maximum(groups, self.floor, out=groups)
        _exp2_inplace(self._product(self.hidden, weights["output"], self.odds))
        np.exp2(weights["output_bias"], out=self.priors)
        np.matmul(
            _flatten_leading_dims(self.odds), self.priors, out=self.totals.reshape(-1)
        )

    def back_through_output(
        self, targets: np.ndarray, loss_mask: np.ndarray
    ) -> Weights:
        """Return the output layer's gradients and store the gradient of its input in `hidden`."""
        errors, priors = self.odds, self.priors
        loss_weights = loss_mask.astype(errors.dtype) / int(np.count_nonzero(loss_mask))
        errors *= (loss_weights / self.totals)[..., None]
        target_indices = self.cells + targets
        target_weights = loss_weights / priors.take(targets)
        np.subtract.at(
            errors.reshape(-1), target_indices.ravel(), target_weights.ravel()
        )
        d_bias = self.ones @ _flatten_leading_dims(errors)
        d_output = self._outer_sums(self.hidden, errors)
        is_active = self.hidden > 0
        self.output_back[:] = (self.weights["output"] * priors).T
        self._product(errors, self.output_back, self.hidden)
        self.hidden *= is_active
        return {"output": d_output * priors, "output_bias": d_bias * priors}

    def back_through_attention(self, inputs: np.ndarray) -> Weights:
        """Return the gradients of the hidden, attention and embedding weights."""
        d_hidden, num_windows = self.hidden, len(inputs)
        d_halves = [
            self._outer_sums(half, d_hidden) for half in (self.own, self.attended)
        ]
        self.hidden_back[:] = (
            self.weights["hidden"].reshape(2, EMBEDDING_DIM, HIDDEN_DIM).mT
        )
        self.query_back[:] = self.weights["query"].T
        self._product(d_hidden, self.hidden_back[1], self.d_attended)
        d_weighted = np.divide(self.d_attended, self.sums, out=self.sums)

        d_scores = np.matmul(d_weighted, self.keys, out=self.d_scores)
        self.attended *= d_weighted
        d_scores -= self._product(self.attended, _SUM_FEATURES, self.d_means)
        d_scores *= self.attention
        d_scores *= math.log(2)
        d_biases = self.ones[:num_windows] @ d_scores.reshape(num_windows, -1)

        d_queries = np.matmul(d_scores, self.values, out=self.attended)
        d_query = self._outer_sums(self.own, d_queries)
        d_values = np.matmul(self.attention.mT, d_weighted, out=self.values)
        d_values += np.matmul(
            d_scores.mT, self.queries, out=self.keys.reshape(d_values.shape)
        )
        d_own = self._product(d_queries, self.query_back, self.queries)
        d_own += self._product(d_hidden, self.hidden_back[0], self.own)
        d_values[:, -STRIDE:] += d_own
        return {
            "embedding": scatter_add_rows(
                inputs, d_values, len(self.weights["embedding"])
            ),
            "query": d_query,
            "distance_bias": np.bincount(
                _POSITION_BIAS_INDICES.ravel(), d_biases
            ).astype(d_biases.dtype),
            "hidden": np.concatenate(d_halves),
        }

    def _product(
        self, array: np.ndarray, matrix: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        """Multiply each position's vector by `matrix`, writing the result to `out`."""
        np.matmul(array.reshape(self.grouped), matrix, out=out.reshape(self.grouped))
        return out

    def _outer_sums(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Sum the outer products of `left` and `right` over all positions."""
        return np.add.reduce(
            left.reshape(self.grouped).mT @ right.reshape(self.grouped)
        )


def _exp2_inplace(exponents: np.ndarray) -> np.ndarray:
    """Clip `exponents` and compute `2 ** exponents` in place."""
    if _HAS_VECTOR_POWERS or exponents.dtype != _EXP2_TABLE.dtype:
        return np.exp2(
            exponents.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=exponents), out=exponents
        )
    exponents += _MAX_EXPONENT
    exponents *= _STEPS_PER_BIT
    return _EXP2_TABLE.take(exponents.astype(np.intp), mode="clip", out=exponents)


def _flatten_leading_dims(array: np.ndarray) -> np.ndarray:
    return array.reshape(-1, array.shape[-1])
