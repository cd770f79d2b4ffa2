"""A convolutional classifier for fixed-length byte windows, based on Kim (2014).

The network consists of a byte embedding, convolution filters of several widths, global max pooling
and a softmax output layer. All filters are stored as columns of one matrix, with the narrower ones
zero-padded, so the convolution is a single matrix multiplication.
"""

import numpy as np

from tallymill.llm.optimizer import Adam, Weights, scatter_add_rows

PAD_ID = 256
FILTER_WIDTHS = (2, 3, 5)
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap just enough for the widest filter to cover every position in a text.
STRIDE = 128
WINDOW_SIZE = STRIDE + MAX_FILTER_WIDTH - 1

_EMBEDDING_DIM = 8
_FILTERS_PER_WIDTH = 16
_FILTER_MASK = np.repeat(np.arange(MAX_FILTER_WIDTH), _EMBEDDING_DIM)[
    :, None
] < np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
# Small enough for a batch's activations to fit in the CPU cache.
_BATCH_SIZE = 32


def init_weights(classes: int, rng: np.random.Generator) -> Weights:
    weights = {
        "embedding": rng.normal(0, 0.5, (PAD_ID + 1, _EMBEDDING_DIM)),
        "filters": rng.normal(0, 1, _FILTER_MASK.shape)
        * _FILTER_MASK
        / np.sqrt(_FILTER_MASK.sum(0)),
        "filter_bias": np.zeros(_FILTER_MASK.shape[1]),
        "output": rng.normal(0, 0.05, (_FILTER_MASK.shape[1], classes)),
        "output_bias": np.zeros(classes),
    }
    return {name: array.astype(np.float32) for name, array in weights.items()}


def predict_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return one row of class probabilities per window."""
    pooled = np.empty((len(windows), _FILTER_MASK.shape[1]), weights["filters"].dtype)
    for start in range(0, len(windows), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        pooled[batch] = _convolve(weights, windows[batch])[1].max(0)
    return _classify(weights, pooled)[1]


def gradients(weights: Weights, windows: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy loss."""
    patches, activations = _convolve(weights, windows)
    max_indices = activations.argmax(0)[None]
    features, d_logits = _classify(
        weights, np.take_along_axis(activations, max_indices, 0)[0]
    )
    d_logits[np.arange(len(labels)), labels] -= 1
    d_logits /= len(labels)

    d_pooled = (d_logits @ weights["output"].T) * (features > 0)
    d_activations = np.zeros_like(activations)
    np.put_along_axis(d_activations, max_indices, d_pooled[None], 0)
    d_activations = d_activations.reshape(len(patches), -1)
    d_patches = (d_activations @ weights["filters"].T).reshape(
        STRIDE, len(windows), MAX_FILTER_WIDTH, -1
    )
    d_embedded = np.zeros((WINDOW_SIZE, len(windows), _EMBEDDING_DIM), patches.dtype)
    for offset in range(MAX_FILTER_WIDTH):
        d_embedded[offset : offset + STRIDE] += d_patches[:, :, offset]
    return {
        "embedding": scatter_add_rows(windows.T, d_embedded, PAD_ID + 1),
        "filters": (patches.T @ d_activations) * _FILTER_MASK,
        "filter_bias": d_pooled.sum(0),
        "output": features.T @ d_logits,
        "output_bias": d_logits.sum(0),
    }


def fit(windows: np.ndarray, labels: np.ndarray, steps: int, seed: int) -> Weights:
    """Train on class-balanced batches, truncating about half the windows to mimic short texts."""
    rng = np.random.default_rng(seed)
    indices_by_class = np.argsort(labels, kind="stable")
    counts = np.bincount(labels)
    weights = init_weights(len(counts), rng)
    optimizer = Adam(weights)
    for step in range(steps):
        classes = rng.integers(len(counts), size=_BATCH_SIZE)
        batch = windows[
            indices_by_class[
                counts.cumsum()[classes] - 1 - rng.integers(counts[classes])
            ]
        ]
        batch[
            np.arange(WINDOW_SIZE) >= rng.integers(4, 2 * WINDOW_SIZE, (_BATCH_SIZE, 1))
        ] = PAD_ID
        optimizer.step(gradients(weights, batch, classes), 0.02 * (1 - step / steps))
    return weights


def _convolve(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the input patches and the activations of shape (position, window, filter)."""
    embedded = weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
    sliding_view = np.lib.stride_tricks.sliding_window_view(
        embedded, len(_FILTER_MASK), axis=1
    )
    patches = (
        sliding_view[:, ::_EMBEDDING_DIM]
        .transpose(1, 0, 2)
        .reshape(-1, len(_FILTER_MASK))
    )
    return patches, (patches @ weights["filters"]).reshape(STRIDE, len(windows), -1)


def _classify(weights: Weights, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(pooled + weights["filter_bias"], 0)
    logits = features @ weights["output"] + weights["output_bias"]
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return features, exp_logits / exp_logits.sum(1, keepdims=True)
