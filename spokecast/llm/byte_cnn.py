"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. Bytes are embedded, convolved and max-pooled within
each chunk. The activations are then pooled across chunks by max, which detects a defect anywhere
in the text, and by mean, which reflects how much of the text is varied prose. A head with one
hidden layer maps the pooled features to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from spokecast.llm import arrays
from spokecast.llm.classifier_chain import sigmoid

CHUNK, STRIDE = 120, 104
_EMBEDDING = 8
_WIDTH = 4
_FILTERS = 32
_HIDDEN = 16
_PADDING = 256
_CHUNKS_PER_BATCH = 128

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Chunks:
    """Chunked texts: the byte buffer, each chunk's offset and text length, and chunks per text."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Chunks:
        """Chunk each text, aligning the last chunk with its end. An empty text has one chunk."""
        data, offsets = arrays.text_bytes(texts)
        sizes = np.diff(offsets)
        last_starts = np.maximum(sizes - CHUNK, 0)
        counts = -(-last_starts // STRIDE) + 1
        rows = arrays.sizes_to_row_indices(counts)
        relative_starts = np.minimum(
            STRIDE * arrays.ranges(np.zeros_like(counts), counts), last_starts[rows]
        )
        return cls(
            np.pad(data, (0, CHUNK)),
            offsets[rows] + relative_starts,
            sizes[rows],
            counts,
        )

    def symbols(self, batch: slice) -> np.ndarray:
        """Return the byte tokens of a batch, one row per chunk, with short texts padded."""
        tokens = sliding_window_view(self.data, CHUNK)[self.starts[batch]].astype(
            np.intp
        )
        return np.where(np.arange(CHUNK) < self.sizes[batch, None], tokens, _PADDING)

    def runs(self) -> list[slice]:
        """Return slices that group chunks into batches whose activations fit in the CPU cache."""
        batch_starts = range(0, len(self.starts), _CHUNKS_PER_BATCH)
        return [slice(start, start + _CHUNKS_PER_BATCH) for start in batch_starts]


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise random weights with a zeroed output layer, so every text scores 0.5."""
    weights = {
        "embedding": rng.normal(0, 0.5, (_PADDING + 1, _EMBEDDING)),
        "filters": rng.normal(
            0, (_WIDTH * _EMBEDDING) ** -0.5, (_WIDTH * _EMBEDDING, _FILTERS)
        ),
        "filter_bias": np.full(_FILTERS, -1.0),
        "hidden": rng.normal(0, _FILTERS**-0.5, (2 * _FILTERS, _HIDDEN)),
        "hidden_bias": np.zeros(_HIDDEN),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def predict(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Return the positive-class probability for each text."""
    chunks = Chunks.of(texts)
    chunk_maxima = [
        _convolve(weights, chunks.symbols(batch)).max(axis=0) for batch in chunks.runs()
    ]
    return _forward_head(weights, np.concatenate(chunk_maxima), chunks.counts)[-1]


def train(
    texts: pa.Array, labels: np.ndarray, steps: int, batch_size: int = 32, seed: int = 0
) -> Weights:
    """Train all layers with Adam on shuffled batches of texts, with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    if not len(texts):
        return weights
    epochs = -(-steps * batch_size // len(texts))
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        batch = order[(step - 1) * batch_size : step * batch_size]
        step_size = (
            0.01 * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            weights, texts.take(batch), labels[batch]
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-7)
            )
    return weights


def compute_gradients(weights: Weights, texts: pa.Array, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean log loss by backpropagation."""
    chunks = Chunks.of(texts)
    chunk_maxima = []
    max_positions = []
    for batch in chunks.runs():
        feature_maps = _convolve(weights, chunks.symbols(batch))
        chunk_maxima.append(feature_maps.max(axis=0))
        max_positions.append((feature_maps == chunk_maxima[-1]).argmax(axis=0))
    activations, pooled, hidden, probs = _forward_head(
        weights, np.concatenate(chunk_maxima), chunks.counts
    )

    grad_output = ((probs - labels) / len(texts)).astype(hidden.dtype)
    grad_hidden = np.outer(grad_output, weights["output"]) * (1 - hidden**2)
    grad_max, grad_mean = np.split(grad_hidden @ weights["hidden"].T, 2, axis=1)
    rows = arrays.sizes_to_row_indices(chunks.counts)
    offsets = arrays.sizes_to_offsets(chunks.counts)[:-1]
    is_max = activations == pooled[rows, :_FILTERS]
    grad_activations = is_max * (grad_max / np.add.reduceat(is_max, offsets))[rows]
    grad_activations = (
        grad_activations + (grad_mean / chunks.counts[:, None])[rows]
    ).astype(hidden.dtype)

    # Only bytes in a filter's argmax window get a gradient. Sum it by filter, position and byte.
    grad_by_token = np.zeros(_FILTERS * _WIDTH * (_PADDING + 1))
    bin_offsets = np.arange(_FILTERS * _WIDTH) * (_PADDING + 1)
    for batch, positions in zip(chunks.runs(), max_positions, strict=True):
        window_indices = (positions[:, :, None] + np.arange(_WIDTH)).reshape(
            len(positions), -1
        )
        tokens = np.take_along_axis(chunks.symbols(batch), window_indices, axis=1)
        contributions = np.repeat(grad_activations[batch].ravel(), _WIDTH)
        grad_by_token += np.bincount(
            (bin_offsets + tokens).ravel(), contributions, len(grad_by_token)
        )
    grad_by_token = grad_by_token.reshape(_FILTERS * _WIDTH, -1)
    return {
        "embedding": grad_by_token.T @ weights["filters"].T.reshape(-1, _EMBEDDING),
        "filters": (grad_by_token @ weights["embedding"]).reshape(_FILTERS, -1).T,
        "filter_bias": grad_activations.sum(axis=0),
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": hidden.T @ grad_output,
        "output_bias": grad_output.sum(keepdims=True),
    }


def _convolve(weights: Weights, tokens: np.ndarray) -> np.ndarray:
    """Embed and convolve the tokens. The result has shape (positions, chunks, filters)."""
    embedded = weights["embedding"].take(tokens, axis=0).reshape(len(tokens), -1)
    windows = sliding_window_view(embedded, _WIDTH * _EMBEDDING, axis=1)[
        :, ::_EMBEDDING
    ]
    return windows.transpose(1, 0, 2) @ weights["filters"]


def _forward_head(
    weights: Weights, chunk_maxima: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the chunk activations, pooled features, hidden activations and probabilities."""
    activations = chunk_maxima + weights["filter_bias"]
    offsets = arrays.sizes_to_offsets(counts)[:-1]
    means = np.add.reduceat(activations, offsets, dtype=float) / counts[:, None]
    pooled = np.hstack([np.maximum.reduceat(activations, offsets), means])
    hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
    return (
        activations,
        pooled,
        hidden,
        sigmoid(hidden @ weights["output"] + weights["output_bias"]),
    )
