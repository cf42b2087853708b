"""A small byte-level convolutional text classifier and its training loop, implemented in numpy.

Each text is split into chunks that overlap by the filter width minus one, so every byte window falls in exactly one
chunk. Learned filters are convolved over the byte embeddings and max-pooled per chunk. The chunks are then aggregated
into each filter's mean, its maximum, and the number of chunks that reach that maximum. The count detects repetition:
no filter is wide enough to span a repeated line, but repeated lines produce the same peak activations. A single
hidden layer maps these features to a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from campaignmart.llm.arrays import lengths_to_offsets

Weights = dict[str, np.ndarray]

CHUNK = 128
WIDTH = 8
EMBEDDING = 8
FILTERS = 32
HIDDEN = 32

_PADDING = 256
_CHUNKS_PER_BATCH = 16
_PEAK_TOLERANCE = 1e-4
# Decay rates for Adam's first and second moment estimates (Kingma and Ba, 2015).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


def initial_weights(seed: int, positive_rate: float = 0.5) -> Weights:
    """Initialize random weights, with an output layer that predicts `positive_rate` for every text."""
    rng = np.random.default_rng(seed)
    num_features = 2 * FILTERS + 2
    return {
        "embedding": rng.normal(0, 0.5, (_PADDING + 1, EMBEDDING)),
        "filters": rng.normal(
            0, (WIDTH * EMBEDDING) ** -0.5, (WIDTH, EMBEDDING, FILTERS)
        ),
        "hidden": rng.normal(0, num_features**-0.5, (num_features, HIDDEN)),
        "hidden_bias": np.zeros(HIDDEN),
        "output": np.zeros(HIDDEN),
        "output_bias": np.array([np.log(positive_rate / (1 - positive_rate))]),
    }


class ForwardPass:
    """Computes `probabilities` for a batch of texts and caches the activations needed for backpropagation."""

    def __init__(
        self, weights: Weights, texts: Sequence[bytes], training: bool = False
    ):
        self._weights = weights
        chunks_per_text = [_chunks(text) for text in texts]
        self._counts = np.array([len(chunks) for chunks in chunks_per_text])
        self._chunks = np.concatenate(chunks_per_text)
        pooled, self._peak_places = self._convolve(training)

        starts = lengths_to_offsets(self._counts)[:-1]
        means = np.add.reduceat(pooled, starts) / self._counts[:, None]
        peaks = np.maximum.reduceat(pooled, starts)
        self._at_peak = (
            pooled >= np.repeat(peaks, self._counts, axis=0) - _PEAK_TOLERANCE
        )
        self._peak_counts = np.add.reduceat(self._at_peak, starts, dtype=np.int64)
        repetition_score = np.log2(self._peak_counts).mean(axis=1)
        self._features = np.column_stack(
            [means - 1, peaks - 1, 2 * repetition_score, np.log(self._counts) - 2]
        )
        self._hidden = np.tanh(
            self._features @ weights["hidden"] + weights["hidden_bias"]
        )
        self.probabilities = 0.5 + 0.5 * np.tanh(
            (self._hidden @ weights["output"] + weights["output_bias"]) / 2
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean cross-entropy loss, treating chunk and peak counts as constants."""
        weights = self._weights
        grad_output = (self.probabilities - labels) / len(labels)
        grad_hidden = np.outer(grad_output, weights["output"]) * (1 - self._hidden**2)
        grad_features = grad_hidden @ weights["hidden"].T
        grad_means = grad_features[:, :FILTERS] / self._counts[:, None]
        grad_peaks = grad_features[:, FILTERS : 2 * FILTERS] / self._peak_counts
        grad_pooled = np.repeat(grad_means, self._counts, axis=0)
        grad_pooled += np.repeat(grad_peaks, self._counts, axis=0) * self._at_peak

        # Only each filter's argmax window in a chunk receives a gradient. Accumulate by position, byte and filter.
        grad_bytes = np.empty((WIDTH, _PADDING + 1, FILTERS))
        for pos in range(WIDTH):
            bins = np.take_along_axis(
                self._chunks, self._peak_places + pos, axis=1
            ) * FILTERS + np.arange(FILTERS)
            grad_bytes[pos] = np.bincount(
                bins.ravel(), grad_pooled.ravel(), grad_bytes[pos].size
            ).reshape(-1, FILTERS)
        return {
            "embedding": np.einsum("pbf,pef->be", grad_bytes, weights["filters"]),
            "filters": weights["embedding"].T @ grad_bytes,
            "hidden": self._features.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_output @ self._hidden,
            "output_bias": grad_output.sum(keepdims=True),
        }

    def _convolve(self, training: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Convolve chunks in batches. Return each filter's max activation per chunk and, if training, its position."""
        embedding = self._weights["embedding"].astype(np.float32)
        filters = self._weights["filters"].astype(np.float32).reshape(-1, FILTERS)
        pooled = np.empty((len(self._chunks), FILTERS))
        peak_positions = np.empty(pooled.shape, np.intp) if training else None
        for start in range(0, len(self._chunks), _CHUNKS_PER_BATCH):
            batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
            embedded = embedding.take(self._chunks[batch_slice], axis=0).reshape(
                -1, (CHUNK + WIDTH - 1) * EMBEDDING
            )
            windows = sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[
                :, ::EMBEDDING
            ].swapaxes(0, 1)
            # Matrix multiplications this small run single-threaded, avoiding BLAS thread contention on a busy machine.
            activations = (
                windows.copy().reshape(-1, CHUNK, WIDTH * EMBEDDING) @ filters
            ).reshape(CHUNK, -1, FILTERS)
            pooled[batch_slice] = activations.max(axis=0)
            if training:
                peak_positions[batch_slice] = activations.argmax(axis=0)
        return pooled, peak_positions


def _chunks(text: bytes) -> np.ndarray:
    """Split text into overlapping chunks of `CHUNK + WIDTH - 1` tokens. Empty text yields one chunk of padding."""
    num_chunks = max(-(-len(text) // CHUNK), 1)
    tokens = np.full(num_chunks * CHUNK + WIDTH - 1, _PADDING, np.int16)
    tokens[: len(text)] = np.frombuffer(text, np.uint8)
    return sliding_window_view(tokens, CHUNK + WIDTH - 1)[::CHUNK]


@dataclass(frozen=True)
class TrainingSchedule:
    """Hyperparameters for Adam: `steps` random mini-batches of full texts, with linear learning rate decay to zero."""

    steps: int = 400
    batch_size: int = 24
    learning_rate: float = 0.01
    seed: int = 0


def train(
    texts: Sequence[bytes], labels: np.ndarray, schedule: TrainingSchedule
) -> Weights:
    """Fit all weights to binary labels. If either class is missing, the model predicts the smoothed positive rate."""
    weights = initial_weights(schedule.seed, (labels.sum() + 1) / (len(labels) + 2))
    if len(set(labels.tolist())) < 2:
        return weights
    rng = np.random.default_rng(schedule.seed)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, schedule.steps + 1):
        indices = rng.choice(
            len(texts), min(schedule.batch_size, len(texts)), replace=False
        )
        gradients = ForwardPass(
            weights, [texts[i] for i in indices], training=True
        ).gradients(labels[indices])
        learning_rate = schedule.learning_rate * (1 - (step - 1) / schedule.steps)
        for name, gradient in gradients.items():
            first_moments[name] = (
                _MEAN_DECAY * first_moments[name] + (1 - _MEAN_DECAY) * gradient
            )
            second_moments[name] = (
                _SQUARE_DECAY * second_moments[name] + (1 - _SQUARE_DECAY) * gradient**2
            )
            denominator = (
                np.sqrt(second_moments[name] / (1 - _SQUARE_DECAY**step)) + 1e-8
            )
            weights[name] -= (
                learning_rate
                * first_moments[name]
                / (1 - _MEAN_DECAY**step)
                / denominator
            )
    return weights
