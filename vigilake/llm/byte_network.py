"""A small convolutional network over raw bytes.

Each text is split into overlapping chunks that cover all of it. Each chunk goes through a convolution, max pooling
and a hidden layer to produce an embedding. The embeddings are mean- and max-pooled across chunks to predict one
probability per text. Input is one-hot, so each filter is implemented as one lookup table per offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vigilake.llm.batches import lengths_to_offsets

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_WIDTH = 4
NUM_FILTERS = 32
HIDDEN_UNITS = 16
PADDING_ID = 256
CHUNKS_PER_BATCH = 16


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of token IDs per chunk and the chunk count per text. An empty text is one chunk of padding."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = 1 + np.maximum(-((CHUNK_BYTES - lengths) // CHUNK_STRIDE), 0)
    # Reserve one extra stride per text, since its last chunk extends past the stride boundary.
    offsets = lengths_to_offsets(counts + 1)
    token_ids = np.full(offsets[-1] * CHUNK_STRIDE + CHUNK_BYTES, PADDING_ID, np.uint16)
    for text, start in zip(texts, (offsets * CHUNK_STRIDE).tolist()):
        token_ids[start : start + len(text)] = np.frombuffer(text, np.uint8)
    window_indices = np.delete(np.arange(offsets[-1]), offsets[1:] - 1)
    return (
        sliding_window_view(token_ids, CHUNK_BYTES)[::CHUNK_STRIDE][window_indices],
        counts,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class ByteNetwork(NamedTuple):
    """Network parameters; `filters` has shape (offset, token ID, filter)."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Randomly initialize a network with max-pooled activations near 0 and an output of 0.5 for every text."""
        return cls(
            rng.normal(-0.3, 0.25, (FILTER_WIDTH, PADDING_ID + 1, NUM_FILTERS)).astype(
                np.float32
            ),
            rng.normal(0, 2 / NUM_FILTERS**0.5, (NUM_FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(2 * HIDDEN_UNITS),
            np.zeros(1),
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of class 1 for each text."""
        chunks, counts = chunk_texts(texts)
        pooled = np.concatenate(
            [activations.max(axis=0) for activations in self._responses(chunks)]
        )
        return self._combine(pooled, counts)[-1]

    def gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean log loss with respect to each parameter."""
        chunks, counts = chunk_texts(texts)
        max_positions = np.concatenate(
            [activations.argmax(axis=0) for activations in self._responses(chunks)]
        )
        # Only the weights used at a filter's argmax position contribute to the output.
        weight_indices = [
            np.take_along_axis(chunks, max_positions + offset, axis=1).astype(np.intp)
            * NUM_FILTERS
            + np.arange(NUM_FILTERS)
            for offset in range(FILTER_WIDTH)
        ]
        pooled = sum(
            table.ravel()[indices]
            for table, indices in zip(self.filters, weight_indices)
        )
        embeddings, text_features, predictions = self._combine(pooled, counts)

        grad_logits = (predictions - labels) / len(texts)
        grad_mean, grad_max = np.split(np.outer(grad_logits, self.output), 2, axis=1)
        is_max = embeddings == np.repeat(
            text_features[:, HIDDEN_UNITS:], counts, axis=0
        )
        tie_counts = np.add.reduceat(
            is_max, lengths_to_offsets(counts)[:-1], dtype=np.int64
        )
        grad_embeddings = np.repeat(grad_mean / counts[:, None], counts, axis=0)
        grad_embeddings += is_max * np.repeat(grad_max / tie_counts, counts, axis=0)
        grad_preactivation = grad_embeddings * (1 - embeddings**2)
        grad_pooled = (grad_preactivation @ self.hidden.T).ravel()
        grad_filters = [
            np.bincount(indices.ravel(), grad_pooled, self.filters[0].size)
            for indices in weight_indices
        ]
        return ByteNetwork(
            np.reshape(grad_filters, self.filters.shape),
            pooled.T @ grad_preactivation,
            grad_preactivation.sum(axis=0),
            grad_logits @ text_features,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution activations of shape (position, chunk, filter), in batches that fit in the CPU cache."""
        num_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        for start in range(0, len(chunks), CHUNKS_PER_BATCH):
            token_ids = chunks[start : start + CHUNKS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            activations = self.filters[0].take(token_ids[:num_positions], axis=0)
            for offset in range(1, FILTER_WIDTH):
                activations += self.filters[offset].take(
                    token_ids[offset : offset + num_positions], axis=0
                )
            yield activations

    def _combine(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the chunk embeddings, and the pooled features and predicted probability for each text."""
        offsets = lengths_to_offsets(counts)[:-1]
        embeddings = np.tanh(pooled @ self.hidden + self.hidden_bias)
        means = np.add.reduceat(embeddings, offsets) / counts[:, None]
        text_features = np.hstack([means, np.maximum.reduceat(embeddings, offsets)])
        return (
            embeddings,
            text_features,
            _sigmoid(text_features @ self.output + self.output_bias),
        )


def fit_network(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int,
    seed: int,
    samples_per_class: int = 8,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train with Adam on class-balanced batches, then add the prior log odds to the output bias."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1) if all(map(len, class_indices)) else ():
        batch = np.concatenate(
            [rng.choice(indices, samples_per_class) for indices in class_indices]
        )
        gradients = network.gradients([texts[index] for index in batch], labels[batch])
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network._replace(
        output_bias=network.output_bias
        + np.log((len(class_indices[1]) + 1) / (len(class_indices[0]) + 1))
    )
