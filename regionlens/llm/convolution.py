"""A byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D
convolution, global max pooling and a hidden layer. The length-weighted mean of the hidden
activations over all chunks feeds a sigmoid output. This lets the network capture both the patterns
that occur in a text and how much they vary between chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from regionlens.llm.adam import Adam, Weights, init_layer_weights, sum_gradients_by_row

CHUNK, OVERLAP = 128, 8
PAD = 0xFF
EMBEDDING, WIDTH, FILTERS, HIDDEN = 8, 5, 32, 32
CHUNKS_PER_BATCH = 48

TEXTS_PER_STEP, CHUNKS_PER_TEXT = 32, 6
LEARNING_RATE = 0.01


class Chunks(NamedTuple):
    """Rows of ``CHUNK`` bytes and the number of rows per text, in input order."""

    rows: np.ndarray
    counts: np.ndarray


def split_into_chunks(texts: Sequence[bytes]) -> Chunks:
    """Split texts into overlapping chunks so every ``WIDTH``-byte window falls within a chunk.

    An empty text produces a single chunk of padding.
    """
    stride, pad = CHUNK - OVERLAP, bytes([PAD])
    counts = [-(-(len(text) + OVERLAP) // stride) for text in texts]
    padded = [
        (pad * OVERLAP + text).ljust(n * stride, pad) for text, n in zip(texts, counts)
    ]
    data = np.frombuffer(b"".join([*padded, pad * OVERLAP]), np.uint8)
    return Chunks(sliding_window_view(data, CHUNK)[::stride], np.array(counts))


class ByteNetwork:
    """A byte-level CNN classifier. Predicts 0.5 for every text until trained."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {
            "embedding": rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            "filters": init_layer_weights(rng, WIDTH * EMBEDDING, FILTERS),
            "hidden": init_layer_weights(rng, FILTERS + 2, HIDDEN),
            "output": np.zeros(HIDDEN, np.float32),
            "bias": np.zeros(1, np.float32),
        }

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its bytes."""
        chunks = split_into_chunks(texts)
        pooled = np.empty((len(chunks.rows), FILTERS), self.weights["filters"].dtype)
        for start in range(0, len(pooled), CHUNKS_PER_BATCH):
            batch = slice(start, start + CHUNKS_PER_BATCH)
            activations = self._windows(chunks.rows[batch]) @ self.weights["filters"]
            activations.max(axis=0, out=pooled[batch])
        return self._combine(pooled, chunks)[-1]

    def fit(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
    ) -> None:
        """Train on pre-chunked texts, sampling a class-balanced batch at each step."""
        rng = np.random.default_rng(seed)
        optimizer = Adam(self.weights)
        classes = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        for step in range(steps if classes else 0):
            batch = np.concatenate(
                [rng.choice(idx, TEXTS_PER_STEP // 2) for idx in classes]
            )
            samples = [rng.permutation(texts[i])[:CHUNKS_PER_TEXT] for i in batch]
            chunks = Chunks(np.concatenate(samples), np.array(list(map(len, samples))))
            learning_rate = LEARNING_RATE * (1 - step / steps)
            optimizer.step(self.gradients(chunks, labels[batch]), learning_rate)

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss.

        Max pooling backpropagates only through each filter's argmax position in a chunk.
        """
        weights = self.weights
        windows = self._windows(chunks.rows)
        max_idx = (windows @ weights["filters"]).argmax(axis=0)
        chunk_idx = np.arange(len(max_idx))[:, None]
        max_windows = windows[max_idx, chunk_idx]
        pooled = np.einsum("cfi,if->cf", max_windows, weights["filters"])
        inputs, hidden, chunk_weights, mean_hidden, probabilities = self._combine(
            pooled, chunks
        )

        d_logit = ((probabilities - labels) / len(labels)).astype(np.float32)
        d_chunk = np.repeat(d_logit, chunks.counts) * chunk_weights
        d_hidden = np.outer(d_chunk, weights["output"]) * (hidden > 0)
        d_pooled = d_hidden @ weights["hidden"][:FILTERS].T
        d_max_windows = d_pooled[:, :, None] * weights["filters"].T
        byte_ids = sliding_window_view(chunks.rows, WIDTH, axis=1)[chunk_idx, max_idx]
        rows, d_rows = sum_gradients_by_row(
            byte_ids.ravel(), d_max_windows.reshape(-1, EMBEDDING)
        )
        d_embedding = np.zeros_like(weights["embedding"])
        d_embedding[rows] = d_rows
        return {
            "embedding": d_embedding,
            "filters": np.einsum("cfi,cf->if", max_windows, d_pooled),
            "hidden": inputs.T @ d_hidden,
            "output": d_logit @ mean_hidden,
            "bias": d_logit.sum(keepdims=True),
        }

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        """Return a sliding-window view of the embedded bytes, indexed by position, then chunk."""
        embedded = self.weights["embedding"].take(rows, axis=0).reshape(len(rows), -1)
        windows = sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[
            :, ::EMBEDDING
        ]
        return windows.transpose(1, 0, 2)

    def _combine(self, pooled: np.ndarray, chunks: Chunks) -> tuple[np.ndarray, ...]:
        """Run the layers after pooling. Return the intermediate values, then the probabilities."""
        starts = np.cumsum(chunks.counts) - chunks.counts
        fill_ratio = (
            (1 + np.count_nonzero(chunks.rows != PAD, axis=1)) / CHUNK
        ).astype(np.float32)
        chunk_weights = fill_ratio / np.repeat(
            np.add.reduceat(fill_ratio, starts), chunks.counts
        )
        # Short chunks have lower maxima by chance, so include the chunk length as a feature.
        inputs = np.column_stack(
            [pooled - 1, np.log(fill_ratio), np.ones_like(fill_ratio)]
        )
        hidden = np.maximum(inputs @ self.weights["hidden"], 0)
        mean_hidden = np.add.reduceat(hidden * chunk_weights[:, None], starts)
        logits = (mean_hidden @ self.weights["output"] + self.weights["bias"]).astype(
            np.float64
        )
        return (
            inputs,
            hidden,
            chunk_weights,
            mean_hidden,
            np.exp(-np.logaddexp(0, -logits)),
        )
