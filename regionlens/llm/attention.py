"""A small causal self-attention language model over subword ids, in NumPy.

A single head with learned relative position biases attends to the earlier tokens in a window, and
a feed-forward layer predicts the class of the next token. A token's probability within its class
is its relative frequency in the training texts. This class-based factorization (Goodman, 2001)
gives a normalized distribution over the vocabulary at the cost of a softmax over a few dozen
classes.

A batch consists of segments of consecutive windows, which share their embeddings. Activations
have one row per position, so each layer is one matrix product and each window is contiguous in
memory. Only the class odds have one column per position. Scores and logits are in base 2.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from regionlens.llm.adam import Weights, init_layer_weights, sum_gradients_by_row
from regionlens.llm.exponentials import scaled_exp2_inplace

UNSEEN_COUNT = 0.1
WINDOWS_PER_SEGMENT = 8
SEGMENTS_PER_BATCH = 32
LN2 = math.log(2)


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions and sliding-window settings.

    Windows of ``window`` tokens start every ``stride`` tokens and predict their last ``stride``
    tokens, so each token is predicted once, with more than ``window - stride`` tokens of context.
    """

    window: int = 32
    stride: int = 16
    width: int = 16
    hidden: int = 32
    classes: int = 48

    def __post_init__(self) -> None:
        if self.window % self.stride or self.classes < 3:
            raise ValueError(
                "a window must be a multiple of its stride, and classes 3 or more"
            )


class Segments(NamedTuple):
    """One row of token ids per segment, and the index of the window in which each text starts."""

    rows: np.ndarray
    starts: np.ndarray


class _Activations(NamedTuple):
    """Forward-pass activations. ``scale`` normalizes each position's ``attention`` to sum to 1."""

    own: np.ndarray
    queries: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    scale: np.ndarray
    features: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


class AttentionModel:
    """Attention language model, initialized to the unigram distribution of ``counts``.

    The last id in ``counts`` is the end-of-text token. ``token_types`` are 0 or 1 and split tokens
    into separate classes, such as word-initial and continuation tokens.
    """

    def __init__(
        self,
        counts: np.ndarray,
        token_types: np.ndarray,
        shape: ModelShape = ModelShape(),
        seed: int = 0,
    ):
        self.shape = shape
        self._end = len(counts) - 1
        self._pad = len(counts)
        smoothed = counts + UNSEEN_COUNT
        classes = _build_frequency_classes(counts, token_types, shape.classes)
        class_totals = np.bincount(classes, smoothed)
        self._classes = np.append(classes, 0)
        self._log_shares = np.append(np.log(smoothed / class_totals[classes]), 0)

        self._overlap = shape.window - shape.stride
        self._places = WINDOWS_PER_SEGMENT * shape.stride
        distances = np.arange(self._overlap, shape.window)[:, None] - np.arange(
            shape.window
        )
        self._visible = (distances >= 0).astype(np.float32)
        self._distances = distances.clip(0)

        rng = np.random.default_rng(seed)
        width = shape.width
        self.weights: Weights = {
            "embedding": rng.normal(0, 0.3, (self._pad + 1, width)).astype(np.float32),
            "query": init_layer_weights(rng, width, width),
            "position": -np.log2(
                1 + abs(np.arange(shape.window, dtype=np.float32) - 1)
            ),
            "hidden": init_layer_weights(rng, 2 * width, shape.hidden),
            "output": np.zeros((len(class_totals), shape.hidden), np.float32),
            "bias": np.log2(class_totals / class_totals.sum()).astype(np.float32),
        }

    def stretches(self, texts: Sequence[np.ndarray]) -> Segments:
        """Pack texts and their end-of-text tokens into segments of overlapping windows.

        Padding prevents attention across text boundaries.
        """
        stride = self.shape.stride
        left_pad = self._overlap + 1
        counts = np.array([-(-(len(ids) + 1 + left_pad) // stride) for ids in texts])
        starts = np.cumsum(counts) - counts
        num_segments = -(-counts.sum() // WINDOWS_PER_SEGMENT)
        stream = np.full(left_pad + num_segments * self._places, self._pad, np.intp)
        for start, ids in zip((left_pad + stride * starts).tolist(), texts):
            stream[start : start + len(ids)], stream[start + len(ids)] = ids, self._end
        return Segments(
            sliding_window_view(stream, left_pad + self._places)[:: self._places],
            starts,
        )

    def log10_probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text token."""
        segments = self.stretches(texts)
        prior = np.exp2(self.weights["bias"])
        window_sums = []
        for offset in range(0, len(segments.rows), SEGMENTS_PER_BATCH):
            batch = segments.rows[offset : offset + SEGMENTS_PER_BATCH]
            odds = self._forward(batch).odds
            targets = batch[:, -self._places :].ravel()
            classes = self._classes[targets]
            class_probs = (
                odds.take(_flat_indices(classes)) * prior[classes] / (prior @ odds)
            )
            log_probs = (np.log(class_probs) + self._log_shares[targets]) * (
                targets != self._pad
            )
            window_sums.append(log_probs.reshape(-1, self.shape.stride).sum(axis=1))
        return np.add.reduceat(np.concatenate(window_sums), segments.starts) / np.log(
            10
        )

    def gradients(self, batch: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean loss per position, and the embedding gradient's ids."""
        weights, width = self.weights, self.shape.width
        inputs, queries, keys, attention, scale, features, hidden, odds = self._forward(
            batch
        )
        targets = batch[:, -self._places :].ravel()
        prior = np.exp2(weights["bias"])
        classes = self._classes[targets]
        loss_weights = (targets != self._pad) * np.float32(LN2 / targets.size)
        # Logit gradients divided by the prior, which is cheaper to apply to the weights instead.
        errors = np.multiply(odds, loss_weights / (prior @ odds), out=odds)
        errors.ravel()[_flat_indices(classes)] -= loss_weights / prior[classes]
        d_output = errors @ hidden
        d_bias = errors @ np.ones(len(targets), errors.dtype)
        d_hidden = errors.T @ (weights["output"] * prior[:, None])
        d_hidden *= hidden > 0
        d_hidden_weights = features.T @ d_hidden

        d_inputs = d_hidden @ weights["hidden"][:width].T
        d_context = d_hidden @ weights["hidden"][width:].T
        d_context *= scale
        d_scores = self._windows(d_context) @ keys.mT
        d_scores -= self._windows(np.einsum("pu,pu->p", d_context, features[:, width:]))
        d_scores *= attention
        d_queries = (d_scores @ keys).reshape(inputs.shape)
        d_inputs += d_queries @ (LN2 * weights["query"].T)
        d_keys = attention.mT @ self._windows(d_context)
        d_keys += d_scores.mT @ (LN2 * queries)

        ids, d_embedding = sum_gradients_by_row(
            batch[:, :-1].ravel(), self._by_token(d_inputs, d_keys)
        )
        d_position = np.bincount(
            self._distances.ravel(), d_scores.sum(axis=(0, 1)).ravel()
        )
        gradients = {
            "embedding": d_embedding,
            "query": LN2 * (inputs.T @ d_queries),
            "position": LN2 * d_position.astype(np.float32),
            "hidden": d_hidden_weights,
            "output": d_output * prior[:, None],
            "bias": d_bias * prior,
        }
        return gradients, ids

    def _forward(self, batch: np.ndarray) -> _Activations:
        """Run the forward pass on a batch of segments.

        With a single head, the key and value projections fold into the query and hidden weights.
        """
        weights, shape = self.weights, self.shape
        embedded = weights["embedding"].take(batch[:, :-1], axis=0)
        inputs = embedded[:, self._overlap :].reshape(-1, shape.width)
        segment_stride, position_stride, unit_stride = embedded.strides
        key_shape = (len(batch), WINDOWS_PER_SEGMENT, shape.window, shape.width)
        key_strides = (
            segment_stride,
            shape.stride * position_stride,
            position_stride,
            unit_stride,
        )
        keys = np.ndarray(key_shape, embedded.dtype, embedded, strides=key_strides)
        queries = self._windows(inputs @ weights["query"])
        attention = scaled_exp2_inplace(queries @ keys.mT)
        attention *= np.exp2(weights["position"])[self._distances] * self._visible
        scale = 1 / (
            attention.reshape(len(inputs), -1)
            @ np.ones((shape.window, 1), inputs.dtype)
        )

        features = np.empty((len(inputs), 2 * shape.width), inputs.dtype)
        features[:, : shape.width] = inputs
        np.multiply(
            (attention @ keys).reshape(inputs.shape),
            scale,
            out=features[:, shape.width :],
        )
        hidden = features @ weights["hidden"]
        hidden.clip(0, np.inf, out=hidden)
        odds = scaled_exp2_inplace(weights["output"] @ hidden.T)
        return _Activations(
            inputs, queries, keys, attention, scale, features, hidden, odds
        )

    def _by_token(self, d_inputs: np.ndarray, d_keys: np.ndarray) -> np.ndarray:
        """Sum each token's embedding gradient over its position and all windows containing it."""
        (num_segments, *_, width), stride = d_keys.shape, self.shape.stride
        d_predicted = self._windows(d_inputs) + d_keys[:, :, self._overlap :]
        d_embedded = np.zeros(
            (num_segments, self._overlap + self._places, width), d_inputs.dtype
        )
        d_embedded[:, self._overlap :] = d_predicted.reshape(num_segments, -1, width)
        for start in range(0, self._overlap, stride):
            shifted = d_embedded[:, start : start + self._places].reshape(
                d_predicted.shape
            )
            shifted += d_keys[:, :, start : start + stride]
        return d_embedded.reshape(-1, width)

    def _windows(self, activations: np.ndarray) -> np.ndarray:
        """Reshape per-position rows to (segment, window, position within the stride, unit)."""
        num_segments = len(activations) // self._places
        return activations.reshape(
            num_segments, WINDOWS_PER_SEGMENT, self.shape.stride, -1
        )


def _flat_indices(units: np.ndarray) -> np.ndarray:
    """Return flat indices that select one unit per position from a (unit, position) array."""
    return units * len(units) + np.arange(len(units))


def _build_frequency_classes(
    counts: np.ndarray, token_types: np.ndarray, max_classes: int
) -> np.ndarray:
    """Bin each token type into classes of similar total count. End-of-text gets its own class."""
    classes = np.empty(len(counts), np.intp)
    classes_per_type = (max_classes - 1) // 2
    for token_type in (0, 1):
        tokens = np.flatnonzero(token_types == token_type)
        tokens = tokens[np.argsort(-counts[tokens], kind="stable")]
        quantiles = (np.cumsum(counts[tokens]) - counts[tokens]) / (
            counts[tokens].sum() + 1
        )
        classes[tokens] = token_type * classes_per_type + (
            quantiles * classes_per_type
        ).astype(np.intp)
    classes[-1] = max_classes
    return np.unique(classes, return_inverse=True)[1]
