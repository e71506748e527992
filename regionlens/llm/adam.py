"""The Adam optimizer (Kingma and Ba, 2015) for the small neural networks in this package."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from regionlens.llm.words import find_run_starts

BETA1 = 0.9
BETA2 = 0.99
EPSILON = 1e-8

Weights = dict[str, np.ndarray]


class Adam:
    """Adam optimizer that updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(
        self,
        gradients: Weights,
        learning_rate: float,
        sparse_rows: Mapping[str, np.ndarray] | None = None,
    ) -> None:
        """Apply one update. A gradient named in ``sparse_rows`` covers only those distinct rows."""
        self._steps += 1
        learning_rate *= (1 - BETA2**self._steps) ** 0.5 / (1 - BETA1**self._steps)
        for name, gradient in gradients.items():
            arrays = self._means[name], self._squares[name], self._weights[name]
            indices = (sparse_rows or {}).get(name)
            subsets = (
                arrays
                if indices is None
                else [array.take(indices, axis=0) for array in arrays]
            )
            first_moment, second_moment, weight = subsets
            first_moment += (1 - BETA1) * (gradient - first_moment)
            second_moment += (1 - BETA2) * (gradient**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + EPSILON)
            if indices is not None:
                for array, subset in zip(arrays, subsets):
                    array[indices] = subset


def init_layer_weights(
    rng: np.random.Generator, fan_in: int, fan_out: int
) -> np.ndarray:
    """Return LeCun normal initial weights, which roughly preserve the input variance."""
    return rng.normal(0, fan_in**-0.5, (fan_in, fan_out)).astype(np.float32)


def sum_gradients_by_row(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``rows`` of an embedding table and the summed gradient for each."""
    order = np.argsort(rows.astype(np.min_scalar_type(rows.max())), kind="stable")
    starts = find_run_starts(rows[order])
    sorted_gradients = gradients.take(order, axis=0)
    if sorted_gradients.shape[1] % 2 == 0:
        # NumPy sums column by column, so viewing column pairs as complex numbers halves the time.
        sorted_gradients = sorted_gradients.view(
            np.result_type(sorted_gradients, np.complex64)
        )
    return rows[order[starts]], np.add.reduceat(sorted_gradients, starts).view(
        gradients.dtype
    )
