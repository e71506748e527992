"""Learns a partition of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A
small network is then trained to predict which partitions contain any given vector's neighbours.
"""

from __future__ import annotations

import numpy as np

from regionlens.llm.adam import Adam, init_layer_weights

GRAPH_DEGREE = 10
DISTANCE_ROWS = 512
SMOOTHING_STEPS, SWAP_STEPS = 8, 8
HIDDEN = 256
BATCH = 256
EPOCHS = 20
LEAST_STEPS = 200
LEARNING_RATE = 0.01
MAX_INPUT = 100.0


def build_neighbour_graph(points: np.ndarray, degree: int = GRAPH_DEGREE) -> np.ndarray:
    """Return indices of each point's ``degree`` nearest neighbours, plus itself or a duplicate."""
    k = min(degree + 1, len(points))
    half_sq_norms = (points**2).sum(axis=1) / 2
    graph = np.empty((len(points), k), np.intp)
    for start in range(0, len(points), DISTANCE_ROWS):
        distance_scores = (
            half_sq_norms - points[start : start + DISTANCE_ROWS] @ points.T
        )
        graph[start : start + DISTANCE_ROWS] = np.argpartition(distance_scores, k - 1)[
            :, :k
        ]
    return graph


def partition_graph(points: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Assign points to partitions by recursive graph bisection. Sizes differ by at most one."""
    labels = np.zeros(len(points), np.intp)

    def split(
        members: np.ndarray, edges: np.ndarray, first_label: int, num_parts: int
    ) -> None:
        if num_parts == 1:
            labels[members] = first_label
            return
        num_lower = num_parts // 2
        is_upper = _bisect(
            points[members], edges, len(members) * num_lower // num_parts
        )
        for mask, *label_span in (
            (~is_upper, first_label, num_lower),
            (is_upper, first_label + num_lower, num_parts - num_lower),
        ):
            subgraph_edges = edges[:, mask[edges].all(axis=0)]
            split(members[mask], (np.cumsum(mask) - 1)[subgraph_edges], *label_span)

    directed_edges = np.array(
        [np.repeat(np.arange(len(points)), graph.shape[1]), graph.ravel()]
    )
    directed_edges = directed_edges[:, directed_edges[0] != directed_edges[1]]
    split(
        np.arange(len(points)),
        np.hstack([directed_edges, directed_edges[::-1]]),
        0,
        parts,
    )
    return labels


def _bisect(points: np.ndarray, edges: np.ndarray, lower_size: int) -> np.ndarray:
    """Return a boolean mask of the points in the upper partition.

    The initial cut uses the first principal component, smoothed along the edges to approximate the
    graph's spectral ordering. Pairwise swaps then reduce the edge cut.
    """

    def sum_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(edges[0], values[edges[1]], len(points))

    centred = points - points.mean(axis=0)
    degrees = sum_neighbours(np.ones(len(points)))
    projection = centred @ np.linalg.svd(centred, full_matrices=False).Vh[0]
    for _ in range(SMOOTHING_STEPS):
        projection = (projection + sum_neighbours(projection)) / (1 + degrees)
    is_upper = np.argsort(np.argsort(projection, kind="stable")) >= lower_size
    for _ in range(SWAP_STEPS):
        sign = np.where(is_upper, 1.0, -1.0)
        gain = -sign * sum_neighbours(sign)
        gain_order = np.argsort(-gain, kind="stable")
        upper = gain_order[is_upper[gain_order]]
        lower = gain_order[~is_upper[gain_order]]
        pairs = min(len(upper), len(lower))
        # Neighbours swapped together can cancel each other's gain, so apply only the best half.
        swaps = (
            np.count_nonzero(gain[upper[:pairs]] + gain[lower[:pairs]] > 0) + 1
        ) // 2
        is_upper[upper[:swaps]], is_upper[lower[:swaps]] = False, True
    return is_upper


class Router:
    """A one-hidden-layer classifier trained on the partitions of each sample point's neighbours."""

    def __init__(self, sample: np.ndarray, parts: int, seed: int = 0):
        self.parts = parts
        self._centre = np.median(sample, axis=0)
        self._spread = np.median(abs(sample - self._centre).mean(axis=1)) or 1.0
        inputs = self._inputs(sample)
        rng = np.random.default_rng(seed)
        self._weights = {
            "hidden": init_layer_weights(rng, inputs.shape[1], HIDDEN),
            "output": init_layer_weights(rng, HIDDEN, parts),
        }
        graph = build_neighbour_graph(inputs)
        self._fit(inputs, partition_graph(inputs, graph, parts)[graph], rng)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return one logit per partition for each vector."""
        return self._hidden(self._inputs(vectors)) @ self._weights["output"]

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each vector."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        scaled = ((vectors - self._centre) / self._spread).clip(-MAX_INPUT, MAX_INPUT)
        return np.column_stack([scaled, np.ones(len(vectors))]).astype(np.float32)

    def _hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self._weights["hidden"], 0)

    def _fit(
        self, inputs: np.ndarray, neighbour_labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        optimizer = Adam(self._weights)
        output_weights = self._weights["output"]
        steps = max(EPOCHS * len(inputs) // BATCH, LEAST_STEPS)
        for step in range(steps):
            batch = rng.integers(len(inputs), size=BATCH)
            hidden = self._hidden(inputs[batch])
            logits = hidden @ output_weights
            d_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            d_logits /= d_logits.sum(axis=1, keepdims=True)
            target_idx = (np.arange(BATCH)[:, None], neighbour_labels[batch])
            np.subtract.at(
                d_logits, target_idx, np.float32(1 / neighbour_labels.shape[1])
            )
            gradients = {
                "hidden": inputs[batch].T
                @ (d_logits @ output_weights.T * (hidden > 0)),
                "output": hidden.T @ d_logits,
            }
            optimizer.step(gradients, LEARNING_RATE * (1 - step / steps))
