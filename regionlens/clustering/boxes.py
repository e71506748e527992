"""Task-local aggregation of one block for a k-means pass.

A block's points are indexed by a tree of bounding boxes. If all points in a box must share the same
nearest centre, its precomputed aggregates are used, so only points near cluster boundaries are
scanned (Kanungo et al., 2002). Points can have several weightings, and each run selects one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

POINTS_PER_BOX = 64
BRANCHING_FACTOR = 8
BOXES_PER_BATCH = 256
# Safety margin for bounds, well above floating-point rounding error.
TOLERANCE_FACTOR = 1 + 1e-9

# Lower and upper bounds (axis, box), total weight (weighting, box), mean (axis, weighting, box)
# and weighted sum of squared distances to that mean (weighting, box).
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# Points (axis, box, point), weights (weighting, box, point) and the tree levels, root first.
Block = tuple[np.ndarray, np.ndarray, list[Level]]


def build_block(points: np.ndarray, weights: np.ndarray) -> Block:
    """Build a block from ``points`` (one row per axis) and ``weights`` (one row per weighting)."""
    n_axes, n_points = points.shape
    n_splits = ((n_points - 1) // POINTS_PER_BOX).bit_length()
    n_boxes = 2**n_splits
    box_size = math.ceil(n_points / 2**n_splits)
    # Pad the boxes to equal size with zero-weight duplicate points.
    order = np.arange(n_boxes * box_size)
    for depth in range(n_splits):
        order = order.reshape(2**depth, -1)
        coords = points.take(order, axis=1, mode="wrap")
        split_coords = coords[
            np.ptp(coords, axis=2).argmax(axis=0), np.arange(len(order))
        ]
        order = np.take_along_axis(
            order, split_coords.argpartition(order.shape[1] // 2), axis=1
        )
    order = order.ravel()
    points = points.take(order, axis=1, mode="wrap")
    weights = weights.take(order, axis=1, mode="wrap") * (order < n_points)

    levels = [
        _merge_boxes(
            (points, points, weights, points[:, None], np.zeros(len(order))), box_size
        )
    ]
    while (count := levels[0][0].shape[1]) > 1:
        levels.insert(0, _merge_boxes(levels[0], min(count, BRANCHING_FACTOR)))
    if np.array_equal(uint8_weights := weights.clip(0, 255).astype(np.uint8), weights):
        weights = uint8_weights
    return (
        points.reshape(n_axes, n_boxes, box_size),
        weights.reshape(-1, n_boxes, box_size),
        levels,
    )


def sums(block: Block, weightings: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the total weight, cost and weighted sum of assigned points per run and centre."""
    n_runs, k, _ = centres.shape
    run_ids, cluster_ids, terms = map(
        np.hstack,
        zip(*_iter_cluster_contributions(block, weightings, centres.T.copy())),
    )
    totals = [
        np.bincount(run_ids * k + cluster_ids, term, n_runs * k) for term in terms
    ]
    return np.column_stack(totals).reshape(n_runs, k, -1)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances between two arrays with one row per axis."""
    total = (points[0] - other_points[0]) ** 2
    for coords, other_coords in zip(points[1:], other_points[1:]):
        total += (coords - other_coords) ** 2
    return total


def _merge_boxes(level: Level, count: int) -> Level:
    """Merge every ``count`` consecutive boxes into a parent box.

    Means are computed relative to the highest-weight child so rounding does not hide a small spread.
    """
    lower, upper, weight, mean, scatter = (
        array.reshape(*array.shape[:-1], -1, count) for array in level
    )
    total_weight = weight.sum(axis=-1)
    reference_mean = np.take_along_axis(
        mean, weight.argmax(axis=-1)[None, ..., None], axis=-1
    )
    shift = ((mean - reference_mean) * weight).sum(axis=-1) / np.where(
        total_weight == 0, 1, total_weight
    )
    merged_mean = reference_mean[..., 0] + shift
    costs = scatter + weight * squared_distances(mean, merged_mean[..., None])
    return (
        lower.min(axis=-1),
        upper.max(axis=-1),
        total_weight,
        merged_mean,
        costs.sum(axis=-1),
    )


def _iter_cluster_contributions(
    block: Block, weightings: np.ndarray, centres: np.ndarray
) -> Iterator[tuple]:
    """Yield run IDs, cluster IDs and per-box partial sums. ``centres`` has one row per axis."""
    points, weights, levels = block
    run_ids = np.arange(len(weightings))
    box_ids = np.zeros(len(weightings), int)
    n_boxes = 1
    for lower, upper, weight, mean, scatter in levels:
        fanout = lower.shape[1] // n_boxes
        n_boxes = lower.shape[1]
        run_ids = run_ids.repeat(fanout)
        box_ids = (box_ids[:, None] * fanout + np.arange(fanout)).ravel()
        nearest, is_candidate = _find_candidate_centres(
            lower.take(box_ids, 1), upper.take(box_ids, 1), centres.take(run_ids, 2)
        )
        is_resolved = is_candidate.sum(axis=0) == 1
        runs = run_ids[is_resolved]
        cluster_ids = nearest[is_resolved]
        indices = weightings[runs] * n_boxes + box_ids[is_resolved]
        box_weight = weight.take(indices)
        box_mean = mean.reshape(len(mean), -1).take(indices, 1)
        cost = np.where(
            box_weight == 0,
            0,
            squared_distances(box_mean, centres[:, cluster_ids, runs]),
        )
        yield runs, cluster_ids, np.vstack(
            [
                box_weight,
                box_weight * cost + scatter.take(indices),
                box_weight * box_mean,
            ]
        )
        if is_resolved.all():
            return
        run_ids = run_ids[~is_resolved]
        box_ids = box_ids[~is_resolved]
        is_candidate = is_candidate[:, ~is_resolved]

    for batch in _batch_by_candidate_count(is_candidate):
        runs = run_ids[batch]
        coords = points.take(box_ids[batch], 1)
        candidate_ids = (
            np.nonzero(is_candidate[:, batch].T)[1].reshape(len(batch), -1).T
        )
        costs = squared_distances(
            coords[:, None], centres[:, candidate_ids, runs, None]
        )
        min_costs = costs.min(axis=0)
        remaining_weights = weights[weightings[runs], box_ids[batch]].astype(float)
        for cluster_ids, cost in zip(candidate_ids, costs):
            assigned_weights = remaining_weights * (cost == min_costs)
            remaining_weights -= assigned_weights
            terms = [
                assigned_weights.sum(axis=1),
                np.vecdot(assigned_weights, min_costs),
                np.vecdot(assigned_weights, coords),
            ]
            yield runs, cluster_ids, np.vstack(terms)


def _find_candidate_centres(
    lower: np.ndarray, upper: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the centre nearest each box's midpoint and a (centre, box) mask of candidates.

    A centre is pruned if it is farther than that nearest centre even at its most favourable corner,
    because it is then farther from every point in the box.
    """
    nearest = squared_distances((lower + upper) / 2, centres).argmin(axis=0)
    box_ids = np.arange(len(nearest))
    nearest_centres = np.ascontiguousarray(centres[:, nearest, box_ids])
    corners = np.where(
        centres > nearest_centres[:, None], upper[:, None], lower[:, None]
    )
    is_candidate = (
        squared_distances(corners, centres)
        < squared_distances(corners, nearest_centres) * TOLERANCE_FACTOR
    )
    is_candidate[nearest, box_ids] = True
    return nearest, is_candidate


def _batch_by_candidate_count(is_candidate: np.ndarray) -> Iterator[np.ndarray]:
    counts = is_candidate.sum(axis=0)
    for count in np.unique(counts):
        indices = np.flatnonzero(counts == count)
        yield from np.array_split(indices, math.ceil(len(indices) / BOXES_PER_BATCH))
