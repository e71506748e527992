"""The exact nearest neighbours among the points of one tile, inside a task."""

from __future__ import annotations

import numpy as np

PAIRS_PER_BATCH = 2**14


def find_nearest_neighbours(
    askers: np.ndarray, radii: np.ndarray, points: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Asker, point and distance of each asker's ``count`` nearest points within its radius.

    ``askers`` and ``points`` have a row per axis. The pairs are sorted by asker, distance and
    point. The askers are halved until few points lie in the box that their radii span.
    """
    found = []
    parts = [(np.arange(askers.shape[1]), np.arange(points.shape[1]))]
    while parts:
        asking, near = parts.pop()
        own = askers[:, asking]
        others = points[:, near]
        reach = radii[asking] * (1 + 1e-9)
        low = (own - reach).min(axis=1)
        high = (own + reach).max(axis=1)
        near = near[((others >= low[:, None]) & (others <= high[:, None])).all(axis=0)]
        if len(asking) > 1 and len(asking) * len(near) > PAIRS_PER_BATCH:
            half = len(asking) // 2
            asking = asking[own[np.ptp(own, axis=1).argmax()].argpartition(half)]
            parts += [(asking[:half], near), (asking[half:], near)]
            continue
        distances = _distances(own[:, :, None], points[:, None, near])
        limits = np.minimum(radii[asking], _kth_smallest_distance(distances, count))
        rows, columns = np.nonzero(distances <= limits[:, None])
        order = np.lexsort([distances[rows, columns], rows])
        kept = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
        rows, columns = rows[kept], columns[kept]
        found.append((asking[rows], near[columns], distances[rows, columns]))
    asker, point, distance = map(np.concatenate, zip(*found))
    order = asker.argsort(kind="stable")
    return asker[order], point[order], distance[order]


def estimate_search_radii(points: np.ndarray, count: int) -> np.ndarray:
    """For points in curve order, radii that hold ``count`` of them each, or are infinite."""
    reach, size = 2 * count, points.shape[1]
    padded = np.pad(points, [(0, 0), (reach, reach)], constant_values=np.inf)
    around = [
        _distances(points, padded[:, at : at + size]) for at in range(2 * reach + 1)
    ]
    return _kth_smallest_distance(np.column_stack(around), count)


def _distances(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((mine - theirs) ** 2 for mine, theirs in zip(own, others)))


def _kth_smallest_distance(distances: np.ndarray, place: int) -> np.ndarray:
    """Each row's distance at ``place`` in rising order, infinite if it has fewer."""
    if distances.shape[1] < place:
        return np.full(len(distances), np.inf)
    return np.partition(distances, place - 1, axis=1)[:, place - 1]
