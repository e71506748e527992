"""Task-local weighted sampling from one block for k-means++ initialization.

Each draw is an exponential race: a point's key is an exponential variate divided by its sampling
weight, and the point with the minimum key is selected. Keys are derived from XXH64 hashes of the
points, so samples do not depend on partitioning or task retries.
"""

from __future__ import annotations

import numpy as np

from regionlens.clustering.boxes import TOLERANCE_FACTOR, Block, squared_distances
from regionlens.clustering.runs import NUM_CANDIDATES

POINTS_PER_BATCH = 2**14
SEED = 42
XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def winners(
    block: Block,
    weightings: np.ndarray,
    centres: np.ndarray,
    salts: np.ndarray,
    deadlines: np.ndarray,
) -> np.ndarray:
    """Return the minimum key and its point for each run and draw.

    Points whose keys exceed the run's cutoff in ``deadlines`` may be skipped.
    """
    points, weights = (array.reshape(len(array), -1) for array in block[:2])
    # Round first so hashes do not depend on the summation order of the scaling statistics.
    hashes = SEED
    for coords in np.rint(points * 1e6).astype(np.int64).view(np.uint64):
        hashes = _xxh64_long(coords, hashes)

    results = np.tile(empty_race_result(len(points)), (len(salts), 1, 1))
    for weighting in np.unique(weightings):
        run_mask = weightings == weighting
        indices = np.flatnonzero(weights[weighting])
        if indices.size:
            point_data = (
                points.take(indices, 1),
                weights[weighting, indices],
                hashes[indices],
            )
            results[run_mask] = _find_race_winners(
                *point_data, centres[run_mask], salts[run_mask], deadlines[run_mask]
            )
    results[np.isinf(results[:, :, 0]), 1:] = np.nan
    return results


def _find_race_winners(
    points: np.ndarray,
    weights: np.ndarray,
    hashes: np.ndarray,
    centres: np.ndarray,
    salts: np.ndarray,
    deadlines: np.ndarray,
) -> np.ndarray:
    # Since -ln(u) >= 1 - u, hashes alone can prune nearly all points as exceeding the cutoff.
    max_offsets = np.maximum(
        abs(centres - points.min(axis=1)), abs(centres - points.max(axis=1))
    )
    max_rates = weights.max() * _costs_or_uniform(
        (max_offsets**2).sum(axis=2).min(axis=1)
    )
    keep_probs = np.minimum(
        np.where(max_rates > 0, deadlines, 0) * max_rates * TOLERANCE_FACTOR, 1
    )
    hash_thresholds = ((1 - keep_probs) * (2**32 - 1)).astype(np.uint64) << 32

    results = np.tile(empty_race_result(len(points)), (len(salts), 1, 1))
    batch_size = max(POINTS_PER_BATCH // len(hashes), 1)
    for runs in (
        slice(first, first + batch_size) for first in range(0, len(salts), batch_size)
    ):
        draw_hashes = _hash_race_numbers(
            _xxh64_long(hashes ^ salts[runs, None].view(np.uint64), SEED)
        )
        candidate_ids = np.flatnonzero(
            np.any([h >= hash_thresholds[runs, None] for h in draw_hashes], axis=(0, 1))
        )
        if candidate_ids.size:
            coords = points.take(candidate_ids, 1)
            costs = squared_distances(coords, centres[runs].T[..., None]).min(axis=0)
            rates = weights[candidate_ids] * _costs_or_uniform(costs)
            uniform = (
                (np.stack([h.take(candidate_ids, 1) for h in draw_hashes], 1) >> 12)
                + 0.5
            ) * 2.0**-52
            with np.errstate(divide="ignore"):
                keys = -np.log(uniform) / rates[:, None]
            results[runs] = np.dstack([keys.min(axis=2), coords.T[keys.argmin(axis=2)]])
    return results


def empty_race_result(n_axes: int) -> np.ndarray:
    """Return the result for a run in which no point has a positive sampling weight."""
    return np.array([[np.inf, *[np.nan] * n_axes]] * NUM_CANDIDATES)


def faster(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the :func:`winners` of two blocks, keeping the lower key for each draw."""
    return np.where(second[:, :, :1] < first[:, :, :1], second, first)


def _costs_or_uniform(costs: np.ndarray) -> np.ndarray:
    """Replace infinite costs with 1, so all points have equal cost when there are no centres."""
    return np.where(np.isinf(costs), 1, costs)


def _xxh64_long(values: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    """Compute the XXH64 hash of each 8-byte value."""
    state = _rotate_multiply(values * XXH64_PRIMES[1], 31, XXH64_PRIMES[0])
    state ^= seeds + (XXH64_PRIMES[4] + 8)
    return _finalize_hash(_rotate_multiply(state, 27, XXH64_PRIMES[0]), XXH64_PRIMES[3])


def _hash_race_numbers(seeds: np.ndarray) -> list[np.ndarray]:
    """Compute the XXH64 hash of each draw index as a 4-byte integer."""
    state = seeds + (XXH64_PRIMES[4] + 4)
    mixed_ids = (draw_id * XXH64_PRIMES[0] % 2**64 for draw_id in range(NUM_CANDIDATES))
    return [
        _finalize_hash(
            _rotate_multiply(state ^ mixed_id, 23, XXH64_PRIMES[1]), XXH64_PRIMES[2]
        )
        for mixed_id in mixed_ids
    ]


def _rotate_multiply(state: np.ndarray, bits: int, factor: int) -> np.ndarray:
    high_bits = state >> (64 - bits)
    state <<= bits
    state |= high_bits
    state *= factor
    return state


def _finalize_hash(state: np.ndarray, offset: int) -> np.ndarray:
    state += offset
    for bits, factor in ((33, XXH64_PRIMES[1]), (29, XXH64_PRIMES[2])):
        state ^= state >> bits
        state *= factor
    state ^= state >> 32
    return state
