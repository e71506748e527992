"""K-means control flow between passes: initialization, centre updates and best-run selection.

A *run* is one initialization for one group. ``centres`` has shape (runs, k, features), missing
centres have infinite coordinates, and ``groups`` holds each run's group index. This module never
accesses a group's points directly.
"""

from __future__ import annotations

from typing import Protocol

import numpy as np

NUM_CANDIDATES = 3
# Upper bound on the difference between means computed in different summation orders.
ROUNDING_TOLERANCE = 1e-12


class Passes(Protocol):
    """The two k-means aggregations over weighted points, each batched across many runs."""

    def draw(
        self,
        groups: np.ndarray,
        trials: np.ndarray,
        salts: np.ndarray,
        run_ids: np.ndarray,
        needs_samples: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each run's best trial index and ``NUM_CANDIDATES`` points sampled for that trial.

        Trials are chosen by :func:`select_lowest_cost_trials`. Points are sampled in proportion to
        their contribution to the trial's cost, or to their weight if it has no centres. Samples are
        NaN if the total cost is zero, and may be NaN where ``needs_samples`` is false.
        """

    def sums(self, groups: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return the total weight, cost and weighted sum of assigned points per run and centre."""


def best_centres(
    passes: Passes, settings: np.ndarray, shape: tuple[int, int], max_iterations: int
) -> list[list[list[float]]]:
    """Return the centres of each group's lowest-cost run, sorted ascending by the last feature.

    ``settings`` has one (k, starts, seed) row per group.
    """
    groups = np.repeat(np.arange(len(settings)), settings[:, 1])
    k_values, _, seeds = settings[groups].T
    start_ids = np.arange(len(groups)) - np.searchsorted(groups, groups)
    centres, sums = _init_kmeans_plus_plus(
        passes, groups, k_values, (seeds << 32) + (start_ids << 16), shape
    )
    sums = run_lloyd_iterations(passes, groups, centres, max_iterations, sums)

    is_nonempty = sums[:, :, 0] > 0
    ranking = np.lexsort(
        [_round_costs(sums[:, :, 1].sum(axis=1)), -is_nonempty.sum(axis=1), groups]
    )
    selected_centres = (
        centres[run, is_nonempty[run]] for run in ranking[start_ids == 0]
    )
    return [coords[np.lexsort(coords.T)].tolist() for coords in selected_centres]


def run_lloyd_iterations(
    passes: Passes,
    groups: np.ndarray,
    centres: np.ndarray,
    max_iterations: int,
    sums: np.ndarray | None = None,
) -> np.ndarray:
    """Run Lloyd's algorithm in place until convergence or ``max_iterations``; return the last sums.

    A centre with no points or zero cost is left exactly unchanged. Passing precomputed ``sums`` for
    the initial centres saves one pass.
    """
    active_runs = np.arange(len(groups))
    if sums is None:
        sums = passes.sums(groups, centres)
    for _ in range(max_iterations - 1):
        weights, costs, weighted_sums = np.split(sums[active_runs], [1, 2], axis=2)
        means = np.divide(
            weighted_sums, weights, out=centres[active_runs], where=costs > 0
        )
        has_moved = ~np.isclose(
            means, centres[active_runs], ROUNDING_TOLERANCE, ROUNDING_TOLERANCE
        ).all(axis=(1, 2))
        if not (active_runs := active_runs[has_moved]).size:
            break
        centres[active_runs] = means[has_moved]
        sums[active_runs] = passes.sums(groups[active_runs], centres[active_runs])
    return sums


def _init_kmeans_plus_plus(
    passes: Passes,
    groups: np.ndarray,
    k_values: np.ndarray,
    salts: np.ndarray,
    shape: tuple[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Initialize centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each centre is the best of a few sampled candidates. The step that evaluates one centre's
    candidates also samples those of the next. The last step instead computes the sums for the first
    Lloyd iteration, which are returned with the centres.
    """
    centres, (k, n_features) = np.full((len(groups), *shape), np.inf), shape
    _, samples = passes.draw(
        groups, centres, salts, np.arange(len(groups)), k_values > 0
    )
    for centre_id in range(k):
        # A run that already has all its centres gets a single no-op trial.
        is_active = (centre_id < k_values) & ~np.isnan(samples[:, 0])
        n_candidates = NUM_CANDIDATES if centre_id else 1
        run_ids = np.arange(len(groups)).repeat(np.where(is_active, n_candidates, 1))
        trials = centres[run_ids]
        trials[is_active[run_ids], centre_id] = samples[
            is_active, : n_candidates * n_features
        ].reshape(-1, n_features)
        if not (needs_samples := is_active & (centre_id + 1 < k_values)).any():
            break
        best_trials, samples = passes.draw(
            groups[run_ids],
            trials,
            salts[run_ids] + centre_id + 1,
            run_ids,
            needs_samples,
        )
        centres = trials[best_trials]
    sums = passes.sums(groups[run_ids], trials)
    best_trials = select_lowest_cost_trials(run_ids, sums[:, :, 1].sum(axis=1))
    return trials[best_trials], sums[best_trials]


def select_lowest_cost_trials(run_ids: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of each run's first lowest-cost trial. ``run_ids`` must be sorted."""
    return np.lexsort([_round_costs(costs), run_ids])[np.diff(run_ids, prepend=-1) > 0]


def _round_costs(costs: np.ndarray) -> np.ndarray:
    """Round to single precision so costs that differ only by summation order compare equal."""
    return costs.astype(np.float32)
