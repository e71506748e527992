"""In-memory k-means passes over the small point set of one bundle or run, within a single task."""

from __future__ import annotations

import numpy as np

from regionlens.clustering.runs import NUM_CANDIDATES, select_lowest_cost_trials


class ArrayPasses:
    """NumPy implementation of :class:`regionlens.clustering.runs.Passes` for a single group."""

    def __init__(self, points: np.ndarray, weights: np.ndarray):
        order = np.lexsort(points.round(9).T)
        self._points = points[order]
        self._weights = weights[order]

    def draw(
        self,
        groups: np.ndarray,
        trials: np.ndarray,
        salts: np.ndarray,
        runs: np.ndarray,
        requested: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each run's lowest-cost trial and the candidate centres sampled for it."""
        costs = np.nan_to_num(self._costs(trials).min(axis=1), posinf=1.0)
        cum_costs = np.cumsum(self._weights * costs, axis=1)
        thresholds = (
            np.random.default_rng(abs(salts)).random((len(cum_costs), NUM_CANDIDATES))
            * cum_costs[:, -1:]
        )
        candidates = self._points[
            (cum_costs[:, None, :-1] <= thresholds[:, :, None]).sum(axis=2)
        ]
        candidates[cum_costs[:, -1] == 0] = np.nan
        best_trials = select_lowest_cost_trials(runs, cum_costs[:, -1])
        return best_trials, candidates[best_trials].reshape(len(best_trials), -1)

    def sums(self, groups: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return the sums of weights, weighted costs and weighted points per run and centre."""
        costs = self._costs(centres)
        is_nearest = (
            costs.argmin(axis=1)[:, None] == np.arange(centres.shape[1])[:, None]
        )
        membership = is_nearest * self._weights
        return np.dstack(
            [
                membership.sum(axis=2),
                membership @ costs.min(axis=1)[:, :, None],
                membership @ self._points,
            ]
        )

    def _costs(self, centres: np.ndarray) -> np.ndarray:
        axes = enumerate(self._points.T)
        return sum((values - centres[:, :, axis, None]) ** 2 for axis, values in axes)
