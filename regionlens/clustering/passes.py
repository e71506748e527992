"""K-means passes as Spark aggregations, shared by all groups and initializations.

A pass sends the centres of every run to the cached blocks of points. Each task computes partial
aggregates per run and Spark merges them, so no group has to fit in a single task. A fit can take
hundreds of passes, so they aggregate an RDD to avoid query planning overhead.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD

from regionlens.clustering import boxes, races
from regionlens.clustering.blocks import LABEL_COLUMN
from regionlens.clustering.runs import NUM_CANDIDATES, select_lowest_cost_trials
from regionlens.runtime.shipping import pickle_modules_by_value

pickle_modules_by_value(boxes, races)

WEIGHTING_COLUMN = "_weighting"
# The minimum sampling key exceeds DEADLINE / (total sampling weight) with probability about e^-20.
DEADLINE = 20.0
TASKS_PER_MERGE = 64


class SparkPasses:
    """Distributed k-means passes over packed :mod:`~regionlens.clustering.blocks`.

    ``fit_specs`` has one row per group index. Its ``LABEL_COLUMN`` identifies the group's blocks,
    and its ``WEIGHTING_COLUMN`` selects which of their weights to use.
    """

    def __init__(self, blocks: RDD[tuple[str, bytes]], fit_specs: pa.Table):
        self._blocks = blocks
        self._weightings = fit_specs[WEIGHTING_COLUMN].to_numpy().astype(np.int64)
        self._labels, self._owners = np.unique(
            fit_specs[LABEL_COLUMN].to_numpy(), return_inverse=True
        )
        self._depth = math.ceil(
            math.log(max(blocks.getNumPartitions(), 2), TASKS_PER_MERGE)
        )

    def draw(
        self,
        groups: np.ndarray,
        trials: np.ndarray,
        salts: np.ndarray,
        run_ids: np.ndarray,
        needs_samples: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """See :meth:`regionlens.clustering.runs.Passes.draw`."""
        weights, costs = self.sums(groups, trials)[:, :, :2].sum(axis=1).T
        total_rates = np.where(np.isinf(costs), weights, costs)
        best_trials = select_lowest_cost_trials(run_ids, total_rates)
        groups, centres, salts, total_rates = (
            array[best_trials] for array in (groups, trials, salts, total_rates)
        )
        deadlines = np.divide(
            DEADLINE,
            total_rates,
            out=np.full(len(total_rates), np.inf),
            where=total_rates > 0,
        )
        samples = np.full((len(best_trials), NUM_CANDIDATES, centres.shape[2]), np.nan)
        pending = np.flatnonzero(needs_samples)
        while pending.size:
            results = self._race(
                groups[pending], centres[pending], salts[pending], deadlines[pending]
            )
            samples[pending] = results[:, :, 1:]
            # If any minimum key exceeds the cutoff, retry that run over all points.
            pending = pending[results[:, :, 0].max(axis=1) > deadlines[pending]]
            deadlines[pending] = np.inf
        return best_trials, samples.reshape(len(best_trials), -1)

    def sums(self, groups: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """See :meth:`regionlens.clustering.runs.Passes.sums`."""
        _, k, n_axes = centres.shape
        return self._aggregate(
            boxes.sums, np.add, np.zeros((k, 2 + n_axes)), groups, centres
        )

    def _race(
        self,
        groups: np.ndarray,
        centres: np.ndarray,
        salts: np.ndarray,
        deadlines: np.ndarray,
    ) -> np.ndarray:
        zero_value = races.empty_race_result(centres.shape[2])
        run_args = (groups, centres, salts, deadlines)
        return self._aggregate(races.winners, races.faster, zero_value, *run_args)

    def _aggregate(
        self,
        aggregate_block: Callable[..., np.ndarray],
        merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
        zero_value: np.ndarray,
        groups: np.ndarray,
        *run_args: np.ndarray,
    ) -> np.ndarray:
        """Apply ``aggregate_block`` to the blocks of each run's group and merge the results.

        Runs with no blocks get ``zero_value``. Identical runs, such as the first steps of one
        initialization for several values of k, are deduplicated and computed once.
        """
        columns = [self._owners[groups], self._weightings[groups], *run_args]
        dedup_keys = np.hstack(
            [column.reshape(len(groups), -1).view(np.int64) for column in columns]
        )
        _, unique_indices, inverse_indices = np.unique(
            dedup_keys, axis=0, return_index=True, return_inverse=True
        )
        label_ids, *unique_args = (column[unique_indices] for column in columns)
        bounds = pairwise(
            [*np.flatnonzero(np.diff(label_ids, prepend=-1)).tolist(), len(label_ids)]
        )
        runs_by_label = {
            self._labels[label_ids[start]]: slice(start, end) for start, end in bounds
        }

        def merge_partials(acc: dict, partials: dict) -> dict:
            for label, result in partials.items():
                acc[label] = merge(acc[label], result) if label in acc else result
            return acc

        def accumulate_block(acc: dict, row: tuple[str, bytes]) -> dict:
            label, block = row
            if label not in runs_by_label:
                return acc
            block_args = (arg[runs_by_label[label]] for arg in unique_args)
            return merge_partials(
                acc, {label: aggregate_block(pickle.loads(block), *block_args)}
            )

        results = np.tile(zero_value, (len(unique_indices), 1, 1))
        for label, result in self._blocks.treeAggregate(
            {}, accumulate_block, merge_partials, self._depth
        ).items():
            results[runs_by_label[label]] = result
        return results[inverse_indices.ravel()]
