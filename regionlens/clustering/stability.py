"""Stability of each fact's profile assignment across k-means restarts and bootstrap resamples."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.clustering import boxes
from regionlens.clustering.boxes import squared_distances
from regionlens.clustering.features import FEATURES
from regionlens.clustering.kmeans import KMeans
from regionlens.clustering.profiles import ProfileModel
from regionlens.functions.labels import profile_name
from regionlens.runtime.scratch import materialize
from regionlens.runtime.shipping import pickle_modules_by_value
from regionlens.schemas import INT, VINTAGE_COLUMNS

pickle_modules_by_value(boxes)

FACT_COLUMNS = ["id_fato", "id_estado", *VINTAGE_COLUMNS, "profile"]
AGREEMENT_COLUMNS = ["start_agreement", "resample_agreement", "stability"]
# Yields (vintage, fact rows, cluster labels by trial) for each vintage in each batch.
ClusterAssigner = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[tuple, pa.RecordBatch, dict]]
]


def compute_profile_agreement(
    facts: DataFrame, trials: int = 10, kmeans: KMeans = KMeans()
) -> DataFrame:
    """Return each complete fact with its profile and the fraction of trials that agree with it.

    ``start_agreement`` comes from ``trials`` fits on all facts, each with one random
    initialization, and ``resample_agreement`` from ``trials`` regular fits on bootstrap resamples.
    ``stability`` is the agreement over both sets, and ``rival_cluster`` is the most frequent
    alternative profile. A resample with no facts from a small vintage is ignored for that vintage.
    """
    model = ProfileModel.fit(facts, VINTAGE_COLUMNS, kmeans)
    members = model.members(facts).withColumnRenamed("cluster", "profile")
    points = materialize(members.select(*FACT_COLUMNS, *FEATURES))
    k = kmeans.k
    assign_clusters = _fit_trials(points, trials, kmeans)
    profile_map = _find_majority_profiles(points, assign_clusters, 2 * trials, k)

    def compute_agreement(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for vintage, rows, trial_labels in assign_clusters(batches):
            assigned = np.array(
                [
                    profile_map[vintage][trial][labels]
                    for trial, labels in trial_labels.items()
                ]
            )
            matches, is_resample = (
                assigned == rows["profile"].to_numpy(),
                np.array([*trial_labels]) > trials,
            )
            mismatch_counts = np.array(
                [((assigned == j) & ~matches).sum(axis=0) for j in range(k)]
            )
            rows = rows.select(FACT_COLUMNS)
            for name, subset in zip(
                AGREEMENT_COLUMNS,
                (matches[~is_resample], matches[is_resample], matches),
            ):
                agreement = (
                    pa.array(subset.mean(axis=0))
                    if len(subset)
                    else pa.nulls(len(rows), "double")
                )
                rows = rows.append_column(name, agreement)
            top_alternative = pa.array(
                mismatch_counts.argmax(axis=0), pa.int32(), mask=matches.all(axis=0)
            )
            yield rows.append_column("rival_cluster", top_alternative)

    added_columns = [
        *(f"0D AS {name}" for name in AGREEMENT_COLUMNS),
        "0 AS rival_cluster",
    ]
    profile_label = profile_name(F.col("profile")).alias("perfil_cluster")
    return (
        points.mapInArrow(
            compute_agreement,
            points.selectExpr(*FACT_COLUMNS, *added_columns).schema.toNullable(),
        )
        .select(*FACT_COLUMNS, profile_label, *AGREEMENT_COLUMNS, "rival_cluster")
        .withColumnRenamed("profile", "cluster")
    )


def _fit_trials(points: DataFrame, trials: int, kmeans: KMeans) -> ClusterAssigner:
    """Fit ``trials`` restarts, numbered from 1, followed by ``trials`` bootstrap resamples.

    A vintage is a pair of years, so there are few enough centres to ship in the task closure.
    """
    trial_ids = list(range(1, 2 * trials + 1))
    is_resample = F.col("trial") > trials
    bootstrap_weights = {
        f"weight{trial}": _draws(trial, kmeans.seed) for trial in trial_ids[trials:]
    }
    weights = {"weight": F.lit(1), **bootstrap_weights}
    fitted = kmeans.fit(
        points.withColumns(weights),
        VINTAGE_COLUMNS,
        {"trial": trial_ids},
        list(weights),
        weighting=F.when(is_resample, F.col("trial") - trials).otherwise(0),
        starts=F.when(is_resample, kmeans.starts).otherwise(1),
        seed=kmeans.seed + F.col("trial"),
    )
    centres_by_vintage = {}
    for *vintage, trial, centres in fitted.table.filter(
        F.size("centres") > 0
    ).collect():
        centres_by_vintage.setdefault(tuple(vintage), {})[trial] = np.array(centres).T[
            :, :, None
        ]

    def assign_clusters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch, dict]]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "at", pa.array(np.arange(len(batch)))
            )
            groups = indexed.group_by(VINTAGE_COLUMNS, use_threads=False).aggregate(
                [("at", "list")]
            )
            vintages = zip(*(groups[year].to_pylist() for year in VINTAGE_COLUMNS))
            for vintage, indices in zip(vintages, groups["at_list"]):
                rows, trial_labels = batch.take(indices.values), {}
                coordinates = np.array(
                    [rows[feature].to_numpy() for feature in FEATURES]
                )
                for trial, centres in centres_by_vintage.get(vintage, {}).items():
                    trial_labels[trial] = squared_distances(
                        coordinates, centres
                    ).argmin(axis=0)
                if trial_labels:
                    yield vintage, rows, trial_labels

    return assign_clusters


def _find_majority_profiles(
    points: DataFrame, assign_clusters: ClusterAssigner, last_trial: int, k: int
) -> dict[tuple, np.ndarray]:
    """Map each (vintage, trial, cluster) to its most frequent profile.

    Ties go to the profile with the highest GDP per capita.
    """

    def count_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = {}
        for vintage, rows, trial_labels in assign_clusters(batches):
            crosstab = counts.setdefault(
                vintage, np.zeros((last_trial + 1, k * k), int)
            )
            for trial, labels in trial_labels.items():
                crosstab[trial] += np.bincount(
                    labels * k + rows["profile"].to_numpy(), minlength=k * k
                )
        for vintage, crosstab in counts.items():
            trial, cell = np.nonzero(crosstab)
            dtypes = rows.select(VINTAGE_COLUMNS).schema.types
            years = [
                pa.array([year] * len(cell), dtype)
                for year, dtype in zip(vintage, dtypes)
            ]
            yield pa.record_batch(
                [*years, trial, *divmod(cell, k), crosstab[trial, cell]], names
            )

    names = [*VINTAGE_COLUMNS, "trial", "cluster", "profile", "facts"]
    schema = points.selectExpr(
        *VINTAGE_COLUMNS, *(f"0L AS {name}" for name in names[-4:])
    ).schema
    majority_profiles = (
        points.mapInArrow(count_assignments, schema.toNullable())
        .groupBy(*VINTAGE_COLUMNS, "trial", "cluster", "profile")
        .agg(F.sum("facts").alias("facts"))
        .groupBy(*VINTAGE_COLUMNS, "trial", "cluster")
        .agg(F.max_by("profile", F.struct("facts", "profile")))
    )
    profile_map = {}
    for *vintage, trial, cluster, profile in majority_profiles.collect():
        profile_map.setdefault(tuple(vintage), np.zeros((last_trial + 1, k), int))[
            trial, cluster
        ] = profile
    return profile_map


def _draws(trial: int, seed: int) -> Column:
    """Return a fact's Poisson(1) bootstrap weight, hash-based so that retries are deterministic.

    The probability table is truncated where values fall below the resolution of a 64-bit hash.
    """
    probabilities = (math.exp(-1) / math.factorial(n) for n in itertools.count(1))
    bucket_widths = list(
        itertools.takewhile(bool, (int(p * 2**64) for p in probabilities))
    )
    thresholds = np.array(
        [width - 2**63 for width in itertools.accumulate(reversed(bucket_widths))]
    )

    @F.arrow_udf(INT)
    def hash_to_poisson(hashes: pa.Array) -> pa.Array:
        buckets = np.searchsorted(thresholds, hashes.to_numpy(), "right")
        return pa.array(len(thresholds) - buckets, pa.int32())

    return hash_to_poisson(F.xxhash64("id_fato", F.lit(trial), F.lit(seed)))
