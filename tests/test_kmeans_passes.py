"""Test block-based k-means passes against brute-force computation over all points."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from regionlens.clustering.blocks import group_label, pack_blocks
from regionlens.clustering.features import FEATURES
from regionlens.clustering.kmeans import KMeans
from regionlens.clustering.passes import WEIGHTING_COLUMN, SparkPasses
from regionlens.clustering.runs import NUM_CANDIDATES
from tests.support.kmeans import squared_distances

POINTS = np.random.default_rng(0).lognormal(size=(5_000, 3))
WEIGHTS = np.random.default_rng(1).poisson(size=len(POINTS)) / 2


@pytest.fixture
def points(spark):
    return spark.createDataFrame(
        pd.DataFrame(POINTS, columns=FEATURES).assign(weight=WEIGHTS, g=7)
    )


@pytest.fixture
def passes(points, monkeypatch):
    monkeypatch.setattr("regionlens.clustering.blocks.POINTS_PER_BLOCK", 1_100)
    monkeypatch.setattr("regionlens.clustering.blocks.MIN_TASK_BYTES", 2**16)
    blocks = pack_blocks(points, ["g"], ["weight"])
    fits_df = blocks.groups.select(group_label(["g"]), F.lit(0).alias(WEIGHTING_COLUMN))
    return SparkPasses(blocks.packed, fits_df.toArrow())


def test_query_count_is_independent_of_iteration_count(points, monkeypatch):
    queries, to_arrow = [], type(points).toArrow
    monkeypatch.setattr(
        type(points), "toArrow", lambda df: queries.append(1) or to_arrow(df)
    )
    KMeans(k=2, starts=1, max_iterations=1).fit(points, ["g"])
    baseline_query_count = len(queries)
    KMeans(k=2, starts=1, max_iterations=4).fit(points, ["g"])
    assert len(queries) == 2 * baseline_query_count


def test_sums_match_brute_force_with_duplicate_and_missing_centroids(passes):
    centroids = POINTS[:24].reshape(4, 6, 3).copy()
    centroids[1, 3:], centroids[2, 4], centroids[3] = (
        np.inf,
        centroids[2, 1],
        centroids[0],
    )
    for actual, run_centroids in zip(
        passes.sums(np.zeros(4, int), centroids), centroids
    ):
        costs = squared_distances(POINTS, run_centroids)
        terms = (1, costs.min(axis=1), *POINTS.T)
        expected = [
            np.bincount(costs.argmin(axis=1), WEIGHTS * term, 6) for term in terms
        ]
        np.testing.assert_allclose(actual.T, expected, rtol=1e-12)


@pytest.mark.parametrize("deadline", [20.0, 1e-3])
def test_weighted_sampling_matches_brute_force(points, passes, monkeypatch, deadline):
    monkeypatch.setattr("regionlens.clustering.passes.DEADLINE", deadline)
    centroids = POINTS[None, :2]
    run = np.zeros(1, int)
    _, candidates = passes.draw(run, centroids, np.array([5]), run, np.array([True]))

    salted_hash = (
        f"xxhash64({', '.join(f'bigint(rint({z} * 1e6))' for z in FEATURES)}) ^ 5"
    )
    random_exprs = [
        f"shiftrightunsigned(xxhash64({salted_hash}, {i}), 12)"
        for i in range(NUM_CANDIDATES)
    ]
    rows = np.array(
        points.where("weight > 0")
        .selectExpr(*FEATURES, "weight", *random_exprs)
        .collect()
    )
    sampling_weights = rows[:, 3] * squared_distances(rows[:, :3], centroids[0]).min(
        axis=1
    )
    sampling_keys = -np.log((rows[:, 4:] + 0.5) / 2**52) / sampling_weights[:, None]
    assert (
        candidates[0].tolist()
        == rows[sampling_keys.argmin(axis=0), :3].ravel().tolist()
    )
