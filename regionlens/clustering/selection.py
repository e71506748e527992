"""Select the number of profiles by comparing cost and silhouette score over a range of k."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.clustering import boxes
from regionlens.clustering.boxes import squared_distances
from regionlens.clustering.centres import explode_centres
from regionlens.clustering.features import FEATURES, fit_scales, standardize
from regionlens.clustering.kmeans import KMeans
from regionlens.runtime.scratch import checkpoint
from regionlens.runtime.shipping import pickle_modules_by_value
from regionlens.schemas import VINTAGE_COLUMNS

pickle_modules_by_value(boxes)


def compare_cluster_counts(
    facts: DataFrame, k_values: Sequence[int] = range(2, 9), kmeans: KMeans = KMeans()
) -> DataFrame:
    """Standardize facts within each vintage, then cluster all vintages together for each k.

    Returns one row per ``k`` and ``cluster`` with its centre and size, plus that k's ``cost`` and
    mean ``silhouette``. ``chosen`` marks the smallest k with the best silhouette. Values of k that
    equal or exceed the number of distinct points are skipped, as the clustering would be trivial.
    """
    kmeans = replace(kmeans, k=max(k_values))
    points = standardize(facts, fit_scales(facts, VINTAGE_COLUMNS)).select(FEATURES)
    n_distinct = points.distinct().limit(kmeans.k + 1).count()
    valid_k_values = [k for k in k_values if k < n_distinct]
    centres = kmeans.fit(
        points.withColumn("weight", F.lit(1)), [], {"k": valid_k_values}, k=F.col("k")
    )
    centres_by_k = {k: np.array(coords).T for k, coords in centres.table.collect()}
    cluster_stats = checkpoint(_summarize_clusters(points, centres_by_k))
    costs = cluster_stats.groupBy("k").agg(F.sum("cost").alias("cost"))
    scores = checkpoint(
        _compute_silhouettes(points, centres_by_k, cluster_stats).join(costs, "k")
    )
    best_k = scores.agg(F.max_by("k", F.struct("silhouette", -F.col("k")))).scalar()
    return (
        explode_centres(centres.table)
        .join(cluster_stats.select("k", "cluster", "n_facts"), ["k", "cluster"])
        .join(scores, "k")
        .select("k", "cluster", *FEATURES, "n_facts", "cost", "silhouette")
        .withColumn("chosen", F.col("k") == best_k)
    )


def _summarize_clusters(
    points: DataFrame, centres_by_k: Mapping[int, np.ndarray]
) -> DataFrame:
    """Compute the size, cost and centre-to-mean ``shift`` of every cluster for each k."""
    output_cols = ["k", "cluster", "n_facts", "cost", *FEATURES]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords = np.array([batch[feature].to_numpy() for feature in FEATURES])
            for k, centres in centres_by_k.items():
                costs = squared_distances(coords, centres[:, :, None])
                cluster_ids = costs.argmin(axis=0)
                terms = [
                    None,
                    costs.min(axis=0),
                    *(coords - centres.take(cluster_ids, 1)),
                ]
                sums = [np.bincount(cluster_ids, term, k) for term in terms]
                yield pa.record_batch([np.full(k, k), np.arange(k), *sums], output_cols)

    schema = "k long, cluster long, n_facts long, " + ", ".join(
        f"{name} double" for name in output_cols[3:]
    )
    return (
        points.mapInArrow(compute_partial_sums, schema)
        .filter("n_facts > 0")
        .groupBy(F.expr("int(k) AS k"), F.expr("int(cluster) AS cluster"))
        .agg(
            F.sum("n_facts").alias("n_facts"),
            F.sum("cost").alias("cost"),
            F.array([F.sum(feature) / F.sum("n_facts") for feature in FEATURES]).alias(
                "shift"
            ),
        )
    )


def _compute_silhouettes(
    points: DataFrame, centres_by_k: Mapping[int, np.ndarray], cluster_stats: DataFrame
) -> DataFrame:
    """Compute the exact mean silhouette score for each k, using squared Euclidean distance.

    A point's mean squared distance to a cluster equals its squared distance to the cluster mean
    plus the cluster variance, so no pairwise distances are needed. Empty clusters are treated as
    infinitely distant.
    """
    stats_by_k = {
        k: (
            centres.copy(),
            np.full(centres.shape[1], np.inf),
            np.zeros(centres.shape[1]),
        )
        for k, centres in centres_by_k.items()
    }
    for k, cluster, size, cost, shift in cluster_stats.collect():
        means, variances, sizes = stats_by_k[k]
        means[:, cluster] += shift
        variances[cluster], sizes[cluster] = (
            max(cost / size - np.dot(shift, shift), 0),
            size,
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords = np.array([batch[feature].to_numpy() for feature in FEATURES])
            row_indices = np.arange(len(batch))
            for k, (means, variances, sizes) in stats_by_k.items():
                cluster_ids = squared_distances(
                    coords, centres_by_k[k][:, :, None]
                ).argmin(axis=0)
                costs = (
                    squared_distances(coords, means[:, :, None]) + variances[:, None]
                )
                intra_dist = (
                    costs[cluster_ids, row_indices]
                    * (sizes / np.maximum(sizes - 1, 1))[cluster_ids]
                )
                costs[cluster_ids, row_indices] = np.inf
                inter_dist = costs.min(axis=0)
                max_dist = np.maximum(intra_dist, inter_dist)
                is_scorable = (
                    (sizes[cluster_ids] > 1) & (max_dist > 0) & np.isfinite(max_dist)
                )
                silhouette_sum = (
                    (inter_dist - intra_dist)[is_scorable] / max_dist[is_scorable]
                ).sum()
                yield pa.record_batch(
                    {"k": [k], "total": [silhouette_sum], "n_facts": [len(batch)]}
                )

    return (
        points.mapInArrow(compute_partial_sums, "k long, total double, n_facts long")
        .groupBy(F.expr("int(k) AS k"))
        .agg((F.sum("total") / F.sum("n_facts")).alias("silhouette"))
    )
