"""Test approximate nearest-neighbour search against brute-force results."""

import os

import numpy as np
import pandas as pd
import pytest

from regionlens.llm import neighbours, queries
from regionlens.llm.learned_partitions import partition_graph, build_neighbour_graph
from regionlens.llm.neighbours import VectorIndex
from tests.llm.corpus import with_clashing_columns
from tests.support.tables import create_df, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_blobs(num_clusters, cluster_size):
    rng = np.random.default_rng(0)
    return rng.normal(
        rng.normal(size=(num_clusters, 12)).repeat(cluster_size, axis=0), 0.2
    )


def compute_recall(result, points, query_ids):
    """Return recall@10, asserting that each query has ten rows sorted by exact distance."""
    hits = 0
    assert sorted(set(result["query_id"])) == list(query_ids)
    for query_id, matches in result.sort_values("rank").groupby("query_id"):
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        distances[query_id] = np.inf
        assert matches["rank"].tolist() == list(range(1, 11))
        assert matches["score"].tolist() == sorted(distances[matches["vec_id"]])
        hits += np.isin(
            matches["vec_id"], np.argsort(distances, kind="stable")[:10]
        ).sum()
    return hits / len(result)


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, sample_dir):
    input_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    embeddings = pd.read_parquet(f"{input_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    points = np.stack(embeddings["embedding"]).astype(float)
    result = queries.nearest_embeddings(spark, input_dir).toPandas()
    assert compute_recall(result, points, range(0, len(points), 100)) >= 0.9


def test_clustered_vectors_reach_high_recall_with_few_probes_and_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "ROWS_PER_BLOCK", 40)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 5)
    points = make_blobs(32, 100)
    df = create_df(spark, list(enumerate(points.tolist())), VECTOR_SCHEMA)
    index = VectorIndex(df, parts=32, sample_size=1_500)
    assert index.sizes.sum() == len(points) and index.sizes.max() <= 200
    assert index.recall_by_probes(df)[2] >= 0.95
    result = index.search(df.where("vec_id % 20 = 0"), probes=3).toPandas()
    assert compute_recall(result, points, range(0, len(points), 20)) >= 0.95


@pytest.mark.parametrize("parts", [1, 7, 8])
def test_graph_partitions_are_balanced_with_low_edge_cut(parts):
    points = make_blobs(56, 15)
    graph = build_neighbour_graph(points)
    labels = partition_graph(points, graph, parts)
    assert set(np.bincount(labels)) == {len(points) // parts}
    assert (labels[graph] != labels[:, None]).mean() < 0.05


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, -inf],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (9, [1.0, 0.0]),
        (8, [1.0, 0.0]),
        (7, [1.0, 0.0]),
        (6, [4.0, 4.0]),
        (6, [4.0, 4.0]),
    ]
    df = create_df(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    df = with_clashing_columns(df)
    result = VectorIndex(df, parts=3).search(df.where("vec_id NOT IN (7, 8)"), probes=1)
    assert collect_sorted_tuples(result) == [
        *((6, rank, 6 + rank, 5.0) for rank in (1, 2, 3)),
        *((9, 1, 7, 0.0), (9, 2, 8, 0.0), (9, 3, 6, 5.0), (9, 4, 6, 5.0)),
    ]
