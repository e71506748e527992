"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

A router is fitted on a bounded sample (:mod:`.learned_partitions`) and assigns each row to a
partition. A query probes its most likely partitions, whose rows are reranked by exact distance.
The number of probes needed depends on the data, so it is tuned against brute force over all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.llm.bounded import hash_sample
from regionlens.llm.columns import named
from regionlens.llm.learned_partitions import Router
from regionlens.operators.ordering import POSITION_COLUMN, get_top_n_per_group
from regionlens.runtime.scratch import materialize

SAMPLE_SIZE = 10_000
SAMPLE_PER_PART = 40
TARGET_RECALL = 0.96
TUNING_QUERIES = 256
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 4096, 1024
QUERIES_PER_BATCH = 256
# Error bound for squared distances computed by matrix product, relative to the squared norms.
ROUNDING_TOLERANCE = 1e-11

INDEX_SCHEMA = "id long, vector array<double>, part int"
RESULT_SCHEMA = "query_id long, id long, part int, score double"


class VectorIndex:
    """Indexes the valid vectors of an integer-keyed table into ``parts`` learned partitions.

    Rows are excluded if their key or vector is null, or if the vector is zero, has a null or
    non-finite component, or does not have the most common dimension. Duplicate rows are separate
    candidates. The router is trained on at most ``sample_size`` rows. ``parts`` defaults to half
    the square root of the row count, capped so that there are 40 sample rows per partition.
    """

    def __init__(
        self,
        rows: DataFrame,
        parts: int | None = None,
        sample_size: int = SAMPLE_SIZE,
        seed: int = 0,
        key: str = "vec_id",
        vector: str = "embedding",
    ):
        self._key, self._vector = key, vector
        valid_rows = self._usable(rows)
        dim_counts = valid_rows.groupBy(F.size("vector").alias("length")).count()
        self._length, num_rows = dim_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_rows = valid_rows.filter(F.size("vector") == self._length)

        sample_table = hash_sample(
            valid_rows, num_rows, sample_size, F.struct("id", "vector")
        ).toArrow()
        sample = (
            _to_matrix(sample_table)
            if sample_table.num_rows
            else np.zeros((1, self._length))
        )
        parts = parts or min(math.isqrt(num_rows) // 2, len(sample) // SAMPLE_PER_PART)
        self._router = router = Router(sample, min(max(parts, 1), len(sample)), seed)

        def assign_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                partition_ids = router.logits(_to_matrix(batch)).argmax(axis=1)
                yield batch.append_column("part", pa.array(partition_ids, pa.int32()))

        self._rows = materialize(valid_rows.mapInArrow(assign_partitions, INDEX_SCHEMA))
        self.sizes = _count_rows_per_partition(self._rows, router.parts)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        probes: int | None = None,
        target_recall: float = TARGET_RECALL,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, key and ``score``.

        ``queries`` has the indexed table's columns; a key with several vectors uses the smallest.
        Rows with the query's own key are excluded, and ties go to the smaller key. Each query
        searches ``probes`` partitions, plus more if those contain too few rows. The default is the
        fewest probes that reach ``target_recall`` according to :meth:`recall_by_probes`.
        """
        if probes is None:
            probes = 1 + int(
                np.searchsorted(self.recall_by_probes(queries, k), target_recall)
            )
        routes = materialize(self._route(self._queries(queries), probes, 2 * k))
        row_blocks = -(-self.sizes // ROWS_PER_BLOCK)
        query_blocks = -(
            -_count_rows_per_partition(routes, len(self.sizes)) // QUERIES_PER_BLOCK
        )

        # Pair each partition's row blocks with its query blocks to split hot partitions over tasks.
        block_keys = ["part", "row_block", "query_block"]
        salted_queries = _replicate_across_blocks(
            routes, "query_block", query_blocks, "row_block", row_blocks
        )
        salted_rows = _replicate_across_blocks(
            self._rows, "row_block", row_blocks, "query_block", query_blocks
        )
        candidates = (
            salted_queries.groupBy(block_keys)
            .cogroup(salted_rows.groupBy(block_keys))
            .applyInArrow(
                lambda query_block, row_block: _nearest(query_block, row_block, k),
                RESULT_SCHEMA,
            )
        )
        rank = F.col(POSITION_COLUMN).cast("int").alias("rank")
        return _top_k_per_query(candidates, k).select(
            "query_id", rank, F.col("id").alias(self._key), "score"
        )

    def recall_by_probes(
        self, queries: DataFrame, k: int = 10, sample_size: int = TUNING_QUERIES
    ) -> np.ndarray:
        """Estimate recall at 1, 2, ... probes on a query sample, against a brute-force search."""
        queries = self._queries(queries)
        sampled_queries = hash_sample(
            queries, queries.count(), sample_size, F.col("id")
        )
        query_table = sampled_queries.toArrow().sort_by("id")

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _nearest(query_table, batch, k).to_batches()

        ground_truth = _top_k_per_query(
            self._rows.mapInArrow(search_brute_force, RESULT_SCHEMA), k
        ).toArrow()
        if not ground_truth.num_rows:
            return np.ones(len(self.sizes))
        partition_ranks = np.argsort(
            self._router.ranking(_to_matrix(query_table)), axis=1
        )
        query_idx = np.searchsorted(
            query_table["id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        hit_ranks = partition_ranks[query_idx, ground_truth["part"].to_numpy()]
        return np.cumsum(np.bincount(hit_ranks, minlength=len(self.sizes))) / len(
            hit_ranks
        )

    def _usable(self, rows: DataFrame) -> DataFrame:
        vectors = rows.select(
            named(self._key).cast("long").alias("id"),
            named(self._vector).cast("array<double>").alias("vector"),
        )
        is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
        is_nonzero = F.exists("vector", lambda value: value != 0)
        return vectors.filter(F.isnotnull("id") & is_finite & is_nonzero)

    def _queries(self, rows: DataFrame) -> DataFrame:
        valid_rows = self._usable(rows).filter(F.size("vector") == self._length)
        return valid_rows.groupBy("id").agg(F.min("vector").alias("vector"))

    def _route(self, queries: DataFrame, probes: int, min_rows: int) -> DataFrame:
        router, sizes = self._router, self.sizes

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in range(0, batch.num_rows, QUERIES_PER_BATCH):
                    query_batch = batch.slice(offset, QUERIES_PER_BATCH)
                    ranking = router.ranking(_to_matrix(query_batch))
                    ranked_sizes = sizes[ranking]
                    needs_more_rows = (
                        np.cumsum(ranked_sizes, axis=1) - ranked_sizes < min_rows
                    )
                    probe_mask = (np.arange(len(sizes)) < probes) | needs_more_rows
                    query_idx, rank_idx = np.nonzero(probe_mask & (ranked_sizes > 0))
                    partition_ids = pa.array(ranking[query_idx, rank_idx], pa.int32())
                    yield query_batch.take(query_idx).append_column(
                        "part", partition_ids
                    )

        return queries.mapInArrow(route_queries, INDEX_SCHEMA)


def _count_rows_per_partition(rows: DataFrame, parts: int) -> np.ndarray:
    sizes = np.zeros(parts, np.int64)
    for partition_id, size in rows.groupBy("part").count().collect():
        sizes[partition_id] = size
    return sizes


def _replicate_across_blocks(
    rows: DataFrame,
    salt_col: str,
    salt_counts: np.ndarray,
    replica_col: str,
    replica_counts: np.ndarray,
) -> DataFrame:
    """Hash each partition's rows into ``salt_col`` blocks, one copy per ``replica_col`` block."""

    def get_block_count(block_counts: np.ndarray) -> Column:
        return F.get(
            F.from_json(F.lit(str(block_counts.tolist())), "array<int>"), F.col("part")
        )

    # The Spark partition id spreads out exact duplicates, which hashing the row alone cannot do.
    salt = F.pmod(
        F.hash("id", "vector", F.spark_partition_id()), get_block_count(salt_counts)
    )
    replica_ids = F.sequence(F.lit(0), get_block_count(replica_counts) - 1)
    matched_rows = rows.filter(get_block_count(replica_counts) > 0)
    return matched_rows.withColumn(salt_col, salt).withColumn(
        replica_col, F.explode(replica_ids)
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return get_top_n_per_group(candidates, k, ["score", "id"], ["query_id"])


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(rows.num_rows, -1)


def _nearest(queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int) -> pa.Table:
    """Return the ``k`` nearest ``rows`` for each query.

    Candidates are shortlisted with a matrix product, then reranked by exact distance.
    """
    result_query_ids, result_indices, scores = (
        [np.empty(0, dtype)] for dtype in (np.int64, np.intp, np.float64)
    )
    if queries.num_rows and rows.num_rows:
        ids = rows["id"].to_numpy()
        points = _to_matrix(rows)
        query_ids = queries["id"].to_numpy()
        vectors = _to_matrix(queries)
        squared_norms = (points**2).sum(axis=1)
        for offset in range(0, len(vectors), QUERIES_PER_BATCH):
            batch = slice(offset, offset + QUERIES_PER_BATCH)
            is_self = query_ids[batch, None] == ids
            approx_scores = np.where(
                is_self, np.inf, squared_norms - 2 * vectors[batch] @ points.T
            )
            kth_score = np.partition(approx_scores, min(k, len(ids)) - 1)[
                :, min(k, len(ids)) - 1
            ]
            margin = ROUNDING_TOLERANCE * (
                squared_norms.max() + (vectors[batch] ** 2).sum(axis=1)
            )
            exclude_masks = (approx_scores > (kth_score + margin)[:, None]) | is_self
            for query_id, vector, excluded in zip(
                query_ids[batch], vectors[batch], exclude_masks
            ):
                candidates = np.flatnonzero(~excluded)
                distances = np.sqrt(((points[candidates] - vector) ** 2).sum(axis=1))
                top_k = np.lexsort((ids[candidates], distances))[:k]
                result_query_ids.append(np.full(len(top_k), query_id))
                result_indices.append(candidates[top_k])
                scores.append(distances[top_k])
    neighbours = rows.select(["id", "part"]).take(np.concatenate(result_indices))
    columns = [
        np.concatenate(result_query_ids),
        *neighbours.columns,
        np.concatenate(scores),
    ]
    return pa.table(columns, names=["query_id", "id", "part", "score"])
