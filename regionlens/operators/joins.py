"""Join operators for keys that may be heavily skewed."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.runtime.scratch import checkpoint_with_metrics
from regionlens.runtime.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 2**20
NARROW_ROW_BYTES = 256

KEY_SAMPLE_FRACTION = 0.01
ROWS_PER_SALT = 5_000
MAX_HOT_KEYS = 10_000
UNHASHABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b)")


def sample_join_keys(rows: DataFrame) -> DataFrame:
    """Return the sample of ``rows`` that :func:`salted_join` uses to detect hot keys."""
    return rows.sample(KEY_SAMPLE_FRACTION, seed=0)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    samples: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys to distribute them across tasks.

    A hot key's rows on one side are split into salt buckets, and its rows on the other side are
    replicated to every bucket, so each pair still matches exactly once. Only the most frequent
    keys are salted; any other has under 1/``MAX_HOT_KEYS`` of the rows and is joined as usual.

    If the join sides are expensive to compute, pass ``samples``: the same two sides, built from
    inputs sampled with :func:`sample_join_keys`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot salt a join of type {how!r}")
    join_keys, samples = list(join_keys), samples or (
        sample_join_keys(left),
        sample_join_keys(right),
    )
    hot_keys_df, metrics = checkpoint_with_metrics(
        _find_hot_keys(*samples, join_keys, how), keys=F.count("*")
    )
    if not metrics["keys"]:
        return left.join(right, join_keys, how)

    def with_salt_columns(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        # Include the partition id, since hashing row values alone cannot separate exact duplicates.
        hashable_cols = [
            name
            for name, dtype in rows.dtypes
            if not UNHASHABLE_TYPE_PATTERN.search(dtype)
        ]
        row_hash = F.xxhash64(*hashable_cols, F.spark_partition_id())
        bucket_counts = {
            side: F.coalesce(f"{side}_blocks", F.lit(1))
            for side in (salt_col, other_salt_col)
        }
        return (
            rows.join(F.broadcast(hot_keys_df), join_keys, "left")
            .withColumn(salt_col, F.pmod(row_hash, bucket_counts[salt_col]))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), bucket_counts[other_salt_col] - 1)),
            )
            .drop("_left_blocks", "_right_blocks")
        )

    salt_cols = ["_left", "_right"]
    joined_df = with_salt_columns(left, *salt_cols).join(
        with_salt_columns(right, *reversed(salt_cols)), [*join_keys, *salt_cols], how
    )
    return joined_df.drop(*salt_cols)


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table of known size, with one or a few rows per key.

    It is broadcast if small enough and joined with :func:`salted_join` otherwise. Without join
    keys it must have at most one row, which is attached to every input row.
    """

    table: DataFrame
    on: Sequence[str]
    size: int
    row_bytes: int = NARROW_ROW_BYTES

    @classmethod
    def of(
        cls,
        table: DataFrame,
        join_keys: Sequence[str],
        row_bytes: int = NARROW_ROW_BYTES,
    ) -> LookupTable:
        """Checkpoint ``table`` and estimate its size.

        ``row_bytes`` is an upper bound on the row size, excluding string and binary data.
        """
        variable_width_cols = [
            F.col(name) for name, dtype in table.dtypes if dtype in ("string", "binary")
        ]
        byte_length = sum(
            (F.zeroifnull(F.octet_length(column)) for column in variable_width_cols),
            F.lit(0),
        )
        table, metrics = checkpoint_with_metrics(
            table, rows=F.count("*"), text=F.ceil(F.avg(byte_length))
        )
        return cls(
            table, join_keys, metrics["rows"], row_bytes + (metrics["text"] or 0)
        )

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table's non-key columns onto ``rows``."""
        if not self.on:
            scalar_row = self.table.select(F.struct("*")).scalar()
            return rows.withColumn("_only", scalar_row).select(*rows.columns, "_only.*")
        if self.size * self.row_bytes <= MAX_BROADCAST_BYTES:
            return rows.join(F.broadcast(self.table), list(self.on), how)
        return salted_join(rows, self.table, self.on, how)


def with_group_totals(
    rows: DataFrame, group: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a whole group to a single task."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return LookupTable.of(rows.groupBy(*group).agg(*agg_exprs), group).attach(rows)


def _find_hot_keys(
    left_sample: DataFrame, right_sample: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` hot keys from the samples, with each side's salt bucket count."""

    def estimate_bucket_count(side_filter: Column) -> Column:
        required_buckets = F.ceil(
            F.count_if(side_filter) / (KEY_SAMPLE_FRACTION * ROWS_PER_SALT)
        )
        return F.least(F.greatest(required_buckets, F.lit(1)), F.lit(max_buckets))

    max_buckets = 4 * get_shuffle_partitions(left_sample.sparkSession)
    keys_df = left_sample.select(*join_keys, F.lit(True).alias("_left"))
    if how == "inner":
        # Left joins split only the left side: replicating it could produce spurious unmatched rows.
        keys_df = keys_df.unionByName(
            right_sample.select(*join_keys, F.lit(False).alias("_left"))
        )
    return (
        keys_df.groupBy(*join_keys)
        .agg(
            estimate_bucket_count(F.col("_left")).alias("_left_blocks"),
            estimate_bucket_count(~F.col("_left")).alias("_right_blocks"),
            F.count("*").alias("_rows"),
        )
        .filter("_left_blocks > 1 OR _right_blocks > 1")
        .orderBy(F.desc("_rows"))
        .limit(MAX_HOT_KEYS)
        .drop("_rows")
    )
