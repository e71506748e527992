"""Range-partition rows into slices of similar size, so that no window needs a whole group.

A plain window sends each group to one task, and a single vintage can be a third of all facts.
Here rows are range-partitioned by group and sort key using sampled bounds. Windows run within
each slice, and a small summary table supplies the state each slice needs from its neighbours.

The bounds are embedded as a literal, so a retried task assigns every row to the same slice.
Sampling only affects load balancing, not results. The input is read more than once and must be
deterministic: materialize expensive inputs and floating-point aggregates first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from regionlens.runtime.session import get_shuffle_partitions

MIN_SLICE_ROWS = 2_000
MAX_SLICE_ROWS = 4_000_000
MAX_SLICES = 2**15
SAMPLES_PER_SLICE = 100
MAX_SAMPLES = 1_000_000

KEY_COLUMN = "_key"
SLICE_COLUMN = "_slice"
TASK_COLUMN = "_task"


@dataclass(frozen=True)
class Descending:
    """A numeric column to sort in descending order."""

    name: str


SortKey = str | Descending


def build_sort_expressions(order: Sequence[SortKey]) -> list[Column]:
    """Convert ``order`` to sort expressions, with nulls last in either direction."""
    return [F.expr(_to_ascending_expr(key)).asc_nulls_last() for key in order]


def with_bucket(
    rows: DataFrame,
    name: str,
    value: Column,
    bounds: Column,
    size: int,
    inclusive: bool = False,
) -> DataFrame:
    """Add a bucket index: how many of the ``size`` sorted ``bounds`` are less than ``value``.

    With ``inclusive``, bounds equal to ``value`` also count. This is a binary search with one
    projection per step, so it stays within whole-stage codegen.
    """
    index = F.lit(0)
    for power in reversed(range(size.bit_length())):
        bound = F.get(bounds, index + (2**power - 1))
        is_past_bound = value >= bound if inclusive else value > bound
        rows = rows.withColumn(
            name, index + F.when(is_past_bound, 2**power).otherwise(0)
        )
        index = F.col(name)
    return rows if size else rows.withColumn(name, index)


class RangeSlices:
    """Rows range-partitioned into consecutive slices by ``group`` and ``order``.

    Rows with equal keys share a slice. With ``spread_ties``, a key frequent enough to be sampled
    as a bound gets its own slice, and its rows are distributed across all tasks. Pass ``like`` to
    sample the bounds from a DataFrame with similar keys that is cheaper to read than ``rows``.
    Pass its row count as ``size`` to skip a count. Slices hold up to about ``max_rows`` rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[SortKey],
        group: Sequence[str],
        spread_ties: bool = False,
        like: DataFrame | None = None,
        size: int | None = None,
        max_rows: int | None = None,
    ):
        self._group = list(group)
        self._columns = rows.columns
        key = _build_sort_key(order, group)
        # Cast the key to the exact type of the bounds to avoid a cast in every comparison.
        key_type = rows.select(key).schema[0].dataType.toNullable()
        keyed_df = rows.withColumn(KEY_COLUMN, key.cast(key_type))
        like = rows if like is None else like
        size = like.count() if size is None else size
        bounds = _sample_range_bounds(
            like, size, key, key_type, len(group), max_rows or MAX_SLICE_ROWS
        )
        self._key, self._cuts = key.cast(key_type), bounds
        self._tasks = bounds.size + 1
        self._cut_groups = bounds.group_hashes
        self._rows = with_bucket(
            keyed_df, TASK_COLUMN, F.col(KEY_COLUMN), bounds.keys, bounds.size
        )

        task_id = F.col(TASK_COLUMN)
        if spread_ties and bounds.size:
            tie_flag = (
                F.col(KEY_COLUMN).eqNullSafe(F.get(bounds.keys, task_id)).cast("int")
            )
            salted_task_id = F.pmod(
                task_id + tie_flag * F.spark_partition_id(), F.lit(self._tasks)
            )
            self._rows = self._rows.withColumns(
                {SLICE_COLUMN: 2 * task_id + tie_flag, TASK_COLUMN: salted_task_id}
            )
        else:
            self._rows = self._rows.withColumn(SLICE_COLUMN, 2 * task_id)

        self.is_tie = F.col(SLICE_COLUMN) % 2 == 1
        self.within = Window.partitionBy(TASK_COLUMN, SLICE_COLUMN, *group).orderBy(
            *build_sort_expressions(order)
        )
        self.across = Window.partitionBy(*group).orderBy(SLICE_COLUMN)
        self.earlier = self.across.rowsBetween(Window.unboundedPreceding, -1)

    def with_task(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the task id (the count of bounds below the key) to rows with the same key columns."""
        keyed_df = rows.withColumn(KEY_COLUMN, self._key)
        return with_bucket(
            keyed_df, name, F.col(KEY_COLUMN), self._cuts.keys, self._cuts.size
        ).drop(KEY_COLUMN)

    def summarize(self, **aggregates: Column) -> DataFrame:
        """Aggregate each split group by slice, for use with the ``across`` and ``earlier`` windows.

        Each bound falls in one group, so there are only a few rows per slice for any group count.
        """
        rows = self._rows
        if self._group:
            hashes = ", ".join(map(str, self._cut_groups)) or "NULL"
            rows = rows.filter(
                f"xxhash64({', '.join(map(_quote_identifier, self._group))}) IN ({hashes})"
            )
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return rows.groupBy(SLICE_COLUMN, *self._group).agg(*agg_exprs)

    def finish(self, summary_df: DataFrame, **columns: Column) -> DataFrame:
        """Return the input with ``columns``, which may use the ``within`` window and ``summary_df``.

        ``summary_df`` is derived from :meth:`summarize`, which bounds its size, and is broadcast.
        Unless ties are spread, the output partitions are in sort order.
        """
        join_keys = [SLICE_COLUMN, *self._group]
        rows = self._rows.repartitionById(self._tasks, TASK_COLUMN)
        if self._tasks == 1:
            summary_fields = [
                field for field in summary_df.schema if field.name not in join_keys
            ]
            rows = rows.withColumns(
                {f.name: F.lit(None).cast(f.dataType) for f in summary_fields}
            )
        else:
            summary_df = summary_df.withColumnsRenamed(
                {name: f"_carried{name}" for name in join_keys}
            )
            join_conditions = [
                F.col(name).eqNullSafe(F.col(f"_carried{name}")) for name in join_keys
            ]
            rows = rows.join(F.broadcast(summary_df), join_conditions, "left")
        passthrough_columns = [name for name in self._columns if name not in columns]
        return rows.select(
            *passthrough_columns,
            *(column.alias(name) for name, column in columns.items()),
        )


class _RangeBounds(NamedTuple):
    """An array literal of ``size`` sorted boundary keys, and the hashes of their groups."""

    keys: Column
    size: int
    group_hashes: list[int]


def _quote_identifier(name: str) -> str:
    return f"`{name}`"


def _to_ascending_expr(key: SortKey) -> str:
    return (
        f"-{_quote_identifier(key.name)}"
        if isinstance(key, Descending)
        else _quote_identifier(key)
    )


def _build_sort_key(order: Sequence[SortKey], group: Sequence[str]) -> Column:
    """Build a struct that sorts by ``group``, then ``order``, with fields k0, k1 and so on."""
    parts = list(map(_quote_identifier, group))
    for value in map(_to_ascending_expr, order):
        parts += [f"isnull({value})", value]
    return F.expr(
        f"struct({', '.join(f'{part} AS k{i}' for i, part in enumerate(parts))})"
    )


def _sample_range_bounds(
    rows: DataFrame,
    total: int,
    key: Column,
    kind: StructType,
    num_group_fields: int,
    max_rows: int,
) -> _RangeBounds:
    """Select evenly spaced bounds from a capped sample of ``total`` rows. Small inputs get none."""
    target_slices = max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(total / max_rows)
    )
    num_slices = min(target_slices, total // MIN_SLICE_ROWS, MAX_SLICES)
    if num_slices <= 1:
        return _RangeBounds(F.array(), 0, [])

    bounds_type = ArrayType(kind)
    bounds_expr = f"transform(sequence(1L, {num_slices - 1}), i -> keys[int(i * size(keys) div {num_slices})])"
    group_fields = kind.names[: max(num_group_fields, 1)]
    hashes = F.transform(
        F.from_json("cuts", bounds_type),
        lambda bound: F.xxhash64(*(bound[k] for k in group_fields)),
    )
    bounds_row = (
        rows.sample(
            min(num_slices * SAMPLES_PER_SLICE, MAX_SAMPLES, total) / total, seed=0
        )
        .select(F.sort_array(F.collect_list(key)).alias("keys"))
        .selectExpr(f"to_json({bounds_expr}) AS cuts")
        .select("cuts", F.array_distinct(hashes).alias("hashes"))
        .first()
    )
    return _RangeBounds(
        F.from_json(F.lit(bounds_row.cuts), bounds_type),
        num_slices - 1,
        bounds_row.hashes,
    )
