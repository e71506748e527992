"""Scalable ranks, row numbers, running totals and lag/lead for groups of any size.

Each operator matches the equivalent window function, but runs on range slices of the sort order
(see :mod:`regionlens.operators.slicing`) to distribute large groups across tasks. ``proxy_df`` is
a cheaper DataFrame with a similar sort key distribution, such as the input before a join.
``size`` is the row count, if known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlens.operators.slicing import (
    KEY_COLUMN,
    Descending,
    RangeSlices,
    SortKey,
    build_sort_expressions,
)
from regionlens.schemas import LONG

POSITION_COLUMN = "sort_pos"

# For limits up to this threshold, Spark applies the per-group limit in each task before the shuffle.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_dense_rank(
    df: DataFrame,
    name: str,
    sort_key: SortKey,
    group_cols: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Add the 1-based dense rank by ``sort_key``. Null values get a null rank."""
    value = F.col(sort_key.name if isinstance(sort_key, Descending) else sort_key)
    slices = RangeSlices(df, [sort_key], group_cols, spread_ties=True, size=size)
    offsets_df = _with_slice_offsets(slices, F.count_distinct(value))
    rank = F.zeroifnull("_before") + F.dense_rank().over(slices.within)
    return slices.finish(offsets_df, **{name: F.when(value.isNotNull(), rank)})


def with_average_rank(
    df: DataFrame, name: str, sort_key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based rank by ``sort_key``, assigning ties the average of their positions."""
    slices = RangeSlices(df, [sort_key], group_cols, spread_ties=True)
    offsets_df = _with_slice_offsets(slices, F.count("*"))
    min_rank = F.rank().over(slices.within)
    max_rank = F.when(slices.is_tie, F.col("_own")).otherwise(
        F.count("*").over(slices.within)
    )
    return slices.finish(
        offsets_df, **{name: F.zeroifnull("_before") + (min_rank + max_rank) / 2}
    )


def with_running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    sort_keys: Sequence[SortKey],
    group_cols: Sequence[str] = (),
    proxy_df: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``amount``. ``sort_keys`` should break all ties."""
    slices = RangeSlices(df, sort_keys, group_cols, like=proxy_df, size=size)
    offsets_df = _with_slice_offsets(slices, F.sum(amount))
    slice_running_total = F.sum(amount).over(
        slices.within.rowsBetween(Window.unboundedPreceding, 0)
    )
    return slices.finish(
        offsets_df,
        **{name: F.zeroifnull("_before") + F.zeroifnull(slice_running_total)},
    )


def with_row_number(
    df: DataFrame,
    sort_keys: Sequence[SortKey],
    group_cols: Sequence[str] = (),
    name: str = POSITION_COLUMN,
    proxy_df: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group. Rows are also returned and written in this order."""
    return with_running_total(df, name, F.lit(1), sort_keys, group_cols, proxy_df, size)


def with_neighbours(
    df: DataFrame,
    columns: Sequence[str],
    sort_keys: Sequence[SortKey],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``position``, ``group_size``, and the lag and lead values of ``columns``.

    The ``previous`` struct is null for a group's first row and ``following`` for its last.
    ``sort_keys`` must break all ties.
    """
    slices = RangeSlices(df, sort_keys, group_cols)
    value_struct = F.struct(*columns)
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    boundary_aggs = {
        "_head": F.min_by(value_struct, KEY_COLUMN),
        "_tail": F.max_by(value_struct, KEY_COLUMN),
    }
    summaries_df = _with_slice_offsets(
        slices, F.count("*"), **boundary_aggs
    ).withColumns(
        {
            "_total": F.sum("_own").over(slices.across.rowsBetween(*unbounded_frame)),
            "_previous": F.lag("_tail").over(slices.across),
            "_following": F.lead("_head").over(slices.across),
        }
    )
    return slices.finish(
        summaries_df,
        position=F.zeroifnull("_before") + F.row_number().over(slices.within),
        group_size=F.coalesce(
            "_total", F.count("*").over(slices.within.rowsBetween(*unbounded_frame))
        ),
        previous=F.coalesce(F.lag(value_struct).over(slices.within), "_previous"),
        following=F.coalesce(F.lead(value_struct).over(slices.within), "_following"),
    )


def get_top_n_per_group(
    df: DataFrame,
    limit: int,
    sort_keys: Sequence[SortKey],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the row number in ``sort_pos``."""
    if limit <= int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        window = Window.partitionBy(*group_cols).orderBy(
            *build_sort_expressions(sort_keys)
        )
        numbered_df = df.withColumn(POSITION_COLUMN, F.row_number().over(window))
    else:
        numbered_df = with_row_number(df, sort_keys, group_cols)
    position = F.col(POSITION_COLUMN)
    return numbered_df.filter(position <= limit).withColumn(
        POSITION_COLUMN, position.cast(LONG)
    )


def _with_slice_offsets(
    slices: RangeSlices, aggregate: Column, **extra_aggs: Column
) -> DataFrame:
    """Compute ``aggregate`` per slice as ``_own``, and its sum over earlier slices as ``_before``."""
    summaries_df = slices.summarize(_own=aggregate, **extra_aggs)
    return summaries_df.withColumn("_before", F.sum("_own").over(slices.earlier))
