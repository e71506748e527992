"""K-means for many groups of any size, fitted in shared Spark jobs.

MLlib fits one model at a time, with separate jobs for every group and initialization. As in MLlib,
Spark aggregates the points and only centres return to the driver, but here all groups and
initializations share each pass (:mod:`regionlens.clustering.passes`). Each run iterates over all
of its group's points and is excluded from later passes once it converges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from regionlens.clustering import runs, small_groups
from regionlens.clustering.blocks import Blocks, group_label, pack_blocks
from regionlens.clustering.centres import CentreColumns
from regionlens.clustering.features import FEATURES
from regionlens.clustering.passes import WEIGHTING_COLUMN, SparkPasses
from regionlens.clustering.runs import best_centres, run_lloyd_iterations
from regionlens.clustering.small_groups import ArrayPasses
from regionlens.operators.joins import LookupTable
from regionlens.operators.rows import create_empty_df, union_all
from regionlens.runtime.scratch import checkpoint, checkpoint_with_metrics
from regionlens.runtime.session import get_shuffle_partitions
from regionlens.runtime.shipping import pickle_modules_by_value
from regionlens.schemas import DOUBLE

pickle_modules_by_value(runs, small_groups)

# Groups are fitted in batches of about this many centres, which limits the data a pass broadcasts
# and collects. Batching does not affect results.
CENTRES_PER_BATCH = 200_000
# Placeholder grouping key, used when there are no group columns.
GLOBAL_GROUP_COLUMN = "_everything"
HYPERPARAMETERS = ("k", "starts", "seed")
# Expands each row to one per variant, and adds ``WEIGHTING_COLUMN`` and ``_settings``.
FitExpander = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KMeans:
    """Grouped k-means estimator. Points need ``FEATURES``, a ``weight`` and non-null group keys."""

    k: int = 4
    starts: int = 10
    seed: int = 42
    max_iterations: int = 300

    def __post_init__(self) -> None:
        if min(self.k, self.starts, self.max_iterations) < 1:
            raise ValueError(
                "k-means needs at least one cluster, one start and one iteration"
            )

    @property
    def row_bytes(self) -> int:
        """Upper bound on the size in bytes of a row holding one group's centres."""
        return 64 * (self.k + 2)

    def for_small_groups(self) -> KMeans:
        """Return an equivalent estimator that fits each group in one task, for small groups."""
        return _TaskLocalKMeans(**asdict(self))

    def fit(
        self,
        points: DataFrame,
        group_cols: Sequence[str],
        variants: Mapping[str, Sequence[int]] | None = None,
        weight_cols: Sequence[str] = ("weight",),
        **overrides: Column,
    ) -> LookupTable:
        """Return the ``centres`` of each group's lowest-cost run, by ascending GDP per capita.

        A group with fewer than ``k`` distinct points of non-zero weight gets one centre per point.
        ``variants`` maps additional key columns to their values: every group is fitted once per
        combination, on a single copy of its points. ``overrides`` can set ``k``, ``starts`` and
        ``seed`` to expressions over any key columns; ``self.k`` must then be the maximum k. It can
        also set ``weighting``, a zero-based index into ``weight_cols``.
        """
        keys, variants = list(group_cols) or [GLOBAL_GROUP_COLUMN], variants or {}
        settings = F.array(
            [
                overrides.get(name, F.lit(getattr(self, name)))
                for name in HYPERPARAMETERS
            ]
        )
        weighting = overrides.get("weighting", F.lit(0))

        def expand_fits(df: DataFrame) -> DataFrame:
            for name, values in variants.items():
                df = df.withColumn(
                    name, F.explode(F.lit(list(values)).cast("array<int>"))
                )
            return df.withColumns({WEIGHTING_COLUMN: weighting, "_settings": settings})

        centres, n_fits = self._search(
            _distinct(points, keys, weight_cols), keys, weight_cols, expand_fits
        )
        return LookupTable(
            centres.drop(GLOBAL_GROUP_COLUMN),
            [*group_cols, *variants],
            n_fits,
            self.row_bytes,
        )

    def fit_from(
        self, points: DataFrame, initial_centres: DataFrame, group_cols: Sequence[str]
    ) -> LookupTable:
        """Fit each group's ``centres`` from its k ``initial_centres``, preserving their order."""

        def refine_centres(passes: SparkPasses, centres: np.ndarray) -> list:
            run_lloyd_iterations(
                passes, np.arange(len(centres)), centres, self.max_iterations
            )
            return centres.tolist()

        keys = list(group_cols) or [GLOBAL_GROUP_COLUMN]
        weight_cols = ["weight"]
        initial_centres = initial_centres.withColumns(
            {GLOBAL_GROUP_COLUMN: F.lit(0), WEIGHTING_COLUMN: F.lit(0)}
        )
        fit_specs = initial_centres.select(*keys, WEIGHTING_COLUMN, "centres")
        blocks = pack_blocks(_distinct(points, keys, weight_cols), keys, weight_cols)
        centres, n_fits = self._in_batches(blocks, keys, fit_specs, refine_centres)
        return LookupTable(
            centres.drop(GLOBAL_GROUP_COLUMN), group_cols, n_fits, self.row_bytes
        )

    def assign(
        self, points: DataFrame, centres: LookupTable, how: str = "inner"
    ) -> DataFrame:
        """Join the points to their group's ``centres`` and add the nearest ``cluster``.

        ``cost`` is the squared distance to the nearest centre. ``costs`` holds the squared distance
        to each of the k centres, with infinity for missing ones. Ties resolve to the lowest cluster
        ID, and points without centres get -1.
        """
        centre_cols = CentreColumns(self.k)
        joined_df = replace(centres, table=centre_cols.unpack(centres.table)).attach(
            points, how
        )
        assigned_df = centre_cols.with_nearest(joined_df).withColumn(
            "costs", F.array(centre_cols.costs)
        )
        return assigned_df.drop(*centre_cols.names, *centre_cols.costs)

    def _search(
        self,
        points: DataFrame,
        keys: list[str],
        weight_cols: Sequence[str],
        expand_fits: FitExpander,
    ) -> tuple[DataFrame, int]:
        def fit_batch(passes: SparkPasses, settings: np.ndarray) -> list:
            return best_centres(
                passes, settings, (self.k, len(FEATURES)), self.max_iterations
            )

        blocks = pack_blocks(points, keys, weight_cols)
        return self._in_batches(blocks, keys, expand_fits(blocks.groups), fit_batch)

    def _in_batches(
        self,
        blocks: Blocks,
        group_cols: list[str],
        fit_specs: DataFrame,
        fit_batch: Callable[[SparkPasses, np.ndarray], list],
    ) -> tuple[DataFrame, int]:
        """Fit in batches and return the centres DataFrame and its row count.

        ``fit_batch`` receives each batch's values from the last column of ``fit_specs``.
        """
        spark = fit_specs.sparkSession
        keys = fit_specs.drop(WEIGHTING_COLUMN).columns[:-1]
        schema = _centres_schema(fit_specs, keys)
        result_dfs = [create_empty_df(spark, schema)]
        n_fits = 0
        fit_specs = fit_specs.select(group_label(group_cols), "*")
        blocks.packed.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            for batch in _collect_batches(
                fit_specs, keys, CENTRES_PER_BATCH / (self.k * self.starts)
            ):
                passes = SparkPasses(blocks.packed, batch)
                centres = pa.array(
                    fit_batch(passes, np.array(batch.columns[-1].to_pylist()))
                )
                batch_result = batch.select(keys).append_column("centres", centres)
                result_dfs.append(
                    checkpoint(spark.createDataFrame(batch_result, schema).coalesce(1))
                )
                n_fits += batch.num_rows
        finally:
            blocks.packed.unpersist()
        return union_all(result_dfs), n_fits


class _TaskLocalKMeans(KMeans):
    """K-means that fits each group within a single task.

    With ten initializations a small group has more centres than points, so it is cheaper to shuffle
    the points than to broadcast the centres.
    """

    def _search(
        self,
        points: DataFrame,
        keys: list[str],
        weight_cols: Sequence[str],
        expand_fits: FitExpander,
    ) -> tuple[DataFrame, int]:
        shape = (self.k, len(FEATURES))
        max_iterations = self.max_iterations
        keys = (
            expand_fits(points.select(keys)).drop(WEIGHTING_COLUMN, "_settings").columns
        )
        weight = F.get(F.array(*weight_cols), WEIGHTING_COLUMN).alias("weight")
        points = expand_fits(checkpoint(points)).select(
            *keys, *FEATURES, weight, "_settings"
        )
        points = points.filter("weight != 0")

        def fit_group(table: pa.Table) -> pa.Table:
            coords = np.column_stack(
                [table[feature].to_numpy() for feature in FEATURES]
            )
            passes = ArrayPasses(coords, table["weight"].to_numpy())
            first_row = table.slice(0, 1)
            group_settings = np.array(first_row["_settings"].to_pylist())
            centres = best_centres(passes, group_settings, shape, max_iterations)
            return first_row.select(keys).append_column("centres", pa.array(centres))

        # The groups are small but slow to fit, so their partitions must not be coalesced.
        repartitioned_df = points.repartition(
            get_shuffle_partitions(points.sparkSession), *keys
        )
        grouped = repartitioned_df.groupBy(keys)
        centres = LookupTable.of(
            grouped.applyInArrow(fit_group, _centres_schema(points, keys)), keys
        )
        return centres.table, centres.size


def _distinct(
    points: DataFrame, keys: list[str], weight_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate points within each group, summing their weights."""
    weight_sums = [
        F.expr(f"coalesce(double(sum({name})), 0D) AS {name}") for name in weight_cols
    ]
    return (
        points.withColumn(GLOBAL_GROUP_COLUMN, F.lit(0))
        .groupBy(*keys, *FEATURES)
        .agg(*weight_sums)
    )


def _collect_batches(
    groups: DataFrame, keys: list[str], batch_size: float
) -> Iterator[pa.Table]:
    groups, metrics = checkpoint_with_metrics(groups, groups=F.count("*"))
    n_batches = math.ceil(metrics["groups"] / batch_size)
    for batch_id in range(n_batches):
        batch = groups.filter(
            F.pmod(F.xxhash64(*keys), F.lit(n_batches)) == batch_id
        ).toArrow()
        if batch.num_rows:
            yield batch


def _centres_schema(df: DataFrame, keys: list[str]) -> StructType:
    centres_field = StructField("centres", ArrayType(ArrayType(DOUBLE)))
    return StructType([*(df.schema[name] for name in keys), centres_field]).toNullable()
