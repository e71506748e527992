"""Binning and sampling for population vs. GDP scatter charts with too many points to plot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.operators.ordering import get_top_n_per_group
from regionlens.schemas import DOUBLE, LONG, VINTAGE_COLUMNS

AXES = ["populacao", "pib_mil_reais"]


def aggregate_by_grid_cell(
    facts_df: DataFrame, population_step: int = 500_000, gdp_step: int = 25_000_000
) -> DataFrame:
    """Compute the count and mean of the points in each grid cell, per vintage and region."""
    return (
        facts_df.dropna(subset=AXES)
        .groupBy(
            *VINTAGE_COLUMNS,
            "id_regiao",
            _get_cell_index("populacao", population_step).alias("population_cell"),
            _get_cell_index("pib_mil_reais", gdp_step).alias("gdp_cell"),
        )
        .agg(
            F.count("*").alias("n_facts"),
            *(
                (F.sum(axis).cast(DOUBLE) / F.count("*")).alias(f"mean_{axis}")
                for axis in AXES
            ),
        )
    )


def stratified_sample(
    facts_df: DataFrame, max_per_region: int = 200, seed: int = 42
) -> DataFrame:
    """Sample up to ``max_per_region`` points per region, each with its sampling ``weight``.

    Rows with the lowest ``id_fato`` hashes are selected, so the sample is independent of
    partitioning and row order.
    """
    points_df = facts_df.dropna(subset=AXES).withColumn(
        "_draw", F.xxhash64("id_fato", F.lit(seed))
    )
    weight = F.col("count") / F.least("count", F.lit(max_per_region))
    return (
        get_top_n_per_group(
            points_df, max_per_region, ["_draw", "id_fato"], ["id_regiao"]
        )
        .join(points_df.groupBy("id_regiao").count(), "id_regiao")
        .select("id_fato", "id_regiao", *AXES, weight.alias("weight"))
    )


def _get_cell_index(axis: str, step: int) -> Column:
    # Dividing first could round a value just below a boundary up into the next cell.
    return ((F.col(axis) - F.pmod(axis, F.lit(step))) / step).cast(LONG)
