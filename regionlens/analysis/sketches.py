"""Approximate aggregations that use mergeable sketches to avoid a full sort or shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.model.facts import (
    PER_CAPITA_COLUMN,
    filter_complete_facts,
    with_per_capita,
)
from regionlens.model.observations import parse_valid_observations
from regionlens.operators.joins import NARROW_ROW_BYTES, LookupTable
from regionlens.operators.slicing import with_bucket
from regionlens.schemas import TEXT, VINTAGE_COLUMNS

PERCENTS = (10, 25, 50, 75, 90)
# The rank error of an approximate quantile is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# HyperLogLog with 2^14 registers estimates distinct counts with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_ratio_quantiles(
    located_facts: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate GDP per capita percentiles by vintage and region, without interpolation."""
    group_cols = [*VINTAGE_COLUMNS, "id_regiao"]
    quantiles = _approx_quantiles(percentile / 100 for percentile in percentiles)
    quantile_map = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        filter_complete_facts(located_facts)
        .groupBy(group_cols)
        .agg(F.count("*").alias("n_facts"), quantiles.alias("quantiles"))
        .select("*", F.explode(quantile_map).alias("pct", PER_CAPITA_COLUMN))
        .select(*group_cols, "pct", "n_facts", PER_CAPITA_COLUMN)
    )


def with_percentile(facts: DataFrame, num_buckets: int = 250) -> DataFrame:
    """Add GDP per capita and its approximate ``percentile`` within the vintage.

    Accurate to about 100 / ``num_buckets`` percentile points. Facts are bucketed by their vintage's
    approximate quantiles, which avoids shuffling them.
    """
    per_capita_df = with_per_capita(facts)
    boundaries = _approx_quantiles(
        bucket / num_buckets for bucket in range(1, num_buckets + 1)
    ).alias("_cuts")
    boundary_lookup = LookupTable.of(
        per_capita_df.groupBy(VINTAGE_COLUMNS).agg(boundaries),
        VINTAGE_COLUMNS,
        NARROW_ROW_BYTES + 8 * num_buckets,
    )
    per_capita = F.col(PER_CAPITA_COLUMN)
    bucketed_df = with_bucket(
        boundary_lookup.attach(per_capita_df),
        "_step",
        per_capita,
        F.col("_cuts"),
        num_buckets,
        inclusive=True,
    )
    percentile = F.when(per_capita.isNotNull(), F.col("_step") * 100 / num_buckets)
    return bucketed_df.select(*per_capita_df.columns, percentile.alias("percentile"))


def estimate_state_coverage(feeds_df: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct states per dataset, year and fetch month.

    Monthly sketches are merged into a rollup row with ``fetch_month`` set to "all".
    """
    month = F.trunc(F.col("fetched_at").cast("date"), "month").alias("month")
    group_cols = ["dataset", "ano"]
    return (
        parse_valid_observations(feeds_df)
        .groupBy(*group_cols, month)
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("codigo_estado", HLL_LG_CONFIG_K).alias("seen"),
        )
        .groupingSets([[*group_cols, "month"], group_cols], *group_cols, "month")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("n_states"),
        )
        .withColumn("month", F.substring_index(F.col("month").cast(TEXT), "-", 2))
        .select(
            *group_cols,
            F.coalesce("month", F.lit("all")).alias("fetch_month"),
            "n_rows",
            "n_states",
        )
    )


def _approx_quantiles(probabilities: Iterable[float]) -> Column:
    literals = ", ".join(f"{probability}D" for probability in probabilities)
    return F.expr(
        f"percentile_approx({PER_CAPITA_COLUMN}, array({literals}), {QUANTILE_ACCURACY})"
    )
