"""K-means with deterministic, quantile-based initialization for reproducible results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.clustering.features import FEATURES, fit_scales, standardize
from regionlens.clustering.kmeans import KMeans
from regionlens.model.facts import PER_CAPITA_COLUMN
from regionlens.operators.joins import with_group_totals
from regionlens.operators.ordering import with_row_number
from regionlens.schemas import VINTAGE_COLUMNS


def cluster_from_quantiles(
    facts: DataFrame,
    group_cols: Sequence[str] = VINTAGE_COLUMNS,
    kmeans: KMeans = KMeans(),
) -> DataFrame:
    """Return the complete facts with their ``cluster`` and its mean GDP per capita.

    Facts are sorted by GDP per capita and split into k equal-sized buckets, and centre j is
    initialized to the middle fact of bucket j. Groups with fewer than k complete facts are dropped.
    """
    k, facts = kmeans.k, facts.drop("cluster")
    points = standardize(facts, fit_scales(facts, group_cols)).filter(
        F.col("n_facts") >= k
    )
    midpoints_sql = ", ".join(f"n_facts * {2 * j + 1} div {2 * k}" for j in range(k))
    seed_points = F.collect_list(F.struct("_place", F.array(*FEATURES).alias("point")))
    initial_centres = (
        with_row_number(
            points, [PER_CAPITA_COLUMN, "id_estado", "id_fato"], group_cols, "_place"
        )
        .filter(f"_place - 1 IN ({midpoints_sql})")
        .groupBy(*group_cols)
        .agg(F.sort_array(seed_points)["point"].alias("centres"))
    )
    centres = kmeans.fit_from(
        points.withColumn("weight", F.lit(1)), initial_centres, group_cols
    )
    assigned_df = kmeans.assign(points, centres).select(*facts.columns, "cluster")
    return with_group_totals(
        assigned_df,
        [*group_cols, "cluster"],
        centre_per_capita=F.avg(PER_CAPITA_COLUMN),
    )
