"""Summary statistics, regional shares and year-over-year transitions of cluster profiles.

Input facts must include GDP per capita. Each vintage is clustered independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.analysis.movement import with_previous_year
from regionlens.clustering.centres import explode_centres
from regionlens.clustering.features import FEATURES
from regionlens.clustering.kmeans import KMeans
from regionlens.clustering.profiles import ProfileModel
from regionlens.functions.labels import profile_name
from regionlens.model.facts import PER_CAPITA_COLUMN
from regionlens.model.tables import DimensionalModel
from regionlens.model.views import get_facts_with_known_location
from regionlens.schemas import DOUBLE, FACT_KEY, VINTAGE_COLUMNS


def describe_profiles(facts: DataFrame, kmeans: KMeans = KMeans()) -> DataFrame:
    """Return each profile's size, mean measures and ``cost`` (within-cluster sum of squares).

    Vintages with fewer than two facts are excluded.
    """
    members_df = (
        ProfileModel.fit(facts, VINTAGE_COLUMNS, kmeans)
        .members(facts)
        .filter("n_facts >= 2")
    )
    total_variance = F.expr(" + ".join(f"var_pop({z})" for z in FEATURES))
    profile_label = profile_name(F.col("cluster")).alias("perfil_cluster")
    return members_df.groupBy(*VINTAGE_COLUMNS, "cluster").agg(
        profile_label,
        F.count("*").alias("n_facts"),
        F.avg("populacao").alias("mean_populacao"),
        F.avg(F.col("pib_mil_reais").cast(DOUBLE)).alias("mean_pib_mil_reais"),
        F.avg(PER_CAPITA_COLUMN).alias("mean_per_capita"),
        (F.count("*") * total_variance).alias("cost"),
    )


def compute_profile_shares(
    tables: DimensionalModel, kmeans: KMeans = KMeans()
) -> DataFrame:
    """Compute each profile's share of a region's complete facts, including zero shares."""
    model = ProfileModel.fit(tables.facts, VINTAGE_COLUMNS, kmeans)
    members_df = model.members(tables.facts).select(*FACT_KEY, "cluster")
    cluster_counts = F.array(
        *(F.count_if(F.col("cluster") == cluster) for cluster in range(kmeans.k))
    )
    region_counts_df = (
        get_facts_with_known_location(tables.with_facts(members_df))
        .groupBy(*VINTAGE_COLUMNS, "id_regiao")
        .agg(F.count("*").alias("n_region"), cluster_counts.alias("counts"))
    )
    return explode_centres(model.centres.attach(region_counts_df)).selectExpr(
        *VINTAGE_COLUMNS,
        "id_regiao",
        "cluster",
        *FEATURES,
        "n_region",
        "counts[cluster] AS n_facts",
        "counts[cluster] / n_region AS share",
    )


def compute_profile_changes(facts: DataFrame, kmeans: KMeans = KMeans()) -> DataFrame:
    """Return each complete fact's 1-based profile and its ``movement`` since the previous year."""
    members_df = ProfileModel.fit(facts, VINTAGE_COLUMNS, kmeans).members(facts)
    profiled_df = members_df.select(
        *FACT_KEY, PER_CAPITA_COLUMN, (F.col("cluster") + 1).alias("profile")
    )
    delta = F.col("profile") - F.col("previous_profile")
    movement = F.when(delta > 0, "up").when(delta < 0, "down").when(delta == 0, "same")
    lagged_df = with_previous_year(profiled_df, previous_profile="profile")
    return lagged_df.withColumn("movement", movement.otherwise("new"))


def count_transitions(changes_df: DataFrame) -> DataFrame:
    """Count states by vintage, previous profile and current profile."""
    grouped = changes_df.groupBy(*VINTAGE_COLUMNS, "previous_profile", "profile")
    return grouped.agg(F.count("*").alias("n_states"))
