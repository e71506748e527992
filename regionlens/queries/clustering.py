"""Queries that cluster the stored facts into socioeconomic profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionlens.analysis import profiles as studies
from regionlens.clustering import profiles
from regionlens.clustering.features import FEATURES, MEASURES, fit_scales, standardize
from regionlens.clustering.fixed_start import cluster_from_quantiles
from regionlens.clustering.profiles import PROFILE_COLUMNS, ProfileModel
from regionlens.clustering.selection import compare_cluster_counts
from regionlens.clustering.stability import compute_profile_agreement
from regionlens.model.facts import RANK_COLUMN, filter_complete_facts, with_per_capita
from regionlens.model.views import get_facts_with_known_location
from regionlens.reports.exports import export_table
from regionlens.runtime.scratch import materialize, create_scratch_path
from regionlens.runtime.session import spread
from regionlens.schemas import DEFAULT_VINTAGE, FACT_KEY, VINTAGE_COLUMNS
from regionlens.sources.tables import read_stored_tables, read_table


def rank_and_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank facts by GDP per capita and cluster them into up to four profiles per vintage."""
    facts = _read_facts(spark, data_dir).select("id_fato", *FACT_KEY, *MEASURES)
    return profiles.rank_and_cluster(facts)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of population, GDP and GDP per capita within each vintage."""
    facts = _read_facts(spark, data_dir)
    return standardize(facts, fit_scales(facts, VINTAGE_COLUMNS)).select(
        "id_fato", *VINTAGE_COLUMNS, *FEATURES
    )


def cluster_within_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and cluster states within each region to compare them with their regional peers."""
    complete_facts = filter_complete_facts(
        get_facts_with_known_location(read_stored_tables(spark, data_dir))
    )
    facts = materialize(complete_facts.select(*FACT_KEY, "id_regiao", *MEASURES))
    clustered_facts = profiles.rank_and_cluster(facts, [*VINTAGE_COLUMNS, "id_regiao"])
    return clustered_facts.drop("populacao", "pib_mil_reais").withColumnRenamed(
        RANK_COLUMN, "region_rank"
    )


def kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means from fixed initial centroids so that the clusters are deterministic."""
    assignments = cluster_from_quantiles(_read_facts(spark, data_dir))
    return assignments.select(
        "id_fato", *VINTAGE_COLUMNS, "cluster", "centre_per_capita"
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k=2 to k=8 by cost and silhouette score to check whether k=4 fits the data."""
    return compare_cluster_counts(spread(_read_facts(spark, data_dir)))


def score_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all facts with one vintage's saved model so profiles are comparable across years."""
    facts = _read_facts(spark, data_dir)
    model_path = create_scratch_path(spark, "model")
    ProfileModel.fit(facts.filter(DEFAULT_VINTAGE.matches())).save(model_path)
    scored_facts = ProfileModel.load(spark, model_path).score(facts)
    return scored_facts.select(
        "id_fato", *VINTAGE_COLUMNS, *PROFILE_COLUMNS, "distance"
    )


def profile_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, typical state and compactness of each profile per vintage."""
    return studies.describe_profiles(_read_facts(spark, data_dir))


def profile_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each profile's share of the states in each region."""
    tables = read_stored_tables(spark, data_dir)
    return studies.compute_profile_shares(
        tables.with_facts(with_per_capita(tables.facts))
    )


def profile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return states' moves to richer or poorer profiles and export transition counts as CSV."""
    changes = materialize(studies.compute_profile_changes(_read_facts(spark, data_dir)))
    export_table(
        studies.count_transitions(changes),
        create_scratch_path(spark, "exports"),
        "transitions",
    )
    return changes


def profile_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each fact keeps its profile across random initializations and resamples."""
    return compute_profile_agreement(_read_facts(spark, data_dir))


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_per_capita(read_table(spark, data_dir, "stored_facts"))
