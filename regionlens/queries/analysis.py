"""Analytical queries on size, inequality and change over time, plus cheaper approximate queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionlens.analysis import size, sketches
from regionlens.analysis.concentration import find_leading_states
from regionlens.analysis.inequality import compute_inequality_indices
from regionlens.analysis.movement import (
    compute_beta_convergence,
    decompose_gdp_growth,
    compute_rank_changes,
)
from regionlens.analysis.peers import find_nearest_peers
from regionlens.model.facts import PER_CAPITA_COLUMN, with_per_capita
from regionlens.model.views import get_facts_with_known_location
from regionlens.schemas import VINTAGE_COLUMNS
from regionlens.sources.tables import read_feeds, read_stored_tables, read_table


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's change in GDP per capita and rank since the previous vintage."""
    return compute_rank_changes(read_table(spark, data_dir, "stored_facts"))


def per_capita_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure beta convergence: whether poorer states grew faster between consecutive vintages."""
    return compute_beta_convergence(read_table(spark, data_dir, "stored_facts"))


def regional_growth_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's GDP growth into population and GDP per capita effects."""
    return decompose_gdp_growth(read_stored_tables(spark, data_dir))


def population_gdp_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate population with GDP and with GDP per capita, by value and by rank."""
    return size.compute_size_correlations(read_table(spark, data_dir, "stored_facts"))


def development_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize GDP per capita by vintage and population decile."""
    return size.summarize_ratio_by_decile(read_table(spark, data_dir, "stored_facts"))


def gdp_population_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's GDP with the value predicted from its population."""
    return size.compare_gdp_to_expected(read_table(spark, data_dir, "stored_facts"))


def regional_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vintage's Gini and Theil indices and the between-region component."""
    return compute_inequality_indices(
        get_facts_with_known_location(read_stored_tables(spark, data_dir))
    )


def regional_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each region's population and GDP are in its largest states."""
    return find_leading_states(
        get_facts_with_known_location(read_stored_tables(spark, data_dir))
    )


def similar_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's five nearest peers by population, GDP and GDP per capita, per vintage."""
    return find_nearest_peers(
        with_per_capita(read_table(spark, data_dir, "stored_facts"))
    )


def approx_per_capita_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of GDP per capita for each region and vintage using sketches."""
    return sketches.estimate_ratio_quantiles(
        get_facts_with_known_location(read_stored_tables(spark, data_dir))
    )


def approx_percentile_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fact's GDP per capita percentile to within one point, without sorting."""
    percentiles_df = sketches.with_percentile(
        read_table(spark, data_dir, "stored_facts")
    )
    return percentiles_df.select(
        "id_fato", *VINTAGE_COLUMNS, PER_CAPITA_COLUMN, "percentile"
    )


def approx_states_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct states in each feed, by fetch year and month."""
    return sketches.estimate_state_coverage(read_feeds(spark, data_dir))
