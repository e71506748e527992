"""Queries that clean raw records into dimensions, observations and facts, and report data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionlens.clustering.features import MEASURES
from regionlens.model.dimensions import clean_regions, clean_states
from regionlens.model.facts import build_yearly_facts
from regionlens.model.observations import parse_valid_observations
from regionlens.quality import observations
from regionlens.quality.routes import find_route_differences
from regionlens.runtime.scratch import create_scratch_path
from regionlens.schemas import VINTAGE_COLUMNS
from regionlens.sources.tables import FEED_TABLES, read_feeds, read_table


def build_region_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the file route's region dimension from the first record with a name per code."""
    return clean_regions(read_table(spark, data_dir, "raw_regions")).drop("record_id")


def build_state_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the file route's state dimension from the first complete record per code, trimmed."""
    return clean_states(read_table(spark, data_dir, "raw_states")).drop("record_id")


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse population and GDP records into typed rows, dropping headers and placeholders."""
    return parse_valid_observations(read_feeds(spark, data_dir)).select(
        observations.CLEAN_COLUMNS
    )


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each year's population to the previous year's GDP and compute GDP per capita."""
    population, gdp = (read_table(spark, data_dir, name) for name in FEED_TABLES)
    return build_yearly_facts(population, gdp).select(
        "codigo_estado", "nome_estado", *VINTAGE_COLUMNS, *MEASURES
    )


def quarantine_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that cleaning drops and return them with the rejection reason."""
    return observations.quarantine(
        read_feeds(spark, data_dir), create_scratch_path(spark, "quarantine")
    )


def misread_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that cleaning inflates by parsing a decimal point as a thousands separator."""
    return observations.find_misplaced_decimal_points(read_feeds(spark, data_dir))


def measure_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the states dropped per vintage for a missing measure or no match in the state table."""
    states = read_table(spark, data_dir, "stored_states")
    return observations.compute_join_coverage(read_feeds(spark, data_dir), states)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions of each yearly value with their validity intervals."""
    return observations.build_revision_history(read_feeds(spark, data_dir))


def reconcile_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states that differ between the file route and the warehouse route."""
    return find_route_differences(read_table(spark, data_dir, "raw_states"))
