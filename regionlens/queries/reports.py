"""Rankings, regional reports and exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.clustering.features import MEASURES
from regionlens.functions.times import time_literal
from regionlens.model.facts import RANK_COLUMN, with_per_capita, with_ranking
from regionlens.model.views import (
    STATE_LABELS,
    build_analysis_view,
    get_facts_with_known_location,
)
from regionlens.operators.ordering import POSITION_COLUMN
from regionlens.operators.profiling import null_counts, row_counts
from regionlens.reports import exports, rankings
from regionlens.reports.regional import StoredRegionalReport, region_comparison
from regionlens.runtime.scratch import materialize, create_scratch_path
from regionlens.schemas import DEFAULT_VINTAGE, VINTAGE_COLUMNS
from regionlens.sources.tables import read_raw_records, read_stored_tables

# The initial build of the stored regional report uses facts loaded before this cutoff.
FIRST_REPORT_TIME = datetime(2024, 10, 15)


def export_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the development ranking of all stored facts to CSV and read it back in file order."""
    tables = read_stored_tables(spark, data_dir)
    view = build_analysis_view(
        tables.with_facts(with_ranking(with_per_capita(tables.facts)))
    )
    location_columns = ["id_estado", *STATE_LABELS, "id_regiao", "nome_regiao"]
    report = materialize(
        view.select(
            "id_fato", *location_columns, *VINTAGE_COLUMNS, *MEASURES, RANK_COLUMN
        )
    )
    return exports.export_ranking(
        report, create_scratch_path(spark, "exports")
    ).read_numbered()


def export_regional_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the file route's regional indicators to CSV and read them back in file order."""
    raw = read_raw_records(spark, data_dir).of_vintage(DEFAULT_VINTAGE)
    report = exports.export_regions_of_records(
        raw, create_scratch_path(spark, "exports")
    )
    return report.read_numbered().select(*report.schema.names, POSITION_COLUMN)


def refresh_regional_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stored regional report, then refresh only the vintages affected by later loads."""
    facts = get_facts_with_known_location(read_stored_tables(spark, data_dir))
    report = StoredRegionalReport(spark, create_scratch_path(spark, "report"))
    load_time = F.col("data_carga")
    report.build(
        facts.filter(load_time.isNull() | (load_time < time_literal(FIRST_REPORT_TIME)))
    )
    report.refresh(facts)
    return report.table.read()


def compare_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regions within each vintage by totals, shares, and mean and pooled GDP per capita."""
    return region_comparison(
        get_facts_with_known_location(read_stored_tables(spark, data_dir))
    )


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 states by GDP per capita in each vintage."""
    return rankings.get_richest_states(read_stored_tables(spark, data_dir))


def top_states_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 states by GDP per capita in each region and vintage, with overall ranks."""
    return rankings.get_richest_states_per_region(read_stored_tables(spark, data_dir))


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per state with its latest valid indicators and the resulting rank."""
    return rankings.get_latest_indicators(read_stored_tables(spark, data_dir))


def analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored facts with GDP per capita and any matching state and region attributes."""
    return with_per_capita(build_analysis_view(read_stored_tables(spark, data_dir)))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the three warehouse tables."""
    return row_counts(read_stored_tables(spark, data_dir).by_name())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the analysis view."""
    return null_counts(analysis_table(spark, data_dir))
