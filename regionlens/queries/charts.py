"""Chart queries over the stored facts, covering all vintages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionlens.model.facts import with_per_capita
from regionlens.model.views import (
    get_facts_with_known_location,
    build_warehouse_indicators,
)
from regionlens.reports import scatter
from regionlens.reports.charts import ChartTables, state_means
from regionlens.reports.exports import chart_accounts, export_charts
from regionlens.runtime.scratch import materialize, create_scratch_path
from regionlens.sources.tables import read_stored_tables, read_table


def report_population_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's population in millions, in ascending order."""
    return _build_chart_tables(spark, data_dir).population_by_state()


def report_population_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's population in millions, in descending order."""
    return _build_chart_tables(spark, data_dir).population_by_region()


def report_population_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's percentage of the total population."""
    return _build_chart_tables(spark, data_dir).population_share()


def report_gdp_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's GDP in millions, in ascending order."""
    return _build_chart_tables(spark, data_dir).gdp_by_state()


def report_mean_gdp_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean state GDP per region in billions, in descending order."""
    return _build_chart_tables(spark, data_dir).mean_gdp_by_region()


def report_per_capita_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's GDP per capita in ascending order, with its region."""
    return _build_chart_tables(spark, data_dir).per_capita_ranking()


def report_population_vs_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one population vs. GDP scatter point per state and vintage."""
    return _build_chart_tables(spark, data_dir).population_vs_gdp()


def report_state_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's means across vintages, used as bar heights in the state charts."""
    return state_means(_read_indicators(spark, data_dir)).drop("id_estado")


def export_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all seven chart tables as CSV and return their row counts and plotted totals."""
    indicators = materialize(_read_indicators(spark, data_dir))
    return chart_accounts(
        export_charts(indicators, create_scratch_path(spark, "exports"))
    )


def population_gdp_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scatter points by grid cell, vintage and region."""
    return scatter.aggregate_by_grid_cell(
        get_facts_with_known_location(read_stored_tables(spark, data_dir))
    )


def sample_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted scatter sample, stratified to keep small regions visible."""
    return scatter.stratified_sample(
        get_facts_with_known_location(read_stored_tables(spark, data_dir))
    )


def _read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_per_capita(
        build_warehouse_indicators(read_stored_tables(spark, data_dir))
    )


def _build_chart_tables(spark: SparkSession, data_dir: str) -> ChartTables:
    facts = with_per_capita(read_table(spark, data_dir, "stored_facts"))
    return ChartTables(_read_indicators(spark, data_dir), facts=facts)
