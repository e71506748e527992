"""End-to-end jobs, each of which writes its processed tables and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionlens.plans import routes
from regionlens.plans.analysis import analyse
from regionlens.plans.extraction import extract_runs
from regionlens.plans.folders import Folders
from regionlens.plans.transformation import transform, write_processed
from regionlens.queries.extraction import create_replay_service
from regionlens.queries.warehouse import LOAD_TIME
from regionlens.reports.layout import ROW_ID_COLUMN
from regionlens.reports.regional import regional_indicators, regional_report
from regionlens.runtime.scratch import create_scratch_path
from regionlens.schemas import VINTAGE_COLUMNS
from regionlens.sources.bundles import explode_bundles
from regionlens.sources.json_files import read_bundle_files
from regionlens.sources.raw_zone import RawZone
from regionlens.sources.tables import read_raw_records, read_stored_tables, read_table
from regionlens.warehouse.store import Warehouse

# Records from a payload or bundle are identified by their position in the source array.
POSITION_RENAMES = {"pop_record": "pop_pos", "gdp_record": "gdp_pos"}


def run_extract_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each run from the service, write its reports, and return the regional indicators."""
    runs = read_table(spark, data_dir, "extract_runs")
    result = routes.run_each(
        runs, create_replay_service(spark, data_dir), _create_storage_paths(spark)
    )
    regions = regional_indicators(result.indicators, ["run_id"])
    return runs.select("run_id", *VINTAGE_COLUMNS).join(regions, "run_id")


def run_file_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reports from raw records without a warehouse, and return the analytic table."""
    raw = read_raw_records(spark, data_dir)
    return routes.run(
        raw, _create_storage_paths(spark), route=routes.Route.FILE
    ).indicators


def run_warehouse_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw records, report on all vintages, and return the warehouse's analytic table."""
    paths = _create_storage_paths(spark)
    Warehouse(spark, paths.warehouse).start_from(data_dir)
    return routes.run(
        read_raw_records(spark, data_dir), paths, load_time=LOAD_TIME
    ).indicators


def run_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the warehouse, export reports and chart tables, and return the regional report."""
    result = analyse(
        read_stored_tables(spark, data_dir), _create_storage_paths(spark).exports
    )
    return regional_report(result.indicators)


def transform_bundles(
    spark: SparkSession, data_dir: str, write_csv: bool = True
) -> DataFrame:
    """Build region, state and fact tables per bundle, and return the ranked, clustered facts."""
    tables, _ = transform(explode_bundles(read_table(spark, data_dir, "raw_bundles")))
    if write_csv:
        write_processed(tables, _create_storage_paths(spark).processed)
    return tables.facts.drop(ROW_ID_COLUMN).withColumnsRenamed(POSITION_RENAMES)


def transform_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each run, rebuild its tables from the raw zone only, and return the joined result."""
    runs = read_table(spark, data_dir, "extract_runs")
    paths = _create_storage_paths(spark)
    extract_runs(
        runs, create_replay_service(spark, data_dir), RawZone(spark, paths.raw)
    )
    tables, indicators = transform(read_bundle_files(spark, paths.raw))
    write_processed(tables, paths.processed)
    return indicators.drop(
        ROW_ID_COLUMN, "id_estado", "sigla_regiao"
    ).withColumnsRenamed(POSITION_RENAMES)


def _create_storage_paths(spark: SparkSession) -> Folders:
    return Folders.under(create_scratch_path(spark, "job"))
