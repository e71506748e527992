"""Readers for a folder of Parquet tables, each named ``NAME.parquet`` with a declared schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from regionlens import schemas
from regionlens.model.observations import union_feeds
from regionlens.model.tables import RawRecords, DimensionalModel
from regionlens.operators.rows import require_columns
from regionlens.runtime.actions import run_concurrently

TABLE_SCHEMAS = {
    "raw_regions": schemas.RAW_REGIONS_SCHEMA,
    "raw_states": schemas.RAW_STATES_SCHEMA,
    "raw_population": schemas.RAW_OBSERVATIONS_SCHEMA,
    "raw_gdp": schemas.RAW_OBSERVATIONS_SCHEMA,
    "raw_bundles": schemas.BUNDLES_SCHEMA,
    "extract_runs": schemas.RUNS_SCHEMA,
    "api_responses": schemas.RESPONSES_SCHEMA,
    "stored_regions": schemas.REGION_TABLE_SCHEMA,
    "stored_states": schemas.STATE_TABLE_SCHEMA,
    "stored_facts": schemas.LEGACY_FACT_TABLE_SCHEMA,
}
FEED_TABLES = ("raw_population", "raw_gdp")
RAW_TABLES = ("raw_regions", "raw_states", *FEED_TABLES)
STORED_TABLES = ("stored_regions", "stored_states", "stored_facts")


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table's Parquet data under ``folder``."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def read_raw_records(spark: SparkSession, folder: str) -> RawRecords:
    """Read the raw records of all four datasets.

    Required columns are validated first, because reading with an explicit schema would fill a
    missing column with nulls and silently produce empty job output.
    """

    def read_validated(name: str) -> DataFrame:
        inferred_df = spark.read.parquet(table_path(folder, name))
        require_columns(inferred_df, TABLE_SCHEMAS[name].names, name)
        return read_table(spark, folder, name)

    return RawRecords(
        *run_concurrently(
            spark, *(partial(read_validated, name) for name in RAW_TABLES)
        )
    )


def read_stored_tables(spark: SparkSession, folder: str) -> DimensionalModel:
    """Read the three warehouse tables in their pre-load state."""
    return DimensionalModel(
        *(read_table(spark, folder, name) for name in STORED_TABLES)
    )


def read_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the population and GDP records, with ``dataset`` identifying the source."""
    return union_feeds(*(read_table(spark, folder, name) for name in FEED_TABLES))
