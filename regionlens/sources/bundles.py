"""Flatten bundles, which hold a run's four payloads as nested arrays, into raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.model.tables import RawRecords
from regionlens.schemas import (
    DEFAULT_VINTAGE,
    GDP,
    POPULATION,
    REGIONS,
    STATES,
    VINTAGE_COLUMNS,
)


def with_vintage(bundles: DataFrame) -> DataFrame:
    """Add both year columns from the metadata, filling nulls from the default vintage."""
    return bundles.withColumns(
        {
            year_column: F.coalesce(F.col(f"metadata.{year_column}"), F.lit(default))
            for year_column, default in DEFAULT_VINTAGE._asdict().items()
        }
    )


def explode_dataset(bundles: DataFrame, dataset: str) -> DataFrame:
    """Explode one dataset's array, keeping the bundle ID and vintage. Supports streaming.

    ``record_id`` is the zero-based array index. A null element produces all-null fields, so
    cleaning drops it like any other invalid record.
    """
    explode_expr = F.posexplode(dataset).alias("record_id", "element")
    exploded_df = with_vintage(bundles).select(
        "bundle_id", *VINTAGE_COLUMNS, explode_expr
    )
    return exploded_df.select("bundle_id", *VINTAGE_COLUMNS, "record_id", "element.*")


def explode_bundles(bundles: DataFrame) -> RawRecords:
    """Explode all four datasets into raw records grouped by ``bundle_id``."""
    return RawRecords(
        regions=explode_dataset(bundles, REGIONS),
        states=explode_dataset(bundles, STATES),
        population=explode_dataset(bundles, POPULATION).withColumnRenamed(
            "ano_populacao", "ano"
        ),
        gdp=explode_dataset(bundles, GDP).withColumnRenamed("ano_pib", "ano"),
        group=["bundle_id"],
    )
