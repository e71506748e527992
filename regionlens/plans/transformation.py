"""The transformation job: turn raw records into cleaned regions, states and profiled facts."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.clustering.features import MEASURES
from regionlens.clustering.kmeans import KMeans
from regionlens.clustering.profiles import rank_and_cluster
from regionlens.model.dimensions import clean_regions, clean_states
from regionlens.model.facts import build_extract_facts
from regionlens.model.tables import RawRecords, DimensionalModel
from regionlens.model.views import build_file_indicators
from regionlens.reports.exports import Export, export_table
from regionlens.reports.layout import ROW_ID_COLUMN
from regionlens.runtime.actions import run_concurrently
from regionlens.runtime.scratch import materialize_with_count, materialize
from regionlens.schemas import VINTAGE_COLUMNS

# Lineage columns identifying the two source records of each fact.
SOURCE_COLUMNS = ["pop_record", "gdp_record"]
REPORTED_NAME_COLUMN = "_reported_name"


class TransformedTables(NamedTuple):
    """Cleaned regions, states and facts, and the denormalized table that joins them."""

    tables: DimensionalModel
    indicators: DataFrame


def build_profiled_facts(raw: RawRecords, kmeans: KMeans = KMeans()) -> DataFrame:
    """Build facts from ``raw``, ranked and clustered within each extract.

    A state with duplicate records gets one fact per population-GDP pair. States do not have to
    appear in the state list.
    """
    columns = [
        *raw.group,
        *SOURCE_COLUMNS,
        "codigo_estado",
        "nome_estado",
        *VINTAGE_COLUMNS,
        *MEASURES,
    ]
    facts = build_extract_facts(raw).select(
        *columns, F.monotonically_increasing_id().alias(ROW_ID_COLUMN)
    )
    facts, row_count = materialize_with_count(facts)
    if raw.group:
        # An extract is one bundle or one run's four payloads, so there are many small groups.
        return rank_and_cluster(
            facts, raw.group, kmeans.for_small_groups(), size=row_count
        )
    return rank_and_cluster(facts, VINTAGE_COLUMNS, kmeans, size=row_count)


def transform(raw: RawRecords, kmeans: KMeans = KMeans()) -> TransformedTables:
    """Build each extract's three tables and their join, materialized for downstream steps."""
    regions, states, facts = run_concurrently(
        raw.regions.sparkSession,
        lambda: materialize(clean_regions(raw.regions, raw.group).drop("record_id")),
        lambda: materialize(clean_states(raw.states, raw.group).drop("record_id")),
        lambda: build_profiled_facts(raw, kmeans),
    )
    # The join yields exactly one row per fact, so one materialized copy backs both tables.
    renamed_facts = facts.withColumnRenamed("nome_estado", REPORTED_NAME_COLUMN)
    joined_df = materialize(
        build_file_indicators(
            DimensionalModel(regions, states, renamed_facts, raw.group)
        )
    )
    facts = joined_df.select(renamed_facts.columns).toDF(*facts.columns)
    return TransformedTables(
        DimensionalModel(regions, states, facts, raw.group),
        joined_df.drop(REPORTED_NAME_COLUMN),
    )


def write_processed(tables: DimensionalModel, output_dir: str) -> list[Export]:
    """Write the three tables as CSV, overwriting any previous output."""
    write_tasks = [
        partial(export_table, df.drop(*SOURCE_COLUMNS), output_dir, name)
        for name, df in tables.by_name().items()
    ]
    return run_concurrently(tables.facts.sparkSession, *write_tasks)
