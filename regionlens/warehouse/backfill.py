"""Backfill measures for multiple years and preview the values a backfill would overwrite."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.functions.times import time_literal
from regionlens.model.facts import get_latest_measures
from regionlens.model.tables import DimensionalModel
from regionlens.model.views import filter_by_known_states
from regionlens.runtime.scratch import materialize
from regionlens.schemas import FACT_KEY, Vintage
from regionlens.warehouse.store import Warehouse, list_vintages

# Vintages written together share their scans; a failure loses only the write in progress.
VINTAGES_PER_WRITE = 8


def backfill(
    warehouse: Warehouse,
    population: DataFrame,
    gdp: DataFrame,
    load_time: datetime,
    backfill_id: str,
) -> DataFrame:
    """Upsert the latest measures for every vintage in the feeds and return that batch.

    Each vintage is committed separately, and a restart with the same ``backfill_id`` skips
    completed vintages. An updated fact's ratio, rank and profile are stale, so they become null.
    """
    table = warehouse.set_up().facts
    batch_df = materialize(
        filter_by_known_states(
            get_latest_measures(population, gdp), warehouse.states.read()
        )
    )
    pending_vintages = [
        v
        for v in list_vintages(batch_df)
        if table.note(_backfill_marker_name(v)) != backfill_id
    ]
    for vintages in batched(pending_vintages, VINTAGES_PER_WRITE):
        timestamped_df = batch_df.filter(table.within(vintages)).withColumn(
            "data_carga", time_literal(load_time)
        )
        staged = table.merged_with(
            warehouse.with_fact_ids(timestamped_df, vintages), vintages
        )
        warehouse.check_facts(staged)
        for vintage in vintages:
            vintage_partitions = [
                partition for partition in staged.partitions if partition[:2] == vintage
            ]
            table.commit(
                replace(staged, partitions=vintage_partitions),
                {_backfill_marker_name(vintage): backfill_id},
            )
    return batch_df


def with_action(
    after_df: DataFrame, before_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Add an ``action`` column marking each post-upsert fact as "inserted", "updated" or "kept"."""
    action = F.when(F.isnull("_loaded"), "kept").when(F.isnull("_stored"), "inserted")
    return (
        after_df.join(
            batch_df.select(*FACT_KEY, F.lit(True).alias("_loaded")), FACT_KEY, "left"
        )
        .join(
            before_df.select(*FACT_KEY, F.lit(True).alias("_stored")), FACT_KEY, "left"
        )
        .select(*after_df.columns, action.otherwise("updated").alias("action"))
    )


def pending_revisions(
    stored_tables: DimensionalModel, population: DataFrame, gdp: DataFrame
) -> DataFrame:
    """Return the stored facts whose measures a backfill would change, with old and new values."""
    incoming_df = filter_by_known_states(
        get_latest_measures(population, gdp), stored_tables.states
    ).withColumnsRenamed({"populacao": "new_populacao", "pib_mil_reais": "new_pib"})
    return (
        stored_tables.facts.withColumnsRenamed(
            {"populacao": "old_populacao", "pib_mil_reais": "old_pib"}
        )
        .join(incoming_df, FACT_KEY)
        .filter("NOT (old_populacao <=> new_populacao AND old_pib <=> new_pib)")
        .selectExpr(
            "id_fato",
            *FACT_KEY,
            "old_populacao",
            "new_populacao",
            "new_populacao - old_populacao AS populacao_change",
            "old_pib",
            "new_pib",
            "CAST(new_pib - old_pib AS DECIMAL(28, 2)) AS pib_change",
        )
    )


def _backfill_marker_name(vintage: Vintage) -> str:
    return f"backfill {vintage.ano_populacao}/{vintage.ano_pib}"
