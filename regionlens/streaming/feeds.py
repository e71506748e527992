"""Streaming jobs for population and GDP records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from regionlens.functions.measures import percentage
from regionlens.functions.times import now, time_literal
from regionlens.model.facts import get_latest_measures
from regionlens.model.observations import parse_observations, parse_valid_observations
from regionlens.model.tables import DimensionalModel
from regionlens.model.views import get_facts_with_known_location, filter_by_known_states
from regionlens.operators.rows import keep_last
from regionlens.streaming.sinks import (
    accumulate_into,
    create_report_refresher,
    upsert_into,
)
from regionlens.warehouse.store import Warehouse, list_vintages
from regionlens.warehouse.table import Table

POPULATION_KEY = ["codigo_estado", "ano"]
DAY_KEY = ["dataset", "fetch_day"]


def get_latest_population(records: DataFrame) -> DataFrame:
    """Return the latest valid record per year and state, by fetch time rather than arrival time."""
    output_cols = [
        "ano",
        "codigo_estado",
        "nome_estado",
        "populacao",
        "record_id",
        "fetched_at",
    ]
    population = (
        parse_valid_observations(records)
        .withColumnRenamed("amount", "populacao")
        .select(output_cols)
    )
    return keep_last(population, POPULATION_KEY, ["fetched_at", "record_id"]).select(
        output_cols
    )


def upsert_latest_population(records: DataFrame, table: Table) -> DataStreamWriter:
    """Upsert :func:`get_latest_population` results into a table keyed by ``POPULATION_KEY``."""
    latest_df = get_latest_population(records)
    return upsert_into(table.create(latest_df.schema), latest_df)


def regional_population(sums: DataFrame) -> DataFrame:
    """Aggregate partial ``sums`` into state count, population and share per year and region."""
    region_totals = sums.groupBy("ano", "id_regiao", "nome_regiao").agg(
        *(F.sum(name).alias(name) for name in ("quantidade_estados", "populacao"))
    )
    year_totals = region_totals.groupBy("ano").agg(F.sum("populacao").alias("_all"))
    share = percentage(F.col("populacao"), F.col("_all"))
    return region_totals.join(year_totals, "ano").select(
        *region_totals.columns, share.alias("percentual")
    )


def maintain_regional_population(
    records: DataFrame,
    states: DataFrame,
    regions: DataFrame,
    population_table: Table,
    report_table: Table,
) -> DataStreamWriter:
    """Maintain the latest population table and the regional report, both partitioned by year.

    Totals for a changed bucket are recomputed from its rows. Applying deltas would be cheaper, but
    rounding errors would accumulate over the lifetime of the stream.
    """

    def aggregate_by_region(df: DataFrame, bucket_cols: list[str]) -> DataFrame:
        facts = df.withColumnRenamed("codigo_estado", "id_estado")
        return (
            get_facts_with_known_location(DimensionalModel(regions, states, facts))
            .groupBy(*bucket_cols, "id_regiao", "nome_regiao")
            .agg(
                F.count("*").alias("quantidade_estados"),
                F.sum("populacao").alias("populacao"),
            )
        )

    latest_df = get_latest_population(records).select(*POPULATION_KEY, "populacao")
    refresh_report = create_report_refresher(
        report_table,
        population_table.create(latest_df.schema),
        aggregate_by_region,
        regional_population,
    )
    return upsert_into(population_table, latest_df, afterwards=refresh_report)


def upsert_fact_measures(
    population: DataFrame, gdp: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert a known state's fact whenever both measures are present and either is updated.

    Existing facts keep their ids. Ratio, rank and profile are null until the vintage is reloaded.
    """

    def prepare_facts(batch_df: DataFrame) -> DataFrame:
        matched_df = filter_by_known_states(batch_df, warehouse.states.read())
        timestamped_df = matched_df.withColumn("data_carga", time_literal(now()))
        return warehouse.with_fact_ids(timestamped_df, list_vintages(batch_df))

    return upsert_into(
        warehouse.set_up().facts, get_latest_measures(population, gdp), prepare_facts
    )


def deduplicate_feeds(feeds: DataFrame) -> DataFrame:
    """Emit each record's fetch date and quality flags only in the micro-batch that first sees it.

    ``dropDuplicates`` would send all duplicates of a record to one task; an aggregation combines
    them before the shuffle. A record is new if all its occurrences share one batch timestamp.
    """
    return (
        parse_observations(feeds)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(
            "record_id",
            "dataset",
            F.col("fetched_at").cast("date").alias("fetch_day"),
            F.isnull("codigo_estado").alias("bad_code"),
            F.isnull("amount").alias("bad_amount"),
        )
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )


def daily_quality(records: DataFrame) -> DataFrame:
    """Count total, valid and invalid :func:`deduplicate_feeds` rows per dataset and fetch date."""
    bad_code = F.col("bad_code")
    bad_amount = F.col("bad_amount")
    return records.groupBy(DAY_KEY).agg(
        F.count("*").alias("n_records"),
        F.count_if(~bad_code & ~bad_amount).alias("n_readable"),
        F.count_if(bad_code).alias("n_bad_code"),
        F.count_if(bad_amount).alias("n_bad_amount"),
    )


def maintain_daily_quality(feeds: DataFrame, table: Table) -> DataStreamWriter:
    """Accumulate :func:`daily_quality` counts in a table keyed by ``DAY_KEY``."""
    return accumulate_into(table, deduplicate_feeds(feeds), daily_quality)
