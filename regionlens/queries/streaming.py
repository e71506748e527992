"""Run the streaming jobs by replaying input tables in multiple batches, with restarts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from regionlens.model.observations import union_feeds
from regionlens.operators.ordering import POSITION_COLUMN
from regionlens.runtime.actions import run_concurrently
from regionlens.runtime.scratch import create_scratch_path
from regionlens.schemas import FACT_KEY, VINTAGE_COLUMNS
from regionlens.sources.tables import FEED_TABLES, read_stored_tables, read_table
from regionlens.streaming import bundles, feeds, responses
from regionlens.streaming.deliveries import DeliverySimulator
from regionlens.warehouse.store import Warehouse
from regionlens.warehouse.table import Table

# Number of key buckets per partition for tables with one row per state or run.
NUM_BUCKETS = 4


def stream_ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append clean observations exactly once as responses arrive; quarantine failed responses."""
    run = _StreamingRun(spark, data_dir)
    (response_stream,), path = (
        run.streams("api_responses"),
        f"{run.folder}/observations",
    )
    run.deliveries.play(
        observations=responses.append_observations(response_stream, path),
        failures=responses.quarantine_failed_responses(
            response_stream, f"{run.folder}/failures"
        ),
    )
    return spark.read.schema(responses.OBSERVATION_SCHEMA).parquet(path)


def stream_complete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's missing payloads and the time it became ready to load."""
    run = _StreamingRun(spark, data_dir)
    status = run.table("status", ["run_id"])
    run.deliveries.play(
        status=responses.upsert_run_status(*run.streams("api_responses"), status)
    )
    return status.read()


def stream_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest population per state and year, handling revisions and late records."""
    run = _StreamingRun(spark, data_dir)
    population = run.table("figures", feeds.POPULATION_KEY, ["ano"])
    run.deliveries.play(
        figures=feeds.upsert_latest_population(
            *run.streams("raw_population"), population
        )
    )
    return population.read()


def stream_regional_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain regional population totals and shares, with revisions replacing earlier values."""
    run = _StreamingRun(spark, data_dir)
    stored = read_stored_tables(spark, data_dir)
    population = run.table("figures", feeds.POPULATION_KEY, ["ano"])
    report = run.table("regions", ["ano", "id_regiao"], ["ano"], buckets=1)
    (records,) = run.streams("raw_population")
    job = feeds.maintain_regional_population(
        records, stored.states, stored.regions, population, report
    )
    run.deliveries.play(regions=job)
    return report.read()


def stream_upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert measures from the population and GDP feeds into the fact table."""
    run = _StreamingRun(spark, data_dir)
    warehouse = run.warehouse()
    run.deliveries.play(
        facts=feeds.upsert_fact_measures(*run.streams(*FEED_TABLES), warehouse)
    )
    return warehouse.facts.read().select(
        "id_fato", *FACT_KEY, "populacao", "pib_mil_reais"
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct records per feed and day, and how many of them are invalid."""
    run = _StreamingRun(spark, data_dir)
    daily_quality = run.table("days", feeds.DAY_KEY)
    run.deliveries.play(
        days=feeds.maintain_daily_quality(
            union_feeds(*run.streams(*FEED_TABLES)), daily_quality
        )
    )
    return daily_quality.read()


def stream_upsert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each state into the state table from the latest bundle that contains it."""
    run = _StreamingRun(spark, data_dir)
    states = run.warehouse().states
    run.deliveries.play(
        states=bundles.upsert_states(*run.streams("raw_bundles"), states)
    )
    return states.read()


def stream_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each vintage's top 15 states as bundles revise GDP per capita up or down."""
    run = _StreamingRun(spark, data_dir)
    ratios = run.table("ratios", bundles.RATIO_KEY, VINTAGE_COLUMNS)
    ranking = run.table(
        "ranking", [*VINTAGE_COLUMNS, POSITION_COLUMN], VINTAGE_COLUMNS, buckets=1
    )
    job = bundles.maintain_richest_states(*run.streams("raw_bundles"), ratios, ranking)
    run.deliveries.play(ranking=job)
    return ranking.read()


class _StreamingRun:
    """Input streams and a fresh output directory for one streaming query."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self.folder = create_scratch_path(spark, "stream")
        self.deliveries = DeliverySimulator(spark, self.folder)

    def streams(self, *table_names: str) -> list[DataFrame]:
        tables = {
            name: read_table(self._spark, self._data_dir, name) for name in table_names
        }
        tasks = [partial(self.deliveries.stream_of, *item) for item in tables.items()]
        return run_concurrently(self._spark, *tasks)

    def table(
        self,
        name: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        buckets: int = NUM_BUCKETS,
    ) -> Table:
        return Table(
            self._spark, f"{self.folder}/{name}", key, partition_by, buckets=buckets
        )

    def warehouse(self) -> Warehouse:
        warehouse = Warehouse(self._spark, f"{self.folder}/warehouse", NUM_BUCKETS)
        return warehouse.start_from(self._data_dir)
