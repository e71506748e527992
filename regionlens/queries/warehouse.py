"""Load, read and publish a warehouse initialized from the three ``stored_`` tables."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens import schemas
from regionlens.clustering.features import MEASURES
from regionlens.model.facts import RANK_COLUMN
from regionlens.model.views import STATE_LABELS, build_warehouse_indicators
from regionlens.operators.ordering import POSITION_COLUMN
from regionlens.plans.analysis import analyse_published
from regionlens.plans.bundle_load import load_archive
from regionlens.plans.folders import Folders
from regionlens.quality.moves import find_region_changes
from regionlens.reports.exports import RANKING_REPORT
from regionlens.reports.rankings import build_ranked_warehouse_view
from regionlens.runtime.scratch import create_scratch_path
from regionlens.schemas import (
    DEFAULT_VINTAGE,
    LEGACY_FACT_TABLE_SCHEMA,
    VINTAGE_COLUMNS,
)
from regionlens.sources.jdbc import Database
from regionlens.sources.tables import (
    FEED_TABLES,
    read_raw_records,
    read_stored_tables,
    read_table,
    table_path,
)
from regionlens.warehouse.backfill import backfill, pending_revisions, with_action
from regionlens.warehouse.load import Load, load_stats_to_df, validate_states
from regionlens.warehouse.publish import publish, read_published
from regionlens.warehouse.recovery import simulate_crash_during_fact_write
from regionlens.warehouse.reprofile import reprofile
from regionlens.warehouse.store import Warehouse
from regionlens.warehouse.strict_load import load_dimensions_if_valid

# Fixed load timestamps keep the query results deterministic.
LOAD_TIME = datetime(2025, 7, 1)
RESTART_TIME = datetime(2025, 7, 2)

REGION_TOTALS_BY_VINTAGE = f"""
    SELECT ano_populacao, ano_pib, id_regiao, nome_regiao,
           count(*) AS n_facts, sum(populacao) AS populacao, sum(pib_mil_reais) AS pib_mil_reais,
           max(data_carga) AS last_load
    FROM {schemas.FACT_TABLE_NAME}
    JOIN ({schemas.STATE_TABLE_NAME} JOIN {schemas.REGION_TABLE_NAME} USING (id_regiao))
        USING (id_estado)
    GROUP BY ALL
"""


def load_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert the raw region records, and return the region table."""
    load = _create_load(spark, data_dir)
    load.regions(read_table(spark, data_dir, "raw_regions"))
    return load.warehouse.regions.read()


def load_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert the raw state records, and return the state table."""
    load = _create_load(spark, data_dir)
    load.states(read_table(spark, data_dir, "raw_states"))
    return load.warehouse.states.read()


def rejected_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw states that a load would reject, with all their constraint violations."""
    raw_states = read_table(spark, data_dir, "raw_states")
    stored = read_stored_tables(spark, data_dir)
    return validate_states(raw_states, stored.states, stored.regions).filter(
        "reason IS NOT NULL"
    )


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, rank, cluster and upsert the facts for one vintage, and return the fact table."""
    load = _create_load(spark, data_dir)
    load.facts(*_read_feeds(spark, data_dir))
    return load.warehouse.facts.read()


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three tables and return the inserted, updated and rejected row counts for each."""
    load_stats = _create_load(spark, data_dir).everything(
        read_raw_records(spark, data_dir)
    )
    return load_stats_to_df(spark, load_stats)


def load_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid bundles and return the fact table with each fact's source bundle."""
    load = _create_load(spark, data_dir)
    load_archive(load, read_table(spark, data_dir, "raw_bundles"))
    return load.warehouse.facts.read()


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash while writing facts, reload a day later, and return the fact table."""
    load = replace(_create_load(spark, data_dir), gdp_as_written=True)
    raw = read_raw_records(spark, data_dir)
    simulate_crash_during_fact_write(load, raw)
    replace(load, time=RESTART_TIME).everything(raw)
    return load.warehouse.facts.read().select(LEGACY_FACT_TABLE_SCHEMA.names)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per constraint for a dimension load. Any violation rejects the load."""
    regions, states = (
        read_table(spark, data_dir, name) for name in ("raw_regions", "raw_states")
    )
    return load_dimensions_if_valid(
        _create_warehouse(spark).start_from(data_dir), regions, states
    )


def evolve_fact_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a legacy fact table's schema, running setup twice to exercise idempotency."""
    warehouse = _create_warehouse(spark)
    warehouse.facts.create(
        LEGACY_FACT_TABLE_SCHEMA, adopt=table_path(data_dir, "stored_facts")
    )
    return warehouse.set_up().set_up().facts.read()


def backfill_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill measures for all years and return the fact table with each row's upsert action."""
    warehouse = _create_warehouse(spark).start_from(data_dir)
    facts_before = warehouse.facts.read()
    batch = backfill(
        warehouse, *_read_feeds(spark, data_dir), LOAD_TIME, LOAD_TIME.isoformat()
    )
    return with_action(
        warehouse.facts.read().select(LEGACY_FACT_TABLE_SCHEMA.names),
        facts_before,
        batch,
    )


def refresh_stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add GDP per capita, ranks and cluster profiles to vintages missing them; return all facts."""
    warehouse = _create_warehouse(spark).start_from(data_dir)
    reprofile(warehouse)
    return warehouse.facts.read()


def preview_region_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population and GDP that loading the raw states would reassign between regions."""
    raw_states = read_table(spark, data_dir, "raw_states")
    stored = read_stored_tables(spark, data_dir)
    valid_states = validate_states(raw_states, stored.states, stored.regions).filter(
        "reason IS NULL"
    )
    return find_region_changes(stored, valid_states)


def preview_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts a reload would update, with old and new values. Nothing is written."""
    return pending_revisions(
        read_stored_tables(spark, data_dir), *_read_feeds(spark, data_dir)
    )


def warehouse_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facts, states and regions into one ranked analytic table, ordered by rank."""
    return build_ranked_warehouse_view(read_stored_tables(spark, data_dir))


def warehouse_sql(
    spark: SparkSession, data_dir: str, query: str = REGION_TOTALS_BY_VINTAGE
) -> DataFrame:
    """Run a SQL query against the warehouse tables. Defaults to regional totals per vintage."""
    return _create_warehouse(spark).start_from(data_dir).set_up().sql(query)


def publish_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish older vintages to a database, then all facts, and read back the analytic table.

    If ``database`` is omitted, an in-memory database is created in this process. Executors in
    other processes cannot access it, so on a cluster pass a database that they can reach.
    """
    database = database or _create_in_memory_database(spark)
    tables = read_stored_tables(spark, data_dir)
    older_facts = tables.facts.filter(
        F.col("ano_populacao") < DEFAULT_VINTAGE.ano_populacao
    )
    publish(tables.with_facts(older_facts), database)
    publish(tables, database)
    fact_columns = [*VINTAGE_COLUMNS, "populacao", "pib_mil_reais", "data_carga"]
    published = build_warehouse_indicators(read_published(database))
    return published.select(
        "id_fato", "id_estado", *STATE_LABELS, "nome_regiao", *fact_columns
    )


def analyse_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish to a database that enforces all constraints, and return the ranking built from it.

    If ``database`` is omitted, a process-local one is created, as in ``publish_to_database``.
    """
    database = database or _create_in_memory_database(spark)
    publish(read_stored_tables(spark, data_dir), database, strict=True)
    ranking = analyse_published(
        database, create_scratch_path(spark, "exports")
    ).exports[RANKING_REPORT]
    location_columns = ["id_estado", *STATE_LABELS, "nome_regiao"]
    return ranking.read_numbered().select(
        POSITION_COLUMN,
        "id_fato",
        *location_columns,
        *VINTAGE_COLUMNS,
        *MEASURES,
        RANK_COLUMN,
    )


def _create_in_memory_database(spark: SparkSession) -> Database:
    return Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_path(spark, "warehouse"))


def _create_load(spark: SparkSession, data_dir: str) -> Load:
    paths = Folders.under(create_scratch_path(spark, "load"))
    warehouse = Warehouse(spark, paths.warehouse).start_from(data_dir)
    return Load(warehouse, paths.processed, time=LOAD_TIME)


def _read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in FEED_TABLES]
