"""Validate and upsert regions, states and one vintage of facts into the warehouse."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens import schemas
from regionlens.clustering.kmeans import KMeans
from regionlens.clustering.profiles import rank_and_cluster
from regionlens.functions.times import now, time_literal
from regionlens.model.dimensions import clean_regions, clean_states
from regionlens.model.facts import build_weighted_facts
from regionlens.model.observations import (
    parse_integer_populations,
    parse_valid_observations,
)
from regionlens.model.tables import RawRecords
from regionlens.operators.constraints import (
    Constraint,
    enforce_constraints,
    with_rejection_reason,
)
from regionlens.operators.rows import conform_to_schema, keep_last
from regionlens.runtime.actions import run_concurrently
from regionlens.runtime.scratch import (
    StepCheckpoint,
    materialize_with_count,
    materialize,
    observe_metrics,
)
from regionlens.schemas import DEFAULT_VINTAGE, VINTAGE_COLUMNS, Vintage
from regionlens.sources.csv_tables import write_csv
from regionlens.warehouse import rules
from regionlens.warehouse.store import Warehouse, list_vintages
from regionlens.warehouse.table import Partition, StagedWrite, Table

log = logging.getLogger(__name__)

LAST_LOAD = "last_load"


class LoadRefused(ValueError):
    """Raised when the input or the warehouse is missing data required to load facts."""


class Account(NamedTuple):
    """Row counts for the load of one table."""

    rows_before: int
    inserted: int
    updated: int
    rejected: int
    rows_after: int


def new_load_id() -> str:
    """Generate a unique load id."""
    return uuid.uuid4().hex


def load_stats_to_df(
    spark: SparkSession, stats_by_table: Mapping[str, Account]
) -> DataFrame:
    """Convert load statistics to a DataFrame with one row per ``table_name``."""
    rows = [
        {"table_name": name, **stats._asdict()}
        for name, stats in stats_by_table.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@dataclass(frozen=True)
class Load:
    """A single, restartable warehouse load.

    Each table is committed atomically together with ``load_id``. A restart with the same id skips
    committed tables and does not rank and cluster the facts again. Loaded batches are exported as
    CSV to ``processed_folder``, and rejected rows to its ``rejected`` subfolder with their
    rejection reason.

    GDP is parsed as a double and rounded to cents. With ``gdp_as_written``, the original decimal
    value is rounded instead, which differs only for amounts that exceed double precision.
    """

    warehouse: Warehouse
    processed_folder: str
    vintage: Vintage = DEFAULT_VINTAGE
    time: datetime = field(default_factory=now)
    load_id: str = field(default_factory=new_load_id)
    kmeans: KMeans = KMeans()
    gdp_as_written: bool = False

    def everything(self, raw: RawRecords) -> dict[str, Account]:
        """Set up the tables, then load regions, states and facts, validating foreign keys."""
        self.warehouse.set_up()

        def load_dimensions() -> dict[str, Account]:
            return {
                "regions": self.regions(raw.regions),
                "states": self.states(raw.states),
            }

        if self._committed(self.warehouse.facts) or self._screened_facts.is_done():
            return {**load_dimensions(), "facts": self.facts(raw.population, raw.gdp)}
        # Ranking and clustering don't depend on the dimensions, so run them concurrently.
        dimension_stats, batch_df = run_concurrently(
            self.warehouse.spark,
            load_dimensions,
            lambda: self._fact_batch(raw.population, raw.gdp),
        )
        return {
            **dimension_stats,
            "facts": self._store_facts(self._screen_facts(batch_df)),
        }

    def regions(self, records: DataFrame) -> Account:
        """Upsert each region's first valid record, rejecting it if it violates a constraint."""
        table = self.warehouse.set_up().regions
        if committed_stats := self._committed(table):
            return committed_stats
        validated_df = materialize(validate_regions(records, table.read()))
        return self._store(
            schemas.REGION_TABLE_NAME,
            table,
            validated_df,
            _make_key_validator(rules.REGION_KEY_CONSTRAINTS),
        )

    def states(self, records: DataFrame) -> Account:
        """Upsert each state's first valid record, rejecting it if it violates a constraint."""
        table = self.warehouse.set_up().states
        if committed_stats := self._committed(table):
            return committed_stats
        validated_df = materialize(
            validate_states(records, table.read(), self.warehouse.regions.read())
        )
        return self._store(
            schemas.STATE_TABLE_NAME,
            table,
            validated_df,
            _make_key_validator(rules.STATE_KEY_CONSTRAINTS),
        )

    def facts(self, population: DataFrame, gdp: DataFrame) -> Account:
        """Upsert the vintage's facts with their ranks and profiles, preserving existing ids."""
        if committed_stats := self._committed(self.warehouse.set_up().facts):
            return committed_stats
        if self._screened_facts.is_done():
            return self._store_facts(self._screened_facts.read())
        return self._store_facts(self._screen_facts(self._fact_batch(population, gdp)))

    def finished_facts(self, batch_df: DataFrame) -> Account:
        """Upsert already ranked and profiled facts for any vintages. Expects one row per key."""
        table = self.warehouse.set_up().facts
        states = self.warehouse.states.read()
        if committed_stats := self._committed(table):
            return committed_stats
        validated_df = materialize(
            with_rejection_reason(
                batch_df, table.read(), "id_estado", rules.fact_rules(states)
            )
        )
        return self._store_facts(validated_df, list_vintages(validated_df))

    @property
    def _screened_facts(self) -> StepCheckpoint:
        name = "-".join([*map(str, self.vintage), quote(self.load_id, safe="")])
        return StepCheckpoint(
            self.warehouse.spark, f"{self.warehouse.facts.folder}/batches/{name}"
        )

    def _fact_batch(self, population: DataFrame, gdp: DataFrame) -> DataFrame:
        """Rank and cluster all population/GDP pairs, then keep the last pair per state code."""
        population = population.filter(F.col("ano") == self.vintage.ano_populacao)
        gdp = gdp.filter(F.col("ano") == self.vintage.ano_pib)
        weighted_facts, row_count = materialize_with_count(
            build_weighted_facts(population, gdp)
        )
        if not row_count:
            if parse_integer_populations(population).isEmpty():
                raise LoadRefused(
                    f"no readable population for {self.vintage.ano_populacao}"
                )
            if parse_valid_observations(gdp).isEmpty():
                raise LoadRefused(f"no readable GDP for {self.vintage.ano_pib}")
        profiled_df = rank_and_cluster(
            weighted_facts, VINTAGE_COLUMNS, self.kmeans, "weight", row_count
        )
        if self.gdp_as_written:
            profiled_df = profiled_df.withColumn("pib_mil_reais", F.col("gdp_in_cents"))
        profiled_df = profiled_df.drop("weight", "gdp_in_cents")
        latest_df = keep_last(
            profiled_df, ["codigo_estado"], ["pop_record", "gdp_record"]
        )
        return latest_df.withColumnRenamed("codigo_estado", "id_estado")

    def _screen_facts(self, batch_df: DataFrame) -> DataFrame:
        existing_facts = self.warehouse.facts.read()
        states = self.warehouse.states.read()
        if states.isEmpty():
            raise LoadRefused("states must be loaded before facts")
        validated_df = with_rejection_reason(
            batch_df, existing_facts, "id_estado", rules.fact_rules(states)
        )
        return self._screened_facts.save(validated_df)

    def _store_facts(
        self, validated_df: DataFrame, vintages: list[Vintage] | None = None
    ) -> Account:
        warehouse = self.warehouse
        vintages = [self.vintage] if vintages is None else vintages
        timestamped_df = _filter_valid(validated_df).withColumn(
            "data_carga", time_literal(self.time)
        )
        updates = warehouse.with_fact_ids(timestamped_df, vintages)
        table_name = schemas.FACT_TABLE_NAME
        return self._store(
            table_name,
            warehouse.facts,
            validated_df,
            warehouse.check_facts,
            updates,
            vintages,
        )

    def _store(
        self,
        table_name: str,
        table: Table,
        validated_df: DataFrame,
        validate: Callable[[StagedWrite], None],
        updates: DataFrame | None = None,
        partitions: Sequence[Partition] = ((),),
    ) -> Account:
        """Upsert and commit the accepted rows of ``validated_df``, or ``updates`` built from them.

        The commit runs last, so any table skipped on restart already has its CSV exports.
        """
        accepted_df = _filter_valid(validated_df)
        rejected_df = validated_df.filter("reason IS NOT NULL")
        export_df = conform_to_schema(accepted_df, table.schema).drop(
            "id_fato", "data_carga"
        )

        def stage_and_validate() -> StagedWrite:
            merged = table.merged_with(
                accepted_df if updates is None else updates, partitions
            )
            validate(merged)
            return merged

        staged, (rows_before, replaced_count), accepted_count, rejected_count = (
            run_concurrently(
                table.spark,
                stage_and_validate,
                lambda: table.read()
                .agg(F.count("*"), F.count_if(table.within(partitions)))
                .first(),
                lambda: _write_and_count(
                    export_df, f"{self.processed_folder}/{table_name}"
                ),
                lambda: _write_and_count(
                    rejected_df, f"{self.processed_folder}/rejected/{table_name}"
                ),
            )
        )
        inserted_count = staged.size - replaced_count
        counts = [
            rows_before,
            inserted_count,
            accepted_count - inserted_count,
            rejected_count,
        ]
        table.commit(staged, {LAST_LOAD: {"load_id": self.load_id, "counts": counts}})
        stats = self._committed(table)
        log.info("Loaded %s: %s", table_name, stats)
        return stats

    def _committed(self, table: Table) -> Account | None:
        """Return this load's stats with the table's current row count, or None if uncommitted."""
        last_load = table.note(LAST_LOAD)
        if last_load and last_load["load_id"] == self.load_id:
            return Account(*last_load["counts"], rows_after=table.read().count())
        return None


def validate_regions(records: DataFrame, existing_regions: DataFrame) -> DataFrame:
    """Clean raw region records and add a rejection ``reason``, which is null for valid rows."""
    return with_rejection_reason(
        clean_regions(records, strict=True),
        existing_regions,
        "id_regiao",
        rules.region_rules(),
    )


def validate_states(
    records: DataFrame, existing_states: DataFrame, regions: DataFrame
) -> DataFrame:
    """Clean raw state records and add a rejection ``reason``, which is null for valid rows."""
    batch_df = clean_states(records, strict=True)
    return with_rejection_reason(
        batch_df, existing_states, "id_estado", rules.state_rules(regions)
    )


def _make_key_validator(
    constraints: Sequence[Constraint],
) -> Callable[[StagedWrite], None]:
    return lambda staged: enforce_constraints(staged.rows, constraints)


def _write_and_count(df: DataFrame, path: str) -> int:
    df, observation = observe_metrics(df, rows=F.count("*"))
    write_csv(df, path)
    return observation.get["rows"]


def _filter_valid(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NULL").drop("reason")
