"""Warehouse storage for the region, state and fact tables under one folder."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from regionlens import schemas
from regionlens.model.tables import DimensionalModel
from regionlens.operators.constraints import enforce_constraints
from regionlens.operators.rows import with_surrogate_ids
from regionlens.runtime.actions import run_concurrently
from regionlens.schemas import FACT_KEY, VINTAGE_COLUMNS
from regionlens.sources.tables import STORED_TABLES, TABLE_SCHEMAS, table_path
from regionlens.warehouse.rules import FACT_ID_CONSTRAINTS, FACT_KEY_CONSTRAINTS
from regionlens.warehouse.table import Partition, StagedWrite, Table


class Warehouse:
    """The region, state and fact tables under ``folder``. Facts are partitioned by vintage.

    If a new warehouse will receive streaming updates, give its state and fact tables enough
    ``buckets`` that rewriting a single bucket is cheap.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 1):
        self.spark = spark
        self.folder = folder
        self.regions = Table(
            spark, f"{folder}/{schemas.REGION_TABLE_NAME}", ["id_regiao"]
        )
        self.states = Table(
            spark,
            f"{folder}/{schemas.STATE_TABLE_NAME}",
            ["id_estado"],
            buckets=buckets,
        )
        self.facts = Table(
            spark,
            f"{folder}/{schemas.FACT_TABLE_NAME}",
            FACT_KEY,
            VINTAGE_COLUMNS,
            "id_fato",
            buckets,
        )

    def start_from(self, data_folder: str) -> Warehouse:
        """Initialize missing tables from a folder's ``stored_`` tables without copying the data."""
        for table, name in zip((self.regions, self.states, self.facts), STORED_TABLES):
            table.create(TABLE_SCHEMAS[name], adopt=table_path(data_folder, name))
        return self

    def set_up(self) -> Warehouse:
        """Create missing tables and add missing columns. This operation is idempotent."""
        for table, schema in (
            (self.regions, schemas.REGION_TABLE_SCHEMA),
            (self.states, schemas.STATE_TABLE_SCHEMA),
            (self.facts, schemas.FACT_TABLE_SCHEMA),
        ):
            table.create(schema).add_missing_columns(schema)
        return self

    def read(self) -> DimensionalModel:
        """Read the latest committed version of all three tables."""
        return DimensionalModel(
            self.regions.read(), self.states.read(), self.facts.read()
        )

    def read_table(self, table_name: str) -> DataFrame:
        """Read a table by name."""
        tables = self.read().by_name()
        if table_name not in tables:
            raise KeyError(
                f"no table {table_name!r}; the warehouse has {', '.join(tables)}"
            )
        return tables[table_name]

    def sql(self, query: str, args: Mapping[str, Any] | None = None) -> DataFrame:
        """Register the tables as temporary views and run Spark SQL with ``:name`` parameters."""
        for name, df in self.read().by_name().items():
            df.createOrReplaceTempView(name)
        return self.spark.sql(query, args=dict(args or {}))

    def with_fact_ids(
        self, batch_df: DataFrame, vintages: Iterable[Partition]
    ) -> DataFrame:
        """Add the surrogate key ``id_fato`` to facts in ``vintages``.

        Existing facts keep their ids, and new facts get ids above the current maximum.
        """
        max_id = self.facts.highest_serial()
        return with_surrogate_ids(
            batch_df, self.facts.read(vintages), FACT_KEY, "id_fato", max_id
        )

    def check_facts(self, staged: StagedWrite) -> None:
        """Raise if the staged facts violate key constraints or id uniqueness across vintages."""
        run_concurrently(
            self.spark,
            lambda: enforce_constraints(staged.rows, FACT_KEY_CONSTRAINTS),
            lambda: enforce_constraints(self.facts.after(staged), FACT_ID_CONSTRAINTS),
        )


def list_vintages(facts: DataFrame) -> list[schemas.Vintage]:
    """Return the distinct vintages, oldest first. Year pairs are few enough to collect safely."""
    return sorted(
        schemas.Vintage(*row)
        for row in facts.select(VINTAGE_COLUMNS).distinct().collect()
    )
