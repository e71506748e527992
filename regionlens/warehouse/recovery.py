"""Fault injection that crashes a load mid-write to verify recovery on real storage."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame

from regionlens.model.tables import RawRecords
from regionlens.warehouse.load import Load
from regionlens.warehouse.store import Warehouse
from regionlens.warehouse.table import StagedWrite, Table


class _SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


class _CrashingTable(Table):
    """A table whose writes fail after staging about half of the rows."""

    def stage(self, df: DataFrame) -> StagedWrite:
        super().stage(df.sample(0.5, seed=0))
        raise _SimulatedCrash


def simulate_crash_during_fact_write(load: Load, raw: RawRecords) -> None:
    """Run ``load`` until the dimensions are committed and the facts are partially written."""
    warehouse = Warehouse(load.warehouse.spark, load.warehouse.folder)
    fact_table = warehouse.facts
    warehouse.facts = _CrashingTable(
        fact_table.spark,
        fact_table.folder,
        fact_table.key,
        fact_table.partition_by,
        fact_table.serial,
    )
    with suppress(_SimulatedCrash):
        replace(load, warehouse=warehouse).everything(raw)
