"""Measure how overwriting a state's region affects historical regional reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.functions.measures import total
from regionlens.model.tables import DimensionalModel
from regionlens.schemas import VINTAGE_COLUMNS


def find_region_changes(
    stored_tables: DimensionalModel, incoming_states: DataFrame
) -> DataFrame:
    """Count and sum the facts that would move, by vintage, ``from_region`` and ``to_region``.

    The state dimension keeps no history (SCD Type 1), so a region change reassigns the state's
    facts for all years. Either region is null if the state has none.
    """
    reassigned_states = (
        stored_tables.states.selectExpr("id_estado", "id_regiao AS from_region")
        .join(
            incoming_states.selectExpr("id_estado", "id_regiao AS to_region"),
            "id_estado",
        )
        .filter("from_region IS DISTINCT FROM to_region")
    )
    return (
        stored_tables.facts.join(reassigned_states, "id_estado")
        .groupBy(*VINTAGE_COLUMNS, "from_region", "to_region")
        .agg(
            F.count("*").alias("n_facts"),
            total("populacao").alias("populacao"),
            total("pib_mil_reais").alias("pib_mil_reais"),
        )
    )
