"""Constraints for the three warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from regionlens.operators.constraints import (
    Constraint,
    ForeignKey,
    MaxLength,
    NotNull,
    Unique,
)
from regionlens.schemas import FACT_KEY

# Unique key and not-null constraints that every committed table satisfies.
REGION_KEY_CONSTRAINTS = (
    Unique("region_id_unique", ["id_regiao"]),
    NotNull("region_values_required", ["id_regiao", "nome_regiao"]),
)
STATE_KEY_CONSTRAINTS = (
    Unique("state_id_unique", ["id_estado"]),
    NotNull("state_values_required", ["id_estado", "sigla", "nome_estado"]),
)
FACT_ID_CONSTRAINTS = (Unique("fact_id_unique", ["id_fato"]),)
FACT_KEY_CONSTRAINTS = (
    Unique("fact_state_vintage_unique", FACT_KEY),
    NotNull("fact_values_required", ["id_fato", *FACT_KEY]),
)


def region_rules() -> list[Constraint]:
    """Return the uniqueness and length constraints on region names and abbreviations."""
    return [
        Unique("region_name_unique", ["nome_regiao"]),
        MaxLength("region_sigla_length", "sigla_regiao", 10),
        MaxLength("region_name_length", "nome_regiao", 100),
    ]


def state_label_rules() -> list[Constraint]:
    """Return the uniqueness and length constraints on state names and abbreviations."""
    return [
        Unique("state_sigla_unique", ["sigla"]),
        MaxLength("state_sigla_length", "sigla", 8),
        MaxLength("state_name_length", "nome_estado", 150),
    ]


def state_rules(regions: DataFrame) -> list[Constraint]:
    """Return the state label constraints plus the foreign key to ``regions``."""
    return [
        *state_label_rules(),
        ForeignKey("state_region_exists", "id_regiao", regions),
    ]


def fact_rules(states: DataFrame) -> list[Constraint]:
    """Return the foreign key constraint from facts to ``states``."""
    return [ForeignKey("fact_state_exists", "id_estado", states)]
