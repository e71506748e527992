"""Views that join facts to states and regions. They differ in how they handle orphan rows.

Regions are joined to states first, so facts are shuffled at most once, by state rather than by
the far more skewed region key. Spark broadcasts a dimension when it is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.model.tables import DimensionalModel
from regionlens.operators.joins import LookupTable

STATE_LABELS = ["sigla", "nome_estado"]
REGION_LABELS = ["sigla_regiao", "nome_regiao"]
LOCATION_COLUMNS = ["id_estado", *STATE_LABELS, "id_regiao", *REGION_LABELS]


def filter_by_known_states(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Keep facts whose state exists in ``states``, without adding any columns."""
    return facts.join(states, "id_estado", "left_semi")


def get_facts_with_known_location(model: DimensionalModel) -> DataFrame:
    """Join facts to their state and region, dropping facts where either is unknown."""
    return model.facts.join(_places(model, "inner"), [*model.group, "id_estado"])


def build_warehouse_indicators(model: DimensionalModel) -> DataFrame:
    """Build the warehouse analytics table, dropping unknown states and nulling unknown regions."""
    matched_region_id = F.when(F.isnotnull("nome_regiao"), F.col("id_regiao"))
    locations = _places(model, "left").withColumn("id_regiao", matched_region_id)
    leading_cols = [*model.group, "id_fato", *LOCATION_COLUMNS]
    measure_cols = [name for name in model.facts.columns if name not in leading_cols]
    return model.facts.join(locations, [*model.group, "id_estado"]).select(
        *leading_cols, *measure_cols
    )


def build_analysis_view(model: DimensionalModel) -> DataFrame:
    """Return all stored facts, enriched with state attributes and region name where available."""
    locations = _places(model, "left")
    return model.facts.join(locations, [*model.group, "id_estado"], "left").select(
        *model.facts.columns, *STATE_LABELS, "id_regiao", "nome_regiao"
    )


def build_file_indicators(model: DimensionalModel) -> DataFrame:
    """Build the file pipeline's analytics table: all facts, with names from the state dimension.

    These facts are not unique per state, so the join key can be heavily skewed.
    """
    facts = model.facts.drop("nome_estado")
    locations = _places(model, "left").withColumn("codigo_estado", F.col("id_estado"))
    joined_df = LookupTable.of(locations, [*model.group, "codigo_estado"]).attach(
        facts, "left"
    )
    return joined_df.select(*facts.columns, *LOCATION_COLUMNS)


def _places(model: DimensionalModel, how: str) -> DataFrame:
    return model.states.join(model.regions, [*model.group, "id_regiao"], how)
