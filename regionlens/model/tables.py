"""Containers for the data passed between jobs: raw records and cleaned tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens import schemas
from regionlens.operators.rows import require_columns
from regionlens.schemas import Vintage


@dataclass(frozen=True)
class RawRecords:
    """Unparsed records of the four source datasets. ``record_id`` defines their order.

    ``group`` lists the columns, such as a bundle id or run id, that partition the records into
    independent extracts.
    """

    regions: DataFrame
    states: DataFrame
    population: DataFrame
    gdp: DataFrame
    group: Sequence[str] = ()

    def __post_init__(self) -> None:
        observation_fields = ["ano", *schemas.OBSERVATION_FIELDS]
        for description, records, fields in (
            ("the region list", self.regions, schemas.REGION_FIELDS),
            ("the state list", self.states, schemas.STATE_FIELDS),
            ("the population feed", self.population, observation_fields),
            ("the GDP feed", self.gdp, observation_fields),
        ):
            require_columns(records, [*self.group, "record_id", *fields], description)

    def of_vintage(self, vintage: Vintage) -> RawRecords:
        """Return a copy with population and GDP filtered to the vintage's respective years."""
        return replace(
            self,
            population=self.population.filter(F.col("ano") == vintage.ano_populacao),
            gdp=self.gdp.filter(F.col("ano") == vintage.ano_pib),
        )


@dataclass(frozen=True)
class DimensionalModel:
    """A snowflake schema in which facts reference states and states reference regions.

    If ``group`` columns are set, ids are unique and meaningful only within a group.
    """

    regions: DataFrame
    states: DataFrame
    facts: DataFrame
    group: Sequence[str] = ()

    def with_facts(self, facts: DataFrame) -> DimensionalModel:
        """Return a copy with the fact table replaced."""
        return replace(self, facts=facts)

    def by_name(self) -> dict[str, DataFrame]:
        """Return the three tables keyed by name, parent tables first."""
        return {
            schemas.REGION_TABLE_NAME: self.regions,
            schemas.STATE_TABLE_NAME: self.states,
            schemas.FACT_TABLE_NAME: self.facts,
        }
