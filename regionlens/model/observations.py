"""Parse raw population and GDP records into typed observations, in batch or streaming mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.functions.parsing import amount, code, is_whole, trimmed
from regionlens.operators.rows import with_pushdown_barrier
from regionlens.schemas import GDP, POPULATION

VALID_OBSERVATION_FILTER = "codigo_estado IS NOT NULL AND amount IS NOT NULL"


def union_feeds(population: DataFrame, gdp: DataFrame) -> DataFrame:
    """Union the population and GDP feeds, recording each row's source in ``dataset``."""
    tagged_population = population.withColumn("dataset", F.lit(POPULATION))
    return tagged_population.unionByName(gdp.withColumn("dataset", F.lit(GDP)))


def parse_observations(records: DataFrame) -> DataFrame:
    """Add ``codigo_estado`` and ``amount``, using null for values that cannot be parsed."""
    return with_pushdown_barrier(
        records, codigo_estado=code(F.col("d1c")), amount=amount(F.col("v"))
    )


def parse_valid_observations(records: DataFrame) -> DataFrame:
    """Return records with a valid code and amount, adding the trimmed name as ``nome_estado``.

    Header and placeholder rows fail to parse, so they are dropped regardless of their position.
    """
    valid_df = parse_observations(records).filter(VALID_OBSERVATION_FILTER)
    return valid_df.withColumn("nome_estado", trimmed(F.col("d1n")))


def parse_integer_populations(population: DataFrame) -> DataFrame:
    """Return valid population records with integer amounts, as required by the warehouse."""
    return parse_valid_observations(population).filter(is_whole(F.col("amount")))
