"""Schemas for the raw inputs and the warehouse tables.

Column names are Portuguese, like the feeds: *estado* is state, *regiao* region, *sigla*
abbreviation, *nome* name, *ano* year, *pib* GDP, *fato* fact and *data_carga* load time.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
TIMESTAMP = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a struct type of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


class Vintage(NamedTuple):
    """The reference years of a fact's population and GDP."""

    ano_populacao: int
    ano_pib: int

    def matches(self) -> Column:
        """Return a predicate that matches rows of this vintage."""
        return (F.col("ano_populacao") == self.ano_populacao) & (
            F.col("ano_pib") == self.ano_pib
        )


DEFAULT_VINTAGE = Vintage(2024, 2023)
VINTAGE_COLUMNS = list(Vintage._fields)
FACT_KEY = ["id_estado", *VINTAGE_COLUMNS]

# The API's datasets, in the order a run requests them.
POPULATION, GDP, STATES, REGIONS = DATASETS = ("populacao", "pib", "estados", "regioes")

OBSERVATION_FIELDS = {"d1c": TEXT, "d1n": TEXT, "v": TEXT}
REGION_FIELDS = {"id": TEXT, "sigla": TEXT, "nome": TEXT}
STATE_FIELDS = {**REGION_FIELDS, "regiao": record(id=TEXT)}

RAW_OBSERVATIONS_SCHEMA = record(
    record_id=LONG, ano=INT, fetched_at=TIMESTAMP, **OBSERVATION_FIELDS
)
RAW_REGIONS_SCHEMA = record(record_id=LONG, fetched_at=TIMESTAMP, **REGION_FIELDS)
RAW_STATES_SCHEMA = record(record_id=LONG, fetched_at=TIMESTAMP, **STATE_FIELDS)

RUNS_SCHEMA = record(run_id=LONG, started_at=TIMESTAMP, ano_populacao=INT, ano_pib=INT)
RESPONSES_SCHEMA = record(
    response_id=LONG,
    run_id=LONG,
    dataset=TEXT,
    ano=INT,
    url=TEXT,
    http_status=INT,
    fetched_at=TIMESTAMP,
    body=TEXT,
)

BUNDLE_METADATA_SCHEMA = record(executado_em=TEXT, ano_populacao=INT, ano_pib=INT)
BUNDLES_SCHEMA = record(
    bundle_id=LONG,
    populacao=ArrayType(record(**OBSERVATION_FIELDS)),
    pib=ArrayType(record(**OBSERVATION_FIELDS)),
    estados=ArrayType(record(**STATE_FIELDS)),
    regioes=ArrayType(record(**REGION_FIELDS)),
    metadata=BUNDLE_METADATA_SCHEMA,
)

REGION_TABLE_SCHEMA = record(id_regiao=LONG, sigla_regiao=TEXT, nome_regiao=TEXT)
STATE_TABLE_SCHEMA = record(
    id_estado=LONG, sigla=TEXT, nome_estado=TEXT, id_regiao=LONG
)
FACT_TABLE_SCHEMA = record(
    id_fato=LONG,
    id_estado=LONG,
    ano_populacao=INT,
    ano_pib=INT,
    populacao=LONG,
    pib_mil_reais=MONEY,
    pib_per_capita=MONEY,
    ranking_pib_per_capita=LONG,
    cluster=INT,
    perfil_cluster=TEXT,
    data_carga=TIMESTAMP,
)

DERIVED_COLUMNS = [
    "pib_per_capita",
    "ranking_pib_per_capita",
    "cluster",
    "perfil_cluster",
]
LEGACY_FACT_TABLE_SCHEMA = StructType(
    [field for field in FACT_TABLE_SCHEMA if field.name not in DERIVED_COLUMNS]
)

# Table names shared by the warehouse, the database and the processed CSV output.
REGION_TABLE_NAME = "dim_regiao"
STATE_TABLE_NAME = "dim_estado"
FACT_TABLE_NAME = "fato_indicadores"
