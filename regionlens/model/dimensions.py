"""Build the region and state dimensions from raw locality records.

The two pipelines use different cleaning rules. The file pipeline accepts any non-null string and
trims state fields. The warehouse pipeline is ``strict``: it treats empty strings as missing and
does not trim.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.functions.parsing import code, trimmed
from regionlens.operators.rows import keep_first, with_pushdown_barrier


def is_present(text: Column, strict: bool) -> Column:
    """Check that a required string is non-null and, if ``strict``, non-empty."""
    return text != "" if strict else text.isNotNull()


def parse_valid_regions(records: DataFrame, strict: bool = False) -> DataFrame:
    """Return region records with a valid code and a name, using the dimension's column names."""
    complete_df = records.filter(is_present(F.col("nome"), strict))
    return (
        with_pushdown_barrier(complete_df, id_regiao=code(F.col("id")))
        .filter("id_regiao IS NOT NULL")
        .withColumnsRenamed({"sigla": "sigla_regiao", "nome": "nome_regiao"})
    )


def parse_valid_states(records: DataFrame, strict: bool = False) -> DataFrame:
    """Return state records with a valid code, an abbreviation and a name. The region is optional."""
    complete_df = records.filter(
        is_present(F.col("sigla"), strict) & is_present(F.col("nome"), strict)
    )
    states = (
        with_pushdown_barrier(complete_df, id_estado=code(F.col("id")))
        .filter("id_estado IS NOT NULL")
        .withColumn("id_regiao", code(F.col("regiao.id")))
        .withColumnRenamed("nome", "nome_estado")
    )
    if strict:
        return states
    return states.withColumns(
        {name: trimmed(F.col(name)) for name in ("sigla", "nome_estado")}
    )


def clean_regions(
    records: DataFrame, group_cols: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Deduplicate regions, keeping the first valid record of each and its ``record_id``."""
    columns = [*group_cols, "id_regiao", "record_id", "sigla_regiao", "nome_regiao"]
    valid_df = parse_valid_regions(records, strict).select(columns)
    return keep_first(valid_df, [*group_cols, "id_regiao"], ["record_id"])


def clean_states(
    records: DataFrame, group_cols: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Deduplicate states, keeping the first valid record of each and its ``record_id``."""
    columns = [
        *group_cols,
        "id_estado",
        "record_id",
        "sigla",
        "nome_estado",
        "id_regiao",
    ]
    valid_df = parse_valid_states(records, strict).select(columns)
    return keep_first(valid_df, [*group_cols, "id_estado"], ["record_id"])
