"""Compare the file route's lenient cleaning with the warehouse route's strict cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.model.dimensions import clean_states


def find_route_differences(state_records: DataFrame) -> DataFrame:
    """Return the states that the two routes clean differently, with both results.

    ``difference`` is "file_only" if the warehouse route finds no valid record, "other_record" if
    it selects a later record, and "trimming" if both routes select the same record.
    """

    def clean_for_route(route: str, strict: bool) -> DataFrame:
        return clean_states(state_records, strict=strict).selectExpr(
            "id_estado",
            f"record_id AS {route}_record",
            f"sigla AS {route}_sigla",
            f"nome_estado AS {route}_nome",
            f"id_regiao AS {route}_id_regiao",
        )

    compared_columns = ["sigla", "nome", "id_regiao"]
    match_condition = " AND ".join(
        f"file_{column} <=> db_{column}" for column in compared_columns
    )
    difference = (
        F.when(F.isnull("db_record"), "file_only")
        .when(F.col("db_record") != F.col("file_record"), "other_record")
        .otherwise("trimming")
    )
    return (
        clean_for_route("file", strict=False)
        .join(clean_for_route("db", strict=True), "id_estado", "left")
        .filter(f"NOT ({match_condition})")
        .select(
            "id_estado",
            difference.alias("difference"),
            *(
                f"{route}_{column}"
                for route in ("file", "db")
                for column in compared_columns
            ),
        )
    )
