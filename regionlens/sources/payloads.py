"""Parse arbitrary JSON response bodies into raw records. All transformations support streaming.

An array yields one record per object element, a single object yields one, and anything else yields
none. A malformed body or element never fails a task or affects other records. Codes and amounts
are cast to string regardless of JSON type, since only strings and numbers can parse downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.functions import json_values, oversized_json
from regionlens.model.tables import RawRecords
from regionlens.operators.rows import with_pushdown_barrier
from regionlens.runtime.shipping import pickle_modules_by_value
from regionlens.schemas import GDP, POPULATION, REGIONS, STATES, TEXT

pickle_modules_by_value(oversized_json)

FEEDS = [POPULATION, GDP]

# The API's JSON keys. Observation keys are case-sensitive; locality keys are case-insensitive.
OBSERVATION_KEYS = CODE_KEY, NAME_KEY, AMOUNT_KEY = ("D1C", "D1N", "V")
REGION_KEYS = ("id", "sigla", "nome")
STATE_KEYS = (*REGION_KEYS, "regiao")

FIRST_ERROR_STATUS = 400
OK = "ok"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate object keys, as JSON allows; the last value wins.

    Spark only exposes this as a session setting, read at execution time, so it stays enabled once
    a session has parsed payloads. It has no effect on JSON that Spark already accepted.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def outcome(is_json: Column, no_answer: str = "timeout") -> Column:
    """Classify a request's outcome as ``no_answer``, "http_error", "invalid_json" or "ok"."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), no_answer)
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(~is_json, "invalid_json")
        .otherwise(OK)
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome``."""
    allow_duplicate_json_keys(responses.sparkSession)
    parsed_df = with_pushdown_barrier(
        responses, _parsed=json_values.is_valid_json(F.col("body"))
    )
    is_json = F.col("_parsed") | _fallback_parse(~F.col("_parsed")).isNotNull()
    return with_pushdown_barrier(parsed_df, outcome=outcome(is_json)).drop("_parsed")


def filter_successful_responses(responses: DataFrame, *datasets: str) -> DataFrame:
    """Return responses with a non-error HTTP status, optionally limited to ``datasets``."""
    if datasets:
        responses = responses.filter(F.col("dataset").isin(*datasets))
    return responses.filter(F.col("http_status") < FIRST_ERROR_STATUS)


def with_payload(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the variant column ``payload``, which is null for invalid JSON."""
    allow_duplicate_json_keys(responses.sparkSession)
    body = F.col("body")
    return (
        responses.withColumn(
            "_sealed", json_values.parse_with_checksum_preserving_numbers(body)
        )
        .withColumn("payload", json_values.unwrap_json(F.col("_sealed"), body))
        .withColumn(
            "payload", F.coalesce("payload", _fallback_parse(F.isnull("payload")))
        )
        .drop("body", "_sealed")
    )


def explode_payload_records(responses: DataFrame) -> DataFrame:
    """Explode payloads into one row per ``record`` map, with its zero-based array index ``pos``."""
    parsed_df = with_payload(responses)
    explode_expr = F.posexplode(json_values.as_object_array(F.col("payload"))).alias(
        "pos", "record"
    )
    return (
        parsed_df.select("*", explode_expr).drop("payload").filter("record IS NOT NULL")
    )


def observation_fields(record: Column) -> dict[str, Column]:
    """Extract the raw columns ``d1c``, ``d1n`` and ``v`` from a population or GDP record."""
    code, name, amount = (
        json_values.get_field(record, key) for key in OBSERVATION_KEYS
    )
    return {
        "d1c": code.cast(TEXT),
        "d1n": json_values.scalar_text(name),
        "v": amount.cast(TEXT),
    }


def observation_records(responses: DataFrame) -> DataFrame:
    """Extract raw records from population or GDP responses."""
    columns = observation_fields(F.col("record"))
    return explode_payload_records(responses).withColumns(columns).drop("record")


def locality_records(responses: DataFrame) -> DataFrame:
    """Extract raw state or region records: ``id``, ``sigla``, ``nome`` and ``regiao.id``."""
    json_fields = {
        key: json_values.get_field(F.col("record"), key, any_case=True)
        for key in STATE_KEYS
    }
    columns = {
        "id": json_fields["id"].cast(TEXT),
        "sigla": json_values.scalar_text(json_fields["sigla"]),
        "nome": json_values.scalar_text(json_fields["nome"]),
        "regiao": F.struct(
            F.try_variant_get(json_fields["regiao"], "$.id", "string").alias("id")
        ),
    }
    return explode_payload_records(responses).withColumns(columns).drop("record")


def extract_dataset_records(
    responses: DataFrame, dataset: str, group_keys: Sequence[str]
) -> DataFrame:
    """Extract one dataset's raw records, with ``group_keys`` and the array index as ``record_id``."""
    extract_records = observation_records if dataset in FEEDS else locality_records
    records = extract_records(
        responses.filter(F.col("dataset") == dataset).select(*group_keys, "ano", "body")
    )
    return records.withColumnRenamed("pos", "record_id")


def extract_raw_records(responses: DataFrame, group_keys: Sequence[str]) -> RawRecords:
    """Extract raw records for all datasets. Each group must have at most one response per dataset."""
    datasets = (REGIONS, STATES, POPULATION, GDP)
    return RawRecords(
        *(extract_dataset_records(responses, name, group_keys) for name in datasets),
        group_keys,
    )


def _fallback_parse(parse_failed: Column) -> Column:
    """Parse valid JSON that Spark rejected. Only oversized ``parse_failed`` bodies reach the Python UDF."""
    needs_fallback = parse_failed & (
        F.octet_length("body") > oversized_json.MIN_BODY_BYTES
    )
    rewrite_udf = F.arrow_udf(oversized_json.rewrite_bodies, TEXT)
    return F.try_parse_json(rewrite_udf(F.when(needs_fallback, F.col("body"))))
