"""Read saved payloads and bundles from a raw zone or from smaller collectors' standalone JSON files.

A directory with neither raises an error, since jobs would overwrite their output with empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.model.tables import RawRecords
from regionlens.operators.rows import conform_to_schema
from regionlens.schemas import (
    BUNDLE_METADATA_SCHEMA,
    DATASETS,
    GDP,
    INT,
    RESPONSES_SCHEMA,
    TEXT,
    TIMESTAMP,
    record,
)
from regionlens.sources.bundles import with_vintage
from regionlens.sources.payloads import extract_raw_records
from regionlens.sources.raw_zone import BUNDLE_PREFIX, RawZone

PAYLOAD_FILENAME_PATTERN = (
    r"\A([a-z]+)_(?:(\d+)_)?(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.json\z"
)


def read_payload_files(spark: SparkSession, directory: str) -> DataFrame:
    """A raw zone's snapshots, or files like ``pib_2023_20250102_030405.json``, as responses."""
    payloads = RawZone(spark, directory).snapshots.read()
    if (
        payloads.isEmpty()
        and (payloads := _read_standalone_payloads(spark, directory)).isEmpty()
    ):
        raise FileNotFoundError(f"no saved payload in {directory}")
    return conform_to_schema(
        payloads.withColumn("http_status", F.lit(200)), RESPONSES_SCHEMA
    )


def read_bundle_files(spark: SparkSession, directory: str) -> RawRecords:
    """Read records from raw zone bundles keyed by ``run_id``, or ``extract_all_*.json`` by file name.

    Payloads are read as text and parsed like responses, so a malformed one cannot affect the others.
    """
    bundles = RawZone(spark, directory).bundles.read()
    bundle_key = "run_id"
    if bundles.isEmpty():
        bundles = _read_standalone_bundles(spark, directory)
        bundle_key = "bundle_name"
        if bundles.isEmpty():
            raise FileNotFoundError(f"no saved bundle in {directory}")
    year = F.when(F.col("dataset") == GDP, F.col("ano_pib")).otherwise(
        F.col("ano_populacao")
    )
    id_columns = [bundle_key, "ano_populacao", "ano_pib"]
    payloads = with_vintage(bundles).unpivot(
        id_columns, list(DATASETS), "dataset", "body"
    )
    return extract_raw_records(payloads.withColumn("ano", year), [bundle_key])


def _read_standalone_payloads(spark: SparkSession, directory: str) -> DataFrame:
    file_name = F.col("_metadata.file_name")
    pattern = f"{{{','.join(DATASETS)}}}_*.json"
    files_df = spark.read.text(directory, wholetext=True, pathGlobFilter=pattern)
    timestamp_text = F.regexp_replace(
        file_name, PAYLOAD_FILENAME_PATTERN, "$3-$4-$5 $6:$7:$8"
    )
    return files_df.filter(file_name.rlike(PAYLOAD_FILENAME_PATTERN)).select(
        F.xxhash64(file_name).alias("response_id"),
        F.regexp_extract(file_name, PAYLOAD_FILENAME_PATTERN, 1).alias("dataset"),
        F.regexp_extract(file_name, PAYLOAD_FILENAME_PATTERN, 2)
        .try_cast(INT)
        .alias("ano"),
        timestamp_text.try_cast(TIMESTAMP).alias("fetched_at"),
        F.col("value").alias("body"),
    )


def _read_standalone_bundles(spark: SparkSession, directory: str) -> DataFrame:
    schema = record(**dict.fromkeys(DATASETS, TEXT), metadata=BUNDLE_METADATA_SCHEMA)
    pattern = f"{BUNDLE_PREFIX}_*.json"
    files_df = spark.read.json(
        directory, schema, multiLine=True, pathGlobFilter=pattern
    )
    return files_df.withColumn("bundle_name", F.col("_metadata.file_name"))
