"""Queries that ingest API responses into the raw zone and parse their JSON into records.

Responses are replayed from the ``api_responses`` table, so this module makes no network calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.model.dimensions import clean_regions, clean_states
from regionlens.model.observations import parse_valid_observations
from regionlens.plans import extraction
from regionlens.plans.replay import replay
from regionlens.quality.payloads import (
    count_bundle_errors,
    summarize_key_usage,
    payload_verdicts,
)
from regionlens.runtime.scratch import create_scratch_path
from regionlens.runtime.session import spread
from regionlens.schemas import LONG, REGIONS, STATES
from regionlens.sources import payloads
from regionlens.sources.raw_zone import RawZone
from regionlens.sources.service import RecordedTransport, Service
from regionlens.sources.tables import read_table

REPLAY_BASE_URL = "https://stats.example"


def create_replay_service(
    spark: SparkSession, data_dir: str, match_column: str = "dataset"
) -> Service:
    """Create a service config that replays the first recorded response to each request of a run."""
    responses = read_table(spark, data_dir, "api_responses")
    return Service(
        REPLAY_BASE_URL, RecordedTransport(responses, ["run_id", match_column])
    )


def fetch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each run's four requests, land the responses and return each request's outcome."""
    runs = read_table(spark, data_dir, "extract_runs")
    raw_zone = _create_raw_zone(spark)
    responses = extraction.fetch(
        runs, create_replay_service(spark, data_dir, "url"), raw_zone
    )
    body_length = F.length("body").cast(LONG).alias("body_chars")
    classified_responses = payloads.with_outcome(responses)
    return classified_responses.select(
        "run_id", "dataset", "url", "outcome", "http_status", body_length
    )


def extract_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each run into snapshots and a bundle, and summarize each bundle's contents."""
    runs = read_table(spark, data_dir, "extract_runs")
    raw_zone = _create_raw_zone(spark)
    outcomes = extraction.extract_runs(
        runs, create_replay_service(spark, data_dir), raw_zone
    )
    return extraction.summarize_bundles(outcomes, raw_zone)


def land_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each valid response as a snapshot; the load is idempotent, so pass two adds no rows."""
    responses = read_table(spark, data_dir, "api_responses")
    raw_zone = _create_raw_zone(spark)
    for _ in range(2):
        classified_responses = payloads.with_outcome(
            raw_zone.snapshots.missing(responses)
        )
        raw_zone.land(classified_responses.filter(F.col("outcome") == payloads.OK))
    return raw_zone.snapshots.read().select(
        "response_id", "dataset", "snapshot_name", "body"
    )


def scan_observation_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable records from landed population and GDP payloads."""
    records = payloads.observation_records(
        _land_and_read_responses(spark, data_dir, *payloads.FEEDS)
    )
    return parse_valid_observations(records).select(
        "response_id", "pos", "dataset", "ano", "codigo_estado", "nome_estado", "amount"
    )


def scan_state_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the state records within each landed payload."""
    records = payloads.extract_dataset_records(
        _land_and_read_responses(spark, data_dir, STATES), STATES, ["response_id"]
    )
    return clean_states(records, ["response_id"]).withColumnRenamed("record_id", "pos")


def scan_region_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the region records within each landed payload."""
    records = payloads.extract_dataset_records(
        _land_and_read_responses(spark, data_dir, REGIONS), REGIONS, ["response_id"]
    )
    return clean_regions(records, ["response_id"]).withColumnRenamed("record_id", "pos")


def replay_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every vintage's ranked facts from the latest values in the archived responses."""
    return replay(
        _read_repartitioned_responses(spark, data_dir),
        create_scratch_path(spark, "replay"),
    )


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each population or GDP response has the structure required for loading."""
    return payload_verdicts(_read_repartitioned_responses(spark, data_dir))


def validate_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the errors in each bundle that would abort a strict load."""
    return count_bundle_errors(read_table(spark, data_dir, "raw_bundles"))


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payload key, when it was first seen and whether cleaning recognizes it."""
    return summarize_key_usage(_read_repartitioned_responses(spark, data_dir))


def _read_repartitioned_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read responses and repartition across all cores; the file is small but costly to parse."""
    return spread(read_table(spark, data_dir, "api_responses"))


def _create_raw_zone(spark: SparkSession) -> RawZone:
    return RawZone(spark, create_scratch_path(spark, "raw"))


def _land_and_read_responses(
    spark: SparkSession, data_dir: str, *datasets: str
) -> DataFrame:
    """Land the successful responses for ``datasets`` in a raw zone and read them back."""
    raw_zone = _create_raw_zone(spark)
    raw_zone.land(
        payloads.filter_successful_responses(
            read_table(spark, data_dir, "api_responses"), *datasets
        )
    )
    return raw_zone.snapshots.read()
