"""Streaming jobs for API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from regionlens.model.observations import parse_valid_observations
from regionlens.schemas import DATASETS, DOUBLE, INT, LONG, TEXT, TIMESTAMP, record
from regionlens.sources.payloads import (
    FEEDS,
    OK,
    filter_successful_responses,
    observation_records,
    with_outcome,
)
from regionlens.streaming.sinks import upsert_into
from regionlens.warehouse.table import Table

OBSERVATION_SCHEMA = record(
    response_id=LONG,
    pos=INT,
    dataset=TEXT,
    ano=INT,
    fetched_at=TIMESTAMP,
    codigo_estado=LONG,
    amount=DOUBLE,
)


def append_observations(responses: DataFrame, path: str) -> DataStreamWriter:
    """Append every valid population and GDP record to a Parquet table, exactly once."""
    observations = parse_valid_observations(
        observation_records(filter_successful_responses(responses, *FEEDS))
    )
    return _append(observations.select(OBSERVATION_SCHEMA.names), path)


def quarantine_failed_responses(responses: DataFrame, path: str) -> DataStreamWriter:
    """Append the failed and unparsable population and GDP responses, with their ``outcome``."""
    classified_df = with_outcome(responses.filter(F.col("dataset").isin(FEEDS)))
    return _append(classified_df.filter(F.col("outcome") != OK), path)


def compute_run_status(responses: DataFrame) -> DataFrame:
    """Compute each run's response and failure counts, ``missing`` datasets and ``ready_at`` time.

    A dataset is complete once it has a successful response, even after earlier failures. A run is
    ready when its last missing dataset receives its first successful response.
    """
    is_success = F.col("outcome") == OK
    dataset = F.col("dataset")
    success_time = F.when(is_success, F.col("fetched_at"))
    first_success_times = [
        F.min(F.when(dataset == name, success_time)).alias(name) for name in DATASETS
    ]
    missing_datasets = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in DATASETS)
    )
    return (
        with_outcome(responses.filter(dataset.isin(*DATASETS)))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if(~is_success).alias("n_bad"),
            *first_success_times,
        )
        .withColumn("missing", missing_datasets)
        .withColumn("ready_at", F.when(F.col("missing") == "", F.greatest(*DATASETS)))
        .drop(*DATASETS)
    )


def upsert_run_status(responses: DataFrame, table: Table) -> DataStreamWriter:
    """Upsert :func:`compute_run_status` results into a table keyed by ``run_id``."""
    status_df = compute_run_status(responses)
    return upsert_into(table.create(status_df.schema), status_df)


def _append(df: DataFrame, path: str) -> DataStreamWriter:
    return df.writeStream.format("parquet").option("path", path)
