"""The extraction job: fetch a table of runs and write snapshots and bundles to the raw zone."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.functions.json_values import as_object_array
from regionlens.functions.labels import json_file_name
from regionlens.functions.times import iso_time
from regionlens.model.tables import RawRecords
from regionlens.runtime.actions import run_concurrently
from regionlens.runtime.scratch import materialize_with_count, materialize
from regionlens.schemas import DATASETS, VINTAGE_COLUMNS
from regionlens.sources.payloads import (
    OK,
    extract_raw_records,
    with_outcome,
    with_payload,
)
from regionlens.sources.raw_zone import BUNDLE_PREFIX, RawZone
from regionlens.sources.service import Service, request_step


def fetch(runs: DataFrame, service: Service, raw_zone: RawZone) -> DataFrame:
    """Fetch the responses missing from the raw zone and return all responses for ``runs``.

    Each chunk is committed separately, so a failure loses only the chunk in progress.
    """
    pending_requests = raw_zone.responses.missing(service.requests(runs))
    for chunk in _split_into_chunks(
        pending_requests, service.transport.requests_per_landing
    ):
        raw_zone.responses.append(service.answer(chunk))
    return _read_landed_responses(runs, raw_zone)


def extract_runs(runs: DataFrame, service: Service, raw_zone: RawZone) -> DataFrame:
    """Ingest the runs into the raw zone and return each with its ``failed_dataset``, if any.

    A run ends at its first failed request. Earlier payloads are saved as snapshots, and only fully
    successful runs produce a bundle. Failures are isolated per run. A run already in the raw zone
    keeps the start time and years of its first attempt.
    """
    raw_zone.runs.add(runs)
    runs = raw_zone.runs.read().join(runs, "run_id", "left_semi")
    responses = fetch(runs, service, raw_zone).withColumn("step", request_step())
    failures = (
        with_outcome(responses)
        .filter(F.col("outcome") != OK)
        .groupBy("run_id")
        .agg(F.min("step").alias("failed_step"))
    )
    outcomes = materialize(runs.join(failures, "run_id", "left"))
    responses_with_status = responses.join(
        outcomes.select("run_id", "failed_step"), "run_id"
    )
    run_concurrently(
        runs.sparkSession,
        lambda: raw_zone.land(
            responses_with_status.filter("failed_step IS NULL OR step < failed_step")
        ),
        lambda: raw_zone.bundles.add(
            _build_bundles(runs, responses_with_status.filter("failed_step IS NULL"))
        ),
    )
    failed_dataset = F.get(F.lit(list(DATASETS)), "failed_step").alias("failed_dataset")
    return outcomes.select(*runs.columns, failed_dataset)


def read_extracted_records(outcomes: DataFrame, raw_zone: RawZone) -> RawRecords:
    """Read the raw records of the successful runs in ``outcomes``, grouped by ``run_id``.

    The population-GDP join reads both feeds twice, so they are materialized to parse the JSON once.
    """
    successful_runs = outcomes.filter("failed_dataset IS NULL")
    raw = extract_raw_records(
        _read_landed_responses(successful_runs, raw_zone), ["run_id"]
    )
    population, gdp = run_concurrently(
        outcomes.sparkSession,
        lambda: materialize(raw.population),
        lambda: materialize(raw.gdp),
    )
    return replace(raw, population=population, gdp=gdp)


def summarize_bundles(outcomes: DataFrame, raw_zone: RawZone) -> DataFrame:
    """Return each run with its saved bundle's name and the record count of each payload."""
    bundle_key = ["run_id", "bundle_name"]
    record_count = F.zeroifnull(F.array_size(as_object_array(F.col("payload"))))
    counts_df = (
        with_payload(
            raw_zone.bundles.read().unpivot(
                bundle_key, list(DATASETS), "dataset", "body"
            )
        )
        .select(
            *bundle_key,
            F.concat(F.lit("n_"), "dataset").alias("name"),
            record_count.alias("size"),
        )
        .groupBy(bundle_key)
        .pivot("name", [f"n_{dataset}" for dataset in DATASETS])
        .sum("size")
    )
    return outcomes.select("run_id", *VINTAGE_COLUMNS, "failed_dataset").join(
        counts_df, "run_id", "left"
    )


def _split_into_chunks(requests: DataFrame, chunk_size: int | None) -> list[DataFrame]:
    if chunk_size is None:
        return [requests]
    requests, num_requests = materialize_with_count(requests)
    num_chunks = math.ceil(num_requests / chunk_size)
    chunk_id = F.pmod(F.xxhash64("run_id"), F.lit(max(num_chunks, 1)))
    chunked_df = materialize(
        requests.withColumn("chunk", chunk_id).repartition("chunk"), ["chunk"]
    )
    return [
        chunked_df.filter(F.col("chunk") == index).drop("chunk")
        for index in range(num_chunks)
    ]


def _read_landed_responses(runs: DataFrame, raw_zone: RawZone) -> DataFrame:
    """Read the responses for ``runs``. Filtering on the run id range enables file skipping."""
    run_id_range = runs.select(F.min("run_id"), F.max("run_id")).first()
    responses_in_range = raw_zone.responses.read().filter(
        F.col("run_id").between(*run_id_range)
    )
    return responses_in_range.join(runs, "run_id", "left_semi")


def _build_bundles(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Pivot each run's four responses into a single bundle row."""
    bodies = [
        F.max(F.when(F.col("dataset") == dataset, F.col("body"))).alias(dataset)
        for dataset in DATASETS
    ]
    started_at = F.col("started_at")
    return (
        responses.groupBy("run_id")
        .agg(*bodies)
        .join(runs, "run_id")
        .select(
            "run_id",
            json_file_name(F.lit(BUNDLE_PREFIX), time=started_at).alias("bundle_name"),
            *DATASETS,
            F.struct(
                iso_time(started_at).alias("executado_em"), *VINTAGE_COLUMNS
            ).alias("metadata"),
        )
    )
