"""Validate that responses and bundles have the structure required for loading."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.functions import json_values
from regionlens.functions.parsing import amount, code, is_whole
from regionlens.model.dimensions import is_present
from regionlens.model.observations import VALID_OBSERVATION_FILTER, parse_observations
from regionlens.schemas import DATASETS, GDP, LONG, POPULATION, REGIONS, STATES
from regionlens.sources import payloads
from regionlens.sources.payloads import AMOUNT_KEY, CODE_KEY, FEEDS, OK


def payload_verdicts(responses: DataFrame) -> DataFrame:
    """Return the first validation failure, or "ok", for each population or GDP response."""
    record = F.col("record")
    successful_payload = F.when(F.col("outcome") == OK, F.col("payload"))
    records = (
        payloads.with_payload(responses.filter(F.col("dataset").isin(FEEDS)))
        .withColumn(
            "outcome", payloads.outcome(F.isnotnull("payload"), no_answer="no_answer")
        )
        .withColumn(
            "record", F.explode_outer(json_values.as_object_array(successful_payload))
        )
        .withColumns(payloads.observation_fields(record))
    )
    required_field_counts = [
        F.count(json_values.get_field(record, key)) for key in (CODE_KEY, AMOUNT_KEY)
    ]
    verdict = (
        F.when(F.col("outcome") != OK, F.col("outcome"))
        .when(F.col("n_records") == 0, "no_records")
        .when(~F.col("has_fields"), "missing_fields")
        .when(F.col("n_readable") == 0, "no_values")
        .otherwise(OK)
    )
    return (
        parse_observations(records)
        .groupBy("response_id", "dataset", "outcome")
        .agg(
            F.count(record).alias("n_records"),
            F.count_if(F.expr(VALID_OBSERVATION_FILTER)).alias("n_readable"),
            (F.least(*required_field_counts) > 0).alias("has_fields"),
        )
        .select(
            "response_id",
            "dataset",
            verdict.alias("verdict"),
            "n_records",
            "n_readable",
        )
    )


def summarize_key_usage(responses: DataFrame) -> DataFrame:
    """Report each raw JSON key's frequency, first and last occurrence, and whether it is known."""
    dataset, key = F.col("dataset"), F.col("json_key")
    matches_ignore_case = partial(json_values.key_matches, key, any_case=True)
    is_recognized = (
        F.when(
            dataset.isin(FEEDS),
            json_values.key_matches(key, *payloads.OBSERVATION_KEYS),
        )
        .when(dataset == STATES, matches_ignore_case(*payloads.STATE_KEYS))
        .when(dataset == REGIONS, matches_ignore_case(*payloads.REGION_KEYS))
        .otherwise(False)
    )
    return (
        payloads.explode_payload_records(
            payloads.filter_successful_responses(responses)
        )
        .withColumn("json_key", F.explode(F.map_keys("record")))
        .groupBy(dataset, key)
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("response_id").alias("n_responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("recognized", is_recognized)
    )


def count_bundle_errors(bundles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each bundle's ``keep`` columns, strict-load validation counts and ``passed`` flag."""

    def count_matching(dataset: str, predicate: Callable[[Column], Column]) -> Column:
        return F.zeroifnull(F.array_size(F.filter(dataset, predicate))).cast(LONG)

    def is_invalid_id(raw_id: Column) -> Column:
        return raw_id.isNotNull() & code(raw_id).isNull()

    def has_id_and_name(location: Column) -> Column:
        return location["id"].isNotNull() & is_present(location["nome"], strict=True)

    def is_complete_state(state: Column) -> Column:
        return has_id_and_name(state) & is_present(state["sigla"], strict=True)

    def is_parseable(observation: Column) -> Column:
        return (
            code(observation["d1c"]).isNotNull() & amount(observation["v"]).isNotNull()
        )

    num_invalid_regions = count_matching(
        REGIONS, lambda region: has_id_and_name(region) & is_invalid_id(region["id"])
    )
    num_invalid_states = count_matching(
        STATES,
        lambda s: is_complete_state(s)
        & (is_invalid_id(s["id"]) | is_invalid_id(s["regiao"]["id"])),
    )
    return bundles.select(
        "bundle_id",
        *keep,
        reduce(add, (F.isnull(name).cast(LONG) for name in DATASETS)).alias(
            "missing_payloads"
        ),
        (num_invalid_regions + num_invalid_states).alias("bad_ids"),
        count_matching(STATES, is_complete_state).alias("n_states"),
        count_matching(POPULATION, is_parseable).alias("n_populacao"),
        count_matching(GDP, is_parseable).alias("n_pib"),
        count_matching(
            POPULATION, lambda o: ~is_whole(amount(o["v"])) & is_parseable(o)
        ).alias("fractional"),
    ).withColumn("passed", build_rejection_reason() == "")


def build_rejection_reason() -> Column:
    """Build a comma-separated list of failed checks from the :func:`count_bundle_errors` counts."""
    error_reasons = [
        F.when(F.col(n) > 0, n) for n in ("missing_payloads", "bad_ids", "fractional")
    ]
    no_data_reasons = [
        F.when(F.col(f"n_{n}") == 0, f"no_{n}") for n in ("states", POPULATION, GDP)
    ]
    return F.concat_ws(",", *error_reasons, *no_data_reasons)
