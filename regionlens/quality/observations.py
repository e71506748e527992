"""Data quality checks for invalid, unmatched and revised population and GDP records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.functions.parsing import amount, number
from regionlens.model.facts import with_feed_vintage
from regionlens.model.observations import parse_observations, parse_valid_observations
from regionlens.operators.ordering import with_neighbours
from regionlens.runtime.actions import run_concurrently
from regionlens.runtime.scratch import materialize
from regionlens.schemas import GDP, VINTAGE_COLUMNS

CLEAN_COLUMNS = [
    "dataset",
    "record_id",
    "ano",
    "codigo_estado",
    "nome_estado",
    "amount",
]
SERIES_KEY = ["dataset", "ano", "codigo_estado"]

# A dot is a plausible thousands separator if preceded by 1 to 999 and followed by three digits.
THOUSANDS_SEPARATOR_PATTERN = r"\A\s*+[+-]?[1-9]\d{0,2}\.\d{3}(?!\d)"


def find_unparseable_records(feeds: DataFrame) -> DataFrame:
    """Return the records that cleaning drops, with their raw values and a rejection ``reason``."""
    bad_code = F.isnull("codigo_estado")
    bad_amount = F.isnull("amount")
    reason = (
        F.when(~bad_amount, "bad_code")
        .when(~bad_code, "bad_amount")
        .otherwise("bad_both")
    )
    return (
        parse_observations(feeds)
        .filter(bad_code | bad_amount)
        .select(
            "dataset", "record_id", "ano", "d1c", "d1n", "v", reason.alias("reason")
        )
    )


def quarantine(feeds: DataFrame, output_dir: str) -> DataFrame:
    """Split valid and invalid records into two new Parquet tables and read back the invalid ones.

    Each record goes to exactly one of ``observations`` and ``quarantine`` under ``output_dir``.
    """
    valid_path = f"{output_dir}/observations"
    quarantine_path = f"{output_dir}/quarantine"
    valid_df = parse_valid_observations(feeds).select(CLEAN_COLUMNS)
    rejected_df = find_unparseable_records(feeds)
    run_concurrently(
        feeds.sparkSession,
        lambda: valid_df.write.parquet(valid_path),
        lambda: rejected_df.write.parquet(quarantine_path),
    )
    return feeds.sparkSession.read.schema(rejected_df.schema).parquet(quarantine_path)


def find_misplaced_decimal_points(feeds: DataFrame) -> DataFrame:
    """Find parseable records inflated by stripping a dot that cannot be a thousands separator.

    Cleaning strips every dot, so "4210.5" parses as 42105. ``likely_amount`` treats the dot as a
    decimal point. ``usual_amount`` is the mean of the state's non-suspect values in that feed, and
    ``confirmed`` is true if the likely amount is closer to it. Both are null without such values.
    """
    state_key = ["dataset", "codigo_estado"]
    raw_value = F.col("v")
    has_parse_mismatch = (number(raw_value) != amount(raw_value)).eqNullSafe(True)
    is_suspect = (
        raw_value.contains(".")
        & ~raw_value.rlike(THOUSANDS_SEPARATOR_PATTERN)
        & has_parse_mismatch
    )
    baseline_df = parse_valid_observations(feeds.filter(~is_suspect))
    return (
        parse_valid_observations(feeds.filter(is_suspect))
        .join(
            baseline_df.groupBy(state_key).agg(F.avg("amount").alias("usual_amount")),
            state_key,
            "left",
        )
        .withColumn("likely_amount", number(raw_value))
        .selectExpr(
            "dataset",
            "record_id",
            "ano",
            "codigo_estado",
            "v",
            "amount",
            "likely_amount",
            "usual_amount",
            "abs(likely_amount - usual_amount) < abs(amount - usual_amount) AS confirmed",
        )
    )


def compute_join_coverage(feeds: DataFrame, states: DataFrame) -> DataFrame:
    """Per vintage, count codes with one or both measures, unknown codes and missing states."""
    is_gdp = F.col("dataset") == GDP
    has_both = F.col("has_population") & F.col("has_gdp")
    return (
        with_feed_vintage(parse_valid_observations(feeds))
        .groupBy(*VINTAGE_COLUMNS, F.col("codigo_estado").alias("id_estado"))
        .agg(
            F.bool_or(~is_gdp).alias("has_population"),
            F.bool_or(is_gdp).alias("has_gdp"),
        )
        .join(
            states.select("id_estado", F.lit(True).alias("known")), "id_estado", "left"
        )
        .groupBy(VINTAGE_COLUMNS)
        .agg(
            F.count_if(has_both).alias("n_both"),
            F.count_if(~F.col("has_gdp")).alias("n_population_only"),
            F.count_if(~F.col("has_population")).alias("n_gdp_only"),
            F.count_if(has_both & F.isnull("known")).alias("n_unknown"),
        )
        .withColumn(
            "n_missing",
            states.agg(F.count("*")).scalar() - F.expr("n_both - n_unknown"),
        )
    )


def build_revision_history(feeds: DataFrame) -> DataFrame:
    """Build the revision history of each state's yearly values, with validity intervals.

    Records are ordered by fetch time, and consecutive equal amounts form one revision. The long
    series of a frequently polled state is split across tasks to avoid skew.
    """
    order_by = ["fetched_at", "record_id"]
    records = materialize(
        parse_valid_observations(feeds)
        .select(*SERIES_KEY, *order_by, "amount")
        .distinct()
    )
    revision_starts = materialize(
        with_neighbours(records, ["amount"], order_by, SERIES_KEY)
        .filter("previous IS NULL OR previous.amount != amount")
        .selectExpr(
            *SERIES_KEY,
            "amount",
            "fetched_at",
            "position AS start",
            "group_size + 1 AS end",
        )
    )
    return with_neighbours(
        revision_starts, ["start", "fetched_at"], ["start"], SERIES_KEY
    ).selectExpr(
        *SERIES_KEY,
        "position AS revision",
        "amount",
        "coalesce(following.start, end) - start AS n_records",
        "fetched_at AS valid_from",
        "following.fetched_at AS valid_to",
    )
