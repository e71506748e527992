"""Rebuild the ranked facts using only archived responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.model.facts import with_feed_vintage, with_per_capita, with_ranking
from regionlens.model.observations import parse_valid_observations
from regionlens.runtime.scratch import materialize
from regionlens.schemas import GDP, POPULATION, VINTAGE_COLUMNS
from regionlens.sources.payloads import (
    FEEDS,
    filter_successful_responses,
    observation_records,
)
from regionlens.warehouse.table import Table


def replay(responses: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite any previous replay with each vintage's ranked facts and read them back.

    The latest record for each state and year is used, regardless of which run fetched it. The
    previous replay remains readable until the new one is fully written.
    """

    def get_latest_amount(dataset: str) -> Column:
        recency = F.struct("fetched_at", "response_id", "pos")
        return F.max_by("amount", F.when(F.col("dataset") == dataset, recency))

    observations = parse_valid_observations(
        observation_records(filter_successful_responses(responses, *FEEDS))
    )
    facts = (
        with_feed_vintage(observations)
        .groupBy("codigo_estado", *VINTAGE_COLUMNS)
        .agg(
            get_latest_amount(POPULATION).alias("populacao"),
            get_latest_amount(GDP).alias("pib_mil_reais"),
        )
        .dropna()
    )
    ranked_facts = with_ranking(materialize(with_per_capita(facts)))
    table = Table(
        responses.sparkSession,
        output_dir,
        ["codigo_estado", *VINTAGE_COLUMNS],
        VINTAGE_COLUMNS,
    )
    table.create(ranked_facts.schema).replace(ranked_facts)
    return table.read()
