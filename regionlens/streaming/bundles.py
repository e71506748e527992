"""Streaming jobs for bundles. The highest ``bundle_id`` wins, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from regionlens import schemas
from regionlens.model.dimensions import parse_valid_states
from regionlens.model.facts import PER_CAPITA_COLUMN, PER_CAPITA_DESC, with_per_capita
from regionlens.model.observations import union_feeds, parse_valid_observations
from regionlens.operators.ordering import POSITION_COLUMN, get_top_n_per_group
from regionlens.operators.rows import keep_last
from regionlens.schemas import (
    DOUBLE,
    GDP,
    INT,
    LONG,
    POPULATION,
    STATES,
    VINTAGE_COLUMNS,
    record,
)
from regionlens.sources.bundles import explode_dataset
from regionlens.streaming.sinks import create_report_refresher, upsert_into
from regionlens.warehouse.table import Table

STATE_WITH_BUNDLE_SCHEMA = StructType(
    [*schemas.STATE_TABLE_SCHEMA, *record(bundle_id=LONG)]
)

RATIO_KEY = ["codigo_estado", *VINTAGE_COLUMNS]
RATIO_SCHEMA = record(
    ano_populacao=INT,
    ano_pib=INT,
    codigo_estado=LONG,
    bundle_id=LONG,
    pib_per_capita=DOUBLE,
)


def upsert_states(bundles: DataFrame, table: Table) -> DataStreamWriter:
    """Upsert each state's first valid record from the latest bundle that contains one.

    Adds a ``bundle_id`` column to the state table. Constraints are not validated here.
    """
    table.create(STATE_WITH_BUNDLE_SCHEMA).add_missing_columns(STATE_WITH_BUNDLE_SCHEMA)
    parsed_df = parse_valid_states(explode_dataset(bundles, STATES), strict=True)
    states = parsed_df.select(
        *STATE_WITH_BUNDLE_SCHEMA.names, (-F.col("record_id")).alias("earliness")
    )
    return upsert_into(
        table, keep_last(states, ["id_estado"], ["bundle_id", "earliness"])
    )


def compute_gdp_per_capita(bundles: DataFrame) -> DataFrame:
    """Compute GDP per capita by bundle and state, using the last value of each measure."""

    def last_amount_sql(dataset: str) -> str:
        return f"max_by(amount, if(dataset = '{dataset}', record_id, NULL))"

    feeds = union_feeds(
        explode_dataset(bundles, POPULATION), explode_dataset(bundles, GDP)
    )
    measures = (
        parse_valid_observations(feeds)
        .groupBy(*RATIO_KEY, "bundle_id")
        .agg(
            F.expr(f"{last_amount_sql(POPULATION)} AS populacao"),
            F.expr(f"{last_amount_sql(GDP)} AS pib_mil_reais"),
        )
    )
    return with_per_capita(measures.dropna()).select(RATIO_SCHEMA.names)


def maintain_richest_states(
    bundles: DataFrame, ratio_table: Table, ranking_table: Table, limit: int = 15
) -> DataStreamWriter:
    """Maintain each vintage's top ``limit`` states by GDP per capita in ``ranking_table``.

    Both tables are partitioned by vintage. ``ratio_table`` stores every state, because a downward
    revision to a top state can move another state into the ranking.
    """

    def get_latest_ratios(batch_df: DataFrame) -> DataFrame:
        incoming_df = compute_gdp_per_capita(batch_df)
        existing_df = ratio_table.read(ratio_table.touched_by(incoming_df)).join(
            incoming_df, RATIO_KEY, "left_semi"
        )
        return keep_last(incoming_df.unionByName(existing_df), RATIO_KEY, ["bundle_id"])

    def get_top_states(
        states: DataFrame, group_cols: list[str] = VINTAGE_COLUMNS
    ) -> DataFrame:
        non_null_df = states.dropna(subset=PER_CAPITA_COLUMN)
        top_df = get_top_n_per_group(
            non_null_df, limit, [PER_CAPITA_DESC, "codigo_estado"], group_cols
        )
        return top_df.select(
            *group_cols,
            POSITION_COLUMN,
            "codigo_estado",
            PER_CAPITA_COLUMN,
            "bundle_id",
        )

    measures = bundles.select("bundle_id", "metadata", POPULATION, GDP)
    refresh_report = create_report_refresher(
        ranking_table, ratio_table.create(RATIO_SCHEMA), get_top_states, get_top_states
    )
    return upsert_into(ratio_table, measures, get_latest_ratios, refresh_report)
