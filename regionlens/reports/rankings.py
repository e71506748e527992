"""GDP per capita rankings: overall, per region, and by each state's latest indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlens.model.facts import (
    RANK_COLUMN,
    PER_CAPITA_COLUMN,
    PER_CAPITA_DESC,
    filter_complete_facts,
    with_per_capita,
    with_ranking,
)
from regionlens.model.tables import DimensionalModel
from regionlens.model.views import (
    build_analysis_view,
    get_facts_with_known_location,
    build_warehouse_indicators,
)
from regionlens.operators.ordering import (
    POSITION_COLUMN,
    get_top_n_per_group,
    with_row_number,
)
from regionlens.operators.rows import keep_last
from regionlens.reports.layout import ALPHABETICAL_LAYOUT
from regionlens.runtime.scratch import materialize_with_count, materialize
from regionlens.schemas import FACT_TABLE_SCHEMA, LONG, VINTAGE_COLUMNS


def build_ranked_warehouse_view(tables: DimensionalModel) -> DataFrame:
    """Build the analytic table with a ``sort_pos`` row number ordered by rank and abbreviation.

    Facts with unknown states are ranked before they are filtered out, so ranks can have gaps.
    """
    ranked_df = with_ranking(with_per_capita(tables.facts))
    facts_df = ranked_df.select(
        [name for name in FACT_TABLE_SCHEMA.names if name in ranked_df.columns]
    )
    view_df, row_count = materialize_with_count(
        build_warehouse_indicators(tables.with_facts(facts_df))
    )
    return with_row_number(
        view_df, [RANK_COLUMN, *ALPHABETICAL_LAYOUT.ties], size=row_count
    )


def get_richest_states(tables: DimensionalModel, limit: int = 15) -> DataFrame:
    """Return the top ``limit`` facts per vintage by GDP per capita, breaking ties by state ID.

    The top N includes every higher-valued fact, so ranking only those rows gives their overall ranks.
    """
    top_df = get_top_n_per_group(
        with_per_capita(tables.facts),
        limit,
        [PER_CAPITA_DESC, "id_estado"],
        VINTAGE_COLUMNS,
    )
    rank = F.dense_rank().over(
        Window.partitionBy(VINTAGE_COLUMNS).orderBy(
            F.desc_nulls_last(PER_CAPITA_COLUMN)
        )
    )
    ranked_df = top_df.withColumn(
        RANK_COLUMN, F.when(F.isnotnull(PER_CAPITA_COLUMN), rank.cast(LONG))
    )
    return build_analysis_view(tables.with_facts(ranked_df)).select(
        *VINTAGE_COLUMNS,
        POSITION_COLUMN,
        RANK_COLUMN,
        "id_estado",
        "sigla",
        "nome_estado",
        "nome_regiao",
        PER_CAPITA_COLUMN,
    )


def get_richest_states_per_region(
    tables: DimensionalModel, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` facts by GDP per capita per region and vintage, with overall rank and regional mean."""
    facts_df = filter_complete_facts(tables.facts)
    group_keys = [*VINTAGE_COLUMNS, "id_regiao"]
    ranked_df = get_facts_with_known_location(tables.with_facts(with_ranking(facts_df)))
    by_region = get_facts_with_known_location(tables.with_facts(facts_df)).groupBy(
        group_keys
    )
    return (
        get_top_n_per_group(
            ranked_df, limit, [PER_CAPITA_DESC, "id_estado"], group_keys
        )
        .join(by_region.agg(F.avg(PER_CAPITA_COLUMN).alias("region_mean")), group_keys)
        .select(
            *group_keys,
            POSITION_COLUMN,
            "id_estado",
            "sigla",
            PER_CAPITA_COLUMN,
            RANK_COLUMN,
            "region_mean",
        )
    )


def get_latest_indicators(tables: DimensionalModel) -> DataFrame:
    """Return every state with its latest complete fact, if any, ranked across vintages."""
    indicator_columns = [
        *VINTAGE_COLUMNS,
        "populacao",
        "pib_mil_reais",
        PER_CAPITA_COLUMN,
    ]
    complete_df = filter_complete_facts(tables.facts).select(
        "id_estado", *indicator_columns
    )
    states_df = (
        tables.states.join(tables.regions, "id_regiao", "left")
        .join(
            keep_last(complete_df, ["id_estado"], VINTAGE_COLUMNS), "id_estado", "left"
        )
        .select("id_estado", "sigla", "nome_regiao", *indicator_columns)
    )
    return with_ranking(materialize(states_df), group=())
