"""Year-over-year changes between consecutive vintages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlens.model.facts import (
    RANK_COLUMN,
    PER_CAPITA_COLUMN,
    filter_complete_facts,
    with_ranking,
)
from regionlens.model.tables import DimensionalModel
from regionlens.model.views import get_facts_with_known_location
from regionlens.schemas import FACT_KEY, VINTAGE_COLUMNS


def with_previous_year(facts: DataFrame, **columns: str) -> DataFrame:
    """Add lagged columns from the same state's fact with both vintage years one year earlier.

    ``columns`` maps output names to source columns. Values are null if that fact is missing, with
    no fallback to older years. A state has at most one fact per vintage, so the size of a window
    partition is bounded by the number of years.
    """
    year = F.col("ano_populacao")
    window = Window.partitionBy("id_estado", year - F.col("ano_pib")).orderBy(year)
    is_consecutive = F.lag(year).over(window) == year - 1
    return facts.withColumns(
        {
            name: F.when(is_consecutive, F.lag(source).over(window))
            for name, source in columns.items()
        }
    )


def compute_rank_changes(facts: DataFrame) -> DataFrame:
    """Compare each complete fact's GDP per capita and rank with the previous year's."""
    ranked_df = with_ranking(
        filter_complete_facts(facts).select(*FACT_KEY, PER_CAPITA_COLUMN)
    )
    return with_previous_year(
        ranked_df, previous_per_capita=PER_CAPITA_COLUMN, previous_rank=RANK_COLUMN
    ).withColumns(
        {
            "places_gained": F.col("previous_rank") - F.col(RANK_COLUMN),
            "growth_factor": F.try_divide(PER_CAPITA_COLUMN, "previous_per_capita"),
        }
    )


def compute_beta_convergence(facts: DataFrame) -> DataFrame:
    """Estimate year-over-year beta convergence of GDP per capita for each vintage.

    ``beta`` is the slope of log growth on the previous year's log GDP per capita; it is negative
    if poorer states grew faster. ``previous_spread`` and ``spread`` are the standard deviations of
    log GDP per capita in each year. Only states with a positive value in both years are included.
    """
    positive_df = filter_complete_facts(facts).filter(F.col(PER_CAPITA_COLUMN) > 0)
    lagged_df = with_previous_year(
        positive_df.select(*FACT_KEY, F.ln(PER_CAPITA_COLUMN).alias("now")),
        before="now",
    )
    log_growth = F.col("now") - F.col("before")
    return (
        lagged_df.filter("before IS NOT NULL")
        .groupBy(VINTAGE_COLUMNS)
        .agg(
            F.count("*").alias("n_states"),
            F.exp(F.avg(log_growth)).alias("typical_growth_factor"),
            F.regr_slope(log_growth, F.col("before")).alias("beta"),
            F.stddev_pop("before").alias("previous_spread"),
            F.stddev_pop("now").alias("spread"),
        )
    )


def decompose_gdp_growth(tables: DimensionalModel) -> DataFrame:
    """Decompose the year-over-year change in GDP per vintage and region.

    ``from_population`` is the population change times the two-year mean GDP per capita, and
    ``from_per_capita`` is the GDP per capita change times the two-year mean population; they sum
    to ``pib_change``. Only states with a complete fact in both years are included.
    """
    measures = ["double(populacao) AS people", "double(pib_mil_reais) AS gdp"]
    facts = filter_complete_facts(tables.facts).selectExpr(*FACT_KEY, *measures)
    lagged_df = with_previous_year(facts, old_people="people", old_gdp="gdp").filter(
        "old_gdp IS NOT NULL"
    )
    population = F.col("people")
    prev_population = F.col("old_people")
    per_capita = F.col("gdp") / population
    prev_per_capita = F.col("old_gdp") / prev_population
    return (
        get_facts_with_known_location(tables.with_facts(lagged_df))
        .groupBy(*VINTAGE_COLUMNS, "id_regiao")
        .agg(
            F.count("*").alias("n_states"),
            F.sum(F.col("gdp") - F.col("old_gdp")).alias("pib_change"),
            F.sum(
                (population - prev_population) * (per_capita + prev_per_capita) / 2
            ).alias("from_population"),
            F.sum(
                (per_capita - prev_per_capita) * (population + prev_population) / 2
            ).alias("from_per_capita"),
        )
    )
