"""Build facts by combining population and GDP observations."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.functions.measures import per_capita
from regionlens.functions.parsing import amount_in_cents
from regionlens.model.observations import (
    union_feeds,
    parse_integer_populations,
    parse_valid_observations,
)
from regionlens.model.tables import RawRecords
from regionlens.operators.joins import sample_join_keys, salted_join
from regionlens.operators.ordering import with_dense_rank
from regionlens.operators.slicing import Descending
from regionlens.schemas import FACT_KEY, GDP, LONG, POPULATION, VINTAGE_COLUMNS

PER_CAPITA_COLUMN = "pib_per_capita"
RANK_COLUMN = "ranking_pib_per_capita"
PER_CAPITA_DESC = Descending(PER_CAPITA_COLUMN)

# GDP is published later than population, so each population year is paired with an earlier GDP year.
GDP_LAG_YEARS = 1

JoinSides = tuple[DataFrame, DataFrame]

_POPULATION_RENAMES = {
    "record_id": "pop_record",
    "ano": "ano_populacao",
    "amount": "populacao",
}
_GDP_RENAMES = {"record_id": "gdp_record", "ano": "ano_pib", "amount": "pib_mil_reais"}


def with_per_capita(facts: DataFrame) -> DataFrame:
    """Compute ``pib_per_capita`` from GDP and population."""
    return facts.withColumn(
        PER_CAPITA_COLUMN, per_capita(F.col("pib_mil_reais"), F.col("populacao"))
    )


def filter_complete_facts(facts: DataFrame) -> DataFrame:
    """Keep facts with a non-null GDP and a non-zero population, and compute GDP per capita."""
    return with_per_capita(facts.filter("pib_mil_reais IS NOT NULL AND populacao != 0"))


def with_ranking(
    facts: DataFrame,
    group: Sequence[str] = VINTAGE_COLUMNS,
    row_count: int | None = None,
) -> DataFrame:
    """Set ``ranking_pib_per_capita`` to the dense rank by descending GDP per capita in each group."""
    return with_dense_rank(facts, RANK_COLUMN, PER_CAPITA_DESC, group, row_count)


def build_extract_facts(raw: RawRecords) -> DataFrame:
    """Build facts from extracts with one year per measure, regardless of the lag between them."""

    def build_join_sides(population: DataFrame, gdp: DataFrame) -> JoinSides:
        return _populations(population, raw.group), _gdps(gdp, raw.group)

    return _join_measures(raw.population, raw.gdp, build_join_sides, raw.group)


def build_yearly_facts(population: DataFrame, gdp: DataFrame) -> DataFrame:
    """Build facts from multi-year feeds, joining each population year to the prior year's GDP."""

    def build_join_sides(population: DataFrame, gdp: DataFrame) -> JoinSides:
        gdp_year = F.col("ano_populacao") - GDP_LAG_YEARS
        return _populations(population).withColumn("ano_pib", gdp_year), _gdps(gdp)

    return _join_measures(population, gdp, build_join_sides, ["ano_pib"])


def build_weighted_facts(population: DataFrame, gdp: DataFrame) -> DataFrame:
    """Build one vintage's facts with integer populations, collapsing duplicates into a ``weight``.

    Each side is deduplicated before the join, so the cost of a repeatedly polled state scales with
    its revisions rather than its records. ``pop_record`` and ``gdp_record`` identify the latest
    record for each value, and ``gdp_in_cents`` is rounded from the raw string of that GDP record.
    """
    gdp_in_cents = F.max_by(amount_in_cents(F.col("v")), "record_id").alias(
        "gdp_in_cents"
    )

    def deduplicate_with_counts(
        df: DataFrame, renames: dict[str, str], count_col: str, *extra_aggs: Column
    ) -> DataFrame:
        grouped = df.groupBy("ano", "codigo_estado", "amount")
        deduplicated_df = grouped.agg(
            F.max("record_id").alias("record_id"),
            F.count("*").alias(count_col),
            *extra_aggs,
        )
        return deduplicated_df.withColumnsRenamed(renames)

    def build_join_sides(population: DataFrame, gdp: DataFrame) -> JoinSides:
        return (
            deduplicate_with_counts(
                parse_integer_populations(population),
                _POPULATION_RENAMES,
                "_populations",
            ),
            deduplicate_with_counts(
                parse_valid_observations(gdp), _GDP_RENAMES, "_gdps", gdp_in_cents
            ),
        )

    weight = F.expr("double(_populations) * _gdps")
    return (
        _join_measures(population, gdp, build_join_sides)
        .withColumn("weight", weight)
        .drop("_populations", "_gdps")
    )


def compute_state_totals(raw: RawRecords) -> DataFrame:
    """Compute per-state totals of :func:`build_extract_facts` without materializing the facts.

    A state's facts are the Cartesian product of its population and GDP observations, so each total
    factors into one aggregate per feed. ``ratio_sum`` is the sum of the ``n_ratios`` non-null ratios.
    """
    is_gdp = F.col("dataset") == GDP
    amount = F.col("amount")
    population = F.when(~is_gdp, amount)
    gdp = F.when(is_gdp, amount)
    divisor = F.when(~is_gdp & (amount != 0), amount)
    # Use a single distinct population directly, so floating-point error cannot break tied ratios.
    harmonic_mean = F.when(F.min(divisor) == F.max(divisor), F.min(divisor)).otherwise(
        F.try_divide(F.count(divisor), F.sum(1 / divisor))
    )
    ratio_sum = F.zeroifnull(per_capita(F.sum(gdp), harmonic_mean)) * F.count(divisor)
    return (
        parse_valid_observations(union_feeds(raw.population, raw.gdp))
        .groupBy(*raw.group, "codigo_estado")
        .agg(
            (F.count(population) * F.count(gdp)).alias("n_facts"),
            (F.sum(population) * F.count(gdp)).alias("populacao"),
            (F.sum(gdp) * F.count(population)).alias("pib_mil_reais"),
            ratio_sum.alias("ratio_sum"),
            (F.count(divisor) * F.count(gdp)).alias("n_ratios"),
        )
        .filter("n_facts > 0")
    )


def with_feed_vintage(feeds: DataFrame) -> DataFrame:
    """Add the vintage columns to each population or GDP record."""
    population_year = F.col("ano") + F.when(
        F.col("dataset") == GDP, GDP_LAG_YEARS
    ).otherwise(0)
    return feeds.withColumns(
        {"ano_populacao": population_year, "ano_pib": population_year - GDP_LAG_YEARS}
    )


def get_latest_measures(population: DataFrame, gdp: DataFrame) -> DataFrame:
    """Return the latest population and GDP, in storage types, for each state and vintage with both.

    Uses a single aggregation instead of a join, so it also supports streaming DataFrames.
    """

    def get_latest_value(dataset: str, value: Column) -> Column:
        in_dataset = F.col("dataset") == dataset
        return F.max_by(
            F.when(in_dataset, value), F.when(in_dataset, F.col("record_id"))
        )

    feeds = with_feed_vintage(
        union_feeds(
            parse_integer_populations(population), parse_valid_observations(gdp)
        )
    )
    return (
        feeds.withColumnRenamed("codigo_estado", "id_estado")
        .groupBy(FACT_KEY)
        .agg(
            get_latest_value(POPULATION, F.col("amount").cast(LONG)).alias("populacao"),
            get_latest_value(GDP, amount_in_cents(F.col("v"))).alias("pib_mil_reais"),
        )
        .dropna(subset=["populacao", "pib_mil_reais"])
    )


def _populations(records: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    columns = [*group, "codigo_estado", "nome_estado", *_POPULATION_RENAMES]
    return (
        parse_valid_observations(records)
        .select(columns)
        .withColumnsRenamed(_POPULATION_RENAMES)
    )


def _gdps(records: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    columns = [*group, "codigo_estado", *_GDP_RENAMES]
    return (
        parse_valid_observations(records)
        .select(columns)
        .withColumnsRenamed(_GDP_RENAMES)
    )


def _join_measures(
    population: DataFrame,
    gdp: DataFrame,
    build_join_sides: Callable[[DataFrame, DataFrame], JoinSides],
    extra_join_keys: Sequence[str] = (),
) -> DataFrame:
    """Inner join population and GDP on state and ``extra_join_keys``, producing one fact per pair.

    ``build_join_sides`` transforms the raw records into the two join inputs.
    """
    samples = build_join_sides(sample_join_keys(population), sample_join_keys(gdp))
    joined_df = salted_join(
        *build_join_sides(population, gdp),
        [*extra_join_keys, "codigo_estado"],
        samples=samples,
    )
    return with_per_capita(joined_df)
