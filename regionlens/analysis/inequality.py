"""GDP per capita inequality across states, including its between-region component."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.model.facts import PER_CAPITA_COLUMN, with_per_capita
from regionlens.operators.ordering import with_running_total
from regionlens.runtime.scratch import materialize
from regionlens.schemas import VINTAGE_COLUMNS

# Index values this close to zero are floating-point summation error.
ZERO_TOLERANCE = 1e-12


def compute_inequality_indices(located_facts: DataFrame) -> DataFrame:
    """Compute population-weighted Gini and Theil indices per vintage.

    Only facts with positive population and GDP are included. The Gini index is defined over all
    pairs of facts, but a running total avoids the self-join: ordered by GDP per capita, each fact
    contributes its GDP times the difference between the population below it and above it.
    """
    positive_df = with_per_capita(
        located_facts.filter("populacao > 0 AND pib_mil_reais > 0")
    )
    measures = ["double(populacao) AS people", "double(pib_mil_reais) AS gdp"]
    facts = materialize(
        positive_df.selectExpr(
            *VINTAGE_COLUMNS, "id_regiao", "id_fato", PER_CAPITA_COLUMN, *measures
        )
    )
    population, gdp = F.col("people"), F.col("gdp")
    entropy = gdp * F.ln(gdp / population)
    region_totals_df = (
        with_running_total(
            facts, "up_to", population, [PER_CAPITA_COLUMN, "id_fato"], VINTAGE_COLUMNS
        )
        .groupBy(*VINTAGE_COLUMNS, "id_regiao")
        .agg(
            F.count("*").alias("n_facts"),
            F.sum(population).alias("people"),
            F.sum(gdp).alias("gdp"),
            F.sum(gdp * (2 * F.col("up_to") - population)).alias("area"),
            F.sum(entropy).alias("entropy"),
        )
    )
    log_per_capita = F.ln(F.sum(gdp) / F.sum(population))
    return region_totals_df.groupBy(VINTAGE_COLUMNS).agg(
        F.sum("n_facts").alias("n_facts"),
        F.count("*").alias("n_regions"),
        _snap_to_zero(F.sum("area") / F.sum(gdp) / F.sum(population) - 1).alias("gini"),
        _snap_to_zero(F.sum("entropy") / F.sum(gdp) - log_per_capita).alias("theil"),
        _snap_to_zero(F.sum(entropy) / F.sum(gdp) - log_per_capita).alias(
            "theil_between"
        ),
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)
