"""Relationship between a state's population size and its economic development."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.clustering.features import MEASURES
from regionlens.model.facts import PER_CAPITA_COLUMN, filter_complete_facts
from regionlens.operators.joins import LookupTable, with_group_totals
from regionlens.operators.ordering import with_average_rank, with_row_number
from regionlens.runtime.scratch import materialize
from regionlens.schemas import DOUBLE, INT, VINTAGE_COLUMNS


def varies(column: Column) -> Column:
    """Return an aggregate expression that is true if the column is not constant."""
    return F.min(column) < F.max(column)


def safe_correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if a column is constant (``corr`` would fail)."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies(F.col(x)) & varies(F.col(y)), coefficient)


def compute_size_correlations(facts: DataFrame) -> DataFrame:
    """Correlate population with GDP and GDP per capita in each vintage (Pearson and Spearman)."""
    measure_cols = [F.col(name).cast(DOUBLE) for name in MEASURES]
    complete_df = filter_complete_facts(facts).select(
        "id_fato", *VINTAGE_COLUMNS, *measure_cols
    )

    # Unpivot the three measures into separate groups so that a single sort ranks them all.
    exploded_measures = F.posexplode(F.array(*MEASURES)).alias("measure", "value")
    unpivoted_df = complete_df.select("id_fato", *VINTAGE_COLUMNS, exploded_measures)
    ranked_df = with_average_rank(
        unpivoted_df, "rank", "value", [*VINTAGE_COLUMNS, "measure"]
    )
    pivot_exprs = [
        F.expr(f"max(if(measure = {index}, {field}, NULL)) AS {field}_{name}")
        for field in ("value", "rank")
        for index, name in enumerate(MEASURES)
    ]
    coefficients = [
        safe_correlation(f"{field}_populacao", f"{field}_{measure}").alias(
            f"{method}_{label}"
        )
        for method, field in (("pearson", "value"), ("spearman", "rank"))
        for label, measure in (
            ("gdp", "pib_mil_reais"),
            ("per_capita", PER_CAPITA_COLUMN),
        )
    ]
    pivoted_df = ranked_df.groupBy("id_fato", *VINTAGE_COLUMNS).agg(*pivot_exprs)
    return pivoted_df.groupBy(VINTAGE_COLUMNS).agg(
        F.count("*").alias("n_facts"), *coefficients
    )


def summarize_ratio_by_decile(facts: DataFrame) -> DataFrame:
    """Compute the mean and exact median GDP per capita by vintage and population decile."""
    complete_df = filter_complete_facts(facts).select(
        *VINTAGE_COLUMNS, "id_estado", "id_fato", "populacao", PER_CAPITA_COLUMN
    )
    vintage_counts = LookupTable.of(
        complete_df.groupBy(VINTAGE_COLUMNS).agg(F.count("*").alias("n")),
        VINTAGE_COLUMNS,
    )
    ranked_df = with_row_number(
        complete_df, ["populacao", "id_estado", "id_fato"], VINTAGE_COLUMNS, "place"
    )
    deciles_df = materialize(
        vintage_counts.attach(ranked_df)
        .withColumn("decile", F.expr("10 * (place - 1) div n + 1").cast(INT))
        .withColumn(
            "n_facts", F.expr("(decile * n + 9) div 10 - ((decile - 1) * n + 9) div 10")
        )
        .drop("n", "id_estado", "id_fato")
    )
    is_median_row = F.expr("2 * rank BETWEEN n_facts AND n_facts + 2")
    return (
        with_row_number(
            deciles_df,
            [PER_CAPITA_COLUMN, "place"],
            [*VINTAGE_COLUMNS, "decile"],
            "rank",
        )
        .groupBy(*VINTAGE_COLUMNS, "decile", "n_facts")
        .agg(
            F.min("populacao").alias("min_populacao"),
            F.max("populacao").alias("max_populacao"),
            F.avg(PER_CAPITA_COLUMN).alias("mean_per_capita"),
            F.avg(F.when(is_median_row, F.col(PER_CAPITA_COLUMN))).alias(
                "median_per_capita"
            ),
        )
    )


def compare_gdp_to_expected(facts: DataFrame) -> DataFrame:
    """Compare each fact's GDP with the value predicted from population by a power-law fit.

    Fits a least-squares regression of ln(GDP) on ln(population) per vintage, using only facts where
    both measures are positive. Vintages with constant population cannot be fitted and are dropped.
    """
    positive_df = facts.filter("populacao > 0 AND pib_mil_reais > 0")
    gdp = F.col("pib_mil_reais").cast(DOUBLE)
    x, y = F.ln("populacao"), F.ln(gdp)
    fitted_df = with_group_totals(
        positive_df,
        VINTAGE_COLUMNS,
        slope=F.when(varies(x), F.regr_slope(y, x)),
        intercept=F.regr_intercept(y, x),
        r_squared=F.when(varies(y), F.regr_r2(y, x)),
    )
    expected_gdp = F.exp(F.col("intercept") + F.col("slope") * x)
    return fitted_df.filter("slope IS NOT NULL").select(
        "id_fato",
        "id_estado",
        *VINTAGE_COLUMNS,
        "slope",
        "r_squared",
        expected_gdp.alias("expected_pib"),
        F.try_divide(gdp, expected_gdp).alias("performance"),
    )
