"""Standardize population, GDP and GDP per capita so that no feature dominates the distance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.functions.measures import finite
from regionlens.operators.joins import LookupTable, with_group_totals
from regionlens.operators.rows import require_columns

MEASURES = ["populacao", "pib_mil_reais", "pib_per_capita"]
FEATURES = ["z_populacao", "z_pib", "z_per_capita"]


def is_complete() -> Column:
    """Return a predicate that is true when all three measures are non-null and finite."""
    return reduce(and_, (finite(F.col(name)).isNotNull() for name in MEASURES))


def fit_scales(
    facts: DataFrame, group_cols: Sequence[str], weight_col: str | None = None
) -> LookupTable:
    """Compute each measure's ``mean_`` and ``deviation_`` per group, using complete facts only.

    The deviation is the population standard deviation, or null for a constant measure. ``n_facts``
    is the row count, weighted by ``weight_col`` if given.
    """
    require_columns(facts, MEASURES, "clustering")
    facts = facts.filter(is_complete())
    total_weight = f"sum({weight_col or 1})"
    value_exprs = {name: f"try_cast({name} AS DOUBLE)" for name in MEASURES}
    if weight_col:
        # Compute the means first to avoid catastrophic cancellation when the variance is small.
        means = {
            f"mean_{n}": F.expr(f"sum({weight_col} * {v}) / {total_weight}")
            for n, v in value_exprs.items()
        }
        facts = with_group_totals(facts, group_cols, **means)
    agg_exprs = [f"{total_weight} AS n_facts"]
    for name, value in value_exprs.items():
        mean = f"avg({value})"
        stddev = f"stddev_pop({value})"
        if weight_col:
            sum_of_squares = f"sum({weight_col} * power({value} - mean_{name}, 2))"
            mean = f"max(mean_{name})"
            stddev = f"sqrt({sum_of_squares} / {total_weight})"
        agg_exprs += [
            f"{mean} AS mean_{name}",
            f"if(min({value}) < max({value}), {stddev}, NULL) AS deviation_{name}",
        ]
    return LookupTable.of(
        facts.groupBy(*group_cols).agg(*map(F.expr, agg_exprs)), group_cols
    )


def with_z_scores(df: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to rows joined with their scaling statistics. Constant measures score 0."""
    z_score_template = (
        "nanvl(try_divide(try_cast({0} AS DOUBLE) - mean_{0}, deviation_{0}), NULL)"
    )
    return df.withColumns(
        {
            feature: F.expr(f"coalesce({z_score_template.format(name)}, 0D)")
            for feature, name in zip(FEATURES, MEASURES)
        }
    )


def standardize(facts: DataFrame, scales: LookupTable) -> DataFrame:
    """Return the complete facts with their scaling statistics and z-scores."""
    return with_z_scores(scales.attach(facts.filter(is_complete())))
