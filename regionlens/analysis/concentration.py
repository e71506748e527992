"""Concentration of each region's population and GDP in its largest states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.functions.measures import percentage
from regionlens.operators.joins import LookupTable
from regionlens.operators.ordering import with_running_total
from regionlens.operators.slicing import Descending
from regionlens.runtime.scratch import materialize_with_count
from regionlens.schemas import DOUBLE, GDP, POPULATION, VINTAGE_COLUMNS

GROUP = [*VINTAGE_COLUMNS, "id_regiao", "measure"]
# Wide enough for any population or monetary value, so sums of either are exact.
EXACT_DECIMAL_TYPE = "decimal(21, 2)"


def find_leading_states(located_facts: DataFrame) -> DataFrame:
    """Return the top state and its share of the total per vintage, region and measure.

    ``n_for_half`` is the number of states needed to reach half of the total. Only positive values
    are included, and ties are broken by the lowest ``id_estado``.
    """
    measures = {POPULATION: "populacao", GDP: "pib_mil_reais"}
    value_cols = [
        F.col(column).cast(EXACT_DECIMAL_TYPE).alias(name)
        for name, column in measures.items()
    ]
    value = F.col("value")
    total = F.col("total")
    count = F.col("n_facts")
    unpivoted_df = located_facts.unpivot(
        [*GROUP[:-1], "id_estado", "sigla"], value_cols, "measure", "value"
    )
    unpivoted_df, row_count = materialize_with_count(unpivoted_df.filter(value > 0))
    totals = LookupTable.of(
        unpivoted_df.groupBy(GROUP).agg(F.sum(value).alias("total")), GROUP
    )
    sort_keys = [Descending("value"), "id_estado"]
    cumulative_df = with_running_total(
        unpivoted_df, "so_far", value, sort_keys, GROUP, size=row_count
    )
    return (
        totals.attach(cumulative_df)
        .groupBy(*GROUP, total)
        .agg(
            F.count("*").alias("n_facts"),
            F.min(F.struct(-value, "id_estado", "sigla", value)).alias("leader"),
            F.count_if(2 * (F.col("so_far") - value) < total).alias("n_for_half"),
        )
        .select(
            *GROUP,
            count,
            F.col("leader.id_estado").alias("leader_id_estado"),
            F.col("leader.sigla").alias("leader_sigla"),
            percentage(F.col("leader.value"), total).alias("leader_pct"),
            "n_for_half",
            (total.cast(DOUBLE) / count).alias("mean_value"),
            F.expr(
                "try_divide(double(total - leader.value), n_facts - 1) AS mean_without_leader"
            ),
        )
    )
