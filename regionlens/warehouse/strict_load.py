"""All-or-nothing dimension load: any constraint violation rejects the entire batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.model.dimensions import clean_regions, clean_states
from regionlens.operators.constraints import count_violations, enforce_constraints
from regionlens.operators.rows import union_all
from regionlens.runtime.actions import run_concurrently
from regionlens.runtime.scratch import checkpoint_with_metrics
from regionlens.warehouse import rules
from regionlens.warehouse.store import Warehouse


def load_dimensions_if_valid(
    warehouse: Warehouse, region_records: DataFrame, state_records: DataFrame
) -> DataFrame:
    """Stage the dimension upserts and return the resulting violation count for each constraint.

    Regions and states are committed only if there are no violations; otherwise nothing changes.
    """
    spark = warehouse.spark
    staged_regions, staged_states = run_concurrently(
        spark,
        lambda: warehouse.regions.merged_with(
            clean_regions(region_records, strict=True)
        ),
        lambda: warehouse.states.merged_with(clean_states(state_records, strict=True)),
    )
    violations = union_all(
        [
            count_violations(staged_regions.rows, rules.region_rules()),
            count_violations(
                staged_states.rows, rules.state_rules(staged_regions.rows)
            ),
            count_violations(
                warehouse.facts.read(), rules.fact_rules(staged_states.rows)
            ),
        ]
    )
    (report_df, metrics), *_ = run_concurrently(
        spark,
        lambda: checkpoint_with_metrics(violations, violations=F.sum("violations")),
        lambda: enforce_constraints(staged_regions.rows, rules.REGION_KEY_CONSTRAINTS),
        lambda: enforce_constraints(staged_states.rows, rules.STATE_KEY_CONSTRAINTS),
    )
    if metrics["violations"] == 0:
        warehouse.regions.commit(staged_regions)
        warehouse.states.commit(staged_states)
    return report_df
