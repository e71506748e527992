"""Load an archive of bundles into the warehouse. The latest bundle takes precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionlens.operators.rows import keep_last
from regionlens.plans.transformation import SOURCE_COLUMNS, build_profiled_facts
from regionlens.quality.payloads import count_bundle_errors, build_rejection_reason
from regionlens.reports.layout import ROW_ID_COLUMN
from regionlens.runtime.actions import run_concurrently
from regionlens.runtime.scratch import materialize
from regionlens.schemas import DATASETS, FACT_KEY, FACT_TABLE_SCHEMA, LONG, record
from regionlens.sources.bundles import explode_bundles
from regionlens.sources.csv_tables import write_csv
from regionlens.warehouse.load import Account, Load

FACTS_WITH_BUNDLE_SCHEMA = StructType([*FACT_TABLE_SCHEMA, *record(bundle_id=LONG)])


def load_archive(load: Load, bundles: DataFrame) -> dict[str, Account]:
    """Upsert the regions, states and facts of all bundles that pass strict validation.

    Rejected bundles are listed in ``rejected/bundles`` with their reasons. Ranks and profiles are
    computed per bundle, which the fact table records in the added ``bundle_id`` column.
    """
    warehouse = load.warehouse.set_up()
    warehouse.facts.add_missing_columns(FACTS_WITH_BUNDLE_SCHEMA)
    validation_df = materialize(
        count_bundle_errors(bundles, keep=[*DATASETS, "metadata"])
    )
    rejected_df = validation_df.filter("NOT passed").select(
        "bundle_id", build_rejection_reason().alias("reason")
    )
    raw = explode_bundles(validation_df.filter("passed"))

    def load_dimensions() -> dict[str, Account]:
        region_stats = load.regions(_renumber_latest_first(raw.regions))
        return {
            "regions": region_stats,
            "states": load.states(_renumber_latest_first(raw.states)),
        }

    def build_latest_facts() -> DataFrame:
        facts = build_profiled_facts(raw, load.kmeans).drop(
            ROW_ID_COLUMN, "nome_estado"
        )
        facts = facts.withColumnRenamed("codigo_estado", "id_estado")
        return keep_last(facts, FACT_KEY, ["bundle_id", *SOURCE_COLUMNS])

    dimension_stats, latest_facts, _ = run_concurrently(
        warehouse.spark,
        load_dimensions,
        build_latest_facts,
        lambda: write_csv(rejected_df, f"{load.processed_folder}/rejected/bundles"),
    )
    return {**dimension_stats, "facts": load.finished_facts(latest_facts)}


def _renumber_latest_first(records: DataFrame) -> DataFrame:
    """Offset ``record_id`` so later bundles sort first, preserving the order within each bundle."""
    bundle_offset = -F.col("bundle_id").cast("decimal(20, 0)") * 2**31
    return records.withColumn("record_id", bundle_offset + F.col("record_id"))
