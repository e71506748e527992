"""Tests that streaming jobs are up to date after each micro-batch and idempotent on replay."""

import pytest
from pyspark.errors import StreamingQueryException

from regionlens import schemas
from regionlens.model.observations import union_feeds
from regionlens.queries import streaming_sql
from regionlens.schemas import FACT_KEY, VINTAGE_COLUMNS
from regionlens.sources.tables import FEED_TABLES, read_table
from regionlens.streaming import bundles, feeds, responses
from regionlens.streaming.deliveries import (
    DeliverySimulator,
    run_available_now,
    read_parquet_stream,
)
from regionlens.warehouse.store import Warehouse
from regionlens.warehouse.table import Table
from tests.support.tables import (
    assert_same_table,
    create_df,
    run_sql,
    collect_sorted_tuples,
)


def crash_after_next(method_name, table, patch):
    """Patch a write method to fail after the table commits, before the batch is checkpointed."""
    original_write = getattr(table, method_name)

    def write_and_crash(*args):
        original_write(*args)
        raise OSError("power cut")

    patch.setattr(table, method_name, write_and_crash)


def test_run_status_is_updated_per_batch_and_replay_is_idempotent(
    spark, odd_dir, tmp_path
):
    simulator = DeliverySimulator(spark, str(tmp_path), count=2)
    table = Table(spark, str(tmp_path / "status"), ["run_id"])
    archive = read_table(spark, odd_dir, "api_responses")
    job = responses.upsert_run_status(simulator.stream_of("responses", archive), table)

    simulator.deliver(0, status=job)
    first_batch_df = spark.read.parquet(str(tmp_path / "inbox" / "responses" / "0"))
    assert 0 < first_batch_df.count() < archive.count()
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        responses.compute_run_status(first_batch_df)
    )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_next("upsert", table, patch)
        simulator.deliver(1, status=job)
    simulator.deliver(1, status=job)
    assert_same_table(
        table.read().toArrow(), run_sql(odd_dir, streaming_sql.RUN_STATUS)
    )


def test_fact_ids_are_stable_across_later_and_replayed_batches(
    spark, odd_dir, tmp_path
):
    simulator = DeliverySimulator(spark, str(tmp_path), count=2)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).start_from(odd_dir)
    streams = [
        simulator.stream_of(name, read_table(spark, odd_dir, name))
        for name in FEED_TABLES
    ]
    job = feeds.upsert_fact_measures(*streams, warehouse)
    initial_keys = set(
        collect_sorted_tuples(warehouse.facts.read(), "id_fato", *FACT_KEY)
    )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_next("upsert", warehouse.facts, patch)
        simulator.deliver(0, facts=job)
    keys_after_crash = set(
        collect_sorted_tuples(warehouse.facts.read(), "id_fato", *FACT_KEY)
    )
    simulator.play(facts=job)

    final_keys = collect_sorted_tuples(warehouse.facts.read(), "id_fato", *FACT_KEY)
    assert initial_keys < keys_after_crash <= set(final_keys)
    assert len(final_keys) == run_sql(odd_dir, streaming_sql.CURRENT_MEASURES).num_rows


def test_daily_counts_ignore_duplicates_and_replayed_batches(spark, odd_dir, tmp_path):
    simulator = DeliverySimulator(spark, str(tmp_path))
    table = Table(spark, str(tmp_path / "days"), feeds.DAY_KEY)
    streams = [
        simulator.stream_of(name, read_table(spark, odd_dir, name))
        for name in FEED_TABLES
    ]
    job = feeds.maintain_daily_quality(union_feeds(*streams), table)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_next("commit", table, patch)
        simulator.deliver(0, days=job)
    simulator.play(days=job)
    assert_same_table(
        table.read().toArrow(), run_sql(odd_dir, streaming_sql.DAILY_QUALITY)
    )
    assert len(list(tmp_path.glob("progress/days/commits/[0-9]"))) == 3


def test_top_state_is_replaced_after_downward_revision(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    ratios = Table(spark, str(tmp_path / "ratios"), bundles.RATIO_KEY, VINTAGE_COLUMNS)
    ranking = Table(
        spark,
        str(tmp_path / "ranking"),
        [*VINTAGE_COLUMNS, "sort_pos"],
        VINTAGE_COLUMNS,
    )
    bundle_stream = read_parquet_stream(spark, str(input_dir), schemas.BUNDLES_SCHEMA)
    job = bundles.maintain_richest_states(bundle_stream, ratios, ranking, limit=1)

    def ingest_and_get_top_state(bundle_id, **populations):
        bundle = {
            "bundle_id": bundle_id,
            "populacao": [
                {"d1c": state[1:], "v": str(n)} for state, n in populations.items()
            ],
            "pib": [{"d1c": state[1:], "v": "60"} for state in populations],
        }
        create_df(spark, [bundle], schemas.BUNDLES_SCHEMA).write.parquet(
            str(input_dir / str(bundle_id))
        )
        run_available_now(str(tmp_path / "progress"), ranking=job)
        return collect_sorted_tuples(ranking.read(), "codigo_estado", "bundle_id")

    assert ingest_and_get_top_state(5, s1=1, s2=2) == [(1, 5)]
    assert ingest_and_get_top_state(7, s1=3) == [(2, 5)]
    assert ingest_and_get_top_state(6, s1=1) == [(2, 5)]
    assert ingest_and_get_top_state(8, s1=0, s2=0) == []
