"""Tests that warehouse loads preserve ids, reject invalid data and are idempotent."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from regionlens.model.facts import with_per_capita
from regionlens.operators.constraints import ConstraintViolation
from regionlens.plans.bundle_load import load_archive
from regionlens.queries import jobs, streaming, streaming_sql, warehouse, warehouse_sql
from regionlens.schemas import BUNDLES_SCHEMA, VINTAGE_COLUMNS, Vintage
from regionlens.sources.tables import read_raw_records
from regionlens.warehouse.backfill import backfill
from regionlens.warehouse.load import Account, Load, LoadRefused
from regionlens.warehouse.recovery import simulate_crash_during_fact_write
from regionlens.warehouse.reprofile import reprofile
from regionlens.warehouse.store import Warehouse
from regionlens.warehouse.strict_load import load_dimensions_if_valid
from tests.support import worked_example
from tests.support.kmeans import assert_valid_profiles
from tests.support.tables import (
    assert_same_table,
    read_csv_rows,
    create_df,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

MONDAY = datetime(2025, 6, 2)
TUESDAY = datetime(2025, 6, 3)

FACT_LOADS = {
    warehouse.load_facts: warehouse_sql.LOADED_FACTS,
    warehouse.resume_stopped_load: warehouse_sql.FACTS_AFTER_RESTART,
    warehouse.load_bundles: warehouse_sql.VALID_BUNDLE_FACTS,
    warehouse.backfill_vintages: warehouse_sql.BACKFILLED_FACTS,
    jobs.run_warehouse_route: warehouse_sql.LOADED_INDICATORS,
    streaming.stream_upsert_facts: streaming_sql.CURRENT_MEASURES,
}


@pytest.fixture
def raw(spark, example_dir):
    return read_raw_records(spark, example_dir)


@pytest.fixture
def load(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path / "warehouse"))
    return Load(store, str(tmp_path / "processed"), time=MONDAY)


def list_write_dirs(tmp_path, table_name):
    return sorted(tmp_path.glob(f"warehouse/{table_name}/data/*"))


@pytest.mark.parametrize("query", FACT_LOADS, ids=lambda query: query.__name__)
def test_loaded_facts_match_sql_and_new_facts_get_unused_ids(spark, data_dir, query):
    expected = run_sql(data_dir, FACT_LOADS[query])
    max_stored_id = run_sql(data_dir, "SELECT max(id_fato) FROM stored_facts")[0][
        0
    ].as_py()
    facts = query(spark, data_dir)
    assert facts.select(F.count_distinct("id_fato")).first()[0] == expected.num_rows
    stored_id = F.when(F.col("id_fato") <= max_stored_id, F.col("id_fato"))
    comparable_df = facts.withColumn("id_fato", stored_id).select(expected.column_names)
    assert_same_table(comparable_df.toArrow(), expected)


def test_reload_inserts_no_rows_and_preserves_ids(load, raw, tmp_path):
    assert load.everything(raw) == {
        "regions": Account(0, 5, 0, 0, 5),
        "states": Account(0, 8, 0, 0, 8),
        "facts": Account(0, 8, 0, 0, 8),
    }
    initial_df = load.warehouse.facts.read()
    second_load = Load(load.warehouse, load.processed_folder, time=TUESDAY)
    assert second_load.facts(raw.population, raw.gdp) == Account(8, 0, 8, 0, 8)

    reloaded_df = load.warehouse.facts.read()
    assert collect_sorted_tuples(
        reloaded_df.drop("data_carga")
    ) == collect_sorted_tuples(initial_df.drop("data_carga"))
    assert set(collect_sorted_tuples(reloaded_df, "data_carga")) == {(TUESDAY,)}
    csv_rows = read_csv_rows(tmp_path / "processed" / "fato_indicadores")
    assert {
        (row["id_estado"], row["pib_per_capita"], row["cluster"]) for row in csv_rows
    } == {
        (str(state.code), f"{state.ratio}.00", str(state.cluster))
        for state in worked_example.STATES
    }


def test_fact_with_unknown_state_is_ranked_before_rejection(load, raw, tmp_path):
    raw_without_top_state = replace(raw, states=raw.states.where("id != '42'"))
    assert load.everything(raw_without_top_state)["facts"] == Account(0, 7, 0, 1, 7)
    assert collect_sorted_tuples(
        load.warehouse.facts.read(), F.min("ranking_pib_per_capita")
    ) == [(2,)]
    rejected = read_csv_rows(tmp_path / "processed" / "rejected" / "fato_indicadores")
    assert [(row["id_estado"], row["reason"]) for row in rejected] == [
        ("42", "fact_state_exists")
    ]


def test_fact_load_fails_when_measure_or_states_are_missing(load, raw):
    for vintage, expected_error in [
        (Vintage(1999, 2023), "population for 1999"),
        (Vintage(2024, 1999), "GDP for 1999"),
        (Vintage(2024, 2023), "states must be loaded"),
    ]:
        with pytest.raises(LoadRefused, match=expected_error):
            replace(load, vintage=vintage).facts(raw.population, raw.gdp)
    assert load.warehouse.facts.read().isEmpty()


def test_duplicate_natural_key_prevents_commit(load, raw, tmp_path):
    duplicate_key_rows = [(fact_id, 99, 2024, 2023, 1, 1, None) for fact_id in (1, 2)]
    load.warehouse.start_from(write_tables(tmp_path, stored_facts=duplicate_key_rows))
    with pytest.raises(ConstraintViolation, match="fact_state_vintage_unique"):
        load.everything(raw)
    assert load.warehouse.facts.read().count() == 2


def test_duplicate_id_across_vintages_is_rejected(load, raw, tmp_path):
    duplicate_id_rows = [(7, 42, year, year - 1, 1, 1, None) for year in (2020, 2024)]
    load.warehouse.start_from(write_tables(tmp_path, stored_facts=duplicate_id_rows))
    with pytest.raises(ConstraintViolation, match="fact_id_unique"):
        load.everything(raw)
    with pytest.raises(ConstraintViolation, match="fact_id_unique"):
        backfill(load.warehouse, raw.population, raw.gdp, MONDAY, "june")
    assert load.warehouse.facts.read().count() == 2


@pytest.mark.parametrize(
    ("query", "cents"),
    [(warehouse.resume_stopped_load, 45), (warehouse.load_facts, 46)],
)
def test_high_precision_amount_is_rounded_as_decimal_or_double(
    spark, tmp_path, query, cents
):
    overrides = {
        "raw_gdp": [(1, 2023, MONDAY, "42", "", "8.234.567.890.123,4549")],
        "stored_states": [(42, "SA", "Serra Alta", None)],
    }
    facts = query(spark, write_tables(tmp_path, **worked_example.make() | overrides))
    assert collect_sorted_tuples(facts, "pib_mil_reais") == [
        (Decimal(f"8234567890123.{cents}"),)
    ]


def test_load_stats_reflect_rows_lost_in_commit(load, raw, monkeypatch):
    table = load.warehouse.regions
    original_commit = table.commit
    monkeypatch.setattr(
        table,
        "commit",
        lambda staged, notes: original_commit(replace(staged, partitions=[]), notes),
    )
    assert load.regions(raw.regions) == Account(0, 5, 0, 0, rows_after=0)


def test_latest_valid_bundle_is_loaded_and_rerun_preserves_ids(spark, load, tmp_path):
    def make_bundle(bundle_id, population):
        return {
            "bundle_id": bundle_id,
            "populacao": [{"d1c": "1", "v": population}],
            "pib": [{"d1c": "1", "v": "6"}],
            "estados": [
                {"id": "1", "sigla": f"{prefix}{bundle_id}", "nome": "x"}
                for prefix in "AB"
            ],
            "regioes": [],
        }

    bundles = create_df(
        spark,
        [make_bundle(1, "3"), make_bundle(2, "2"), make_bundle(3, "1,5")],
        BUNDLES_SCHEMA,
    )
    facts_by_run = []
    for load_id in ("first", "second"):
        load_stats = load_archive(replace(load, load_id=load_id), bundles)
        facts_by_run.append(
            collect_sorted_tuples(
                load.warehouse.facts.read(), "bundle_id", "populacao", "id_fato"
            )
        )
    assert facts_by_run[0] == facts_by_run[1] and facts_by_run[0][0][:2] == (2, 2)
    assert load_stats["facts"] == Account(1, 0, 1, 0, 1)
    assert collect_sorted_tuples(load.warehouse.states.read(), "sigla") == [("A2",)]
    rejected = read_csv_rows(tmp_path / "processed" / "rejected" / "bundles")
    assert rejected == [{"bundle_id": "3", "reason": "fractional"}]


def test_restart_skips_completed_steps_and_ignores_uncommitted_facts(
    spark, load, odd_dir, tmp_path, monkeypatch
):
    raw = read_raw_records(spark, odd_dir)
    old_facts = collect_sorted_tuples(
        load.warehouse.start_from(odd_dir).set_up().facts.read()
    )
    old_states = collect_sorted_tuples(load.warehouse.states.read())
    simulate_crash_during_fact_write(load, raw)

    reopened_store = Warehouse(spark, load.warehouse.folder)
    assert collect_sorted_tuples(reopened_store.facts.read()) == old_facts
    assert collect_sorted_tuples(reopened_store.states.read()) != old_states
    (orphaned_dir,) = reopened_store.facts.unused_folders()
    assert spark.read.parquet(orphaned_dir).count() > 0

    state_write_dirs = list_write_dirs(tmp_path, "dim_estado")
    monkeypatch.delattr("regionlens.warehouse.load.rank_and_cluster")
    load_stats = replace(load, warehouse=reopened_store, time=TUESDAY).everything(raw)
    assert list_write_dirs(tmp_path, "dim_estado") == state_write_dirs
    assert reopened_store.facts.unused_folders() == [orphaned_dir]
    expected = run_sql(odd_dir, warehouse_sql.LOAD_SUMMARIES).to_pylist()
    assert load_stats == {row.pop("table_name"): Account(**row) for row in expected}


def test_backfill_resumes_from_failed_vintage(spark, odd_dir, tmp_path, monkeypatch):
    raw = read_raw_records(spark, odd_dir)
    store = Warehouse(spark, str(tmp_path / "warehouse")).start_from(odd_dir)
    original_commit = store.facts.commit

    def fail_commit_for_2024(staged, notes):
        if staged.partitions == [(2024, 2023)]:
            raise OSError("connection lost")
        original_commit(staged, notes)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store.facts, "commit", fail_commit_for_2024)
        backfill(store, raw.population, raw.gdp, MONDAY, "june")
    committed_rows = collect_sorted_tuples(store.facts.read([(2023, 2022)]))
    backfill(store, raw.population, raw.gdp, TUESDAY, "june")

    facts = store.facts.read()
    assert collect_sorted_tuples(store.facts.read([(2023, 2022)])) == committed_rows
    backfilled_df = facts.where("year(data_carga) = 2025")
    assert set(collect_sorted_tuples(backfilled_df, "ano_populacao", "data_carga")) == {
        (2023, MONDAY),
        (2024, TUESDAY),
    }
    assert facts.select("id_fato").distinct().count() == facts.count()
    written_partitions = {
        path.name for path in tmp_path.glob("warehouse/fato_indicadores/data/*/ano_*")
    }
    assert written_partitions == {"ano_populacao=2023", "ano_populacao=2024"}


def test_profile_refresh_updates_only_ranks_and_profiles(spark, data_dir):
    facts = warehouse.refresh_stored_profiles(spark, data_dir)
    expected = run_sql(data_dir, warehouse_sql.RANKED_STORED_FACTS)
    assert_same_table(facts.select(expected.column_names).toArrow(), expected)
    assert_valid_profiles(with_per_capita(facts).toArrow().to_pandas(), VINTAGE_COLUMNS)


def test_only_vintages_with_new_measures_are_reprofiled(load, raw, odd_dir):
    store = load.warehouse.start_from(odd_dir)
    assert len(reprofile(store)) == 7
    assert reprofile(store) == []
    backfill(store, raw.population, raw.gdp, MONDAY, "june")
    assert reprofile(store) == [(2024, 2023)]


def test_strict_load_commits_all_or_nothing(load, raw):
    store = load.warehouse.set_up()
    duplicate_sigla_df = raw.states.replace("PV", "SA", "sigla")
    report = load_dimensions_if_valid(store, raw.regions, duplicate_sigla_df)
    assert collect_sorted_tuples(report.where("NOT passed")) == [
        ("state_sigla_unique", 2, False)
    ]
    assert (store.regions.read().count(), store.states.read().count()) == (0, 0)

    assert (
        load_dimensions_if_valid(store, raw.regions, raw.states)
        .where("NOT passed")
        .isEmpty()
    )
    assert (store.regions.read().count(), store.states.read().count()) == (5, 8)


def test_tables_can_be_read_by_name_and_with_sql(load, odd_dir):
    store = load.warehouse.start_from(odd_dir)
    assert store.read_table("dim_regiao").count() == 4
    query = "SELECT id_regiao FROM dim_regiao WHERE nome_regiao = :name"
    assert collect_sorted_tuples(store.sql(query, {"name": "dois"})) == [(3,)]
    with pytest.raises(KeyError, match="dim_estado"):
        store.read_table("states")
