"""Test the CLI using the worked example dataset."""

import json
import shutil

from regionlens import cli
from regionlens.sources.tables import FEED_TABLES, table_path
from regionlens.warehouse.store import Warehouse
from tests.support import worked_example
from tests.support.tables import read_csv_rows, collect_sorted_tuples

EXPECTED_PROFILES = sorted(
    (state.code, state.rank, state.cluster) for state in worked_example.STATES
)


def test_commands_load_update_and_analyse_warehouse(
    spark, example_dir, tmp_path, capsys
):
    output_dir = str(tmp_path)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def read_profiles():
        return collect_sorted_tuples(
            warehouse.facts.read(), "id_estado", "ranking_pib_per_capita", "cluster"
        )

    cli.main(["run", output_dir, "--data", example_dir, "--no-charts"])
    export_names = {path.name for path in (tmp_path / "exports").iterdir()}
    assert export_names == {"ranking_desenvolvimento", "indicadores_regiao"}
    original_ids = collect_sorted_tuples(warehouse.facts.read(), "id_estado", "id_fato")

    cli.main(
        ["sql", warehouse.folder, "SELECT max(pib_per_capita) FROM fato_indicadores"]
    )
    assert "112000.00" in capsys.readouterr().out

    for name in FEED_TABLES:
        (tmp_path / name).mkdir()
        shutil.copy(table_path(example_dir, name), tmp_path / name)
    cli.main(
        [
            "follow",
            output_dir,
            *(str(tmp_path / name) for name in FEED_TABLES),
            "--once",
        ]
    )
    assert read_profiles() == [(code, None, None) for code, *_ in EXPECTED_PROFILES]
    cli.main(["reprofile", output_dir])
    assert read_profiles() == EXPECTED_PROFILES

    cli.main(["backfill", output_dir, example_dir])
    assert read_profiles() == EXPECTED_PROFILES
    assert (
        collect_sorted_tuples(warehouse.facts.read(), "id_estado", "id_fato")
        == original_ids
    )

    cli.main(["analyse", output_dir])
    assert read_csv_rows(tmp_path / "exports" / "leaders")[0]["id_estado"] == "42"


def test_transform_builds_facts_from_archived_bundles(spark, tmp_path):
    (tmp_path / "extract_all_1.json").write_text(
        json.dumps(worked_example.make_payloads())
    )
    cli.main(["transform", str(tmp_path / "out"), str(tmp_path)])
    assert len(
        read_csv_rows(tmp_path / "out" / "processed" / "fato_indicadores")
    ) == len(EXPECTED_PROFILES)


def test_replay_builds_facts_from_archived_payloads(spark, tmp_path):
    for dataset, year in (("populacao", 2024), ("pib", 2023)):
        payload = json.dumps(worked_example.make_payloads()[dataset])
        (tmp_path / f"{dataset}_{year}_20250102_030405.json").write_text(payload)
    cli.main(["replay", str(tmp_path / "out"), str(tmp_path)])
    assert len(read_csv_rows(tmp_path / "out" / "exports" / "replayed_facts")) == len(
        EXPECTED_PROFILES
    )


def test_queries_are_listed_and_run_by_name(spark, example_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "top_states: The 15 states" in capsys.readouterr().out

    cli.main(
        ["query", "build_region_dim", example_dir, "--save", str(tmp_path / "regions")]
    )
    assert spark.read.parquet(str(tmp_path / "regions")).count() == 5
