"""Tests for parsing JSON response bodies into records. The malformed bodies are synthetic."""

import json

from regionlens.model.dimensions import clean_states
from regionlens.model.observations import parse_valid_observations
from regionlens.plans.replay import replay
from regionlens.plans.transformation import transform
from regionlens.schemas import RESPONSES_SCHEMA
from regionlens.sources import payloads
from regionlens.sources.json_files import read_bundle_files, read_payload_files
from tests.support import worked_example
from tests.support.tables import create_df, collect_sorted_tuples


def responses(spark, *bodies, dataset="pib"):
    rows = [
        {
            "response_id": response_id,
            "dataset": dataset,
            "http_status": 200,
            "body": body,
        }
        for response_id, body in enumerate(bodies)
    ]
    return create_df(spark, rows, RESPONSES_SCHEMA)


def parse_amounts(spark, body):
    records = payloads.observation_records(responses(spark, body))
    return collect_sorted_tuples(
        parse_valid_observations(records), "pos", "codigo_estado", "amount"
    )


def test_body_must_be_single_strict_json_value(spark):
    valid = ["null", "0", '"a"', " []\n", '{"a": 1, "a": 2}', "[1e999]", '{"": {}}']
    invalid = [
        None,
        "",
        " ",
        "[1] x",
        "[1]]",
        "1,2",
        "1],[2",
        "[1,]",
        "[NaN]",
        "['a']",
        "[01]",
    ]
    invalid += ['"open', "[1", "{1: 2}", '"a\tb"', "[1] // note"]
    classified_df = payloads.with_outcome(responses(spark, *valid, *invalid)).orderBy(
        "response_id"
    )
    outcomes = [row.outcome for row in classified_df.collect()]
    assert outcomes == ["ok"] * len(valid) + ["invalid_json"] * len(invalid)


def test_records_are_parsed_from_body_exceeding_spark_parser_limits(spark):
    fields = [
        f'"deep": {"[" * 1100}{"]" * 1100}',
        f'"long": {"1" * 1100}',
        f'"{"k" * 60_000}": 1',
    ]
    valid = [
        f'[7, {{"D1C": 1, "V": 10.50, {field}}}, {{"D1C": [2], "V": 6}}]'
        for field in fields
    ]
    responses_df = responses(
        spark, *valid, *(body[:-1] for body in valid), valid[0].replace("7", "NaN")
    )
    outcomes = [
        row.outcome for row in sorted(payloads.with_outcome(responses_df).collect())
    ]
    assert outcomes == ["ok"] * 3 + ["invalid_json"] * 4
    records = parse_valid_observations(payloads.observation_records(responses_df))
    assert collect_sorted_tuples(records, "response_id", "pos", "amount") == [
        (n, 1, 1050) for n in range(3)
    ]


def test_non_object_elements_are_skipped_and_positions_preserved(spark):
    body = '[7, null, {"D1C": 1, "V": "5"}, "{}", [{"D1C": 2, "V": 6}], {"D1C": 3, "V": 7}]'
    assert parse_amounts(spark, body) == [(2, 1, 5), (5, 3, 7)]


def test_single_object_yields_one_record_and_double_encoded_json_yields_none(spark):
    record = '{"D1C": "1", "V": "5"}'
    assert parse_amounts(spark, record) == [(0, 1, 5)]
    assert parse_amounts(spark, json.dumps(record)) == []
    assert parse_amounts(spark, json.dumps([record])) == []


def test_json_numbers_are_parsed_from_their_source_text(spark):
    values = ["4210.5", "10.50", "64.0", "2e3", "0.00000001", "true", '"a: 1.0,"']
    body = json.dumps([{"D1C": 1, "V": "?"}] * len(values)).replace(
        '"?"', "%s"
    ) % tuple(values)
    assert [amount for *_, amount in parse_amounts(spark, body)] == [
        42105,
        1050,
        640,
        2000,
        1,
    ]


def test_observation_keys_are_trimmed_and_case_sensitive(spark):
    body = json.dumps([{" D1C\N{NO-BREAK SPACE}": 1, "V\t": 5}, {"d1c": 2, "V": 6}])
    assert parse_amounts(spark, body) == [(0, 1, 5)]


def test_duplicate_keys_do_not_fail_parsing(spark):
    assert parse_amounts(spark, '{"D1C": 1, " V": 5, "V ": 5, "D1C": 1}') == [(0, 1, 5)]


def test_state_region_requires_object_with_exact_id_key(spark):
    regions = [{"id": 3.9}, {"ID": 3}, '{"id": 3}', 3, [{"id": 3}], {"id": True}, None]
    body = [
        {" Id": code, "SIGLA": "\tA ", "Nome": 12, "Regiao ": region}
        for code, region in enumerate(regions)
    ]
    raw = payloads.extract_raw_records(
        responses(spark, json.dumps(body), dataset="estados"), []
    )
    states = collect_sorted_tuples(
        clean_states(raw.states), "id_estado", "sigla", "nome_estado", "id_regiao"
    )
    assert states == [
        (0, "A", "12", 3),
        *((code, "A", "12", None) for code in range(1, 7)),
    ]


def test_payload_directory_can_be_replayed(spark, tmp_path):
    example_payloads = worked_example.make_payloads()
    files = {
        "populacao_2024_20250101_000000.json": [{"D1C": 11, "V": "1"}],
        "populacao_2024_20250102_030405.json": example_payloads["populacao"],
        "pib_2023_20250102_030406.json": example_payloads["pib"],
        "estados_20250102_030407.json": example_payloads["estados"],
        "pib_notes.json": [],
    }
    (tmp_path / "raw").mkdir()
    for name, payload in files.items():
        (tmp_path / "raw" / name).write_text(json.dumps(payload, indent=2))
    archive = read_payload_files(spark, str(tmp_path / "raw"))
    assert archive.count() == 4
    facts = replay(archive, str(tmp_path / "facts"))
    expected = sorted((state.code, state.rank) for state in worked_example.STATES)
    assert (
        collect_sorted_tuples(facts, "codigo_estado", "ranking_pib_per_capita")
        == expected
    )


def test_bundle_directory_can_be_transformed(spark, tmp_path):
    complete_bundle = worked_example.make_payloads() | {
        "metadata": {"ano_populacao": 2022, "ano_pib": 2020}
    }
    irregular_bundle = {
        "populacao": {"D1C": 1, "V": 4},
        "pib": [7, {"D1C": 1, "V": 2}],
        "estados": "none",
    }
    (tmp_path / "extract_all_1.json").write_text(json.dumps(complete_bundle, indent=2))
    (tmp_path / "extract_all_2.json").write_text(json.dumps(irregular_bundle))
    (tmp_path / "extract_all_3.json").write_text('{"populacao": [')
    tables, _ = transform(read_bundle_files(spark, str(tmp_path)))
    assert collect_sorted_tuples(
        tables.facts.groupBy("bundle_name", "ano_populacao", "ano_pib").count()
    ) == [
        ("extract_all_1.json", 2022, 2020, 8),
        ("extract_all_2.json", 2024, 2023, 1),
    ]
    assert (tables.regions.count(), tables.states.count()) == (5, 8)
