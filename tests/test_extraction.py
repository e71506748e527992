"""Test API extraction and raw zone ingestion with mocked responses and no network access."""

import http.client
import io
import json
import urllib.error
import urllib.request
from dataclasses import replace
from datetime import datetime

import pytest

from regionlens import cli
from regionlens.plans.extraction import extract_runs, fetch
from regionlens.schemas import RESPONSES_SCHEMA, RUNS_SCHEMA
from regionlens.sources.http_client import KeepAliveClient, http_get
from regionlens.sources.raw_zone import RawZone
from regionlens.sources.service import HttpTransport, RecordedTransport, Service
from tests.support import worked_example
from tests.support.tables import read_csv_rows, create_df, collect_sorted_tuples

STARTED_AT = datetime(2025, 5, 6, 7, 8, 9, 10)
BASE_URL = "https://stats.example"


def example_service(log_path, **limits):
    """Build a fake service that logs one line per request and returns 404 for 1999 GDP."""
    json_payloads = {
        name: json.dumps(payload)
        for name, payload in worked_example.make_payloads().items()
    }
    bodies = {
        "6579": json_payloads["populacao"],
        "5938": json_payloads["pib"],
    } | json_payloads

    def fake_get(url, timeout_seconds):
        with open(log_path, "a") as log:
            log.write(f"{url} {timeout_seconds}\n")
        if "/p/1999" in url:
            return 404, "<h1>Not found</h1>"
        return 200, next(
            body for segment, body in bodies.items() if f"/{segment}" in url
        )

    return Service(BASE_URL, HttpTransport(fake_get), **limits)


@pytest.fixture
def runs(spark):
    return create_df(
        spark, [(1, STARTED_AT, 2024, 2023), (2, STARTED_AT, 2024, 1999)], RUNS_SCHEMA
    )


def read_json_lines(directory):
    lines = (
        line
        for path in directory.rglob("*.json")
        for line in path.read_text().splitlines()
    )
    return [json.loads(line) for line in lines]


def test_requests_use_run_years_and_both_base_urls(runs):
    service = Service(f"{BASE_URL}/", localities_url="https://places.example/v1")
    assert collect_sorted_tuples(
        service.requests(runs.filter("run_id = 1")), "dataset", "ano", "url"
    ) == [
        ("estados", None, "https://places.example/v1/estados"),
        ("pib", 2023, f"{BASE_URL}/values/t/5938/n3/all/v/37/p/2023?formato=json"),
        (
            "populacao",
            2024,
            f"{BASE_URL}/values/t/6579/n3/all/v/9324/p/2024?formato=json",
        ),
        ("regioes", None, "https://places.example/v1/regioes"),
    ]


def test_partition_count_respects_concurrency_limit(runs, tmp_path):
    service = example_service(tmp_path / "log", max_concurrent=3)
    assert service.answer(service.requests(runs)).rdd.getNumPartitions() == 3


def test_run_stops_at_first_failure_and_restart_does_not_refetch(spark, runs, tmp_path):
    service = example_service(tmp_path / "log", max_concurrent=2)
    raw_dir = tmp_path / "raw"
    extract_runs(runs.filter("run_id = 1"), service, RawZone(spark, str(raw_dir)))
    for _ in range(2):
        outcomes = extract_runs(runs, service, RawZone(spark, str(raw_dir)))
        assert collect_sorted_tuples(outcomes, "run_id", "failed_dataset") == [
            (1, None),
            (2, "pib"),
        ]

    request_log = (tmp_path / "log").read_text().splitlines()
    assert len(request_log) == 8 and all(line.endswith(" 30") for line in request_log)
    assert sorted(row["run_id"] for row in read_json_lines(raw_dir / "snapshots")) == [
        1,
        1,
        1,
        1,
        2,
    ]
    assert len(read_json_lines(raw_dir / "snapshots" / "dataset=populacao")) == 2
    metadata = {
        "executado_em": "2025-05-06T07:08:09.00001",
        "ano_populacao": 2024,
        "ano_pib": 2023,
    }
    assert read_json_lines(raw_dir / "bundles") == [
        {
            "run_id": 1,
            "bundle_name": "extract_all_20250506_070809.json",
            "metadata": metadata,
        }
        | worked_example.make_payloads()
    ]


def test_resuming_run_in_next_month_does_not_duplicate_bundle(spark, tmp_path):
    service = example_service(tmp_path / "log", max_concurrent=1)
    raw_zone = RawZone(spark, str(tmp_path))
    for started_at in (datetime(2025, 1, 31), datetime(2025, 2, 1)):
        extract_runs(
            create_df(spark, [(1, started_at, 2024, 2023)], RUNS_SCHEMA),
            service,
            raw_zone,
        )
    assert collect_sorted_tuples(raw_zone.bundles.read(), "bundle_name") == [
        ("extract_all_20250131_000000.json",)
    ]


def test_interrupted_fetch_preserves_written_batches(spark, tmp_path, monkeypatch):
    runs = create_df(
        spark, [(run_id, STARTED_AT, 2024, 2023) for run_id in range(8)], RUNS_SCHEMA
    )
    service = example_service(tmp_path / "log", max_concurrent=1)
    raw_zone = RawZone(spark, str(tmp_path))
    service = replace(
        service, transport=replace(service.transport, requests_per_landing=16)
    )
    side_effects = iter([Service.answer])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Service, "answer", lambda *args: next(side_effects)(*args))
        fetch(runs, service, raw_zone)
    assert 0 < raw_zone.responses.read().count() < 32
    assert fetch(runs, service, raw_zone).count() == 32
    assert len((tmp_path / "log").read_text().splitlines()) == 32


def test_transform_and_replay_preserve_raw_numeric_text(spark, runs, tmp_path):
    bodies = {
        "populacao": '[\r\n\t{"D1C": 1, "V": 2}]',
        "pib": '{"D1C": 1, "V": 10.50}',
        "estados": json.dumps('[{"id": 1, "sigla": "A", "nome": "Only text"}]'),
        "regioes": "null",
    }
    years = {"populacao": 2024, "pib": 2023}
    responses = [
        (response_id, 1, dataset, years.get(dataset), BASE_URL, 200, STARTED_AT, body)
        for response_id, (dataset, body) in enumerate(bodies.items())
    ]
    service = Service(
        BASE_URL, RecordedTransport(create_df(spark, responses, RESPONSES_SCHEMA))
    )
    extract_runs(runs, service, RawZone(spark, str(tmp_path / "raw")))
    (tmp_path / "empty").mkdir()

    outputs = {
        "transform": "processed/fato_indicadores",
        "replay": "exports/replayed_facts",
    }
    for command, table in outputs.items():
        cli.main([command, str(tmp_path), str(tmp_path / "raw")])
        with pytest.raises(FileNotFoundError, match="no saved"):
            cli.main([command, str(tmp_path), str(tmp_path / "empty")])
        (fact,) = read_csv_rows(tmp_path / table)
        assert (fact["populacao"], fact["pib_mil_reais"]) == ("2.0", "1050.0")
    assert read_csv_rows(tmp_path / "processed" / "dim_estado") == []


def test_ingestion_prunes_snapshot_partitions_by_month(spark, tmp_path):
    def make_responses(*months):
        rows = [
            (n, 1, "pib", 2023, BASE_URL, 200, datetime(2025, n, 1), "[]")
            for n in months
        ]
        return create_df(spark, rows, RESPONSES_SCHEMA)

    raw_zone = RawZone(spark, str(tmp_path))
    raw_zone.land(make_responses(1, 2))
    # Corrupt the January file so that Spark fails with a checksum error if it reads it.
    (january_file,) = tmp_path.glob("snapshots/*/month=202501/*.json")
    original_text = january_file.read_text()
    january_file.write_text(original_text.upper())
    raw_zone.land(make_responses(2, 3))
    january_file.write_text(original_text)
    assert collect_sorted_tuples(raw_zone.snapshots.read(), "response_id") == [
        (1,),
        (2,),
        (3,),
    ]


class FakeResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("reaction", "answer"),
    [
        (FakeResponse('["é"]'.encode()), (200, '["é"]')),
        (
            urllib.error.HTTPError(BASE_URL, 503, "", {}, io.BytesIO(b"busy")),
            (503, "busy"),
        ),
        (TimeoutError(), (None, None)),
        (urllib.error.URLError("unknown host"), (None, None)),
    ],
)
def test_http_get_does_not_retry_or_raise(monkeypatch, reaction, answer):
    calls = []

    def fake_urlopen(request, timeout):
        calls.append((request.full_url, request.get_header("Accept"), timeout))
        if isinstance(reaction, Exception):
            raise reaction
        return reaction

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get(BASE_URL, 30) == answer
    assert calls == [(BASE_URL, "application/json", 30)]


def test_connection_is_reused_until_server_disconnects(monkeypatch):
    side_effects = iter(
        [
            FakeResponse(b"1"),
            FakeResponse(b"2"),
            ConnectionResetError(),
            FakeResponse(b"3"),
            TimeoutError(),
        ]
    )
    connection_logs = []

    class FakeConnection:
        def __init__(self, host, timeout):
            connection_logs.append([host])

        def request(self, method, target, headers):
            connection_logs[-1].append(target)

        def getresponse(self):
            if isinstance(result := next(side_effects), Exception):
                raise result
            return result

        def close(self):
            connection_logs[-1].append("closed")

    monkeypatch.setattr(http.client, "HTTPSConnection", FakeConnection)
    monkeypatch.setattr(urllib.request, "getproxies", dict)
    client = KeepAliveClient()
    responses = [client(f"{BASE_URL}/{path}", 30) for path in ("a?x=1", "b", "c", "d")]
    assert responses == [(200, "1"), (200, "2"), (200, "3"), (None, None)]
    assert connection_logs == [
        ["stats.example", "/a?x=1", "/b", "/c", "closed"],
        ["stats.example", "/c", "/d", "closed"],
    ]
