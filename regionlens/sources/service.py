"""Statistics API client: build each run's requests and fetch their responses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens import schemas
from regionlens.operators.rows import conform_to_schema, keep_first
from regionlens.runtime.shipping import pickle_modules_by_value
from regionlens.schemas import DATASETS, GDP, INT, POPULATION, REGIONS, STATES
from regionlens.sources import http_client

pickle_modules_by_value(http_client)

# API endpoints: two state-level queries by table, variable and year, and two locality lists.
POPULATION_PATH = "/values/t/6579/n3/all/v/9324/p/%d?formato=json"
GDP_PATH = "/values/t/5938/n3/all/v/37/p/%d?formato=json"
STATES_PATH = "/estados"
REGIONS_PATH = "/regioes"

RESPONSE_COLUMNS = ["http_status", "fetched_at", "body"]


class Transport(Protocol):
    """Interface for fetching the responses to a DataFrame of requests.

    Responses are persisted in batches of about ``requests_per_landing``, or all at once if it is None.
    """

    requests_per_landing: int | None

    def send(
        self, requests: DataFrame, timeout_seconds: float, max_concurrent: int
    ) -> DataFrame:
        """Return one row per request, with ``response_id`` and response columns (null if no response)."""


@dataclass(frozen=True)
class HttpTransport:
    """Sends each request once from the executors, without retries."""

    get: http_client.HttpGetter = field(default_factory=http_client.KeepAliveClient)
    requests_per_landing: int = 2_000

    def send(
        self, requests: DataFrame, timeout_seconds: float, max_concurrent: int
    ) -> DataFrame:
        """Return the requests with their API responses. ``response_id`` is stable across attempts."""
        get = self.get
        request_columns = [
            name
            for name in schemas.RESPONSES_SCHEMA.names
            if name not in RESPONSE_COLUMNS
        ]
        # A task sends one request at a time, so the partition count caps concurrent API requests.
        return (
            requests.withColumn(
                "response_id", F.col("run_id") * len(DATASETS) + request_step()
            )
            .select(request_columns)
            .repartition(max_concurrent, "response_id")
            .mapInArrow(
                lambda batches: http_client.answer_requests(
                    batches, get, timeout_seconds
                ),
                schemas.RESPONSES_SCHEMA,
            )
        )


@dataclass(frozen=True)
class RecordedTransport:
    """Replays recorded responses, using the first match on the ``match_on`` join keys.

    No network calls are made, so the timeout and concurrency limits have no effect.
    """

    responses: DataFrame
    match_on: Sequence[str] = ("run_id", "dataset")
    requests_per_landing: None = None

    def send(
        self, requests: DataFrame, timeout_seconds: float, max_concurrent: int
    ) -> DataFrame:
        """Join the requests to their recorded responses."""
        recorded_df = self.responses.select(
            *self.match_on, "response_id", *RESPONSE_COLUMNS
        )
        deduplicated_df = keep_first(recorded_df, self.match_on, ["response_id"])
        return requests.join(deduplicated_df, list(self.match_on), "left")


@dataclass(frozen=True)
class Service:
    """URLs, transport, timeout and concurrency limit for the statistics API.

    Set ``localities_url`` if the state and region lists are not served at ``base_url``.
    """

    base_url: str
    transport: Transport = field(default_factory=HttpTransport)
    localities_url: str | None = None
    timeout_seconds: float = 30
    max_concurrent: int = 16

    def requests(self, runs: DataFrame) -> DataFrame:
        """Build each run's four requests, with columns ``run_id``, ``dataset``, ``ano`` and ``url``."""

        def build_request(dataset: str, year: Column, url: Column) -> Column:
            return F.struct(
                F.lit(dataset).alias("dataset"), year.alias("ano"), url.alias("url")
            )

        def build_observation_request(
            dataset: str, path: str, year_column: str
        ) -> Column:
            url = F.concat(
                F.lit(self.base_url.rstrip("/")), F.format_string(path, year_column)
            )
            return build_request(dataset, F.col(year_column), url)

        def build_locality_request(dataset: str, path: str) -> Column:
            url = (self.localities_url or self.base_url).rstrip("/") + path
            return build_request(dataset, F.lit(None).cast(INT), F.lit(url))

        request_array = F.array(
            build_observation_request(POPULATION, POPULATION_PATH, "ano_populacao"),
            build_observation_request(GDP, GDP_PATH, "ano_pib"),
            build_locality_request(STATES, STATES_PATH),
            build_locality_request(REGIONS, REGIONS_PATH),
        )
        return runs.select("run_id", F.inline(request_array))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Fetch responses to ``requests``. Each evaluation resends them, so persist the result first."""
        responses = self.transport.send(
            requests, self.timeout_seconds, self.max_concurrent
        )
        return conform_to_schema(responses, schemas.RESPONSES_SCHEMA)


def request_step() -> Column:
    """Return the zero-based index of a row's ``dataset`` in a run's request order."""
    return (F.array_position(F.lit(list(DATASETS)), F.col("dataset")) - 1).cast(INT)
