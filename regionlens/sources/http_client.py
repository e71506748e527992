"""Executor-side HTTP client: sequential GET requests over keep-alive connections."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from urllib.parse import urljoin, urlsplit

import pyarrow as pa

HttpResponse = tuple[int | None, str | None]
HttpGetter = Callable[[str, float], HttpResponse]

DEFAULT_HEADERS = {"Accept": "application/json"}
REDIRECT_STATUS_CODES = (301, 302, 303, 307, 308)


def http_get(url: str, timeout_seconds: float) -> HttpResponse:
    """Return the status and body of a GET request, or ``(None, None)`` if no full response arrives."""
    request = urllib.request.Request(url, headers=DEFAULT_HEADERS)
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


class KeepAliveClient:
    """Like :func:`http_get`, but reuses one connection per host. Each task gets its own copy.

    Redirects and proxied requests are delegated to :func:`http_get`.
    """

    def __init__(self) -> None:
        self._idle: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def __call__(self, url: str, timeout_seconds: float) -> HttpResponse:
        scheme, host, path, query, _ = urlsplit(url)
        if scheme in urllib.request.getproxies():
            return http_get(url, timeout_seconds)
        connection_class = (
            http.client.HTTPSConnection
            if scheme == "https"
            else http.client.HTTPConnection
        )
        idle_connection = self._idle.pop((scheme, host), None)
        connection = idle_connection or connection_class(host, timeout=timeout_seconds)
        try:
            connection.request(
                "GET", f"{path}?{query}" if query else path, headers=DEFAULT_HEADERS
            )
            response = connection.getresponse()
            body = response.read()
        except (OSError, http.client.HTTPException) as error:
            connection.close()
            # A server may close an idle connection at any time, so retry on a new connection.
            was_stale = idle_connection and isinstance(error, ConnectionError)
            return self(url, timeout_seconds) if was_stale else (None, None)
        self._idle[scheme, host] = connection
        if response.status in REDIRECT_STATUS_CODES:
            redirect_url = urljoin(url, response.getheader("Location"))
            if redirect_url != url and redirect_url.startswith(("http:", "https:")):
                return http_get(redirect_url, timeout_seconds)
        return response.status, body.decode("utf-8", errors="replace")


def answer_requests(
    batches: Iterator[pa.RecordBatch], get: HttpGetter, timeout_seconds: float
) -> Iterator[pa.RecordBatch]:
    """Yield each request with its response as a one-row batch, so a task holds one body at a time."""
    for batch in batches:
        for index, url in enumerate(batch["url"].to_pylist()):
            status, body = get(url, timeout_seconds)
            fetched_at = datetime.now(UTC).replace(tzinfo=None)
            yield (
                batch.slice(index, 1)
                .append_column("http_status", pa.array([status], pa.int32()))
                .append_column("fetched_at", pa.array([fetched_at], pa.timestamp("us")))
                .append_column("body", pa.array([body], pa.string()))
            )
