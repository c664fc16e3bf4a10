"""Authenticated HTTP requests sent from the executors under a global rate limit.

Each request is a row with ``request_key``, ``url``, a ``form`` map for form POSTs, and a ``page_token`` when resuming
a crawl. Responses are rows in the response log schema, plus the ``records`` listed in an export request. A failed
request produces a row with ``error_text`` instead of failing the job.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from itertools import chain, islice
from typing import NamedTuple, Protocol
from urllib.parse import urlencode

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, replace
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studyloom.functions.text import string_map_literal
from studyloom.operators.relational import literal_rows

_RESPONSE_SCHEMA = (
    "request_key string, url string, fetched_at timestamp_ntz, http_status int, elapsed_ms int, "
    "body string, error_text string, records array<string>, resume struct<url: string, page_token: string>"
)
_RESPONSES_PER_BATCH = 256


@dataclass(frozen=True)
class Credentials:
    """Optional basic auth credentials or a token for form POSTs. They are never stored in a DataFrame."""

    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    token: str | None = field(default=None, repr=False)

    def redact(self, text: str | None) -> str | None:
        """Mask the password and token in ``text``, in case an error message includes them."""
        for secret in filter(None, (self.password, self.token)):
            text = text and text.replace(secret, "***")
        return text


@dataclass(frozen=True)
class Endpoint:
    """Configuration for an API endpoint.

    Attributes:
        url: The URL template. ``{key}`` is replaced with the request key, without URL encoding.
        credentials: The credentials to authenticate with.
        requests_per_second: The rate limit across all workers; ``None`` for no limit.
        workers: The number of tasks that send requests, each over one connection.
        key_urls: Per-key URL overrides, such as for the active list or the start of each crawl.
        page_size: The number of records to request per page of a crawl.
        pages_per_wave: The number of pages a crawl fetches before landing them and resuming.
        retries: The maximum retries after no response, a 429 or a server error. Each attempt is a separate call.
        retry_seconds: The initial backoff delay, doubled for each subsequent retry.
        timeout_seconds: The connect and read timeout.
        ca_bundle: The path on the executors to a CA bundle to use instead of the default.
    """

    url: str = ""
    credentials: Credentials = Credentials()
    requests_per_second: float | None = 2.0
    workers: int = 8
    key_urls: Mapping[str, str] = field(default_factory=dict)
    page_size: int = 100
    pages_per_wave: int = 200
    retries: int = 0
    retry_seconds: float = 1.0
    timeout_seconds: float = 60.0
    ca_bundle: str | None = None

    def address(self, keys: DataFrame) -> DataFrame:
        """Add a ``url`` column with the URL for each ``request_key``."""
        default_url = replace(lit(self.url), lit("{key}"), "request_key")
        url_overrides = string_map_literal(self.key_urls)
        return keys.withColumn(
            "url", coalesce(url_overrides[col("request_key")], default_url)
        )


class ApiResponse(NamedTuple):
    """The response or error for a single request."""

    http_status: int | None
    body: str | None
    error_text: str | None = None


Send = Callable[[dict], ApiResponse]
Connect = Callable[[Endpoint], AbstractContextManager[Send]]


class Transport(Protocol):
    """Interface for executing requests, either over the network or by replaying a recording."""

    def fetch(self, requests: DataFrame, endpoint: Endpoint) -> DataFrame:
        """Return the responses to ``requests``."""

    def crawl(self, requests: DataFrame, endpoint: Endpoint) -> DataFrame:
        """Return the responses to ``requests`` and their subsequent pages, keyed by page token.

        If a crawl pauses before the final page, its last call holds the continuation point in ``resume``.
        """


@contextmanager
def open_session(endpoint: Endpoint) -> Iterator[Send]:
    """Open a keep-alive session with TLS verification. Requires the ``requests`` package on the executors."""
    import requests

    credentials = endpoint.credentials
    options = {
        "timeout": endpoint.timeout_seconds,
        "verify": endpoint.ca_bundle or True,
    }
    with requests.Session() as session:
        if credentials.user is not None:
            session.auth = (credentials.user, credentials.password or "")

        def send(request: dict) -> ApiResponse:
            form = request.get("form") and {
                **dict(request["form"]),
                "token": credentials.token,
            }
            method = "POST" if form else "GET"
            response = session.request(method, request["url"], data=form, **options)
            return ApiResponse(
                response.status_code,
                response.content.decode("utf-8-sig", errors="replace"),
            )

        yield send


@dataclass(frozen=True)
class LiveTransport:
    """Sends requests to the live API. ``connect`` opens the connection for each worker."""

    connect: Connect = open_session

    def fetch(self, requests: DataFrame, endpoint: Endpoint) -> DataFrame:
        """Send each request without following pagination."""
        return send_all(requests, endpoint, self.connect)

    def crawl(self, requests: DataFrame, endpoint: Endpoint) -> DataFrame:
        """Run the crawls in parallel. Pages within a crawl must be fetched sequentially."""
        return send_all(requests, endpoint, self.connect, follow_pages=True)


@dataclass(frozen=True)
class Api:
    """A feed's endpoint and transport.

    ``keys`` holds the request keys for a feed with no upstream feed to supply them, such as catalog batches or
    crawl seeds. It defaults to the keys of the endpoint's ``key_urls``.
    """

    endpoint: Endpoint
    transport: Transport = LiveTransport()
    keys: DataFrame | None = None

    def own_keys(self, spark: SparkSession) -> DataFrame:
        """Return the request keys configured for this feed."""
        return (
            literal_rows(spark, "request_key", self.endpoint.key_urls)
            if self.keys is None
            else self.keys
        )


def page_url(start_url: str, page_size: int, token: str | None = None) -> str:
    """Build the URL for one page of a crawl."""
    query = (
        {"pageSize": page_size, "pageToken": token}
        if token
        else {"pageSize": page_size}
    )
    return f"{start_url}{'&' if '?' in start_url else '?'}{urlencode(query)}"


def _next_token(response: dict) -> str | None:
    try:
        token = (
            json.loads(response["body"])["nextPageToken"]
            if response["http_status"] == 200
            else None
        )
    except (ValueError, TypeError, KeyError):
        return None
    return None if token is None else str(token)


class _Worker:
    """Sends one partition's requests, throttled to its share of the rate limit."""

    def __init__(self, send: Send, endpoint: Endpoint, partition_id: int) -> None:
        self.send, self.endpoint = send, endpoint
        global_interval = (
            1 / endpoint.requests_per_second if endpoint.requests_per_second else 0.0
        )
        self.interval = global_interval * endpoint.workers
        # Stagger worker start times to avoid an initial burst of requests.
        self.next_turn = time.monotonic() + global_interval * (partition_id + 1)

    def ask(self, request: dict) -> list[dict]:
        """Send a request, retrying with exponential backoff, and return one record per attempt."""
        calls = [self._call(request)]
        for retry in range(self.endpoint.retries):
            status = calls[-1]["http_status"]
            if status is not None and status != 429 and status < 500:
                break
            time.sleep(self.endpoint.retry_seconds * 2**retry)
            calls.append(self._call(request))
        return calls

    def pages(self, request: dict) -> Iterator[dict]:
        """Yield a crawl's calls, stopping at a failed page, a missing or repeated token, or ``pages_per_wave``."""
        key = request["request_key"]
        token = request.get("page_token")
        visited = set()
        while key and key not in visited:
            visited.add(key)
            calls = self.ask(
                {
                    "request_key": key,
                    "url": page_url(request["url"], self.endpoint.page_size, token),
                }
            )
            key = token = _next_token(calls[-1])
            if token and len(visited) >= self.endpoint.pages_per_wave:
                calls[-1]["resume"], key = {
                    "url": request["url"],
                    "page_token": token,
                }, None
            yield from calls

    def _call(self, request: dict) -> dict:
        if self.interval:
            time.sleep(max(self.next_turn - time.monotonic(), 0))
        requested_at = datetime.now(timezone.utc)
        start_time = time.monotonic()
        self.next_turn = start_time + self.interval
        try:
            response = self.send(request)
        except (OSError, ValueError) as error:
            response = ApiResponse(None, None, f"{type(error).__name__}: {error}")
        redact = self.endpoint.credentials.redact
        return {
            "request_key": request["request_key"],
            "url": request["url"],
            "fetched_at": requested_at.replace(microsecond=0, tzinfo=None),
            "http_status": response.http_status,
            "elapsed_ms": (
                None
                if response.http_status is None
                else int((time.monotonic() - start_time) * 1000)
            ),
            "body": (
                response.body if response.http_status == 200 else redact(response.body)
            ),
            "error_text": redact(response.error_text),
            "records": request.get("records"),
        }


def send_all(
    requests: DataFrame,
    endpoint: Endpoint,
    connect: Connect,
    follow_pages: bool = False,
) -> DataFrame:
    """Distribute ``requests`` across the endpoint's workers. Every action resends them, so land the result first."""
    schema = StructType.fromDDL(_RESPONSE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with connect(endpoint) as send:
            worker = _Worker(send, endpoint, TaskContext.get().partitionId())
            rows = (row for batch in batches for row in batch.to_pylist())
            responses = chain.from_iterable(
                map(worker.pages if follow_pages else worker.ask, rows)
            )
            while chunk := list(islice(responses, _RESPONSES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return requests.repartition(endpoint.workers).mapInArrow(fetch_partition, schema)
