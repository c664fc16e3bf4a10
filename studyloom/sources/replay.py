"""A transport that replays recorded responses, for testing ingestion offline.

Each request is joined to its recorded response and then processed by the same workers as a live request.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from studyloom.feeds import registry
from studyloom.feeds.responses import distinct_calls, get_latest_calls
from studyloom.operators.relational import lookup_join, union_all
from studyloom.sources.http import ApiResponse, Endpoint, Send, send_all


@contextmanager
def read_recording(_endpoint: Endpoint) -> Iterator[Send]:
    """Yield a send function that returns the recorded response joined to each request."""
    yield lambda request: ApiResponse(
        *(request.get(name) for name in ApiResponse._fields)
    )


@dataclass(frozen=True)
class ReplayTransport:
    """Replays the latest call for each request key from a response log.

    For a feed delivered in slices, set ``empty_slice`` to the body of an empty slice. Each key then returns all its
    recorded calls plus that slice, so a list with no recorded calls is replayed as empty.
    """

    recording: DataFrame
    empty_slice: str | None = None

    def fetch(self, requests: DataFrame, endpoint: Endpoint) -> DataFrame:
        """Return the recorded responses, including failures. Unmatched keys fail with ``not recorded``."""
        recording = self.recording.select(
            "request_key", "fetched_at", "response_id", *ApiResponse._fields
        )
        if self.empty_slice:
            empty_df = requests.withColumns(
                {"http_status": lit(200), "body": lit(self.empty_slice)}
            )
            replay_df = union_all(
                [
                    lookup_join(
                        distinct_calls(recording), requests, "request_key", "inner"
                    ),
                    empty_df,
                ]
            )
        else:
            error = when(isnull("response_id"), "not recorded").otherwise(
                col("error_text")
            )
            replay_df = requests.join(
                get_latest_calls(recording), "request_key", "left"
            ).withColumn("error_text", error)
        return send_all(replay_df, endpoint, read_recording)

    def crawl(self, requests: DataFrame, endpoint: Endpoint) -> DataFrame:
        """Return the recorded pages reachable from ``requests``."""
        start_keys = requests.select("request_key")
        reachable_keys = registry.Crawls.follow(
            self.recording, starts=start_keys
        ).chains.reached()
        return self.fetch(
            endpoint.address(start_keys.union(reachable_keys).distinct()), endpoint
        )
