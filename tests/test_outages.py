"""Two nightly ingests against fake APIs, with outages during the second. All responses are synthetic."""

import json
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from studyloom.feeds.responses import IncompleteFeedError
from studyloom.plans import ingest, loads
from studyloom.run import Run
from studyloom.sources.http import ApiResponse, Api, Endpoint, LiveTransport
from studyloom.sources.landed import RESPONSE_TABLES
from tests.support import to_multiset, call, make_protocol_list, protocol, published

FEEDS = (*RESPONSE_TABLES, "submission_lists", "oversight_exports")


def make_fake_apis(active, down=()):
    """Build fake APIs that list the ``active`` protocols, serve one form each, and return 503 for ``down`` URLs."""
    bodies = {
        "protocol_lists": make_protocol_list(),
        "protocol_lists/active": make_protocol_list(*active),
        "protocol_details": protocol(),
    }

    def send(request):
        if request["url"] in down:
            return ApiResponse(503, "")
        forms = [{"protocol_number": number} for number in request.get("records") or ()]
        return ApiResponse(
            200,
            json.dumps(
                bodies.get(request["url"])
                or bodies.get(request["url"].split("/")[0], forms)
            ),
        )

    @contextmanager
    def connect(_endpoint):
        yield send

    endpoints = {
        feed: Endpoint(f"{feed}/{{key}}", requests_per_second=None, workers=1)
        for feed in FEEDS
    }
    return {
        feed: Api(endpoint, LiveTransport(connect))
        for feed, endpoint in endpoints.items()
    }


def test_nightly_ingest_recovers_from_api_outages(spark, settings):
    landing_path = f"{settings.target}/landing"

    def read_oversight_protocols():
        return {
            number
            for (number,) in to_multiset(
                Run(spark, landing_path).landed("oversight_records"), "protocol_number"
            )
        }

    def load_protocol_numbers():
        return {
            number
            for (number,) in to_multiset(
                loads.protocol_table(spark, landing_path), "protocol_number"
            )
        }

    ingest.live_api_ingest(
        spark,
        landing_path,
        replace(settings, as_of=settings.as_of - timedelta(days=1)),
        make_fake_apis("AB"),
    )
    with pytest.raises(IncompleteFeedError, match="active"):
        ingest.live_api_ingest(
            spark,
            landing_path,
            settings,
            make_fake_apis("BC", down=["protocol_lists/active"]),
        )
    assert read_oversight_protocols() == load_protocol_numbers() == set("AB")

    failing_urls = ["oversight_exports/batch-0000001", "protocol_details/C"]
    with pytest.raises(IncompleteFeedError, match="batch-0000001"):
        ingest.live_api_ingest(
            spark, landing_path, settings, make_fake_apis("BC", failing_urls)
        )
    assert read_oversight_protocols() == set("AB")

    call_counts = to_multiset(
        ingest.live_api_ingest(spark, landing_path, settings, make_fake_apis("BC")),
        "feed",
        "calls",
        "failures",
    )
    assert set(call_counts) == {
        ("protocol_lists", 7, 1),
        ("protocol_details", 2, 1),
        ("oversight_exports", 2, 1),
    }
    assert (read_oversight_protocols(), load_protocol_numbers()) == (
        set("BC"),
        set("B"),
    )

    repair_df = ingest.repair_ingest(
        spark, landing_path, settings, make_fake_apis("BC")
    )
    assert to_multiset(repair_df, "feed", "calls", "failures") == {
        ("protocol_details", 1, 0): 1
    }
    assert load_protocol_numbers() == set("BC")
    partitions = sorted(
        folder.name for folder in Path(landing_path, "protocol_lists.parquet").iterdir()
    )
    assert partitions == ["landing_day=2024-06-14", "landing_day=2024-06-15"]


def test_reload_does_not_publish_when_list_request_fails(
    spark, small, landing, settings
):
    landing.add("protocol_details", *[call(number, protocol()) for number in "ABC"])
    oversight_df = Run(spark, small).landed("oversight_records")
    current_run = Run(spark, landing.path, settings).reading(
        oversight_records=oversight_df
    )
    previous_run = current_run.at(settings.as_of - timedelta(days=1))

    def read_published_protocols():
        return set(
            to_multiset(
                published(spark, settings, "protocol_table"),
                "protocol_number",
                "TimeStamp",
            )
        )

    ingest.reload_from_lists(previous_run, make_fake_apis("A")["protocol_lists"])
    with pytest.raises(IncompleteFeedError, match="2021"):
        ingest.reload_from_lists(
            current_run,
            make_fake_apis("B", down=["protocol_lists/2021"])["protocol_lists"],
        )
    assert read_published_protocols() == {("A", previous_run.settings.as_of)}
    ingest.reload_from_lists(current_run, make_fake_apis("C")["protocol_lists"])
    assert read_published_protocols() == {("B", settings.as_of)}
