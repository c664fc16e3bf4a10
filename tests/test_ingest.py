"""Offline tests for HTTP requests, rate limiting, pagination and ingestion. All credentials and tokens are fake."""

import json
import time
from collections import Counter
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pyarrow.parquet as pq
import pytest
import requests
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    input_file_name,
    spark_partition_id,
)

from studyloom import Settings, crosscheck
from studyloom.feeds import oversight
from studyloom.feeds.responses import get_latest_calls
from studyloom.operators.relational import literal_rows
from studyloom.plans import ingest, loads, monitoring
from studyloom.run import Run
from studyloom.sinks.response_log import fetch_and_log_responses
from studyloom.sources.http import (
    ApiResponse,
    Api,
    Credentials,
    Endpoint,
    LiveTransport,
    open_session,
)
from studyloom.sources.landed import RESPONSE_TABLES, table_path
from studyloom.sources.replay import ReplayTransport
from tests.support import (
    LandingZone,
    assert_matches_sql,
    assert_same_rows,
    at,
    to_multiset,
    call,
    make_protocol_list,
    run_sql,
)

CREDENTIALS = Credentials("ada", "hunter2", "t0ken")


def fake_api(handler):
    """Return a LiveTransport that routes each request to ``handler(url, credentials)``."""

    @contextmanager
    def connect(endpoint):
        yield lambda request: handler(request["url"], endpoint.credentials)

    return LiveTransport(connect)


def export_api(source):
    """Build a fake export API that returns the source's oversight records listed in the request form."""
    records = pq.read_table(
        table_path(source, "oversight_records"), columns=list(oversight.FIELDS)
    ).to_pylist()

    def send(request):
        requested = {
            value for name, value in request["form"] if name.startswith("records[")
        }
        return ApiResponse(
            200,
            json.dumps(
                [record for record in records if record["protocol_number"] in requested]
            ),
        )

    @contextmanager
    def connect(_endpoint):
        yield send

    return {
        "oversight_exports": Api(
            Endpoint("u", requests_per_second=None, workers=2), LiveTransport(connect)
        )
    }


def make_requests(spark, endpoint, keys):
    return endpoint.address(literal_rows(spark, "request_key", keys))


def test_session_uses_basic_auth_verifies_tls_and_posts_token(monkeypatch):
    sent = []

    def send(_adapter, request, **options):
        sent.append((request, options))
        response = requests.Response()
        response.status_code, response._content = 200, "é".encode()
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", send)
    with open_session(Endpoint(credentials=CREDENTIALS)) as send_request:
        assert send_request({"url": "https://api.example/a"}) == ApiResponse(200, "é")
        send_request(
            {"url": "https://api.example/export", "form": [("records[0]", "7")]}
        )
    (get, options), (post, _) = sent
    assert (get.method, get.headers["Authorization"]) == (
        "GET",
        "Basic YWRhOmh1bnRlcjI=",
    )
    assert options["verify"] and options["timeout"]
    assert (post.method, parse_qs(post.body)) == (
        "POST",
        {"records[0]": ["7"], "token": ["t0ken"]},
    )


def test_failed_request_returns_error_row_with_secrets_redacted(spark):
    def handler(url, credentials):
        if url.endswith("'b'"):
            raise ConnectionError(f"refused {credentials.password}")
        return ApiResponse(200, f"{credentials.user} {url}")

    endpoint = Endpoint(
        "u?k='{key}'", CREDENTIALS, None, workers=2, key_urls={"c": "own"}
    )
    responses_df = fake_api(handler).fetch(
        make_requests(spark, endpoint, "abc"), endpoint
    )
    assert sorted(
        responses_df.select(
            "request_key", "http_status", "body", "error_text"
        ).collect()
    ) == [
        ("a", 200, "ada u?k='a'", None),
        ("b", None, None, "ConnectionError: refused ***"),
        ("c", 200, "ada own", None),
    ]


def test_transient_failures_are_retried_and_every_attempt_is_logged(spark, tmp_path):
    statuses = {"flaky": [503, 429, 200, 200], "down": [500] * 9, "unknown": [404, 200]}
    endpoint = Endpoint(
        "{key}", requests_per_second=None, workers=2, retries=3, retry_seconds=0.01
    )
    transport = fake_api(lambda url, credentials: ApiResponse(statuses[url].pop(0), ""))
    requests_df = make_requests(spark, endpoint, statuses)
    log_df = fetch_and_log_responses(
        requests_df,
        lambda df: transport.fetch(df, endpoint),
        str(tmp_path / "log"),
        at(0),
    )
    assert to_multiset(log_df, "request_key") == {
        ("flaky",): 3,
        ("down",): 4,
        ("unknown",): 1,
    }
    latest_statuses = (
        get_latest_calls(log_df).select("request_key", "http_status").collect()
    )
    assert dict(latest_statuses) == {"flaky": 200, "down": 500, "unknown": 404}


def test_missing_live_api_does_not_fall_back_to_replay(spark, small):
    with pytest.raises(ValueError, match="review_lists"):
        ingest.keyed_fetch(spark, small, apis={})


def test_replay_rejects_writing_to_its_source(spark, settings):
    with pytest.raises(ValueError, match="another target"):
        ingest.live_api_ingest(spark, f"{settings.target}/landing", settings)


def test_rate_limit_is_shared_across_workers(spark):
    endpoint = Endpoint("{key}", requests_per_second=20, workers=4)
    transport = fake_api(
        lambda url, credentials: ApiResponse(200, str(time.monotonic()))
    )
    responses_df = transport.fetch(
        make_requests(spark, endpoint, map(str, range(24))), endpoint
    )
    partitions = (
        responses_df.groupBy(spark_partition_id())
        .agg(collect_list(col("body").cast("double")))
        .collect()
    )
    assert len(partitions) == 4
    for _, timestamps in partitions:
        intervals = [later - earlier for earlier, later in pairwise(sorted(timestamps))]
        assert sum(intervals) / len(intervals) >= 0.19


def test_crawl_stops_on_last_page_failure_or_repeated_token(spark):
    next_tokens = {
        "one": "",
        "two": "t&1",
        "t&1": "t2",
        "t2": None,
        "loop": "l1",
        "l1": "l1",
        "broken": "gone",
    }

    def handler(url, _credentials):
        query = parse_qs(urlsplit(url).query)
        page = query.get("pageToken", query["q"])[0]
        is_valid = page in next_tokens and query["pageSize"] == ["100"]
        return (
            ApiResponse(200, json.dumps({"nextPageToken": next_tokens[page]}))
            if is_valid
            else ApiResponse(410, "")
        )

    endpoint = Endpoint(
        "https://api.example/s?q={key}", requests_per_second=None, workers=2
    )
    pages_df = fake_api(handler).crawl(
        make_requests(spark, endpoint, ["one", "two", "loop", "broken"]), endpoint
    )
    assert to_multiset(pages_df, "request_key", "http_status") == Counter(
        [*((page, 200) for page in next_tokens), ("gone", 410)]
    )


def test_restart_skips_already_logged_keys(spark, tmp_path):
    endpoint = Endpoint("{key}", requests_per_second=None, workers=2)
    batches = []
    requests_df = make_requests(spark, endpoint, map(str, range(30)))

    def fetch_batch(batch_df):
        batches.append(set(to_multiset(batch_df, "request_key")))
        if len(batches) == 2:
            raise InterruptedError
        return fake_api(lambda url, credentials: ApiResponse(500, "")).fetch(
            batch_df, endpoint
        )

    with pytest.raises(InterruptedError):
        fetch_and_log_responses(
            requests_df, fetch_batch, str(tmp_path / "log"), at(0), wave_size=10
        )
    log_df = fetch_and_log_responses(
        requests_df, fetch_batch, str(tmp_path / "log"), at(0), wave_size=10
    )
    assert batches[0] and not any(batches[0] & batch for batch in batches[2:])
    assert to_multiset(log_df, "request_key") == to_multiset(requests_df, "request_key")
    assert len(to_multiset(log_df, "response_id")) == 30


def test_each_batch_reads_only_its_own_partition(spark, tmp_path):
    endpoint = Endpoint("{key}", requests_per_second=None, workers=1)
    partition_dirs = []

    def fetch_batch(batch_df):
        assert (
            "PartitionFilters: [isnotnull(wave"
            in batch_df._jdf.queryExecution().executedPlan().toString()
        )
        partition_dirs.extend(
            {Path(file).parent for (file,) in to_multiset(batch_df, input_file_name())}
        )
        return fake_api(lambda url, credentials: ApiResponse(200, "")).fetch(
            batch_df, endpoint
        )

    fetch_and_log_responses(
        make_requests(spark, endpoint, map(str, range(30))),
        fetch_batch,
        str(tmp_path / "log"),
        at(0),
        wave_size=10,
    )
    assert len(partition_dirs) == len(set(partition_dirs)) == 3


def test_interrupted_crawl_keeps_logged_pages_and_resumes(spark, tmp_path):
    endpoint = Endpoint(
        "https://api.example/s", requests_per_second=None, workers=1, pages_per_wave=2
    )

    def crawl(dies_at):
        def handler(url, _credentials):
            page = int(parse_qs(urlsplit(url).query).get("pageToken", [0])[0])
            if page == dies_at:
                raise RuntimeError("died on purpose")
            return ApiResponse(200, json.dumps({"nextPageToken": page % 5 + 1}))

        seed_df = make_requests(spark, endpoint, ["start"])
        log_path = str(tmp_path / "log")
        return fetch_and_log_responses(
            seed_df, lambda df: fake_api(handler).crawl(df, endpoint), log_path, at(0)
        )

    with pytest.raises(Exception, match="died on purpose"):
        crawl(dies_at=5)
    assert to_multiset(crawl(dies_at=3), "request_key") == Counter(
        [("start",), *((page,) for page in "12345")]
    )


def test_export_request_form_lists_records_and_fields(spark):
    fields = ["protocol_number", "pi"]
    batches_df = oversight.build_export_requests(
        literal_rows(spark, "n", "edcba"), fields, per_request=2
    )
    form = batches_df.filter("batch_no = 2").first().form
    assert form == oversight.EXPORT_SETTINGS | {
        "fields[0]": "protocol_number",
        "fields[1]": "pi",
        "records[0]": "c",
        "records[1]": "d",
    }


def test_export_batches_match_reference_sql(spark, small):
    batches_df = ingest.record_export_batches(spark, small, apis=export_api(small))
    assert_matches_sql("record_export_batches", small, batches_df.toArrow())


def test_export_accepts_retried_batch_and_rejects_failed_batch(spark, landing):
    def land_and_parse(*calls):
        landing.add("exports", *calls)
        return oversight.parse_exported_records(
            Run(spark, landing.path).landed("exports"), ["pi"]
        )

    assert land_and_parse(
        call("batch-1", "", status=503), call("batch-1", [{"pi": "Quill"}])
    ).collect() == [("Quill",)]
    with pytest.raises(ValueError, match="batch-2"):
        land_and_parse(call("batch-2", {"error": "no access"}))


def test_replayed_ingest_writes_all_tables_required_by_loads(spark, small, settings):
    run = Run(spark, small, settings)
    apis = {
        feed: ingest.recorded_api(run, feed) for feed in RESPONSE_TABLES
    } | export_api(small)
    submissions_df = run.landed("irb_submissions").drop("landed_at")
    submissions_df = submissions_df.withColumn(
        "submitted_at", expr("replace(string(submitted_at), ' ', 'T')")
    )
    recording_df = submissions_df.toDF(
        "ID", "parentStudyID", "submissionType", "dateSubmitted"
    ).selectExpr(
        "1L AS response_id",
        "'all' AS request_key",
        "TIMESTAMP_NTZ '2024-01-01' AS fetched_at",
        "200 AS http_status",
        "to_json(collect_list(struct(*))) AS body",
        "string(NULL) AS error_text",
    )
    apis["submission_lists"] = Api(
        Endpoint(key_urls={"all": "u"}, workers=1), ReplayTransport(recording_df)
    )

    first_summary = to_multiset(ingest.live_api_ingest(spark, small, settings, apis))
    assert {feed for feed, *_ in first_summary} == apis.keys()
    assert (
        to_multiset(ingest.live_api_ingest(spark, small, settings, apis))
        == first_summary
    )
    for name in (
        "registry_table",
        "registry_bulk_table",
        "irb_study_table",
        "review_detail_table",
        "protocol_catalog_table",
        "submission_activity",
    ):
        sql = crosscheck.render_sql(name)
        assert_same_rows(
            run_sql(f"{settings.target}/landing", sql), run_sql(small, sql)
        )
    assert_matches_sql(
        "oversight_table",
        small,
        loads.oversight_table(spark, f"{settings.target}/landing").toArrow(),
    )


def test_repair_refetches_failed_requests_and_resumes_crawls(spark, tmp_path):
    landing = LandingZone(tmp_path / ingest.LANDING_FOLDER)
    settings = Settings(target=str(tmp_path))
    for table in *RESPONSE_TABLES, "irb_submissions":
        landing.add(table)
    landing.add(
        "protocol_lists",
        call("active", make_protocol_list("good", "throttled", "gone", "forgotten")),
    )
    landing.add(
        "protocol_details",
        call("good", {}),
        call("throttled", "", status=429),
        call("gone", "", status=404),
    )
    landing.add(
        "registry_pages",
        call("start-a", {"nextPageToken": "a2"}),
        call("start-b", None, status=None),
    )

    def handler(url, _credentials):
        return ApiResponse(
            200,
            json.dumps(
                {"nextPageToken": "a3" if url.endswith("pageToken=a2") else None}
            ),
        )

    apis = dict.fromkeys(
        RESPONSE_TABLES,
        Api(Endpoint("{key}", requests_per_second=None, workers=1), fake_api(handler)),
    )
    summary_df = ingest.repair_ingest(spark, landing.path, settings, apis)
    assert to_multiset(summary_df, "feed", "calls", "failures") == {
        ("protocol_details", 2, 0): 1,
        ("registry_pages", 3, 0): 1,
    }
    assert monitoring.refetch_worklist(spark, landing.path).isEmpty()
    crawls_df = monitoring.registry_crawl_audit(spark, landing.path).select(
        "crawl", "outcome", "page_count"
    )
    assert sorted(crawls_df.collect()) == [
        ("start-a", "complete", 3),
        ("start-b", "complete", 1),
    ]
