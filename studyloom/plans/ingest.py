"""Ingestion of API feeds into the landing zone."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    nullif,
    octet_length,
    size,
    zeroifnull,
)

from studyloom import folders
from studyloom.feeds import irb, oversight, protocols, registry, reviews
from studyloom.feeds.responses import (
    accepted,
    call_failed,
    distinct_calls,
    distinct_keys,
    get_rejections,
    require_usable_responses,
)
from studyloom.operators.relational import literal_rows, union_all
from studyloom.operators.staging import stage
from studyloom.plans import loads
from studyloom.plans.monitoring import keys_to_refetch
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings
from studyloom.sinks.response_log import fetch_and_log_responses
from studyloom.sinks.warehouse import Warehouse
from studyloom.sources import landed
from studyloom.sources.http import Api, Endpoint
from studyloom.sources.replay import ReplayTransport

LANDING_FOLDER = "landing"

# Approximate commit interval for responses from a rate-limited API.
_SECONDS_PER_BATCH = 600

_LOOKUP_FEEDS = (
    "protocol_details",
    "registry_studies",
    "irb_details",
    "review_lists",
    "review_details",
)

# These feeds are valid only when complete, so a restart retries every key without a usable response.
_BULK_FEEDS = {
    "protocol_lists": protocols.LIST_FEED,
    "submission_lists": irb.SUBMISSION_LIST_FEED,
    "oversight_exports": oversight.export_feed([oversight.RECORD_ID]),
}

# Placeholder URLs used to log replayed calls. No requests are sent to them.
_REPLAY_URLS = {"review_lists": "https://reviews.example/list?study='{key}'"}
_EMPTY_LIST = '{"protocols": []}'


def recorded_api(run: Run, feed: str, endpoint: Endpoint | None = None) -> Api:
    """Build an API that replays a feed's landed responses, with no rate limit unless ``endpoint`` sets one."""
    url = _REPLAY_URLS.get(feed, f"https://api.example/{feed}/{{key}}")
    endpoint = endpoint or Endpoint(
        url, requests_per_second=None, workers=run.spark.sparkContext.defaultParallelism
    )
    recorded_calls = run.landed(feed)
    keys = distinct_keys(recorded_calls, "request_key")
    if feed == "registry_pages":
        keys = keys.filter(col("request_key").startswith(registry.CRAWL_START_PREFIX))
    return Api(
        endpoint,
        ReplayTransport(
            recorded_calls, _EMPTY_LIST if feed == "protocol_lists" else None
        ),
        keys,
    )


def _resolve_apis(
    run: Run, apis: Mapping[str, Api] | None, *feeds: str
) -> Mapping[str, Api]:
    """Return ``apis`` after checking that it covers ``feeds``, or build replay APIs if it is None."""
    if apis is None:
        if str(run.source).rstrip("/") == run.warehouse.path(LANDING_FOLDER):
            raise ValueError(
                "A replay would land old answers as new ones in its own recording; name another target"
            )
        return {feed: recorded_api(run, feed) for feed in feeds}
    if missing := set(feeds) - apis.keys():
        raise ValueError(f"No API is given for {', '.join(sorted(missing))}")
    return apis


def _landing_path(run: Run, table: str) -> str:
    return landed.table_path(run.warehouse.path(LANDING_FOLDER), table)


def _landing_zone(run: Run) -> Warehouse:
    return Warehouse(run.spark, run.warehouse.path(LANDING_FOLDER))


def pull(
    run: Run, feed: str, api: Api, keys: DataFrame, run_name: str = "ingest"
) -> DataFrame:
    """Fetch the ``keys`` still pending for the run identified by ``as_of`` and ``run_name``, and return its calls."""
    fetch = partial(
        api.transport.crawl if feed == "registry_pages" else api.transport.fetch,
        endpoint=api.endpoint,
    )
    requests = keys if "url" in keys.columns else api.endpoint.address(keys)
    rate_limit = api.endpoint.requests_per_second
    batch_size = math.ceil(rate_limit * _SECONDS_PER_BATCH) if rate_limit else None
    filter_completed = (
        _BULK_FEEDS[feed].usable if feed in _BULK_FEEDS else lambda calls: calls
    )
    return fetch_and_log_responses(
        requests,
        fetch,
        _landing_path(run, feed),
        run.settings.as_of,
        batch_size,
        filter_completed,
        run_name,
    )


def fetch_protocol_lists(run: Run, api: Api) -> DataFrame:
    """Fetch the nightly protocol lists and publish them as the current version. Earlier lists stay in the log.

    Raises if any list has no usable response, in which case the previous version remains current.
    """
    list_keys = literal_rows(
        run.spark, "request_key", protocols.list_names(run.settings.as_of)
    )
    calls = pull(run, "protocol_lists", api, list_keys)
    require_usable_responses(
        list_keys, protocols.LIST_FEED.usable(calls), "protocol lists"
    )
    return _landing_zone(run).publish("protocol_lists", calls)


def reload_from_lists(run: Run, api: Api) -> None:
    """Reload the protocol and oversight tables from fresh lists. If any list fails, raise and publish nothing."""
    refreshed_run = run.reading(protocol_lists=fetch_protocol_lists(run, api))
    run.side_by_side(
        partial(loads.load_protocols, refreshed_run),
        partial(loads.load_oversight, refreshed_run),
    )


def protocol_key_discovery(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish ``protocol_keys``: the protocols on the active list or the lists for the last five calendar years.

    Failed or malformed list calls are written to ``protocol_keys_rejects``.
    """
    run = Run(spark, source, settings)
    calls = stage(
        protocols.validate_lists(run.landed("protocol_lists"), run.settings.as_of)
    )
    run.warehouse.publish(
        "protocol_keys_rejects", distinct_calls(get_rejections(calls))
    )
    year = col("list_name").try_cast("int")
    keys = (
        accepted(calls)
        .withColumn("protocol_number", explode(array_compact("numbers")))
        .groupBy("protocol_number")
        .agg(
            bool_or(col("list_name") == protocols.ACTIVE_LIST).alias("is_active"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            size(collect_set("list_name")).alias("list_count"),
        )
    )
    return run.warehouse.publish("protocol_keys", keys)


def keyed_fetch(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    apis: Mapping[str, Api] | None = None,
) -> DataFrame:
    """Fetch the review list of every study with an initial submission, and land the responses.

    If ``apis`` is omitted, recorded calls are replayed. A restart with the same ``as_of`` fetches only the keys
    that have not landed yet.
    """
    run = Run(spark, source, settings)
    feed = "review_lists"
    calls = pull(
        run,
        feed,
        _resolve_apis(run, apis, feed)[feed],
        irb.study_keys(run.landed("irb_submissions")),
    )
    return calls.select("request_key", "url", "http_status", "body", "error_text")


def record_export_batches(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    apis: Mapping[str, Api] | None = None,
) -> DataFrame:
    """Fetch the oversight export for active protocols in batches of 51, and return record counts per batch.

    ``apis`` must include ``oversight_exports``: batch boundaries change nightly, so batches cannot be replayed.
    """
    run = Run(spark, source, settings)
    feed = "oversight_exports"
    requests = oversight.build_export_requests(
        protocols.active_keys(run.landed("protocol_lists"))
    )
    responses = pull(run, feed, _resolve_apis(run, apis or {}, feed)[feed], requests)
    batch_counts = (
        oversight.export_feed([oversight.RECORD_ID])
        .usable(responses)
        .select("request_key", inline("doc"))
        .groupBy("request_key")
        .agg(
            count_distinct(oversight.RECORD_ID).alias("records_found"),
            count("*").alias("rows_returned"),
        )
    )
    return requests.join(batch_counts, "request_key", "left").select(
        "batch_no",
        array_min("records").alias("first_record"),
        array_max("records").alias("last_record"),
        size("records").cast("bigint").alias("records_asked"),
        *[zeroifnull(name).alias(name) for name in ("records_found", "rows_returned")],
    )


def _fetch_protocol_feeds(run: Run, apis: Mapping[str, Api]) -> dict[str, DataFrame]:
    """Fetch protocol lists, details and registry entries in dependency order, then publish the oversight records."""
    as_of = run.settings.as_of
    lists = fetch_protocol_lists(run, apis["protocol_lists"])
    details = pull(
        run,
        "protocol_details",
        apis["protocol_details"],
        protocols.listed_keys(lists, as_of),
    )
    registry_keys = registry.lookup_keys(
        protocols.loaded_protocols(lists, details, as_of, ["nct_number"])
    )
    studies = pull(run, "registry_studies", apis["registry_studies"], registry_keys)
    calls = {
        "protocol_lists": lists,
        "protocol_details": details,
        "registry_studies": studies,
    }
    if api := apis.get("oversight_exports"):
        requests = oversight.build_export_requests(protocols.active_keys(lists))
        calls["oversight_exports"] = pull(run, "oversight_exports", api, requests)
        records = oversight.parse_exported_records(calls["oversight_exports"])
    else:
        records = run.landed("oversight_records")
    _landing_zone(run).publish("oversight_records", records)
    return calls


def _fetch_irb_feeds(run: Run, apis: Mapping[str, Api]) -> dict[str, DataFrame]:
    """Fetch the IRB feeds in dependency order: submissions, study details and review lists, then review details."""
    calls = {}
    if api := apis.get("submission_lists"):
        pages = calls["submission_lists"] = pull(
            run, "submission_lists", api, api.own_keys(run.spark)
        )
        require_usable_responses(
            pages, irb.SUBMISSION_LIST_FEED.usable(pages), "submission list"
        )
        submissions = irb.extract_submissions(pages)
    else:
        submissions = run.landed("irb_submissions")
    _filter_new_submissions(run, submissions).write.mode("append").parquet(
        _landing_path(run, "irb_submissions")
    )
    for feed in ("irb_details", "review_lists"):
        calls[feed] = pull(run, feed, apis[feed], irb.study_keys(submissions))
    review_ids = reviews.detail_keys(
        accepted(reviews.validate_reviews(submissions, calls["review_lists"], ["ID"]))
    )
    return {
        **calls,
        "review_details": pull(
            run, "review_details", apis["review_details"], review_ids
        ),
    }


def _fetch_bulk_feeds(run: Run, apis: Mapping[str, Api]) -> dict[str, DataFrame]:
    """Fetch the registry pages and catalog batches, which have no upstream dependencies."""
    feeds = "registry_pages", "catalog_batches"
    return {
        feed: pull(run, feed, apis[feed], apis[feed].own_keys(run.spark))
        for feed in feeds
    }


def _filter_new_submissions(run: Run, submissions: DataFrame) -> DataFrame:
    if not folders.exists(run.spark, _landing_path(run, "irb_submissions")):
        return submissions
    existing = landed.read_table(
        run.spark, run.warehouse.path(LANDING_FOLDER), "irb_submissions"
    ).drop("landed_at")
    return submissions.join(
        existing,
        [submissions[name].eqNullSafe(existing[name]) for name in existing.columns],
        "left_anti",
    )


def live_api_ingest(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    apis: Mapping[str, Api] | None = None,
) -> DataFrame:
    """Ingest the list, keyed, paginated and form POST feeds into ``<target>/landing`` and count calls per feed.

    That folder then holds every raw table except the two from the source database. ``apis`` needs an :class:`Api` for
    each of the eight response logs. ``submission_lists`` and ``oversight_exports`` are optional; if omitted, their
    rows are read from ``source``. By default, the calls recorded in ``source`` are replayed.

    Each nightly run replaces the protocol lists and oversight records. If a list or export batch has no usable
    response, the run fails and leaves them unchanged. A restart with the same ``as_of`` retries only those requests.
    """
    run = Run(spark, source, settings)
    apis = _resolve_apis(run, apis, *landed.RESPONSE_TABLES)
    fetchers = _fetch_protocol_feeds, _fetch_irb_feeds, _fetch_bulk_feeds
    results = run.side_by_side(*[partial(fetcher, run, apis) for fetcher in fetchers])
    return _summarize_calls(
        {
            feed: calls
            for calls_by_feed in results
            for feed, calls in calls_by_feed.items()
        }
    )


def _build_crawl_resume_requests(run: Run, endpoint: Endpoint) -> DataFrame:
    """Build a request for each missing or failed page that interrupted a crawl, using that crawl's URL."""
    resume_points = (
        registry.Crawls.follow(run.landed("registry_pages"))
        .outcomes()
        .filter(col("outcome").isin("missing", "failed"))
        .groupBy("stop_token")
        .agg(F.min("crawl").alias("request_key"))
    )
    page_token = nullif("stop_token", "request_key").alias("page_token")
    return endpoint.address(resume_points).select(
        col("stop_token").alias("request_key"), "url", page_token
    )


def repair_ingest(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    apis: Mapping[str, Api] | None = None,
) -> DataFrame:
    """Recover from an outage by refetching only missing or failed responses and resuming interrupted crawls.

    Responses land in ``<target>/landing`` and are counted per feed. Newly discovered keys, such as a recovered
    protocol's registry number, are fetched by the next repair. If ``apis`` is omitted, recorded calls are replayed.
    """
    run = Run(spark, source, settings)
    apis = _resolve_apis(run, apis, *_LOOKUP_FEEDS, "registry_pages")
    retry_keys, resume_requests = run.side_by_side(
        lambda: stage(keys_to_refetch(run)),
        lambda: _build_crawl_resume_requests(run, apis["registry_pages"].endpoint),
    )
    keys_by_feed = {
        feed: retry_keys.filter(col("feed") == feed).select("request_key")
        for feed in _LOOKUP_FEEDS
    }
    keys_by_feed["registry_pages"] = resume_requests
    # Use a unique run name so the repair neither skips the original run's keys nor counts its calls.
    run_name = f"repair-{uuid.uuid4().hex[:8]}"
    results = run.side_by_side(
        *[
            partial(pull, run, feed, apis[feed], keys_by_feed[feed], run_name)
            for feed in keys_by_feed
        ]
    )
    return _summarize_calls(dict(zip(keys_by_feed, results)))


def _summarize_calls(calls_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    calls = union_all(
        calls.withColumn("feed", lit(feed)) for feed, calls in calls_by_feed.items()
    )
    return calls.groupBy("feed").agg(
        count_distinct("request_key").alias("keys"),
        count("*").alias("calls"),
        count_if(call_failed()).alias("failures"),
        zeroifnull(F.sum(octet_length("body"))).alias("body_bytes"),
    )
