"""Feed health monitoring: rejected responses, missing data and requests to retry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from studyloom.feeds import irb, protocols, registry, reviews
from studyloom.feeds.responses import (
    ANY_JSON_FEED,
    CALL_ORDER,
    KEYED_FEEDS,
    Feed,
    accepted,
    call_failed,
    distinct_calls,
    is_transient_failure,
)
from studyloom.functions.dates import iso_date, count_iso_date_parts, us_date
from studyloom.operators.relational import latest_per_key, literal_rows, union_all
from studyloom.operators.sequences import runs
from studyloom.operators.staging import stage
from studyloom.plans import inputs
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings
from studyloom.sources.landed import RESPONSE_TABLES

_FEEDS = {
    "protocol_lists": protocols.LIST_FEED,
    "protocol_details": protocols.detail_feed(),
    "registry_studies": registry.LOOKUP_FEED,
    "registry_pages": Feed(
        registry.PAGE_LINK_FEED.schema, lambda doc: doc["studies"].isNotNull()
    ),
    "irb_details": irb.detail_feed(),
    "review_lists": reviews.list_feed(),
    "review_details": reviews.detail_feed(),
    "catalog_batches": Feed("array<struct<>>"),
}
_PROTOCOL_DATES = (
    "start_date_of_study",
    "primary_completion_date",
    "date_first_part_enrolled",
)
_REGISTRY_DATES = (
    "firstSubmitDate",
    "primaryCompletionDate",
    "lastUpdateSubmitDate",
    "resultsFirstSubmitDate",
)


def response_rejects(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the landed calls of every feed and return the rejected ones with a reason.

    All calls are published with their raw bodies to ``validated_responses`` in a single pass, partitioned into
    ``verdict=quarantined`` and ``verdict=accepted``.
    """
    run = Run(spark, source, settings)
    validated = union_all(
        feed.check(run.landed(table))
        .drop("json_text", "is_json", "doc")
        .withColumn("feed", lit(table))
        for table, feed in _FEEDS.items()
    )
    verdict = when(isnull("reason"), "accepted").otherwise("quarantined")
    calls = validated.dropDuplicates(["feed", "response_id"]).withColumn(
        "verdict", verdict
    )
    published = run.warehouse.publish(
        "validated_responses", calls, partition_by="verdict"
    )
    return published.filter("verdict = 'quarantined'").select(
        "feed", "response_id", "request_key", "http_status", "reason"
    )


def refetch_worklist(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the keys to refetch: those never requested and those whose latest call had a retryable failure.

    A missing response, a 401, a 429, a server error and a 200 with a malformed body are retryable; a 404 is not.
    ``repair_ingest`` processes the worklist.
    """
    run = Run(spark, source, settings)
    return run.warehouse.publish("refetch_worklist", keys_to_refetch(run))


def keys_to_refetch(run: Run) -> DataFrame:
    """Return the rows for :func:`refetch_worklist`."""
    key_cols = ["feed", "request_key"]
    study_keys = irb.study_keys(run.landed("irb_submissions"))
    keys_by_feed = {
        "protocol_details": protocols.listed_keys(
            run.landed("protocol_lists"), run.settings.as_of
        ),
        "registry_studies": registry.lookup_keys(
            inputs.protocol_rows(run, "nct_number")
        ),
        "irb_details": study_keys,
        "review_lists": study_keys,
        "review_details": reviews.detail_keys(inputs.review_rows(run, "ID")),
    }
    responses = run.landed_together(*keys_by_feed).drop("elapsed_ms", "error_text")
    call_counts = responses.groupBy(key_cols).agg(
        count_distinct("response_id").alias("calls")
    )
    latest_calls = (
        latest_per_key(responses, key_cols, CALL_ORDER)
        .hint("merge")
        .join(call_counts, key_cols)
    )
    expected_keys = union_all(
        keys.withColumn("feed", lit(feed)) for feed, keys in keys_by_feed.items()
    )
    parsed = ANY_JSON_FEED.parse(
        expected_keys.join(latest_calls.hint("merge"), key_cols, "left")
    )
    is_malformed = (col("http_status") == 200) & ~col("is_json")
    return parsed.filter(is_transient_failure() | is_malformed).select(
        *key_cols,
        when(isnull("calls"), "never_asked").otherwise("failed").alias("reason"),
        zeroifnull("calls").alias("calls"),
        col("fetched_at").alias("last_fetched_at"),
    )


def feed_counts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the raw list entries, distinct keys and loaded records for each feed.

    Returns one row each for ``protocols``, ``registry``, ``irb`` and ``reviews``. A drop in ``entries`` suggests a
    problem with the list; a drop in ``loaded_keys`` suggests a problem with the lookups.
    """
    run = Run(spark, source, settings)
    lists, details, submissions = map(
        run.landed, ("protocol_lists", "protocol_details", "irb_submissions")
    )
    as_of = run.settings.as_of
    validated_protocols = stage(
        protocols.validate_protocols(lists, details, as_of, ["nct_number", "pis"])
    )
    protocol_rows = accepted(validated_protocols).select("nct_number", explode("pis"))
    review_ids = stage(inputs.review_rows(run, "ID"))
    lookups = registry.validate_lookups(
        protocol_rows, run.landed("registry_studies"), settings.study_url
    )
    entries_and_keys = {
        "protocols": (
            protocols.extract_list_entries(
                distinct_calls(lists), protocols.list_names(as_of)
            ),
            validated_protocols,
        ),
        "registry": (protocol_rows, lookups),
        "irb": (
            submissions,
            irb.check_studies(submissions, run.landed("irb_details"), fields=()),
        ),
        "reviews": (
            review_ids,
            reviews.validate_details(
                review_ids, run.landed("review_details"), fields=()
            ),
        ),
    }
    key_counts = count("*").alias("distinct_keys"), count_if(isnull("rejection")).alias(
        "loaded_keys"
    )
    counts = union_all(
        count_df.withColumn("feed", lit(feed))
        for feed, (entries, keys) in entries_and_keys.items()
        for count_df in (
            entries.select(count("*").alias("entries")),
            keys.select(*key_counts),
        )
    )
    return counts.groupBy("feed").agg(
        *[F.sum(name).alias(name) for name in counts.drop("feed").columns]
    )


def failure_streaks(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each request key's streaks of consecutive failed calls, with their recovery times.

    A call fails if its HTTP status is null or not 2xx. ``recovered_at`` is null while the key is still
    failing.
    """
    responses = Run(spark, source, settings).landed_together(*KEYED_FEEDS)
    calls = responses.select(
        "feed", "request_key", *CALL_ORDER, call_failed().alias("failed")
    ).distinct()
    streaks = runs(calls, ["feed", "request_key"], CALL_ORDER, ["failed"]).filter(
        "failed"
    )
    return streaks.selectExpr(
        "feed",
        "request_key",
        "first.response_id AS first_response_id",
        "first.fetched_at AS started_at",
        "last.fetched_at AS ended_at",
        "length AS failures",
        "next.fetched_at AS recovered_at",
    )


def source_outages(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS, sigmas: float = 4.0
) -> DataFrame:
    """Detect days on which a source had an abnormally high failure rate.

    Only source-side failures count, which excludes 404s. A day is flagged if its failure count is more than ``sigmas``
    standard deviations above the count expected from its call volume and the feed's overall failure rate.
    """
    responses = Run(spark, source, settings).landed_together(*RESPONSE_TABLES)
    fetch_day = col("fetched_at").cast("date").alias("fetch_day")
    daily_counts = (
        responses.select(
            "feed", "response_id", fetch_day, is_transient_failure().alias("failed")
        )
        .distinct()
        .groupBy("feed", "fetch_day")
        .agg(count("*").alias("calls"), count_if("failed").alias("failures"))
    )
    window = Window.partitionBy("feed")
    rate = col("usual_rate")
    expected = col("usual_rate") * col("calls")
    with_baseline = daily_counts.withColumn(
        "usual_rate", F.sum("failures").over(window) / F.sum("calls").over(window)
    )
    return with_baseline.filter(
        col("failures") > expected + sigmas * sqrt(expected * (1 - rate))
    )


def registry_crawl_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each registry crawl's outcome and publish resume tokens for incomplete ones to ``unfinished_crawls``.

    ``outcome`` is either ``complete`` or the reason the crawl stopped at ``stop_token``: the page is ``missing``, its
    request ``failed``, or it was already visited (``loop``).
    """
    run = Run(spark, source, settings)
    outcomes = stage(registry.Crawls.follow(run.landed("registry_pages")).outcomes())
    run.warehouse.publish("unfinished_crawls", outcomes.filter("outcome != 'complete'"))
    return outcomes


def date_text_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count null, blank, full, partial and malformed date strings; publish malformed ones to ``malformed_dates``.

    Returns one row per date field in the protocol and registry tables. The distinction matters because the main
    report treats a blank date as far in the past and a malformed one as unknown.
    """
    run = Run(spark, source, settings)
    protocol_rows, registry_rows = inputs.protocol_and_registry_rows(
        run, *_PROTOCOL_DATES
    )
    classified = stage(
        _classify_dates(
            protocol_rows,
            "protocol_number",
            _PROTOCOL_DATES,
            us_date("text"),
            lit(False),
        ).union(
            _classify_dates(
                registry_rows,
                "nctId",
                _REGISTRY_DATES,
                iso_date("text"),
                count_iso_date_parts("text") < 3,
            )
        )
    )
    run.warehouse.publish(
        "malformed_dates",
        classified.filter("kind = 'bad'").select("field_name", "number", "text"),
    )
    # Include every field so it gets a row of zero counts even when its table is empty.
    fields = literal_rows(spark, "field_name", [*_PROTOCOL_DATES, *_REGISTRY_DATES])
    kinds = "null", "blank", "full", "partial", "bad"
    return (
        union_all([classified, fields])
        .groupBy("field_name")
        .agg(
            *[count_if(col("kind") == kind).alias(f"{kind}_count") for kind in kinds],
            F.min("date").alias("earliest"),
            F.max("date").alias("latest"),
        )
    )


def _classify_dates(
    df: DataFrame,
    id_col: str,
    fields: Sequence[str],
    parsed_date: Column,
    is_partial: Column,
) -> DataFrame:
    kind = (
        when(isnull("text"), "null")
        .when(col("text") == "", "blank")
        .when(isnull("date"), "bad")
        .when(is_partial, "partial")
        .otherwise("full")
    )
    unpivoted = df.withColumnRenamed(id_col, "number").unpivot(
        "number", list(fields), "field_name", "text"
    )
    return unpivoted.withColumn("date", parsed_date).withColumn("kind", kind)
