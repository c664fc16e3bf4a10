"""Protocol change tracking: version history, response archiving and snapshot diffs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    col,
    collect_list,
    first,
    inline_outer,
    isnull,
    lit,
    octet_length,
    sha2,
    sort_array,
    unhex,
    when,
)

from studyloom.feeds import protocols
from studyloom.feeds.responses import ANY_JSON_FEED, CALL_ORDER, distinct_calls
from studyloom.functions.dates import timestamp_ntz_literal
from studyloom.operators.sequences import runs
from studyloom.operators.staging import stage
from studyloom.plans import loads
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings

TRACKED_COLUMNS = ("tracker_accrual_status", "primary_completion_date", "nct_number")


def protocol_history(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish an SCD Type 2 history of each protocol's status, completion date and NCT number.

    A version spans consecutive successful calls with the same three values; reverting to earlier values starts a
    new version. ``valid_to`` is null for the current version.
    """
    run = Run(spark, source, settings)
    calls = protocols.get_found_calls(
        run.landed("protocol_details"), TRACKED_COLUMNS
    ).distinct()
    versions = runs(calls, ["protocol_number"], CALL_ORDER, TRACKED_COLUMNS).selectExpr(
        "protocol_number",
        "CAST(run_no AS INT) AS version_no",
        *TRACKED_COLUMNS,
        "first.fetched_at AS valid_from",
        "next.fetched_at AS valid_to",
        "length AS calls",
    )
    return run.warehouse.publish("protocol_history", versions)


def response_archive(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Archive protocol responses that differ from the previous response, partitioned by fetch date.

    Returns one row per sequence of consecutive identical responses. Bodies are compared by SHA-256, so only the
    digests are sorted. A rerun overwrites only the partitions it writes.
    """
    run = Run(spark, source, settings)
    successful_calls = run.landed("protocol_details").filter("http_status = 200")
    digests = (
        ANY_JSON_FEED.parse(successful_calls)
        .filter("is_json")
        .withColumns(
            {
                "digest": unhex(sha2("body", 256)),
                "body_bytes": octet_length("body").cast("bigint"),
            }
        )
        .select("request_key", *CALL_ORDER, "digest", "body_bytes")
    )
    versions = runs(
        digests.distinct(), ["request_key"], CALL_ORDER, ["digest", "body_bytes"]
    )
    archive_index = stage(
        versions.selectExpr(
            "request_key",
            "first.response_id",
            "first.fetched_at AS first_fetched_at",
            "last.fetched_at AS last_fetched_at",
            "length AS calls",
            "body_bytes",
        )
    )
    changed_responses = distinct_calls(successful_calls).join(
        archive_index, "response_id", "left_semi"
    )
    rebalanced = changed_responses.withColumn(
        "fetch_day", col("fetched_at").cast("date")
    ).hint("rebalance", "fetch_day")
    writer = rebalanced.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("fetch_day").parquet(run.warehouse.path("response_archive"))
    return archive_index


def _load_snapshot(run: Run, calls: DataFrame, snapshot_date: datetime) -> DataFrame:
    """Return the published protocol snapshot for the date if it can be reused; otherwise load it from ``calls``."""
    table = f"protocol_snapshot_{snapshot_date:%Y%m%d}"
    if run.settings.reuse_published and run.warehouse.current(table):
        return run.warehouse.read(table)
    return loads.load_protocols(run, calls, table)


def _field_values(protocol_table: DataFrame, output_column: str) -> DataFrame:
    """Collect each protocol's field values into a string array, with its PI names as the last element."""
    string_values = array(*[col(column).cast("string") for column in protocols.COLUMNS])
    pi_names = array_join(sort_array(collect_list("piName")), "; ")
    return protocol_table.groupBy("protocol_number").agg(
        array_append(first(string_values), pi_names).alias(output_column)
    )


def compare_loads(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Diff two protocol tables, returning one row per added or removed protocol and one per changed field."""
    joined = _field_values(old_snapshot, "old_value").join(
        _field_values(new_snapshot, "new_value"), "protocol_number", "full"
    )
    fields = arrays_zip(
        lit([*protocols.COLUMNS, "piName"]).alias("field_name"),
        "old_value",
        "new_value",
    )
    differences = F.filter(
        fields, lambda field: ~field["old_value"].eqNullSafe(field["new_value"])
    )
    change_type = (
        when(isnull("old_value"), "added")
        .when(isnull("new_value"), "removed")
        .otherwise("changed")
    )
    changes = joined.select(
        "protocol_number", change_type.alias("change_type"), inline_outer(differences)
    )
    return changes.filter("change_type != 'changed' OR field_name IS NOT NULL")


def protocol_snapshot_diff(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    since: datetime | None = None,
) -> DataFrame:
    """Return field-level changes to the protocol table after ``since`` (default: the start of the previous month).

    Publishes both snapshots as ``protocol_snapshot_<yyyyMMdd>`` and the diff as ``protocol_changes``.
    """
    run = Run(spark, source, settings)
    as_of = run.settings.as_of
    since = since or (datetime(as_of.year, as_of.month, 1) - timedelta(days=1)).replace(
        day=1
    )
    details = run.landed("protocol_details")
    old_snapshot = _load_snapshot(
        run, details.filter(col("fetched_at") < timestamp_ntz_literal(since)), since
    )
    return run.warehouse.publish(
        "protocol_changes",
        compare_loads(old_snapshot, _load_snapshot(run, details, as_of)),
    )
