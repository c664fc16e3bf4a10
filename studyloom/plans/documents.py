"""Jobs for JSON payloads whose schema is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    inline,
    map_keys,
    posexplode,
    posexplode_outer,
    to_json,
    when,
    zeroifnull,
)

from studyloom.feeds.responses import ENVELOPE, Feed, distinct_calls, get_latest_calls
from studyloom.operators import open_schema
from studyloom.operators.staging import stage
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings
from studyloom.sources.landed import RESPONSE_TABLES

SAFETY_LEAVES = (
    "parentStudyID",
    "riskLevel",
    "reportableNewInformation_category",
    "reportableNewInformation_category_1",
    "ID_1",
    "ID_2",
    "name_1",
    "name_2",
    "pages_1",
    "versions_1_1",
    "versions_2_1",
    "actions_1",
    "serious",
)


def _numbered_records(calls: DataFrame, records: Column) -> DataFrame:
    exploded = calls.select("response_id", posexplode(records).alias("place", "cells"))
    return exploded.select(
        "response_id", (col("place") + 1).alias("record_no"), "cells"
    ).filter("cells IS NOT NULL")


def flatten_leaves(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    table: str = "protocol_details",
) -> DataFrame:
    """Flatten every valid JSON body, to any depth, into leaves named by nearest key and array positions.

    Returns one row per call and leaf. See :func:`studyloom.operators.open_schema.extract_leaves` for the naming rules.
    """
    calls = distinct_calls(Run(spark, source, settings).landed(table))
    return calls.select(
        "response_id",
        explode(open_schema.extract_leaves("body")).alias("leaf_name", "leaf_value"),
    )


def structure_documents(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    table: str = "review_lists",
) -> DataFrame:
    """Split each JSON body into flat records: one per array element, or one from an object's first member."""
    calls = distinct_calls(Run(spark, source, settings).landed(table))
    records = _numbered_records(calls, open_schema.extract_leaf_records("body"))
    return records.select(
        "response_id", "record_no", explode("cells").alias("leaf_name", "leaf_value")
    )


def flatten_to_columns(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    table: str = "irb_details",
    leaf_names: Sequence[str] = SAFETY_LEAVES,
) -> DataFrame:
    """Return one row per HTTP 200 response with ``leaf_names`` as columns (by default, the IRB safety fields)."""
    calls = distinct_calls(
        Run(spark, source, settings).landed(table).filter("http_status = 200")
    )
    return calls.select(
        "response_id",
        "request_key",
        inline(open_schema.select_leaves("body", leaf_names)),
    )


def normalize_records(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    table: str = "review_lists",
) -> DataFrame:
    """Flatten records with varying schemas into dot-separated column names.

    Returns the long format, with one row per cell. Publishes it as ``<table>_cells``, then publishes the wide
    format, with every observed column, as ``<table>_normalized``.
    """
    run = Run(spark, source, settings)
    calls = distinct_calls(run.landed(table).filter("http_status = 200"))
    records = stage(
        _numbered_records(calls, open_schema.extract_dotted_records("body", ENVELOPE))
    )
    cells = records.select(
        "response_id", "record_no", explode("cells").alias("column_name", "cell")
    )
    cells = run.warehouse.publish(f"{table}_cells", cells)
    run.warehouse.publish(
        f"{table}_normalized", open_schema.expand_map_column(records, "cells")
    )
    return cells


def payload_schema_drift(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every JSON path and type observed in each feed, with first-seen and last-seen timestamps.

    Paths look like ``$.data[].committee.name``. A field whose type changed has one row per type, so a path and type
    that starts or stops appearing indicates an upstream schema change.
    """
    responses = Run(spark, source, settings).landed_together(*RESPONSE_TABLES)
    return (
        responses.filter("http_status = 200")
        .dropDuplicates(["feed", "response_id"])
        .select("feed", "fetched_at", inline(open_schema.extract_typed_paths("body")))
        .groupBy("feed", "json_path", "json_type")
        .agg(
            count("*").alias("calls"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _sum_members_where(condition: Column) -> Column:
    return F.sum(when(condition, col("members")).otherwise(0))


def payload_field_profile(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count how often each field in the latest protocol documents is absent, null, blank or populated.

    Absent, null and blank values are loaded differently, which affects the compliance summary. Blank means ``''``,
    an empty array or an empty object.
    """
    variant_feed = Feed(
        "struct<responseCode: string, returnedProtocol: map<string, variant>>"
    )
    protocol = col("doc.returnedProtocol")
    field_values = (
        variant_feed.parse(
            get_latest_calls(Run(spark, source, settings).landed("protocol_details"))
        )
        .filter("doc.responseCode = '200' AND doc.returnedProtocol IS NOT NULL")
        .select(
            "doc",
            posexplode_outer(array_distinct(map_keys(protocol))).alias(
                "place", "field_name"
            ),
        )
        .withColumn("json", to_json(protocol[col("field_name")]))
    )
    json_value = col("json")
    blank_values = ('""', "[]", "{}")
    is_string = json_value.startswith('"')
    # Only strings, nulls and blanks need separate groups. Each document has exactly one row whose position is 0 or null.
    value_counts = field_values.groupBy(
        "field_name",
        when(is_string | json_value.isin("null", *blank_values), json_value).alias(
            "json"
        ),
    ).agg(
        count("*").alias("members"),
        count_if(zeroifnull("place") == 0).alias("documents"),
    )
    field_stats = stage(
        value_counts.groupBy("field_name").agg(
            F.sum("documents").alias("documents"),
            F.sum("members").alias("present"),
            _sum_members_where(json_value == "null").alias("null_count"),
            _sum_members_where(json_value.isin(*blank_values)).alias("blank_count"),
            count_if(is_string & (json_value != '""')).alias("distinct_strings"),
        )
    )
    present_count = col("present")
    null_count = col("null_count")
    blank_count = col("blank_count")
    return field_stats.filter("field_name IS NOT NULL").select(
        "field_name",
        (field_stats.select(F.sum("documents")).scalar() - present_count).alias(
            "absent_count"
        ),
        null_count,
        blank_count,
        (present_count - null_count - blank_count).alias("filled_count"),
        "distinct_strings",
    )
