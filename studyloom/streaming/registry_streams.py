"""Streaming tables derived from registry lookups."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from studyloom.feeds import protocols, registry
from studyloom.feeds.responses import (
    CALL_ORDER,
    accepted,
    distinct_calls,
    get_rejections,
    rejection,
)
from studyloom.functions.identifiers import is_registry_number
from studyloom.operators.relational import lookup_join, union_all
from studyloom.operators.sequences import count_following
from studyloom.operators.staging import stage
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings
from studyloom.sinks.merged_table import MergedTable
from studyloom.sinks.warehouse import Warehouse
from studyloom.streaming.runner import for_each_batch, run_queries

FOLLOW_UP_WITHIN = timedelta(hours=24)


def _live_registry_table(warehouse: Warehouse) -> MergedTable:
    return MergedTable.latest_wins(
        warehouse, "live_registry", ["request_key"], CALL_ORDER
    )


def _quarantine_table(warehouse: Warehouse) -> MergedTable:
    return MergedTable(
        warehouse, "live_registry_rejects", "response_id", distinct_calls
    )


def live_registry(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by :func:`stream_registry_upsert`."""
    return _live_registry_table(warehouse).read()


def live_registry_rejects(warehouse: Warehouse) -> DataFrame:
    """Read the deduplicated calls quarantined by :func:`stream_registry_upsert`."""
    return _quarantine_table(warehouse).read()


def stream_registry_upsert(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each key's latest valid lookup into ``live_registry``; quarantine rejects in ``live_registry_rejects``."""
    run = Run(spark, source, settings)
    study_columns = registry.study_columns(col("doc"), settings.study_url)
    calls = registry.LOOKUP_FEED.check(run.stream("registry_studies"))
    checked_calls = calls.select(
        "request_key", "response_id", "fetched_at", *study_columns, rejection()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _live_registry_table(run.warehouse).merge(accepted(batch_df), batch_id)
        _quarantine_table(run.warehouse).merge(get_rejections(batch_df), batch_id)

    run_queries(run, registry_upsert=for_each_batch(run, checked_calls, process_batch))
    return live_registry(run.warehouse)


def _followups_table(warehouse: Warehouse) -> MergedTable:
    """Return the follow-ups table. Counts never decrease, so a fetch's row with the highest count is the latest."""
    return MergedTable.latest_wins(
        warehouse, "registry_followups", ["response_id"], ["followups"]
    )


def registry_followups(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by :func:`stream_registry_followups`."""
    return _followups_table(warehouse).read()


def _get_calls_in_window(batch_df: DataFrame, history: MergedTable) -> DataFrame:
    """Return stored calls for each registry number in the batch, within a day of its time range in the batch.

    ``is_affected`` flags calls for which a call in the batch could be a follow-up.
    """
    fetched_at = col("fetched_at")
    start = (F.min(fetched_at) - FOLLOW_UP_WITHIN).alias("start")
    stop = F.max(fetched_at).alias("stop")
    # Filter on a date so the scan can skip older files; data skipping does not work on timestamp_ntz.
    start_date = batch_df.select(start.cast("date")).scalar()
    recent_calls = history.read(batch_df.select("nct_number")).filter(
        col("fetch_day") >= start_date
    )
    return (
        lookup_join(
            recent_calls,
            batch_df.groupBy("nct_number").agg(start, stop),
            "nct_number",
            "inner",
        )
        .filter(fetched_at.between(col("start"), col("stop") + FOLLOW_UP_WITHIN))
        .select(*batch_df.columns, (fetched_at <= col("stop")).alias("is_affected"))
    )


def stream_registry_followups(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain ``registry_followups``, the count of registry lookups in the 24 hours after each protocol fetch.

    Fetches and lookups may arrive in any order and arbitrarily late. Each batch recomputes counts only for
    fetches that share its registry numbers and fall within a day of its calls.
    """
    run = Run(spark, source, settings)
    history = MergedTable.distinct_rows(run.warehouse, "followup_calls", "nct_number")
    fetches = protocols.get_found_calls(run.stream("protocol_details"), ["nct_number"])
    successful_calls = run.stream("registry_studies").filter("http_status = 200")
    lookups = successful_calls.select(
        *CALL_ORDER, col("request_key").alias("nct_number")
    )
    is_fetch = isnotnull("protocol_number")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.merge(
            batch_df.withColumn("fetch_day", col("fetched_at").cast("date")), batch_id
        )
        calls_in_window = stage(_get_calls_in_window(batch_df, history))
        affected_fetches = calls_in_window.filter(is_fetch & col("is_affected"))
        followup_counts = count_following(
            affected_fetches.select(
                "response_id", "protocol_number", "nct_number", "fetched_at"
            ),
            calls_in_window.filter(~is_fetch),
            "nct_number",
            "fetched_at",
            FOLLOW_UP_WITHIN,
        )
        column_mapping = {"events": "followups", "first_event_at": "first_followup_at"}
        _followups_table(run.warehouse).merge(
            followup_counts.withColumnsRenamed(column_mapping), batch_id
        )

    calls = union_all([fetches, lookups]).filter(is_registry_number(col("nct_number")))
    run_queries(run, registry_followups=for_each_batch(run, calls, process_batch))
    return registry_followups(run.warehouse)
