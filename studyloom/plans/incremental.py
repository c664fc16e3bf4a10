"""Incremental loads that merge new data into existing tables instead of doing a full reload."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, year

from studyloom.feeds import protocols, registry
from studyloom.feeds.responses import CALL_ORDER, distinct_calls
from studyloom.functions.dates import iso_date, timestamp_ntz_literal
from studyloom.operators.staging import stage
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings
from studyloom.sinks.merged_table import MergedTable
from studyloom.sinks.warehouse import Warehouse

_UPSERT_COLUMNS = (
    "protocol_title",
    "accrual_inst",
    "tracker_accrual_status",
    "study_type",
    "primary_completion_date",
    "nct_number",
    "currentEnrollment",
)
_PUBLICATION_KEY = ("pub_id", "report_id")
_PUBLICATION_ORDER = (
    "updated_at",
    "citations",
    "published_on",
    "title",
    "authors",
    "journal",
)


def _protocol_state_table(warehouse: Warehouse) -> MergedTable:
    return MergedTable.latest_wins(
        warehouse, "current_protocols", ["protocol_number"], CALL_ORDER
    )


def _exclude_deleted(states: DataFrame) -> DataFrame:
    return states.filter("NOT is_gone").select(
        "protocol_number", "response_id", "fetched_at", *_UPSERT_COLUMNS
    )


def current_protocols(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by :func:`protocol_upsert`, excluding deleted protocols."""
    return _exclude_deleted(_protocol_state_table(warehouse).read())


def protocol_upsert(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert protocol detail calls into ``current_protocols`` in monthly batches.

    A found protocol is upserted, and a 404 deletes it. Deletes are stored as timestamped tombstones, so an older
    call cannot restore the protocol. A month is reprocessed only if new calls have landed for it.
    """
    run = Run(spark, source, settings)
    table = _protocol_state_table(run.warehouse)
    details = run.landed("protocol_details")
    month = year("fetched_at") * 100 + F.month("fetched_at")
    merged_batches = table.batches()
    # Collects one row per calendar month. The batch ID includes the row count, so late-arriving calls change it.
    batch_ids = {
        year_month: f"{year_month}-{row_count}"
        for year_month, row_count in details.groupBy(month).count().collect()
    }
    pending_months = sorted(
        year_month
        for year_month, batch_id in batch_ids.items()
        if batch_id not in merged_batches
    )

    calls = protocols.parse_detail_calls(
        details.filter(month.isin(pending_months)), _UPSERT_COLUMNS
    ).filter("is_found OR is_gone")
    changes = stage(
        calls.drop("is_found").withColumn("month", month), partition_by="month"
    )
    for year_month in pending_months:
        table.merge(
            changes.filter(col("month") == year_month).drop("month"),
            batch_ids[year_month],
        )
    return _exclude_deleted(table.read() if table.last_batch() else changes)


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each study, with ``candidates`` summed over all of its entries."""
    is_keyed = col("origin") == "keyed"
    sort_key = struct("updated_on", "fetched_at", is_keyed, "response_id", "place")
    latest_entry = max_by(
        struct(*entries.drop("nctId", "candidates").columns), sort_key
    ).alias("entry")
    studies = entries.groupBy("nctId").agg(
        latest_entry, F.sum("candidates").alias("candidates")
    )
    return studies.select("nctId", "entry.*", "candidates")


def _merged_registry_table(warehouse: Warehouse) -> MergedTable:
    return MergedTable(warehouse, "merged_registry", "nctId", _get_latest_entries)


def merged_registry(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by :func:`registry_merge`."""
    return (
        _merged_registry_table(warehouse)
        .read()
        .drop("updated_on", "response_id", "place")
    )


def merge_new_calls(
    table: MergedTable,
    feed: str,
    calls: DataFrame,
    changes: Callable[[DataFrame], DataFrame],
) -> None:
    """Transform unprocessed ``calls`` with ``changes`` and merge the result. Write nothing if there are none.

    Response IDs are first written to a ledger under the batch ID, and count as processed only once that batch is merged.
    """
    warehouse = table.warehouse
    ledger = f"merged/{table.name}/calls_of_{feed}"
    merged_batches = table.batches()
    new_ids = calls.select("response_id").distinct()
    if ledger_paths := [
        version.path
        for version in warehouse.versions(ledger)
        if version.label in merged_batches
    ]:
        new_ids = stage(
            new_ids.join(
                warehouse.read_versions(*ledger_paths), "response_id", "left_anti"
            )
        )
        (min_new_id,) = new_ids.select(F.min("response_id")).first()
        if min_new_id is None:
            return
        # Response IDs increase as calls land, so this filter lets the scan skip response bodies in older files.
        calls = calls.filter(col("response_id") >= min_new_id).join(
            new_ids, "response_id", "left_semi"
        )
    batch_id = f"{feed}.{uuid.uuid4().hex}"
    warehouse.publish(ledger, new_ids, batch_id)
    table.merge(changes(distinct_calls(calls)), batch_id)


def latest_calls_kept(run: Run, feed: str) -> DataFrame:
    """Merge newly landed calls into a warehouse table and return the latest call for each request key."""
    table = MergedTable.latest_wins(
        run.warehouse, f"latest_{feed}", ["request_key"], CALL_ORDER
    )
    merge_new_calls(table, feed, run.landed(feed), changes=lambda calls: calls)
    return table.read()


def registry_merge(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the bulk crawl and then the keyed lookups into ``merged_registry``, keeping each study's latest entry.

    Each call is merged once, so a rerun parses only newly landed calls.
    """
    run = Run(spark, source, settings)

    def parse_bulk_entries(calls: DataFrame) -> DataFrame:
        return _to_registry_entries(
            registry.extract_page_studies(calls, settings.study_url), "bulk"
        )

    def parse_keyed_entries(calls: DataFrame) -> DataFrame:
        study_columns = registry.study_columns(col("doc"), settings.study_url)
        return _to_registry_entries(
            registry.LOOKUP_FEED.usable(calls).select(
                *CALL_ORDER, lit(0).alias("place"), *study_columns
            ),
            "keyed",
        )

    for feed, parse_entries in ("registry_pages", parse_bulk_entries), (
        "registry_studies",
        parse_keyed_entries,
    ):
        merge_new_calls(
            _merged_registry_table(run.warehouse), feed, run.landed(feed), parse_entries
        )
    return merged_registry(run.warehouse)


def _to_registry_entries(studies: DataFrame, origin: str) -> DataFrame:
    return studies.select(
        *studies.drop(*CALL_ORDER, "place").columns,
        lit(origin).alias("origin"),
        *CALL_ORDER,
        "place",
        iso_date("lastUpdateSubmitDate").alias("updated_on"),
        lit(1).cast("bigint").alias("candidates"),
    )


def sync_changed_rows(
    table: MergedTable, source: DataFrame, now: datetime, before: datetime | None = None
) -> None:
    """Merge source rows updated since the last sync, with ``before`` as an optional exclusive upper bound.

    The high watermark is encoded in the batch ID, so it is committed together with the rows. The next sync rereads
    the last second, which is harmless. The watermark is capped at ``now``, even if rows are future-dated. Rows with
    a null ``updated_at`` could have changed at any time, so every sync merges them.
    """
    updated_at = col("updated_at")
    last_batch = table.last_batch()
    watermark = (
        datetime.fromisoformat(last_batch.partition(".")[0])
        if last_batch
        else datetime.min
    )
    if last_batch and before and before <= watermark:
        return
    changed_rows = (
        source.filter(
            updated_at.isNull() | (updated_at >= timestamp_ntz_literal(watermark))
        )
        if last_batch
        else source
    )
    if before:
        changed_rows = changed_rows.filter(
            updated_at.isNull() | (updated_at < timestamp_ntz_literal(before))
        )
    new_watermark = min(
        before or changed_rows.select(F.max(updated_at)).first()[0] or watermark, now
    )
    table.merge(
        changed_rows,
        f"{new_watermark.date()}T{new_watermark:%H%M%S}.{uuid.uuid4().hex[:8]}",
    )


def _publications_table(warehouse: Warehouse) -> MergedTable:
    return MergedTable.latest_wins(
        warehouse, "current_publications", _PUBLICATION_KEY, _PUBLICATION_ORDER
    )


def current_publications(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by :func:`publication_incremental_sync`."""
    return _publications_table(warehouse).read()


def publication_incremental_sync(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    cutoffs: Sequence[datetime] | None = None,
) -> DataFrame:
    """Keep ``current_publications`` in step with its source by merging only the rows changed since last time.

    A first sync catches up in steps that end at ``cutoffs``, by default the start of last year and of this year.
    """
    run = Run(spark, source, settings)
    if cutoffs is None:
        cutoffs = [
            datetime(run.settings.as_of.year - years_ago, 1, 1) for years_ago in (1, 0)
        ]
    publications = run.landed("publications")
    for cutoff in (*cutoffs, None):
        sync_changed_rows(
            _publications_table(run.warehouse), publications, run.settings.as_of, cutoff
        )
    return current_publications(run.warehouse)
