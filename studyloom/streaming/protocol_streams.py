"""Streaming tables derived from protocol detail calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, struct, when, zeroifnull

from studyloom.feeds import protocols
from studyloom.feeds.responses import CALL_ORDER, get_latest_calls_for_keys
from studyloom.functions.dates import utc_now
from studyloom.operators.relational import latest_per_key, lookup_join, union_all
from studyloom.operators.sequences import with_previous
from studyloom.operators.staging import stage
from studyloom.plans.compliance_counts import (
    PROTOCOL_COLUMNS,
    completion_date,
    has_passed,
    is_interventional,
    requires_results,
)
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings
from studyloom.sinks.merged_table import MergedTable
from studyloom.sinks.warehouse import Warehouse
from studyloom.streaming.runner import for_each_batch, run_queries

_COUNT_COLUMNS = ("protocol_count", "require_results_protocol_count")


def _compute_call_counts(details: DataFrame) -> DataFrame:
    """Compute what each call adds to its institute's counts while it is the protocol's latest (zero if it failed)."""
    calls = protocols.parse_detail_calls(details, [*PROTOCOL_COLUMNS, "pis"])
    pi_count = zeroifnull(
        when(col("is_found") & is_interventional(), array_size("pis"))
    )
    return calls.select(
        "protocol_number",
        *CALL_ORDER,
        col("accrual_inst").alias("ic"),
        completion_date().alias("due"),
        pi_count.alias("protocol_count"),
        when(requires_results(), pi_count)
        .otherwise(0)
        .alias("require_results_protocol_count"),
    )


def _sum_counts(shares: DataFrame) -> DataFrame:
    return shares.groupBy("ic", "due").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _counts_as_of(totals: DataFrame, now: Column) -> DataFrame:
    completed = when(has_passed(col("due"), now), col("protocol_count")).otherwise(0)
    return (
        totals.groupBy("ic")
        .agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            F.sum(completed).alias("completed_protocol_count"),
        )
        .filter("protocol_count > 0")
    )


def stream_compliance_counts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each institute's protocol, results-required and completed counts as protocol responses arrive.

    Each listed protocol's current contribution is stored. When a newer call arrives, the old contribution is
    retracted from the running totals and the new one is added. Totals are grouped by completion date, so a trial
    can count as completed without another call. ``live_compliance_counts`` is published from the totals after
    each batch. The protocol lists are read once, at job startup.
    """
    run = Run(spark, source, settings)
    now = utc_now() if settings.poll_seconds else run.now
    contributions = MergedTable.latest_wins(
        run.warehouse, "protocol_shares", ["protocol_number"], CALL_ORDER
    )
    totals = MergedTable(
        run.warehouse, "compliance_totals", "ic", _sum_counts, buckets=1
    )
    listed_keys = stage(
        protocols.listed_keys(run.landed("protocol_lists"), run.settings.as_of)
    )

    def get_latest_contributions(details: DataFrame) -> DataFrame:
        return _compute_call_counts(get_latest_calls_for_keys(listed_keys, details))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df
        if contributions.last_batch():
            previous_df = stage(contributions.read(batch_df.select("protocol_number")))
            retractions = previous_df.withColumns(
                {name: -col(name) for name in _COUNT_COLUMNS}
            )
            deltas = contributions.combine(
                previous_df.unionByName(batch_df)
            ).unionByName(retractions)
        # Merge the totals first, so the old contributions are still available to retract if the batch is retried.
        totals.merge(deltas.select("ic", "due", *_COUNT_COLUMNS), batch_id)
        contributions.merge(batch_df, batch_id)
        run.warehouse.publish(
            "live_compliance_counts", _counts_as_of(totals.read(), now)
        )

    run_queries(
        run,
        compliance_counts=for_each_batch(
            run, run.stream("protocol_details"), process_batch, get_latest_contributions
        ),
    )
    return _counts_as_of(totals.read(), now)


def _status_transitions_table(warehouse: Warehouse) -> MergedTable:
    """Return the table of calls with their previous status, keeping each call's row from the latest batch."""
    return MergedTable.latest_wins(
        warehouse, "status_changes", ["response_id"], ["batch"]
    )


def _is_status_change() -> Column:
    return col("old_status") != col("new_status")


def status_changes(warehouse: Warehouse) -> DataFrame:
    """Read the changes recorded by :func:`stream_status_changes`, excluding retracted ones."""
    changes = (
        _status_transitions_table(warehouse)
        .read()
        .filter(_is_status_change())
        .withColumnRenamed("fetched_at", "changed_at")
    )
    return changes.select(
        "protocol_number", "response_id", "changed_at", "old_status", "new_status"
    )


def _with_adjacent_stored_calls(batch_df: DataFrame, history: MergedTable) -> DataFrame:
    """Union the batch with the stored calls needed to recompute status changes, tagging each with a ``role``.

    Stored calls at or after a protocol's earliest call in the batch are ``revisited``, and the stored call just
    before it is ``context``. Calls that are not yet stored are ``new``.
    """
    if not history.last_batch():
        return batch_df.withColumn("role", lit("new"))
    sort_key = struct(*CALL_ORDER)
    earliest = batch_df.groupBy("protocol_number").agg(
        F.min(sort_key).alias("earliest")
    )
    stored_calls = lookup_join(
        history.read(batch_df.select("protocol_number")),
        earliest,
        "protocol_number",
        "inner",
    )
    revisited_calls = stored_calls.filter(sort_key >= col("earliest"))
    calls_by_role = {
        "context": latest_per_key(
            stored_calls.filter(sort_key < col("earliest")),
            ["protocol_number"],
            CALL_ORDER,
        ),
        "revisited": revisited_calls,
        "new": batch_df.join(
            revisited_calls.select("response_id"), "response_id", "left_anti"
        ),
    }
    return union_all(
        df.select(*batch_df.columns, lit(role).alias("role"))
        for role, df in calls_by_role.items()
    )


def stream_status_changes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Record changes to each protocol's accrual status in ``status_changes`` as responses arrive.

    Calls are ordered by event time. When a late-arriving call falls between two others, the change recorded
    after it is corrected or retracted.
    """
    run = Run(spark, source, settings)
    history = MergedTable.distinct_rows(
        run.warehouse, "status_calls", "protocol_number"
    )

    def extract_statuses(details: DataFrame) -> DataFrame:
        calls = protocols.get_found_calls(details, ["stated_status"]).withColumnRenamed(
            "stated_status", "new_status"
        )
        return calls.filter("new_status != ''").distinct()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        timeline = _with_adjacent_stored_calls(batch_df, history)
        transitions = with_previous(
            timeline, "protocol_number", CALL_ORDER, "new_status", "old_status"
        )
        # Upsert revisited calls even if the status is unchanged, to retract any change previously recorded for them.
        updates = transitions.filter(
            (col("role") == "revisited")
            | ((col("role") == "new") & _is_status_change())
        )
        _status_transitions_table(run.warehouse).merge(
            updates.drop("role").withColumn("batch", lit(batch_id).cast("bigint")),
            batch_id,
        )
        history.merge(batch_df, batch_id)

    run_queries(
        run,
        status_changes=for_each_batch(
            run, run.stream("protocol_details"), process_batch, extract_statuses
        ),
    )
    return status_changes(run.warehouse)
