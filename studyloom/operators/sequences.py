"""Operators over each key's rows in time order.

None of them needs all rows of a key in one task: windows run over a key's rows within one partition or over
small aggregates, and the partial results are combined afterwards. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_diff,
    when,
    zeroifnull,
)

from studyloom.operators.ordering import (
    ROW_INDEX_COL,
    PARTITION_ID_COL,
    with_sort_positions,
    with_running_count,
)
from studyloom.operators.relational import lookup_join, union_all


def runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], state_cols: Sequence[str]
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal ``state_cols`` (null-safe).

    Besides the key and state columns, the result has ``run_no`` (1-based), ``length``, and the ``order`` columns of
    three rows as structs: ``first``, ``last`` and ``next``, the row after the run (null for a key's last run).
    ``order`` must be unique within a key.
    """
    packed = df.select(
        *keys, struct(*order).alias("at"), struct(*state_cols).alias("state")
    )
    indexed = with_sort_positions(packed, [*keys, "at"])
    # A key spanning partitions must start one, so broadcasts hold one key and at most two boundary rows per partition.
    first_keys = indexed.filter(col(ROW_INDEX_COL) == 0).select(*keys)
    boundaries = _compute_partition_boundaries(
        _number_partition_runs(
            indexed.join(broadcast(first_keys), list(keys), "left_semi"), keys
        ),
        keys,
    )
    local_runs = _number_partition_runs(indexed, keys).join(
        broadcast(boundaries), [*keys, PARTITION_ID_COL], "left"
    )
    return (
        local_runs.groupBy(
            *keys, "state", (col("piece") + zeroifnull("shift")).alias("run_no")
        )
        .agg(
            count("*").alias("length"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            max_by(coalesce("after", "after_slice"), "at").alias("next"),
        )
        .select(*keys, "state.*", "run_no", "length", "first", "last", "next")
    )


def _number_partition_runs(indexed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the run number (``piece``) and the next row's sort key (``after``) within each key and partition."""
    window = Window.partitionBy(*keys, PARTITION_ID_COL).orderBy(ROW_INDEX_COL)
    is_run_start = ~col("state").eqNullSafe(lag("state").over(window))
    flagged = indexed.withColumns(
        {"opens": is_run_start, "after": lead("at").over(window)}
    )
    return flagged.withColumn(
        "piece",
        count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )


def _compute_partition_boundaries(
    local_runs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For keys that span partitions, compute each partition's run number offset and the following row's sort key."""
    summaries = local_runs.groupBy(*keys, PARTITION_ID_COL).agg(
        min_by(struct("at", "state"), ROW_INDEX_COL).alias("head"),
        max_by("state", ROW_INDEX_COL).alias("tail"),
        F.max("piece").alias("pieces"),
    )
    window = Window.partitionBy(*keys).orderBy(PARTITION_ID_COL)
    continues_run = col("head.state").eqNullSafe(lag("tail").over(window)).cast("int")
    return (
        summaries.withColumns(
            {
                "opened": col("pieces") - continues_run,
                "after_slice": lead("head.at").over(window),
            }
        )
        .select(
            *keys,
            PARTITION_ID_COL,
            "after_slice",
            (F.sum("opened").over(window) - col("pieces")).alias("shift"),
        )
        .filter((col("shift") != 0) | col("after_slice").isNotNull())
    )


def with_previous(
    df: DataFrame, key: str, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value_col`` among the key's preceding rows."""
    indexed = with_sort_positions(df, [key, *order])
    first_keys = indexed.filter(col(ROW_INDEX_COL) == 0).select(
        key, PARTITION_ID_COL, lit(False).alias("is_tail")
    )
    last_values = (
        indexed.filter(col(value_col).isNotNull())
        .groupBy(PARTITION_ID_COL)
        .agg(max_by(struct(key, value_col), ROW_INDEX_COL).alias("tail"))
        .select("tail.*", PARTITION_ID_COL, lit(True).alias("is_tail"))
    )
    boundary_window = Window.partitionBy(key).orderBy(PARTITION_ID_COL, "is_tail")
    boundary_values = (
        union_all([first_keys, last_values])
        .withColumn("_carried", last(value_col, ignorenulls=True).over(boundary_window))
        .filter(~col("is_tail"))
        .select(key, PARTITION_ID_COL, "_carried")
    )
    local_window = (
        Window.partitionBy(key, PARTITION_ID_COL)
        .orderBy(ROW_INDEX_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first key can continue from an earlier partition, so one row per partition is broadcast.
    return (
        indexed.withColumn(
            output_col, last(value_col, ignorenulls=True).over(local_window)
        )
        .join(broadcast(boundary_values), [key, PARTITION_ID_COL], "left")
        .select(*df.columns, coalesce(output_col, "_carried").alias(output_col))
    )


def as_of_join(
    probes: DataFrame, facts: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add to each probe the ``value_col`` of its key's latest fact at or before its ``time_col``, or null if none.

    Timestamp ties resolve to the greatest value. Probes with a null key or timestamp are kept but match nothing.
    """
    timeline = union_all(
        [
            facts.dropna(subset=[key, time_col]).select(
                key, time_col, col(value_col).alias("_fact")
            ),
            probes.withColumn("_is_probe", lit(True)),
        ]
    )
    forward_filled = with_previous(
        timeline, key, [time_col, "_is_probe", "_fact"], "_fact", value_col
    )
    return forward_filled.filter("_is_probe").select(*probes.columns, value_col)


def count_following(
    probes: DataFrame, events: DataFrame, key: str, time_col: str, duration: timedelta
) -> DataFrame:
    """For each distinct probe, count its key's events from ``time_col`` to ``duration`` later, both inclusive.

    Adds the count as ``events`` and the earliest event time as ``first_event_at``. Avoids a range join by taking
    the difference of a running event count at the two ends of the interval.
    """
    probe = struct(*probes.columns).alias("probe")
    start_kind, event_kind, end_kind = 0, 1, 2

    def to_timeline_rows(
        df: DataFrame, timestamp: Column, kind: int, *extra_cols: Column
    ) -> DataFrame:
        return df.select(
            key, timestamp.alias("at"), lit(kind).alias("kind"), *extra_cols
        )

    timeline = union_all(
        [
            to_timeline_rows(probes, col(time_col), start_kind, probe),
            to_timeline_rows(events, col(time_col), event_kind),
            to_timeline_rows(probes, col(time_col) + duration, end_kind, probe),
        ]
    )
    is_event = col("kind") == event_kind
    running_counts = with_running_count(timeline, [key, "at", "kind"], is_event, "seen")
    interval_counts = (
        running_counts.filter(~is_event)
        .groupBy("probe")
        .agg(
            (F.max("seen") - F.min("seen")).alias("events"),
            (F.min("seen") + 1).alias("seen"),
        )
    )
    return lookup_join(
        interval_counts, running_counts.filter(is_event).select("seen", "at"), "seen"
    ).select(
        "probe.*", "events", when(col("events") > 0, col("at")).alias("first_event_at")
    )


def merge_sessions(sessions: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge a key's sessions (``started_at``, ``ended_at``, ``event_count``) that are less than ``gap`` apart.

    A single event is a zero-length session. Sessions that start in the same time bucket of width ``gap``
    always merge, so they are pre-aggregated and the window processes one row per key and bucket.
    """
    session_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("event_count").alias("event_count"),
    ]
    start_seconds = timestamp_diff(
        "second", lit("0001-01-01").cast("timestamp_ntz"), col("started_at")
    )
    buckets = sessions.groupBy(
        key, floor(start_seconds / gap.total_seconds()).alias("stretch")
    ).agg(*session_aggs)
    window = Window.partitionBy(key).orderBy("stretch")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("opens", col("started_at") >= previous_max_end + gap)
        .withColumn("session", count_if("opens").over(window))
        .groupBy(key, "session")
        .agg(*session_aggs)
        .drop("session")
    )
