"""Streaming tables derived from IRB submissions."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from studyloom.feeds import irb
from studyloom.functions.dates import utc_now
from studyloom.operators.sequences import merge_sessions
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings
from studyloom.sinks.merged_table import MergedTable
from studyloom.sinks.warehouse import Warehouse
from studyloom.streaming.runner import (
    deduplicate_stream,
    create_merge_writer,
    run_queries,
)

EPISODE_GAP = timedelta(days=30)


def _earliest_times(submissions: DataFrame) -> DataFrame:
    return submissions.groupBy("parent_study_id", "submission_id").agg(
        F.min("landed_at").alias("landed_at"),
        F.min("submitted_at").alias("submitted_at"),
    )


def _fetch_queue_table(warehouse: Warehouse) -> MergedTable:
    return MergedTable(
        warehouse,
        "study_fetch_queue",
        "request_key",
        combine=lambda df: df,
        as_shuffled=True,
    )


def study_fetch_queue(warehouse: Warehouse) -> DataFrame:
    """Read the studies queued by :func:`stream_new_studies`, with columns ``request_key`` and ``queued_at``."""
    return _fetch_queue_table(warehouse).read()


def stream_new_studies(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append each study to ``study_fetch_queue`` exactly once, as soon as an initial submission for it arrives.

    Returns each study's earliest submission and landing timestamps and its count of initial submissions.
    """
    run = Run(spark, source, settings)
    table = MergedTable(
        run.warehouse, "initial_submissions", "parent_study_id", _earliest_times
    )
    initial_submissions = irb.initial_submissions(run.stream("irb_submissions")).drop(
        "submission_type"
    )
    new_studies = deduplicate_stream(
        initial_submissions.select(col("parent_study_id").alias("request_key"))
    )
    run_queries(
        run,
        study_fetch_queue=create_merge_writer(
            new_studies.withColumn("queued_at", utc_now()),
            _fetch_queue_table(run.warehouse),
        ),
        initial_submissions=create_merge_writer(initial_submissions, table),
    )
    return (
        table.read()
        .groupBy("parent_study_id")
        .agg(
            F.min("landed_at").alias("first_landed_at"),
            F.min("submitted_at").alias("first_submitted_at"),
            count("*").alias("initial_submissions"),
        )
    )


def _episodes_table(warehouse: Warehouse) -> MergedTable:
    key = "parent_study_id"
    merge_episodes = partial(merge_sessions, key=key, gap=EPISODE_GAP)
    return MergedTable(
        warehouse, "safety_episodes", key, merge_episodes, as_shuffled=True
    )


def safety_episodes(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by :func:`stream_safety_episodes`."""
    return _episodes_table(warehouse).read()


def stream_safety_episodes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally sessionize each study's reportable events less than 30 days apart into ``safety_episodes``.

    Each new event is merged in as a single-event episode, so a late-arriving event combines any episodes it bridges.
    """
    run = Run(spark, source, settings)
    events = deduplicate_stream(
        run.stream("irb_submissions")
        .filter(col("submission_type") == irb.REPORTABLE_EVENT)
        .filter("parent_study_id != '' AND submitted_at IS NOT NULL")
        .select("submission_id", "parent_study_id", "submitted_at")
    )
    single_event_episodes = events.selectExpr(
        "parent_study_id",
        "submitted_at AS started_at",
        "submitted_at AS ended_at",
        "1L AS event_count",
    )
    run_queries(
        run,
        safety_episodes=create_merge_writer(
            single_event_episodes, _episodes_table(run.warehouse)
        ),
    )
    return safety_episodes(run.warehouse)
