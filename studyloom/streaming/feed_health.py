"""Streaming health metrics for the keyed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide, window

from studyloom.feeds.responses import KEYED_FEEDS, call_failed
from studyloom.operators.relational import union_all
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings
from studyloom.sinks.merged_table import MergedTable
from studyloom.sinks.warehouse import Warehouse
from studyloom.streaming.runner import (
    deduplicate_stream,
    create_merge_writer,
    run_queries,
)


def _aggregate_hourly_metrics(figures: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in ("calls", "failures", "timed_calls", "total_ms")
    ]
    return figures.groupBy("feed", "hour_start").agg(
        *sums, F.max("max_elapsed_ms").alias("max_elapsed_ms")
    )


def _feed_health_table(warehouse: Warehouse) -> MergedTable:
    return MergedTable(
        warehouse, "feed_health", "hour_start", _aggregate_hourly_metrics
    )


def feed_health(warehouse: Warehouse) -> DataFrame:
    """Read the hourly metrics maintained by :func:`stream_feed_health`."""
    mean = try_divide("total_ms", "timed_calls").alias("mean_elapsed_ms")
    return (
        _feed_health_table(warehouse)
        .read()
        .select("feed", "hour_start", "calls", "failures", mean, "max_elapsed_ms")
    )


def stream_feed_health(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain hourly call counts, failure counts and latency for each keyed feed in ``feed_health``.

    Calls are deduplicated and windowed by event time, regardless of how late they arrive.
    """
    run = Run(spark, source, settings)
    responses = union_all(
        run.stream(feed).withColumn("feed", lit(feed)) for feed in KEYED_FEEDS
    )
    calls = responses.select(
        "feed", "response_id", "fetched_at", "http_status", "elapsed_ms"
    )
    metrics = deduplicate_stream(calls).select(
        "feed",
        window("fetched_at", "1 hour")["start"].alias("hour_start"),
        lit(1).alias("calls"),
        call_failed().cast("int").alias("failures"),
        isnotnull("elapsed_ms").cast("int").alias("timed_calls"),
        col("elapsed_ms").alias("total_ms"),
        col("elapsed_ms").alias("max_elapsed_ms"),
    )
    run_queries(
        run, feed_health=create_merge_writer(metrics, _feed_health_table(run.warehouse))
    )
    return feed_health(run.warehouse)
