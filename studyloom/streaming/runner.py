"""Helpers for building, starting and stopping a job's streaming queries.

Progress is checkpointed under the run's target, so a restarted job resumes where it stopped. Queries do not
use watermarks, because responses can arrive days late and must still be processed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from studyloom.folders import scratch_scope
from studyloom.operators.staging import stage
from studyloom.run import Run
from studyloom.sinks.merged_table import MergedTable

_CHECK_INTERVAL_SECONDS = 5


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task; partial aggregation reduces them pre-shuffle.
    """
    batch_time = col("_batch_time")
    is_first = (F.min(batch_time) == F.max(batch_time)).alias("_is_first")
    flagged_df = (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(is_first)
    )
    return flagged_df.filter("_is_first").drop("_is_first")


def create_merge_writer(stream: DataFrame, table: MergedTable) -> DataStreamWriter:
    """Create a writer that merges each micro-batch's new or updated rows into ``table`` exactly once."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch() == str(batch_id):
            # This retried batch is already merged, but it must still be evaluated to commit the query's state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_df, batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(on_batch)


def for_each_batch(
    run: Run,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Create a writer that applies ``transform`` to each micro-batch and passes it to ``process_batch`` with its ID.

    The transformed batch is staged, so it is computed once no matter how often ``process_batch`` reads it. After a
    failure, the last batch is retried with the same batch ID.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(run.spark):
            process_batch(stage(transform(batch_df), spark=run.spark), batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(on_batch)


def run_queries(run: Run, **writers: DataStreamWriter) -> None:
    """Run the named queries concurrently until they have caught up, or indefinitely if ``poll_seconds`` is set."""
    poll_seconds = run.settings.poll_seconds
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    running = []
    try:
        for name, writer in writers.items():
            running.append(
                writer.trigger(**trigger).start(
                    checkpointLocation=run.warehouse.path("checkpoints", name)
                )
            )
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_CHECK_INTERVAL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
