"""Persist API responses to a log so that downstream steps and retries do not repeat requests.

Each run writes to ``<log>/landing_day=<day>/run=<name>``, with one ``wave`` directory per batch. It reads responses
back only from its own directory, so that cost does not grow with the log's history.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod

from studyloom import folders
from studyloom.operators.staging import stage, stage_and_count
from studyloom.sources.landed import RESPONSE_SCHEMA

_LOG_SCHEMA = (
    f"{RESPONSE_SCHEMA}, url string, resume struct<url: string, page_token: string>"
)


def fetch_and_log_responses(
    requests: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    path: str,
    as_of: datetime,
    wave_size: int | None = None,
    filter_completed: Callable[[DataFrame], DataFrame] = lambda responses: responses,
    run_name: str = "ingest",
) -> DataFrame:
    """Fetch ``requests``, append the responses to the log at ``path`` and return all responses for this run.

    A run is identified by ``as_of`` and ``run_name``. On restart, it skips request keys with a logged response that
    passes ``filter_completed`` (by default, any response). The remaining requests are fetched all at once, or in
    separately committed batches of about ``wave_size``, so an interrupted run loses at most one batch. If a response
    has a ``resume`` cursor, pagination continues in a later batch.
    """
    log = _RunLog(
        requests.sparkSession,
        path,
        f"landing_day={as_of.date()}/run={run_name}-{as_of:%H%M%S}",
    )
    if folders.exists(log.spark, log.folder):
        requests = _filter_pending_requests(requests, filter_completed(log.calls()))
    pending, count = stage_and_count(requests)
    while True:
        for batch in _split_into_batches(
            pending, math.ceil(count / wave_size) if wave_size else 1
        ):
            log.append(fetch(batch))
        if not log.may_resume:
            return log.calls()
        cursors = (
            log.calls()
            .filter("resume IS NOT NULL")
            .selectExpr("resume.page_token AS request_key", "resume.*")
        )
        pending, count = stage_and_count(
            _filter_pending_requests(cursors, log.calls()).dropDuplicates(
                ["request_key"]
            )
        )
        if not count:
            return log.calls()


class _RunLog:
    """One run's partition of a response log. Response IDs continue from the log-wide maximum, which is read once."""

    def __init__(self, spark: SparkSession, path: str, partition: str) -> None:
        self.spark = spark
        self.folder = f"{path}/{partition}"
        self.may_resume = folders.exists(spark, self.folder)
        self._last_id = (
            self._read(path).select(F.max("response_id")).first()[0]
            if folders.exists(spark, path)
            else 0
        )

    def calls(self) -> DataFrame:
        return self._read(self.folder)

    def append(self, responses: DataFrame) -> None:
        metrics = Observation()
        response_id = monotonically_increasing_id() + (self._last_id or 0) + 1
        with_ids = responses.select(response_id.alias("response_id"), "*")
        observed = with_ids.observe(
            metrics,
            F.max("response_id").alias("last_id"),
            F.count("resume").alias("paused"),
        )
        observed.write.parquet(f"{self.folder}/wave={uuid.uuid4().hex}")
        self._last_id = metrics.get["last_id"] or self._last_id
        self.may_resume |= metrics.get["paused"] > 0

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(_LOG_SCHEMA).parquet(
            path, recursiveFileLookup=True
        )


def _filter_pending_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    return requests.join(
        responses.select("request_key").distinct(), "request_key", "left_anti"
    )


def _split_into_batches(pending: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split requests into ``num_batches`` batches, staged so that each batch reads only its own partition."""
    if num_batches <= 1:
        yield pending
        return
    with_batch_id = pending.withColumn(
        "wave", pmod(F.hash("request_key"), lit(num_batches))
    )
    staged = stage(with_batch_id.repartition("wave"), partition_by="wave")
    for batch_id in range(num_batches):
        yield staged.filter(col("wave") == batch_id).drop("wave")
