"""Read access to a warehouse from another Spark session, for SQL queries and notebooks."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import SparkSession

from studyloom.functions.dates import timestamp_ntz_literal, utc_now
from studyloom.plans.incremental import (
    current_protocols,
    current_publications,
    merged_registry,
)
from studyloom.plans.views import refresh_views
from studyloom.sinks.warehouse import Warehouse
from studyloom.streaming.feed_health import feed_health
from studyloom.streaming.protocol_streams import status_changes
from studyloom.streaming.registry_streams import (
    live_registry,
    live_registry_rejects,
    registry_followups,
)
from studyloom.streaming.submission_streams import safety_episodes, study_fetch_queue

# Each function reads the merged table of the same name.
_MERGED_TABLES = (
    current_protocols,
    current_publications,
    merged_registry,
    live_registry,
    live_registry_rejects,
    registry_followups,
    status_changes,
    feed_health,
    safety_episodes,
    study_fetch_queue,
)


def attach_views(
    spark: SparkSession, target: str, as_of: datetime | None = None
) -> None:
    """Register temporary views for the current snapshot of every table in ``target``, plus the reporting views.

    If ``as_of`` is omitted, reports use the current time on each query. Call again to pick up later loads and batches.
    """
    warehouse = Warehouse(spark, target)
    refresh_views(
        warehouse,
        warehouse.tables(),
        timestamp_ntz_literal(as_of) if as_of else utc_now(),
    )
    for read_table in _MERGED_TABLES:
        with suppress(FileNotFoundError):
            read_table(warehouse).createOrReplaceTempView(read_table.__name__)
