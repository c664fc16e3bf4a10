"""Nightly load of all main tables, resumable after a failure."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from studyloom.operators.relational import union_all
from studyloom.plans import loads
from studyloom.plans.incremental import latest_calls_kept
from studyloom.plans.views import publish_views
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings
from studyloom.sinks.warehouse import Warehouse

JOURNAL = "load_journal"

# A run after this window is the next nightly load, which must not skip tables completed by the failed one.
RESUME_WITHIN = timedelta(hours=12)

# Loaders grouped by feed, in dependency order: the investigator and registry loads read the published protocol table.
# Feeds are independent of each other.
_FEEDS = (
    {
        "protocol_table": loads.load_protocols,
        "investigator_table": loads.load_investigators_from_protocols,
        "registry_table": loads.load_registry,
        "protocol_table_extended": loads.load_extended_protocols,
    },
    {"irb_study_table": loads.load_irb_studies},
    {"oversight_table": loads.load_oversight},
    {"publication_table": loads.load_publications, "report_table": loads.load_reports},
    {
        "review_table": loads.load_reviews,
        "review_detail_table": loads.load_review_details,
    },
    {"registry_bulk_table": loads.load_registry_pages},
    {"protocol_catalog_table": loads.load_catalog},
)
LOADS = {table: loader for feed in _FEEDS for table, loader in feed.items()}

MAIN_TABLES = (
    "protocol_table",
    "investigator_table",
    "registry_table",
    "irb_study_table",
    "oversight_table",
    "publication_table",
    "report_table",
)

# Maps each table to the response logs from which it needs only the latest call per key.
_LATEST_CALL_DEPENDENCIES = {
    "protocol_table": ("protocol_details",),
    "protocol_table_extended": ("protocol_details",),
    "registry_table": ("registry_studies",),
    "registry_bulk_table": ("registry_pages",),
    "irb_study_table": ("irb_details",),
    "review_table": ("review_lists",),
    "review_detail_table": ("review_lists", "review_details"),
    "protocol_catalog_table": ("catalog_batches",),
}


@dataclass(frozen=True)
class LoadAttempt:
    """A single load attempt. The journal stores the load timestamp; table labels record which attempt wrote them."""

    load_no: int
    number: int
    as_of: datetime

    @classmethod
    def begin(cls, warehouse: Warehouse, as_of: datetime) -> LoadAttempt:
        """Resume a recent unfinished load with its original timestamp, or start a new load at ``as_of``."""
        attempt = cls(1, 1, as_of)
        if warehouse.current(JOURNAL):
            (last_entry,) = warehouse.read(JOURNAL).collect()
            resumed = cls(
                last_entry.load_no,
                last_entry.attempt + 1,
                datetime.fromisoformat(last_entry.as_of),
            )
            can_resume = (
                last_entry.state != "finished"
                and abs(as_of - resumed.as_of) <= RESUME_WITHIN
            )
            attempt = resumed if can_resume else cls(last_entry.load_no + 1, 1, as_of)
        attempt.record(warehouse, "started")
        return attempt

    def record(self, warehouse: Warehouse, state: str) -> None:
        """Write the attempt's state to the journal."""
        entry = {
            "load_no": self.load_no,
            "attempt": self.number,
            "as_of": self.as_of.isoformat(),
            "state": state,
        }
        row = warehouse.spark.range(1, numPartitions=1).select(
            [lit(v).alias(name) for name, v in entry.items()]
        )
        warehouse.publish(JOURNAL, row, state)

    @property
    def label(self) -> str:
        """The label applied to table versions written by this attempt."""
        return f"load{self.load_no}.attempt{self.number}"

    def writer_of(self, warehouse: Warehouse, table: str) -> int | None:
        """Return the attempt number that wrote the table's current version, or None if this load did not write it."""
        version = warehouse.current(table)
        load_label, _, attempt_no = (
            version.label.partition(".attempt") if version else ("", "", "")
        )
        return int(attempt_no) if load_label == f"load{self.load_no}" else None


def load_tables(
    run: Run, tables: Collection[str] = MAIN_TABLES, sequential: bool = False
) -> dict[str, int]:
    """Load ``tables`` with a shared timestamp and return the attempt number that wrote each one.

    Tables completed by an earlier attempt of this load are skipped. Feeds load concurrently, and a failure in one
    does not stop the others. With ``sequential``, tables load one at a time and the first failure stops the load.
    """
    if unknown := set(tables) - LOADS.keys():
        raise ValueError(f"Not part of the full load: {', '.join(sorted(unknown))}")
    warehouse = run.warehouse
    attempt = LoadAttempt.begin(warehouse, run.settings.as_of)
    run = run.at(attempt.as_of, attempt.label)

    completed_tables = [
        table for table in tables if attempt.writer_of(warehouse, table)
    ]
    publish_views(run, completed_tables)

    def load_in_order(loaders: Mapping[str, Callable[[Run], DataFrame]]) -> None:
        for table, loader in loaders.items():
            if table in tables and table not in completed_tables:
                loader(run)

    run.side_by_side(
        *[partial(load_in_order, feed) for feed in ([LOADS] if sequential else _FEEDS)]
    )

    rejects = [
        warehouse.read(loads.rejects_table(table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in tables
        if attempt.writer_of(warehouse, loads.rejects_table(table))
    ]
    if rejects:
        warehouse.publish("rejected_responses", union_all(rejects), attempt.label)
    attempt.record(warehouse, "finished")
    return {table: attempt.writer_of(warehouse, table) for table in tables}


def _compute_table_stats(table_name: str, df: DataFrame) -> DataFrame:
    """Return a published table's row count, row ID range and load time (null unless stored as a timestamp)."""
    row_id = df.columns[0]
    has_timestamp = ("TimeStamp", "timestamp_ntz") in df.dtypes
    return df.select(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        F.min(row_id).alias("min_id"),
        F.max(row_id).alias("max_id"),
        (
            F.max("TimeStamp") if has_timestamp else lit(None).cast("timestamp_ntz")
        ).alias("TimeStamp"),
    )


def full_load(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    tables: Collection[str] = MAIN_TABLES,
    keep_latest_calls: bool = False,
) -> DataFrame:
    """Load the protocol, registry, IRB, oversight and publication feeds and return statistics for each table.

    ``tables`` can include any of the twelve tables. They share one load timestamp, their rejected calls go to
    ``rejected_responses``, and the reporting views are recreated. To resume after a failure, rerun against the same
    target within twelve hours.

    With ``keep_latest_calls``, the target also stores a table of the latest call per key. Each load then reads that
    table plus the response bodies landed since the previous load, instead of scanning the full log.
    """
    run = Run(spark, source, settings)
    feeds = sorted(
        {feed for table in tables for feed in _LATEST_CALL_DEPENDENCIES.get(table, ())}
    )
    if keep_latest_calls and feeds:
        latest_calls = run.side_by_side(
            *[partial(latest_calls_kept, run, feed) for feed in feeds]
        )
        run = run.reading(**dict(zip(feeds, latest_calls)))
    return union_all(
        _compute_table_stats(table, run.warehouse.read(table))
        for table in load_tables(run, tables)
    )
