"""Data quality gate that blocks loads with excessive data loss relative to the published table."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from fractions import Fraction
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from studyloom.feeds import irb, protocols, reviews
from studyloom.functions.dates import timestamp_ntz_literal
from studyloom.operators.relational import union_all
from studyloom.operators.staging import stage_and_count
from studyloom.plans import loads
from studyloom.plans.nightly import LOADS
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings
from studyloom.sinks.warehouse import Warehouse

CANDIDATE_FOLDER = "candidates"

# Maps each gated table to its source response log.
GATED_TABLES = {
    "protocol_table": "protocol_details",
    "registry_bulk_table": "registry_pages",
    "irb_study_table": "irb_details",
    "review_table": "review_lists",
}


def validate_and_publish(
    run: Run,
    table: str,
    name: str,
    allowed_loss: float = 0.1,
    last_checks: DataFrame | None = None,
) -> DataFrame:
    """Load ``table`` into a staging warehouse, publish it only if every column passes, and return the check results.

    A column fails if its count of non-null, non-empty values drops by more than the ``allowed_loss`` fraction. The
    candidate and its rejected records are retained under ``<target>/candidates/<name>`` either way. Pass the results
    for the table's previous candidate as ``last_checks`` to avoid rescanning the published table.
    """
    # Use a separate session and disable external sinks so that loading the candidate does not affect readers.
    staging_settings = replace(
        run.settings, reporting_database=None, catalog_schema=None
    )
    staging_warehouse = Warehouse(
        run.spark.newSession(), run.warehouse.path(CANDIDATE_FOLDER, name)
    )
    LOADS[table](replace(run, settings=staging_settings, warehouse=staging_warehouse))
    candidate = run.warehouse.read_versions(staging_warehouse.current(table).path)

    if last_checks is None:
        published = (
            run.warehouse.read(table)
            if run.warehouse.current(table)
            else candidate.limit(0)
        )
        old_counts = _filled(table, published, "old_filled")
    else:
        old_counts = _get_published_counts(last_checks)
    counts = union_all([old_counts, _filled(table, candidate, "new_filled")])
    old_filled, new_filled = (
        zeroifnull(F.sum(side)) for side in ("old_filled", "new_filled")
    )
    min_retained_ratio = 1 - Fraction(str(allowed_loss))
    passed = (
        new_filled * min_retained_ratio.denominator
        >= old_filled * min_retained_ratio.numerator
    )
    checks = counts.groupBy("column_name").agg(
        old_filled.alias("old_filled"),
        new_filled.alias("new_filled"),
        passed.alias("passed"),
    )
    checks, failure_count = stage_and_count(checks, ~col("passed"))
    if not failure_count:
        loads.replace_table(run, table, candidate)
    return checks.select(
        lit(name).alias("candidate"),
        lit(table).alias("table_name"),
        "*",
        lit(not failure_count).alias("published"),
    )


def _filled(table: str, rows: DataFrame, side: str) -> DataFrame:
    """Count non-null, non-empty values, one row per column. Row IDs, load timestamps and sparse fields are skipped."""
    if table == "irb_study_table":
        rows = irb.with_text_category(rows)
    columns = (
        reviews.FIELDS
        if table == "review_table"
        else rows.drop("id", "row_id", "TimeStamp").columns
    )
    counts = rows.selectExpr(
        [f"count_if(string(`{name}`) != '') AS `{name}`" for name in columns]
    )
    return counts.unpivot([], None, "column_name", side)


def _get_published_counts(checks: DataFrame) -> DataFrame:
    """Derive the published table's counts from check results, excluding columns that a published load dropped."""
    retained_checks = checks.filter("NOT published OR new_filled > 0")
    return retained_checks.selectExpr(
        "column_name", "if(published, new_filled, old_filled) AS old_filled"
    )


@contextmanager
def _cache_shared_keys(run: Run, tables: Collection[str]) -> Iterator[None]:
    """Cache the lookup keys shared by loads of these tables, so they are computed only once within the context.

    Spark substitutes the cached keys for the matching subplan in each load. They are persisted to disk because they
    grow with the data.
    """
    shared_keys = []
    if "protocol_table" in tables:
        shared_keys.append(
            protocols.listed_keys(run.landed("protocol_lists"), run.settings.as_of)
        )
    if "irb_study_table" in tables or "review_table" in tables:
        shared_keys.append(irb.study_keys(run.landed("irb_submissions")))
    try:
        for keys in shared_keys:
            keys.persist(StorageLevel.DISK_ONLY)
        yield
    finally:
        for keys in shared_keys:
            keys.unpersist()


def load_quality_gate(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    allowed_loss: float = 0.1,
    tables: Collection[str] = tuple(GATED_TABLES),
    candidates: Mapping[str, datetime] | None = None,
) -> DataFrame:
    """Validate candidate loads in order against the published table, column by column, and publish those that pass.

    ``candidates`` maps each load's name to its minimum ``fetched_at``. By default, ``partial`` reads calls from the
    run's month and then ``full`` reads all calls. A table that has never been published is first bootstrapped, without
    validation, from the calls before that month. Check results are published as ``load_checks``.
    """
    run = Run(spark, source, settings)
    month_start = run.settings.as_of.replace(day=1, hour=0, minute=0, second=0)
    candidates = candidates or {"partial": month_start, "full": datetime.min}

    def apply_gate(table: str) -> DataFrame:
        def with_source_filter(condition: Column) -> Run:
            return run.reading(
                **{
                    GATED_TABLES[table]: run.landed(GATED_TABLES[table]).filter(
                        condition
                    )
                }
            )

        if not run.warehouse.current(table):
            LOADS[table](
                with_source_filter(
                    col("fetched_at") < timestamp_ntz_literal(month_start)
                )
            )
        results, last_checks = [], None
        for name, start_time in candidates.items():
            last_checks = validate_and_publish(
                with_source_filter(
                    col("fetched_at") >= timestamp_ntz_literal(start_time)
                ),
                table,
                name,
                allowed_loss,
                last_checks,
            )
            results.append(last_checks)
        return union_all(results)

    with _cache_shared_keys(run, tables):
        checks = run.side_by_side(*[partial(apply_gate, table) for table in tables])
    return run.warehouse.publish("load_checks", union_all(checks))
