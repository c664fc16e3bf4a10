"""Build the denormalized study master table used by dashboards."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    nullif,
    size,
    when,
    zeroifnull,
)

from studyloom.functions.dates import iso_date
from studyloom.functions.identifiers import digits_only
from studyloom.operators.relational import lookup_join, union_all
from studyloom.operators.staging import stage
from studyloom.plans import inputs, loads, nightly, research, results
from studyloom.plans.compliance_counts import (
    PROTOCOL_COLUMNS,
    is_interventional,
    requires_results,
)
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings

_SOURCE_TABLES = (
    "protocol_table",
    "registry_table",
    "irb_study_table",
    "review_table",
    "protocol_catalog_table",
    "oversight_table",
    "publication_table",
    "report_table",
)
_PASSTHROUGH_COLUMNS = (
    "protocol_title",
    "accrual_inst",
    "tracker_accrual_status",
    "currentEnrollment",
)


def study_master_table(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish one row per protocol with its registry, IRB, review, sponsor, monitoring and publication data.

    Reads the published tables, which are loaded first unless ``reuse_published`` is set. Protocol number formats
    differ between systems, so the join key is the number's digits; ``ambiguous`` flags protocols that share a key.
    Each feed is aggregated to one row per key before the join.
    """
    run = Run(spark, source, settings)
    if not settings.reuse_published:
        nightly.load_tables(run, _SOURCE_TABLES)
    run = replace(
        run,
        settings=replace(run.settings, target=run.warehouse.root, reuse_published=True),
    )
    read = run.warehouse.read

    protocols = inputs.protocol_rows(
        run,
        *dict.fromkeys(
            [*_PASSTHROUGH_COLUMNS, *PROTOCOL_COLUMNS, "nct_number", "z_number", "pis"]
        ),
    )
    protocols = stage(
        protocols.withColumns(
            {
                "digits": digits_only("protocol_number"),
                "project": research.own_project(),
            }
        )
    )
    joined = results.with_reporting_status(protocols, read("registry_table"), run.today)
    joined = lookup_join(
        joined,
        research.project_output(read("report_table"), read("publication_table")),
        "project",
    )
    rows = lookup_join(
        joined, _aggregate_by_digit_key(run, protocols), "digits"
    ).select(
        "protocol_number",
        *_PASSTHROUGH_COLUMNS,
        size("pis").cast("bigint").alias("pi_count"),
        isnotnull("registry_rows").alias("registered"),
        when(is_interventional() & requires_results(), col("standing")).alias(
            "standing"
        ),
        zeroifnull("papers").alias("papers"),
        "irb_expires_on",
        zeroifnull("reviews").alias("reviews"),
        "last_review_on",
        "sponsor",
        "next_visit_on",
        (zeroifnull("protocols") > 1).alias("ambiguous"),
    )
    return loads.replace_table(run, "study_master_table", rows)


def _aggregate_by_digit_key(run: Run, protocols: DataFrame) -> DataFrame:
    """Summarize IRB, review, catalog and oversight data and count protocols per ``digits`` key in one aggregation."""
    read, blank = run.warehouse.read, lit("")
    projections = {
        ("irb_study_table", "parentStudyID"): [
            iso_date("dateExpiration").alias("irb_expires_on")
        ],
        ("review_table", "parentStudyID"): [
            nullif("ID", blank).alias("review"),
            iso_date("dateApproved").alias("last_review_on"),
        ],
        ("protocol_catalog_table", "formattedProtocolNumber"): [
            nullif("sponsor", blank).alias("sponsor")
        ],
        ("oversight_table", "protocol_number"): [
            iso_date("next_imv").alias("next_visit_on")
        ],
    }
    source_dfs = [
        read(table).select(digits_only(key).alias("digits"), *cols)
        for (table, key), cols in projections.items()
    ]
    return (
        union_all([protocols.select("digits", "protocol_number"), *source_dfs])
        .filter("digits != ''")
        .groupBy("digits")
        .agg(
            count("protocol_number").alias("protocols"),
            count_distinct("review").alias("reviews"),
            F.min("sponsor").alias("sponsor"),
            *[
                F.max(name).alias(name)
                for name in ("irb_expires_on", "last_review_on", "next_visit_on")
            ],
        )
    )
