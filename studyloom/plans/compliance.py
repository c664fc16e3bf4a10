"""The compliance report and its drill-downs. See :mod:`studyloom.plans.compliance_counts` for the count definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, grouping, lit, size, when

from studyloom.plans import inputs, loads
from studyloom.plans.compliance_counts import (
    COUNTS,
    PROTOCOL_COLUMNS,
    is_interventional,
    with_protocol_counts,
    with_registry_counts,
)
from studyloom.plans.views import VIEWS, publish_views
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings


def compliance_summary(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize interventional studies' compliance with reporting deadlines, by institute.

    Loads the protocol and registry tables and returns the view over them, evaluated at the run timestamp. A
    protocol is counted once per principal investigator.
    """
    run = Run(spark, source, settings)
    return _reporting_view(
        run, "compliance_summary", reload=not settings.reuse_published
    )


def last_updated_time(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the load timestamp stored in the published registry table, or no rows if the table is empty.

    Does not modify any data unless the table is missing from the warehouse, which triggers a load first.
    """
    return _reporting_view(
        Run(spark, source, settings), "last_updated_time", reload=False
    )


def _reporting_view(run: Run, view_name: str, reload: bool) -> DataFrame:
    if reload or not (
        run.settings.reuse_published
        or all(map(run.warehouse.current, VIEWS[view_name].tables))
    ):
        for table, loader in ("protocol_table", loads.load_protocols), (
            "registry_table",
            loads.load_registry,
        ):
            if reload or not run.warehouse.current(table):
                loader(run)
    else:
        publish_views(run, VIEWS[view_name].tables)
    # Don't resolve the view by name: another job in the same session may have pointed it at its own warehouse.
    return VIEWS[view_name].over(run.warehouse, run.now)


def compliance_study_detail(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each interventional protocol's contribution to the compliance summary counts.

    One row per protocol, with zeros where the summary shows null. The first three metrics count PI rows and the
    other five count (PI row, registry row) pairs, so an institute's rows sum to its summary totals.
    """
    run = Run(spark, source, settings)
    protocols, registry = inputs.protocol_and_registry_rows(
        run, *PROTOCOL_COLUMNS, "pis"
    )
    protocol_counts = with_protocol_counts(
        protocols.filter(is_interventional()), run.now, times=size("pis")
    )
    all_counts = with_registry_counts(protocol_counts, registry)
    return all_counts.select(
        "protocol_number", col("accrual_inst").alias("ic"), "registry_rows", *COUNTS
    )


def compliance_rollup(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up compliance by institute and phase, counting each protocol once and treating blank dates as null.

    ``grain`` is the aggregation level: ``phase``, ``institute`` or ``total``. A protocol is counted if at least
    one of its registry rows qualifies.
    """
    run = Run(spark, source, settings)
    protocols, registry = inputs.protocol_and_registry_rows(
        run, *PROTOCOL_COLUMNS, "research_phase"
    )
    protocol_counts = with_protocol_counts(
        protocols.filter(is_interventional()), run.now, lit(1), blank_is_earliest=False
    )
    all_counts = with_registry_counts(
        protocol_counts, registry, blank_is_earliest=False
    ).withColumnRenamed("accrual_inst", "ic")
    grain = when(grouping("ic") == 1, "total").when(
        grouping("research_phase") == 1, "institute"
    )
    return (
        all_counts.rollup("ic", "research_phase")
        .agg(
            grain.otherwise("phase").alias("grain"),
            *[count_if(col(name) > 0).alias(name) for name in COUNTS],
        )
        .select("grain", "ic", "research_phase", *COUNTS)
    )
