"""Check that studies are registered on time and their public registry entries are kept up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnull, when

from studyloom.feeds import protocols, registry
from studyloom.feeds.responses import get_latest_calls
from studyloom.functions.dates import a_year_after, iso_date, iso_period_end, us_date
from studyloom.functions.identifiers import is_registry_number
from studyloom.operators.relational import lookup_join
from studyloom.plans import inputs
from studyloom.plans.compliance_counts import is_interventional
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings


def registration_timeliness(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    grace_days: int = 21,
) -> DataFrame:
    """Classify each trial that has enrolled a participant by its registration date relative to first enrollment.

    ``standing`` is ``prospective``, ``in_time`` (within ``grace_days``) or ``late``. It is ``unregistered`` if there
    is no registry entry, and ``no_date`` if the entry has no valid first submission date.
    """
    run = Run(spark, source, settings)
    protocol_rows, registry_rows = inputs.protocol_and_registry_rows(
        run, "accrual_inst", "study_type", "date_first_part_enrolled"
    )
    trials = protocol_rows.withColumns(
        {"ic": col("accrual_inst"), "enrolled_on": us_date("date_first_part_enrolled")}
    )
    registrations = registry_rows.groupBy(col("nctId").alias("nct_number")).agg(
        count("*").alias("entries"),
        F.min(iso_date("firstSubmitDate")).alias("registered_on"),
    )
    days_after = datediff("registered_on", "enrolled_on")
    registration_status = (
        when(isnull("entries"), "unregistered")
        .when(days_after.isNull(), "no_date")
        .when(days_after <= 0, "prospective")
        .when(days_after <= grace_days, "in_time")
        .otherwise("late")
    )
    return (
        lookup_join(
            trials.filter(is_interventional() & (col("enrolled_on") <= run.today)),
            registrations,
            "nct_number",
        )
        .withColumns({"days_after": days_after, "standing": registration_status})
        .select(
            "protocol_number",
            "ic",
            "nct_number",
            "enrolled_on",
            "registered_on",
            "days_after",
            "standing",
        )
    )


def registry_update_lapses(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ongoing studies whose registry entry has not been updated for more than a year.

    Partial update dates (year or year-month) resolve to the last day of that period.
    """
    run = Run(spark, source, settings)
    status = "tracker_accrual_status"
    protocol_rows, registry_rows = inputs.protocol_and_registry_rows(
        run, "accrual_inst", status
    )
    updates = registry_rows.groupBy(col("nctId").alias("nct_number")).agg(
        F.max(iso_period_end("lastUpdateSubmitDate")).alias("updated_on")
    )
    return (
        lookup_join(
            protocol_rows.filter(col(status).isin(*protocols.RUNNING_STATUSES)),
            updates,
            "nct_number",
            "inner",
        )
        .select(
            "protocol_number",
            col("accrual_inst").alias("ic"),
            "nct_number",
            status,
            "updated_on",
        )
        .withColumn("days_overdue", datediff(run.today, a_year_after("updated_on")))
        .filter("days_overdue > 0")
    )


def recruiting_conflicts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return studies that are recruiting in the registry but not open in the protocol system, or vice versa.

    Patients search the registry for studies, so either mismatch misleads them. Studies with a blank or unknown
    status in the protocol system, or whose latest lookup failed, are excluded.
    """
    run = Run(spark, source, settings)
    status = col("tracker_accrual_status")
    registry_statuses = registry.LOOKUP_FEED.usable(
        get_latest_calls(run.landed("registry_studies"))
    ).select(
        col("request_key").alias("nct_number"),
        registry.overall_status(col("doc")).alias("registry_status"),
    )
    studies = inputs.protocol_rows(
        run, "accrual_inst", "nct_number", "tracker_accrual_status"
    ).filter(
        is_registry_number(col("nct_number"))
        & status.isin(*protocols.RUNNING_STATUSES, *protocols.ENDED_STATUSES)
    )
    is_open = protocols.is_open()
    is_recruiting = col("registry_status") == registry.RECRUITING
    return (
        lookup_join(
            studies,
            registry_statuses.filter("registry_status != ''"),
            "nct_number",
            "inner",
        )
        .filter(is_open != is_recruiting)
        .select(
            "protocol_number",
            col("accrual_inst").alias("ic"),
            "nct_number",
            status,
            "registry_status",
        )
        .withColumn(
            "issue",
            when(is_open, "open_not_advertised").otherwise("advertised_not_open"),
        )
    )
