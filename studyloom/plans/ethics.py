"""Reports on ethics (IRB) and scientific review: approvals, due dates and turnaround times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, when, year

from studyloom.feeds import protocols
from studyloom.functions.dates import iso_date
from studyloom.functions.identifiers import study_digits
from studyloom.functions.text import ascii_lower
from studyloom.operators.relational import lookup_join, union_all
from studyloom.plans import inputs
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings

WARNING_DAYS = 90


def _open_protocols(run: Run) -> DataFrame:
    """Return open protocols with their institute and ``digits``, the join key for IRB and review records."""
    df = inputs.protocol_rows(run, "accrual_inst", "tracker_accrual_status").filter(
        protocols.is_open()
    )
    return df.withColumns(
        {"ic": col("accrual_inst"), "digits": study_digits("protocol_number")}
    )


def irb_approval_lapses(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find open protocols whose IRB approval is missing, has expired or expires within 90 days.

    Protocols are joined to IRB records on the digits of the protocol number, using the latest expiration date.
    ``finding`` is ``no_record``, ``no_date``, ``expired`` or ``expiring``.
    """
    run = Run(spark, source, settings)
    approvals = (
        inputs.irb_rows(run, "dateExpiration")
        .groupBy(col("simplifiedParentStudyID").alias("digits"))
        .agg(
            count("*").alias("records"),
            F.max(iso_date("dateExpiration")).alias("expires_on"),
        )
    )
    days_left = datediff("expires_on", run.today)
    finding = (
        when(isnull("records"), "no_record")
        .when(days_left.isNull(), "no_date")
        .when(days_left < 0, "expired")
        .when(days_left <= WARNING_DAYS, "expiring")
    )
    return (
        lookup_join(_open_protocols(run), approvals, "digits")
        .withColumns({"finding": finding, "days_left": days_left})
        .filter("finding IS NOT NULL")
        .select("protocol_number", "ic", "finding", "expires_on", "days_left")
    )


def review_coverage_gaps(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find open protocols that have no scientific review, or only unapproved ones."""
    run = Run(spark, source, settings)
    review_counts = (
        inputs.review_rows(run, "parentStudyID", "state")
        .groupBy(study_digits("parentStudyID").alias("digits"))
        .agg(
            count("*").alias("reviews"),
            count_if(ascii_lower("state") == "approved").alias("approved"),
        )
    )
    return (
        lookup_join(_open_protocols(run), review_counts, "digits")
        .fillna(0, ["reviews", "approved"])
        .filter("approved = 0")
        .withColumn(
            "finding", when(col("reviews") == 0, "no_review").otherwise("not_approved")
        )
        .select("protocol_number", "ic", "finding", "reviews")
    )


def study_due_calendar(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine each study's IRB, scientific review and monitoring due dates into one calendar.

    Returns the latest due date per study and ``duty``. The three systems format study IDs differently, so only the
    digits are used as the key. ``days_left`` is negative once the date has passed.
    """
    run = Run(spark, source, settings)

    def unpivot_due_dates(
        df: DataFrame, id_column: str, **date_columns: str
    ) -> DataFrame:
        date_exprs = [
            iso_date(column).alias(alias) for alias, column in date_columns.items()
        ]
        due_dates = df.select(
            study_digits(id_column).alias("study_digits"), *date_exprs
        )
        return due_dates.unpivot("study_digits", None, "duty", "due_on")

    reviews = inputs.review_rows(
        run, "parentStudyID", "annualDueDate", "quadrennialDueDate"
    )
    calendar = union_all(
        [
            unpivot_due_dates(
                inputs.irb_rows(run, "dateExpiration"),
                "parentStudyID",
                irb_expiry="dateExpiration",
            ),
            unpivot_due_dates(
                reviews,
                "parentStudyID",
                annual_review="annualDueDate",
                quadrennial_review="quadrennialDueDate",
            ),
            unpivot_due_dates(
                inputs.oversight_rows(run),
                "protocol_number",
                safety_committee="upcoming_dsmc_date",
                monitoring_visit="next_imv",
                quality_check="next_iqc",
            ),
        ]
    )
    latest_due_dates = (
        calendar.groupBy("study_digits", "duty")
        .agg(F.max("due_on").alias("due_on"))
        .dropna()
    )
    return latest_due_dates.withColumn("days_left", datediff("due_on", run.today))


def review_turnaround(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize days from submission to approval of scientific reviews, by type, expedited flag and approval year.

    The median and 90th percentile are exact. They are computed from a histogram of days, which stays small.
    """
    group_columns = "submissionType", "expedited", "approval_year"
    approval_date = iso_date("dateApproved")
    histogram = (
        inputs.distinct_review_details(Run(spark, source, settings))
        .groupBy(
            "submissionType",
            (col("srExpeditedReviewSubmittedDate") != "")
            .eqNullSafe(True)
            .alias("expedited"),
            year(approval_date).alias("approval_year"),
            datediff(approval_date, iso_date("srSubmittedDate")).alias("days"),
        )
        .count()
        .filter("days >= 0")
    )
    window = Window.partitionBy(*group_columns)
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("count").over(window.orderBy("days")),
            "total": F.sum("count").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("total") * percent, col("days")))

    return cumulative_counts.groupBy(*group_columns).agg(
        F.sum("count").alias("reviews"),
        (F.sum(col("days") * col("count")) / F.sum("count")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )
