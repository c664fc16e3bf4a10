"""Reports on IRB submissions, which can be heavily skewed toward a single study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lag,
    struct,
    when,
)

from studyloom.feeds import irb, protocols
from studyloom.functions.identifiers import study_digits
from studyloom.operators.ordering import with_row_id
from studyloom.operators.relational import union_all
from studyloom.operators.sequences import as_of_join
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings


def ordered_row_ids(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign deterministic, gapless row IDs to all submissions in business-key order.

    Rows are ordered by study, submission time, ID, type and landing time, with nulls last. Duplicate rows are kept
    and get consecutive IDs.
    """
    order = (
        "parent_study_id",
        "submitted_at",
        "submission_id",
        "submission_type",
        "landed_at",
    )
    return with_row_id(
        Run(spark, source, settings).landed("irb_submissions"),
        order=[*map(asc_nulls_last, order)],
    )


def _distinct_submissions(run: Run) -> DataFrame:
    return run.landed("irb_submissions").drop("landed_at").distinct()


def submission_activity(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each study's IRB submissions by type and find the longest gap between consecutive submissions.

    Re-ingested submissions are deduplicated. ``longest_gap_days`` is in calendar days and is null unless at least two
    submissions have a timestamp.
    """
    known_types = {
        "initial_studies": irb.INITIAL_STUDY,
        "modifications": irb.MODIFICATION,
        "continuing_reviews": irb.CONTINUING_REVIEW,
        "reportable_events": irb.REPORTABLE_EVENT,
    }
    submission_type = col("submission_type")
    count_exprs = {
        "submissions": count("*"),
        **{
            name: count_if(submission_type == value)
            for name, value in known_types.items()
        },
        "other_types": count_if(
            submission_type.isNull() | ~submission_type.isin(*known_types.values())
        ),
    }
    # Pre-aggregate to one row per study and day to keep window partitions small, even for skewed studies.
    daily_activity = (
        _distinct_submissions(Run(spark, source, settings))
        .filter("parent_study_id != ''")
        .groupBy("parent_study_id", col("submitted_at").cast("date").alias("day"))
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.min("submitted_at").alias("first_at"),
            F.max("submitted_at").alias("last_at"),
        )
    )
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy("parent_study_id").orderBy("day"))
    )
    same_day_gap = when(isnotnull("day") & (col("submissions") > 1), 0)
    return (
        daily_activity.withColumn("gap", coalesce(gap_days, same_day_gap))
        .groupBy("parent_study_id")
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def submission_status_as_of(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each IRB submission to the protocol feed's latest accrual status as of the submission time.

    The join key is the digits of the study ID and protocol number. ``known_at`` is when the status was fetched, with
    no lookback limit. The added columns are null if no status was available yet.
    """
    run = Run(spark, source, settings)
    status = "tracker_accrual_status"
    submissions = _distinct_submissions(run)
    details = run.landed("protocol_details")
    response = struct(
        "response_id", "protocol_number", col("fetched_at").alias("known_at"), status
    )
    join_keys = study_digits("protocol_number").alias("digits"), col(
        "fetched_at"
    ).alias("submitted_at")
    status_history = (
        protocols.get_found_calls(details, [status])
        .groupBy(*join_keys)
        .agg(F.max(response).alias("call"))
    )
    # Most submissions predate the feed's first response, so they can skip the sort in the as-of join.
    is_recent = (
        col("submitted_at") >= details.select(F.min("fetched_at")).scalar()
    ).eqNullSafe(True)
    recent_submissions = submissions.filter(is_recent).withColumn(
        "digits", study_digits("parent_study_id")
    )
    joined = as_of_join(
        recent_submissions, status_history, "digits", "submitted_at", "call"
    ).select(
        *submissions.columns, "call.protocol_number", "call.known_at", f"call.{status}"
    )
    return union_all([joined, submissions.filter(~is_recent)])
