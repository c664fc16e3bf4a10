"""Reports on trial results deadlines and reconciliation between protocol and registry data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    sequence,
    sort_array,
    struct,
    trunc,
    when,
)

from studyloom.feeds.protocols import LOOKBACK_YEARS, NAME_PARTS
from studyloom.functions.dates import (
    a_year_after,
    day,
    iso_date,
    iso_period_end,
    us_date,
)
from studyloom.functions.identifiers import is_placeholder, is_registry_number
from studyloom.functions.text import ascii_lower
from studyloom.operators.relational import lookup_join, union_all
from studyloom.plans import inputs
from studyloom.plans.compliance_counts import (
    PROTOCOL_COLUMNS,
    is_interventional,
    requires_results,
)
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings

REMINDER_DAYS = 90


def _first_results(registry: DataFrame) -> DataFrame:
    """Return the row count and earliest results submission date for each registry number."""
    return registry.groupBy(col("nctId").alias("nct_number")).agg(
        count("*").alias("registry_rows"),
        F.min(iso_date("resultsFirstSubmitDate")).alias("results_date"),
    )


def with_reporting_status(
    protocols: DataFrame, registry: DataFrame, today: Column
) -> DataFrame:
    """Add ``registry_rows``, ``deadline``, ``results_date`` and ``standing`` (reporting status) to each protocol."""
    deadline = col("deadline")
    results_date = col("results_date")
    reporting_status = (
        when(isnull("registry_rows"), "unregistered")
        .when(deadline.isNull(), "no_deadline")
        .when(results_date <= deadline, "on_time")
        .when(results_date > deadline, "late")
        .when(deadline < today, "overdue")
        .otherwise("pending")
    )
    joined = lookup_join(protocols, _first_results(registry), "nct_number")
    with_deadline = joined.withColumn(
        "deadline", a_year_after(us_date("primary_completion_date"))
    )
    return with_deadline.withColumn("standing", reporting_status)


def get_trial_reporting_status(run: Run, *columns: str) -> DataFrame:
    """Return the output of :func:`results_reporting_status` with additional protocol ``columns``."""
    protocols, registry = inputs.protocol_and_registry_rows(
        run, *PROTOCOL_COLUMNS, *columns
    )
    trials = with_reporting_status(
        protocols.filter(is_interventional() & requires_results()), registry, run.today
    )
    delay = datediff(coalesce("results_date", run.today), "deadline")
    days_late = when(col("standing").isin("late", "overdue"), delay)
    return trials.withColumns(
        {"ic": col("accrual_inst"), "days_late": days_late}
    ).select(
        "protocol_number",
        "ic",
        "nct_number",
        "deadline",
        "results_date",
        "standing",
        "days_late",
        *columns,
    )


def trials_with_deadline(run: Run, *columns: str) -> DataFrame:
    """Return registered trials with a known deadline."""
    return get_trial_reporting_status(run, *columns).filter(
        ~col("standing").isin("unregistered", "no_deadline")
    )


def results_reporting_status(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each non-withdrawn trial submitted results within a year of primary completion.

    ``standing`` is ``unregistered`` or ``no_deadline`` if this cannot be determined, ``on_time`` or ``late`` if results
    were submitted, and ``overdue`` or ``pending`` otherwise. ``days_late`` is measured from the deadline to the
    submission date, or to the run date if there is no submission.
    """
    return get_trial_reporting_status(Run(spark, source, settings))


def results_backlog_by_month(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count due and overdue results per institute at the start of each month in the five reporting years.

    A trial is due if its deadline is before the start of the month, and stays overdue until the month after its
    results are submitted. ``overdue_change`` is the month-over-month difference.
    """
    run = Run(spark, source, settings)
    first_month = day(date(run.settings.as_of.year - LOOKBACK_YEARS + 1, 1, 1))
    months = sequence(first_month, run.today, expr("INTERVAL 1 MONTH"))
    # Pre-aggregate by due month and reported month before exploding the calendar.
    # Months before the reporting period are equivalent, so they share one bucket.
    due_in, reported_in = (
        when(col(name) < first_month, add_months(first_month, -1)).otherwise(
            trunc(name, "month")
        )
        for name in ("deadline", "results_date")
    )
    cohorts = (
        trials_with_deadline(run)
        .groupBy("ic", due_in.alias("due_in"), reported_in.alias("reported_in"))
        .count()
    )
    is_due = col("due_in") < col("month_start")
    is_unreported = isnull("reported_in") | (col("reported_in") >= col("month_start"))
    previous_overdue_count = lag("overdue_count").over(
        Window.partitionBy("ic").orderBy("month_start")
    )
    return (
        cohorts.withColumn("month_start", explode(months))
        .groupBy("ic", "month_start")
        .agg(
            F.sum(when(is_due, col("count")).otherwise(0)).alias("due_count"),
            F.sum(when(is_due & is_unreported, col("count")).otherwise(0)).alias(
                "overdue_count"
            ),
        )
        .withColumn("overdue_change", col("overdue_count") - previous_overdue_count)
    )


def results_reminders(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each principal investigator's trials with results overdue or due within 90 days.

    Returns one row per investigator name for mailing. ``protocol_numbers`` is a comma-separated list ordered by
    deadline. Its length is unbounded, so one row per name and trial is also published as ``results_reminder_items``.
    """
    run = Run(spark, source, settings)
    is_overdue = col("standing") == "overdue"
    is_due_soon = (col("standing") == "pending") & (
        col("deadline") <= date_add(run.today, REMINDER_DAYS)
    )
    trials = get_trial_reporting_status(run, "pis").filter(is_overdue | is_due_soon)
    reminder_items = trials.select(
        inline("pis"), "protocol_number", "deadline", "standing"
    )
    trials = run.warehouse.publish("results_reminder_items", reminder_items)
    # Sort and concatenate protocol numbers per deadline first, so the final aggregation collects one string per day.
    per_deadline = trials.groupBy(*NAME_PARTS, "deadline").agg(
        count_if(is_overdue).alias("overdue"),
        count_if(~is_overdue).alias("due_soon"),
        array_join(sort_array(collect_list("protocol_number")), ",").alias("numbers"),
    )
    sorted_by_deadline = sort_array(collect_list(struct("deadline", "numbers")))
    return per_deadline.groupBy(*NAME_PARTS).agg(
        F.sum("overdue").alias("overdue"),
        F.sum("due_soon").alias("due_soon"),
        F.min("deadline").alias("first_deadline"),
        array_join(sorted_by_deadline["numbers"], ",").alias("protocol_numbers"),
    )


def results_flag_reconciliation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return protocols whose "results published" flag contradicts the registry.

    ``issue`` is ``claimed_not_found`` if the flag is yes but the registry has no results date, and
    ``found_not_claimed`` in the opposite case. Protocols without a registry entry are excluded.
    """
    run = Run(spark, source, settings)
    flag_column = "resultsPublishedCTGov"
    registry = inputs.registry_rows(run, inputs.protocol_rows(run, "nct_number"))
    protocols = inputs.protocol_rows(run, "nct_number", flag_column, extended=True)
    is_flagged_published = ascii_lower(flag_column).eqNullSafe("yes")
    issue = when(is_flagged_published, "claimed_not_found").otherwise(
        "found_not_claimed"
    )
    return (
        lookup_join(protocols, _first_results(registry), "nct_number", "inner")
        .filter(is_flagged_published != isnotnull("results_date"))
        .select(
            "protocol_number",
            "nct_number",
            flag_column,
            "results_date",
            issue.alias("issue"),
        )
    )


def completion_date_mismatches(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return protocols whose primary completion date is outside the day, month or year recorded in the registry.

    ``gap_days`` is measured from the nearest boundary of that period and is negative if the protocol's date is
    earlier.
    """
    protocols, registry = inputs.protocol_and_registry_rows(
        Run(spark, source, settings), "primary_completion_date"
    )
    protocol_dates = protocols.withColumn(
        "protocol_date", us_date("primary_completion_date")
    )
    periods = (
        registry.select("nctId", "primaryCompletionDate")
        .toDF("nct_number", "registry_text")
        .distinct()
    )
    start = iso_date("registry_text")
    end = iso_period_end("registry_text")
    nearest_boundary = when(col("protocol_date") < start, start).when(
        col("protocol_date") > end, end
    )
    return (
        lookup_join(protocol_dates, periods, "nct_number", "inner")
        .select("protocol_number", "nct_number", "protocol_date", "registry_text")
        .withColumn("gap_days", datediff("protocol_date", nearest_boundary))
        .filter("gap_days IS NOT NULL")
    )


def registration_gaps(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return protocols without a valid one-to-one registry match, which the main report omits or double-counts.

    ``problem`` is the first that applies: ``no_number``, ``malformed``, ``not_loaded`` (missing from the registry
    table), ``shared`` (used by another protocol) or ``repeated`` (duplicated in the registry table).
    """
    protocols, registry = inputs.protocol_and_registry_rows(
        Run(spark, source, settings), "accrual_inst"
    )
    references = union_all(
        [protocols, registry.select(col("nctId").alias("nct_number"), "nctId")]
    )
    reference_counts = references.groupBy("nct_number").agg(
        count("protocol_number").alias("protocols"),
        count("nctId").alias("registry_rows"),
    )
    nct_number = col("nct_number")
    problem = (
        when(is_placeholder(nct_number), "no_number")
        .when(~is_registry_number(nct_number), "malformed")
        .when(col("registry_rows") == 0, "not_loaded")
        .when(col("protocols") > 1, "shared")
        .when(col("registry_rows") > 1, "repeated")
    )
    return (
        lookup_join(protocols, reference_counts, "nct_number")
        .select(
            "protocol_number",
            col("accrual_inst").alias("ic"),
            "nct_number",
            problem.alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )
