"""Definitions of the eight counts in the compliance report.

The column names are preserved for downstream consumers, although several are misleading. Let *due* be the
protocol's primary completion date, and *first*, *last* and *rdue* the registry's first submission, last
update and primary completion dates. An interventional study counts towards

- ``protocol_count``: always;
- ``require_results_protocol_count``: unless it is withdrawn;
- ``completed_protocol_count``: if *due* has passed;

and, once *due* has passed, each of its registry rows counts towards

- ``within_one_year_count``: if *due* is under a year ago and *first* or *last* is over a year after *rdue*;
- ``results_submit_in_time_count1``: if *first* is over a year after *rdue*;
- ``results_overdue_count``: if the raw *first* and *last* strings are both empty;
- ``results_posted_count``: if either string is non-empty;
- ``results_submit_in_time_count``: if *first* or *last* is before *rdue*.

None of these uses the results submission date; see ``results_reporting_status`` for that.

The conditions are SQL strings so that the jobs and the persistent catalog view share one definition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from studyloom.functions.dates import iso_date_sql, us_date_sql
from studyloom.operators.relational import lookup_join, query_dataframes

PROTOCOL_COUNTS = (
    "protocol_count",
    "require_results_protocol_count",
    "completed_protocol_count",
)
REGISTRY_COUNTS = (
    "within_one_year_count",
    "results_submit_in_time_count1",
    "results_overdue_count",
    "results_posted_count",
    "results_submit_in_time_count",
)
COUNTS = (*PROTOCOL_COUNTS, *REGISTRY_COUNTS)
PROTOCOL_COLUMNS = (
    "accrual_inst",
    "study_type",
    "tracker_accrual_status",
    "primary_completion_date",
)

_IS_INTERVENTIONAL = "study_type <=> 'Interventional'"
_REQUIRES_RESULTS = "NOT tracker_accrual_status <=> 'Withdrawn'"

# Count (protocol row, registry row) pairs by multiplying pre-aggregated counts to avoid join fan-out.
_JOINED_COUNT_EXPRS = {
    name: f"{'recent' if name == 'within_one_year_count' else 'completed_protocol_count'} * zeroifnull({name})"
    for name in REGISTRY_COUNTS
}


def is_interventional() -> Column:
    """Return whether a protocol is an interventional trial."""
    return F.expr(_IS_INTERVENTIONAL)


def requires_results() -> Column:
    """Return whether a trial must report results. Trials with a null status are not exempt."""
    return F.expr(_REQUIRES_RESULTS)


def _parse_date_sql(
    column: str, parse: Callable[[str], str], blank_is_earliest: bool
) -> str:
    return (
        f"if({column} = '', DATE '0001-01-01', {parse(column)})"
        if blank_is_earliest
        else parse(column)
    )


def _completion_date_sql(blank_is_earliest: bool) -> str:
    return _parse_date_sql("primary_completion_date", us_date_sql, blank_is_earliest)


def completion_date() -> Column:
    """Parse a protocol's primary completion date, treating a blank as the minimum date to match the report."""
    return F.expr(_completion_date_sql(blank_is_earliest=True))


def has_passed(due_date: Column, now: Column) -> Column:
    """Return whether ``now`` is after midnight at the start of ``due_date``."""
    return now > due_date.cast("timestamp_ntz")


def _protocol_flag_exprs() -> dict[str, str]:
    is_completed = "now > CAST(due AS TIMESTAMP_NTZ)"
    conditions = (
        "true",
        _REQUIRES_RESULTS,
        is_completed,
        f"{is_completed} AND now < CAST(add_months(due, 12) AS TIMESTAMP_NTZ)",
    )
    return {
        name: f"if({condition}, 1L, 0L)"
        for name, condition in zip((*PROTOCOL_COUNTS, "recent"), conditions)
    }


def with_protocol_counts(
    trials: DataFrame, now: Column, times: Column, blank_is_earliest: bool = True
) -> DataFrame:
    """Add the three protocol-only counts and ``recent`` (completed under a year ago), each 0 or ``times``."""
    with_dates = trials.withColumns(
        {"due": F.expr(_completion_date_sql(blank_is_earliest)), "now": now}
    )
    return with_dates.withColumns(
        {name: F.expr(flag) * times for name, flag in _protocol_flag_exprs().items()}
    ).drop("due", "now")


def _registry_totals_sql(blank_is_earliest: bool) -> str:
    """Build SQL that counts ``registry_table`` rows per NCT number, in total and for each condition."""
    date_columns = {
        "first_day": "firstSubmitDate",
        "last_day": "lastUpdateSubmitDate",
        "rdue": "primaryCompletionDate",
    }
    date_exprs = (
        f"{_parse_date_sql(column, iso_date_sql, blank_is_earliest)} AS {alias}"
        for alias, column in date_columns.items()
    )
    conditions = (
        "greatest(first_day, last_day) > add_months(rdue, 12)",
        "first_day > add_months(rdue, 12)",
        "firstSubmitDate = '' AND lastUpdateSubmitDate = ''",
        "firstSubmitDate != '' OR lastUpdateSubmitDate != ''",
        "least(first_day, last_day) < rdue",
    )
    count_exprs = (
        f"count_if({condition}) AS {name}"
        for name, condition in zip(REGISTRY_COUNTS, conditions)
    )
    return f"""
        SELECT nctId AS nct_number, count(*) AS registry_rows, {", ".join(count_exprs)}
        FROM (SELECT *, {", ".join(date_exprs)} FROM registry_table)
        GROUP BY nctId
    """


def with_registry_counts(
    protocol_counts: DataFrame, registry: DataFrame, blank_is_earliest: bool = True
) -> DataFrame:
    """Add ``registry_rows`` and the five registry counts to the result of :func:`with_protocol_counts`."""
    joined = lookup_join(
        protocol_counts,
        query_dataframes(
            _registry_totals_sql(blank_is_earliest), registry_table=registry
        ),
        "nct_number",
    )
    pair_counts = {name: F.expr(expr) for name, expr in _JOINED_COUNT_EXPRS.items()}
    return joined.withColumns(
        {"registry_rows": zeroifnull("registry_rows"), **pair_counts}
    )


def summary_query(blank_is_earliest: bool = True) -> str:
    """Build the report SQL over ``protocol_table``, ``registry_table`` and ``report_clock`` (one row with ``now``).

    The query returns one row per institute in ascending order and counts every protocol table row. Blank dates are
    treated as the minimum date, or as null if ``blank_is_earliest=False``. All counts except ``protocol_count`` are
    null when they are zero or the institute is null.
    """
    flag_exprs = (
        f"sum({flag}) AS {name}" for name, flag in _protocol_flag_exprs().items()
    )
    total_exprs = (
        f"if(ic IS NULL, NULL, nullifzero(sum({_JOINED_COUNT_EXPRS.get(name, name)}))) AS {name}"
        for name in COUNTS[1:]
    )
    return f"""
        SELECT ic, sum(protocol_count) AS protocol_count, {", ".join(total_exprs)}
        FROM (
            SELECT accrual_inst AS ic, nct_number, {", ".join(flag_exprs)}
            FROM (SELECT *, {_completion_date_sql(blank_is_earliest)} AS due, (SELECT now FROM report_clock) AS now FROM protocol_table)
            WHERE {_IS_INTERVENTIONAL}
            GROUP BY accrual_inst, nct_number
        ) AS trials
        LEFT JOIN ({_registry_totals_sql(blank_is_earliest)}) AS entries USING (nct_number)
        GROUP BY ic
        ORDER BY ic NULLS LAST
    """


def create_report_clock(spark: SparkSession, now: Column) -> DataFrame:
    """Create the single-row ``report_clock`` DataFrame containing ``now``."""
    return spark.sql("SELECT 1").select(now.alias("now"))


def summarize(
    protocol_table: DataFrame,
    registry: DataFrame,
    now: Column,
    blank_is_earliest: bool = True,
) -> DataFrame:
    """Run :func:`summary_query` against the given tables as of ``now``."""
    tables = {"protocol_table": protocol_table, "registry_table": registry}
    return query_dataframes(
        summary_query(blank_is_earliest),
        **tables,
        report_clock=create_report_clock(registry.sparkSession, now),
    )
