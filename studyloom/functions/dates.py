"""Date parsing, formatting and run timestamp helpers. All are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    expr,
    format_string,
    hour,
    last_day,
    lit,
    minute,
    month,
    regexp_count,
    regexp_extract,
    regexp_replace,
    rlike,
    substring,
    timestamp_add,
    try_to_date,
    when,
    year,
    zeroifnull,
)

_US_DATE = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
_ISO_DATE = r"\A(?!0000)\d{4}(-\d{1,2}){0,2}\z"
_ISO_TIME = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)

UTC_NOW_SQL = "TIMESTAMP_NTZ '1970-01-01' + unix_micros(current_timestamp()) * INTERVAL '0.000001' SECOND"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the query's current timestamp as a ``timestamp_ntz`` in UTC."""
    return expr(UTC_NOW_SQL)


def day(value: date) -> Column:
    """Create a date literal, truncating a datetime to its date."""
    return lit(date.isoformat(value)).cast("date")


def us_date(text: Column | str) -> Column:
    """Strictly parse a month/day/year date, returning null for other formats and invalid dates."""
    reordered = regexp_replace(text, _US_DATE, "$3-$1-$2")
    return when(rlike(text, lit(_US_DATE)), reordered.try_cast("date"))


def iso_date(text: Column | str) -> Column:
    """Strictly parse a year[-month[-day]] date, returning null if invalid. Missing parts default to 1."""
    return when(rlike(text, lit(_ISO_DATE)), try_to_date(text))


def us_date_sql(text: str) -> str:
    """Return the SQL equivalent of :func:`us_date` for use in view definitions."""
    return f"if({text} RLIKE r'{_US_DATE}', try_cast(regexp_replace({text}, r'{_US_DATE}', '$3-$1-$2') AS DATE), NULL)"


def iso_date_sql(text: str) -> str:
    """Return the SQL equivalent of :func:`iso_date` for use in view definitions."""
    return f"if({text} RLIKE r'{_ISO_DATE}', try_to_date({text}), NULL)"


def parse_iso_timestamp_utc(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm:ss`` and convert it to UTC, returning null if invalid.

    A trailing ``Z`` or offset is optional; UTC is assumed without one.
    """
    local_time = regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    hours, minutes = (substring(text, start, 2).try_cast("int") for start in (21, 24))
    offset_minutes = zeroifnull(60 * hours + minutes) * when(
        substring(text, 20, 1) == "-", -1
    ).otherwise(1)
    return timestamp_add("MINUTE", -offset_minutes, local_time)


def count_iso_date_parts(text: Column | str) -> Column:
    """Count the components (year, month, day) present in an ISO date string."""
    return regexp_count(text, lit("-")) + 1


def iso_period_end(text: Column | str) -> Column:
    """Return the last day of the period (year, month or day) that an ISO date represents."""
    start = iso_date(text)
    n_parts = count_iso_date_parts(text)
    year_end = last_day(add_months(start, 11))
    return (
        when(n_parts == 1, year_end)
        .when(n_parts == 2, last_day(start))
        .otherwise(start)
    )


def a_year_after(start: Column | str) -> Column:
    """Add one calendar year; 29 February maps to 28 February."""
    return add_months(start, 12)


def format_load_time(timestamp: Column) -> Column:
    """A US date with the 24-hour time and AM or PM, such as ``02/03/2020 15:04 PM``."""
    parts = (
        month(timestamp),
        F.day(timestamp),
        year(timestamp),
        hour(timestamp),
        minute(timestamp),
    )
    am_pm = when(hour(timestamp) < 12, "AM").otherwise("PM")
    return when(
        timestamp.isNotNull(),
        format_string("%02d/%02d/%04d %02d:%02d %s", *parts, am_pm),
    )
