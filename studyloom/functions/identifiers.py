"""Identifier normalization. Identifiers remain strings throughout because leading zeros are significant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    substr,
    translate,
)

from studyloom.functions.text import ascii_lower

# Placeholder values that protocols use for a missing registry number.
PLACEHOLDERS = ("", "N/A", "None")


def without_hyphens(identifier: Column | str) -> Column:
    """Remove hyphens: ``21-X-N007`` becomes ``21XN007``."""
    return replace(identifier, lit("-"))


def strip_separators(identifier: Column | str) -> Column:
    """Remove spaces and hyphens from an identifier."""
    return translate(identifier, " -", "")


def normalize_protocol_number(identifier: Column | str) -> Column:
    """Remove spaces and hyphens and lowercase ASCII letters, returning null if the result is empty."""
    return nullif(ascii_lower(strip_separators(identifier)), lit(""))


def digits_only(identifier: Column | str) -> Column:
    """Keep only ASCII digits: ``21-X-N007`` becomes ``21007``."""
    return regexp_replace(identifier, "[^0-9]+", "")


def study_digits(identifier: Column | str) -> Column:
    """Return a study number's digits as a join key across source systems, or null if it has none."""
    return nullif(digits_only(identifier), lit(""))


def report_number(rpid: Column | str) -> Column:
    """A report id without separators and type digit: ``1 ABC XY000042-05`` gives ``ABCXY00004205``."""
    return substr(strip_separators(rpid), lit(2))


def funding_project(number: Column) -> Column:
    """Remove the two-character support year from a normalized funding number, returning null if nothing remains."""
    return nullif(left(number, length(number) - 2), lit(""))


def is_placeholder(number: Column) -> Column:
    """Return whether a registry number is null or exactly matches a placeholder."""
    return number.isNull() | number.isin(*PLACEHOLDERS)


def is_registry_number(number: Column) -> Column:
    """Return whether the value is exactly ``NCT`` followed by eight ASCII digits; false for null."""
    return number.isNotNull() & number.rlike(r"\ANCT[0-9]{8}\z")
