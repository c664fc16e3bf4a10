"""Column expressions for names, titles and counts stored as strings."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    concat_ws,
    create_map,
    lit,
    lower,
    nullif,
    regexp_replace,
    sort_array,
    split,
    translate,
    when,
)


def full_name(*parts: Column | str, skip_missing: bool = False) -> Column:
    """Join name parts with spaces.

    To match the published tables, null parts render as ``None`` and empty parts keep their surrounding spaces.
    Set ``skip_missing`` to omit those parts instead.
    """
    if skip_missing:
        return concat_ws(" ", *[nullif(part, lit("")) for part in parts])
    return array_join(array(*parts), " ", "None")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def distinct_words(text: Column | str) -> Column:
    """Return the distinct ASCII alphanumeric tokens, lowercased and sorted."""
    normalized = lower(regexp_replace(text, "[^A-Za-z0-9]+", " "))
    return sort_array(array_distinct(array_remove(split(normalized, " "), "")))


def plain_count(text: Column) -> Column:
    """Parse one to nine ASCII digits as a bigint, returning null for anything else, such as ``~12``."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.cast("bigint"))


def string_map_literal(entries: Mapping[str, str]) -> Column:
    """Create a ``map<string, string>`` literal."""
    return create_map(*map(lit, chain.from_iterable(entries.items()))).cast(
        "map<string, string>"
    )
