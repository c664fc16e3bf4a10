"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    split,
    transform,
    xxhash64,
)

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def decodable_text(column: str = "text") -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 with U+FFFD so Python can decode the text."""
    return make_valid_utf8(text_or_empty(column))


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Split text on the ``separators`` regex and drop empty strings."""
    return array_remove(split(text, separators), "")


def unit_hash(*values: Column | str) -> Column:
    """Hash the values to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row even if a lambda uses it for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call and constant-folded during query planning."""
    return from_json(lit(json.dumps(value)), data_type)
