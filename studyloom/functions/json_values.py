"""Column expressions for extracting values from JSON documents.

Unlike a struct, a variant distinguishes a missing field (SQL null) from an explicit JSON null (variant null).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get_json_object,
    is_variant_null,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

# Spark's JSON functions reformat numbers (1.50 as 1.5, 1e3 as 1000.0). To preserve such a number,
# encode it as a string prefixed with this Unicode noncharacter.
_NUMBER_SENTINEL = "\ufdd0"
_MARKED_NUMBER = rf'"?{_NUMBER_SENTINEL}([-+.\deE]++)"?'
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SMALL_INTEGER = r"(?:0|-?[1-9]\d{0,17}+)(?![\d.eE])"
_ANY_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_MAYBE_LOSSY_NUMBER = r"[:,\[]\s*+(?:-0|-?\d++[.eE]|-?\d{19})"
_UP_TO_LOSSY_NUMBER = (
    rf'\G((?:{_STRING}|[^"\d-]++|{_SMALL_INTEGER})*+)({_ANY_NUMBER})(?!\s*:)'
)


def protect_numbers(document: Column) -> Column:
    """Encode numbers in JSON text so parsing preserves their formatting; decode with :func:`restore_numbers`."""
    encoded = regexp_replace(document, _UP_TO_LOSSY_NUMBER, f'$1"{_NUMBER_SENTINEL}$2"')
    return when(document.rlike(_MAYBE_LOSSY_NUMBER), encoded).otherwise(document)


def restore_numbers(text: Column) -> Column:
    """Restore the original numeric literals in text from a document encoded by :func:`protect_numbers`."""
    return when(text.contains(_NUMBER_SENTINEL), _strip_sentinels(text)).otherwise(text)


def _strip_sentinels(text: Column) -> Column:
    return regexp_replace(text, _MARKED_NUMBER, "$1")


def string_only(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    text = value.cast("string")
    return when(
        (schema_of_variant(value) == "STRING") & ~text.startswith(_NUMBER_SENTINEL),
        text,
    )


def text_or_blank(value: Column, *path: str) -> Column:
    """Cast a variant, or its nested field at ``path``, to a string.

    Returns ``''`` if the value or a parent is missing, and null if the value or any parent is a JSON null.
    """
    path_values = [value]
    for depth in range(1, len(path) + 1):
        path_values.append(
            try_variant_get(value, ".".join(("$", *path[:depth])), "variant")
        )
    has_json_null = reduce(or_, map(is_variant_null, path_values))
    return coalesce(path_values[-1].cast("string"), when(~has_json_null, ""))


def compact_json(value: Column, document: Column | str, *paths: str) -> Column:
    """Serialize a variant as compact JSON without double encoding, returning null if it is missing or JSON null.

    Variants sort object keys. To preserve source order, values containing objects are extracted again from
    ``document`` (encoded by :func:`protect_numbers`), at the first of ``paths`` that exists.
    """
    source_json = coalesce(*[get_json_object(document, path) for path in paths])
    contains_object = to_json(value).rlike(r'(?s)\A(\[.*?)?\{"')
    text = when(contains_object, _unescape_surrogates(source_json)).otherwise(
        to_json(value)
    )
    return when(~is_variant_null(value), _strip_sentinels(text))


def _unescape_surrogates(json_text: Column) -> Column:
    """Decode the unnecessary surrogate pair escapes that Spark's JSON writer emits for non-BMP characters.

    The text is quoted as a JSON string with all other escape sequences escaped, then parsed once.
    """
    escaped = replace(json_text, lit("\\\\"), lit("\\u005C\\u005C"))
    escaped = regexp_replace(escaped, r'\\(?!uD|u005C)|"', r"\\$0")
    return try_parse_json(concat(lit('"'), escaped, lit('"'))).cast("string")
