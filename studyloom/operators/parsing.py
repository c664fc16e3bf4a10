"""Strict JSON parsing against a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    from_json,
    get,
    isnotnull,
    json_object_keys,
    lit,
    posexplode_outer,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

_START = "start of document"
_END = "end of document"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Spark builds variants recursively, so deeper nesting could overflow a task's stack and fail the whole job.
MAX_DEPTH_WITH_VARIANTS = 2500
_UNLIMITED_SIZE = str(2**31 - 1)


def parse_documents(
    df: DataFrame, text: Column, schema: str, envelope: str | None = None
) -> DataFrame:
    """Add ``is_json`` (whether ``text`` is exactly one JSON value) and ``doc`` (that value parsed as ``schema``).

    Unknown fields are ignored, and a value that does not match its declared type becomes null while the rest is
    kept. Declare a field as ``variant`` to distinguish missing from null. With ``envelope``, an object containing
    that field is unwrapped to the field's value, even if it is null.

    Spark's nesting limit is lifted where possible. The remaining limits are :data:`MAX_DEPTH_WITH_VARIANTS` levels
    if the schema has a variant, and 1,000 if a declared field has a type mismatch or is itself that deep. Beyond
    these limits ``is_json`` is false.
    """
    # Duplicate keys are valid JSON, but Spark rejects them by default.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    value = _parse_single_value(text, schema)
    if envelope:
        # Spark cannot list the keys of a very deeply nested object, so fall back to a regex search for the key.
        matches_envelope_key = text.rlike(rf'(?s)\A\s*\{{.*"{envelope}"\s*:')
        is_wrapped = coalesce(
            array_contains(json_object_keys(text), envelope), matches_envelope_key
        )
        value = when(
            is_wrapped,
            _parse_single_value(text, f"struct<`{envelope}`: {schema}>")[envelope],
        ).otherwise(value)
    # The generator blocks predicate pushdown, so the optimizer cannot duplicate the parse in each filter.
    parsed = df.select("*", posexplode_outer(value).alias("_place", "doc"))
    return parsed.withColumn("is_json", isnotnull("_place")).drop("_place")


def _parse_single_value(text: Column, schema: str) -> Column:
    """Parse ``text`` into a single-element array, or return null unless it contains exactly one JSON value.

    Spark stops reading after the first value, so the text is wrapped between sentinel keys that must parse intact.
    ``from_json`` skips undeclared fields and is about three times as fast as building a variant, but it cannot
    recover from a type mismatch. Only documents with a mismatch fall back to variant parsing.
    """
    wrapped = concat(lit(f'{{"frame":{{"{_START}":['), text, lit(f'],"{_END}":[]}}}}'))
    wrapper_schema = f"struct<frame: map<string, array<{schema}>>, misfit: string>"
    max_depth = str(MAX_DEPTH_WITH_VARIANTS) if "variant" in schema else _UNLIMITED_SIZE
    options = {
        **_STRICT_JSON_OPTIONS,
        "maxNestingDepth": max_depth,
        "maxNumLen": _UNLIMITED_SIZE,
        "maxStringLen": _UNLIMITED_SIZE,
    }
    valid = F.filter(
        array(from_json(wrapped, wrapper_schema, options)),
        lambda parsed: parsed["misfit"].isNull(),
    )
    parsed = coalesce(
        get(valid, 0), try_variant_get(try_parse_json(wrapped), "$", wrapper_schema)
    )

    def is_intact(wrapper: Column) -> Column:
        return (
            (size(wrapper) == 2)
            & wrapper[_END].isNotNull()
            & (size(wrapper[_START]) == 1)
        )

    return get(F.filter(array(parsed["frame"]), is_intact), 0)[_START]
