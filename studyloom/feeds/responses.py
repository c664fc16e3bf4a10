"""Shared helpers for API response logs: deduplication, ordering and validation of calls.

A call is identified by ``response_id``; rows that repeat it are duplicates. The feed modules' validation functions
return a table's columns plus ``rejection``, which is null on valid rows and describes the call on rejected ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, isnotnull, isnull, struct, when

from studyloom.functions.json_values import protect_numbers
from studyloom.operators.parsing import parse_documents
from studyloom.operators.relational import latest_per_key

CALL_ORDER = ("fetched_at", "response_id")
KEYED_FEEDS = ("protocol_details", "registry_studies", "irb_details")

# The JSON field in which some source systems wrap their payload.
ENVELOPE = "data"


@dataclass(frozen=True)
class Feed:
    """Parsing and validation rules for one source system's response bodies.

    Attributes:
        schema: The declared schema of the payload.
        has_shape: Predicate for whether the parsed payload has the required structure.
        is_refused: Predicate for whether the payload itself reports a failure.
        envelope: The field that wraps the payload, if present in the body.
        exact_numbers: Preserve the source formatting of numbers; read string values with ``restore_numbers``.
    """

    schema: str
    has_shape: Callable[[Column], Column] = isnotnull
    is_refused: Callable[[Column], Column] | None = None
    envelope: str | None = None
    exact_numbers: bool = False

    def parse(self, responses: DataFrame) -> DataFrame:
        """Add ``is_json``, the parsed payload as ``doc``, and the ``json_text`` it was parsed from."""
        text = protect_numbers(col("body")) if self.exact_numbers else col("body")
        return parse_documents(
            responses.withColumn("json_text", text),
            col("json_text"),
            self.schema,
            self.envelope,
        )

    def check(self, responses: DataFrame) -> DataFrame:
        """Parse the responses and add ``reason``: the first failed check, or null for a valid call."""
        doc, status = col("doc"), col("http_status")
        reason = (
            when(isnull("response_id"), "never_asked")
            .when(status.isNull(), "no_answer")
            .when(status != 200, "http_error")
            .when(~col("is_json"), "bad_json")
        )
        if self.is_refused:
            reason = reason.when(self.is_refused(doc), "refused")
        return self.parse(responses).withColumn(
            "reason", reason.when(~self.has_shape(doc), "bad_shape")
        )

    def usable(self, responses: DataFrame) -> DataFrame:
        """Return the parsed calls with HTTP status 200 and the required payload structure."""
        return self.parse(responses.filter("http_status = 200")).filter(
            self.has_shape(col("doc"))
        )


class IncompleteFeedError(ValueError):
    """Raised when an all-or-nothing feed has a request without a usable response."""


ANY_JSON_FEED = Feed("struct<>")


def struct_schema(*string_fields: str, **typed_fields: str) -> str:
    """Build a struct DDL string from the names of string fields and explicitly typed fields."""
    fields = {**dict.fromkeys(string_fields, "string"), **typed_fields}
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in fields.items())
        + ">"
    )


def distinct_calls(responses: DataFrame) -> DataFrame:
    """Deduplicate calls by ``response_id``."""
    return responses.dropDuplicates(["response_id"])


def get_latest_calls(responses: DataFrame) -> DataFrame:
    """Return the latest call for each request key, even if it failed."""
    return latest_per_key(responses, ["request_key"], CALL_ORDER)


def distinct_keys(df: DataFrame, column: Column | str) -> DataFrame:
    """Return the distinct non-null values of a column as ``request_key``."""
    return (
        df.select(column)
        .toDF("request_key")
        .filter("request_key IS NOT NULL")
        .distinct()
    )


def require_usable_responses(
    keys: DataFrame, usable_calls: DataFrame, feed_name: str
) -> None:
    """Raise :class:`IncompleteFeedError` if any ``request_key`` in ``keys`` is missing from ``usable_calls``."""
    if (
        missing := distinct_keys(keys, "request_key")
        .subtract(distinct_keys(usable_calls, "request_key"))
        .first()
    ):
        raise IncompleteFeedError(
            f"Incomplete {feed_name}: {missing.request_key} has no usable answer"
        )


def _latest_calls_for_merge_join(responses: DataFrame) -> DataFrame:
    """Return the latest calls with a sort-merge join hint.

    They are already partitioned by key, so a merge join avoids moving the bodies again, unlike a broadcast join.
    """
    return get_latest_calls(responses.drop("elapsed_ms", "error_text")).hint("merge")


def get_latest_calls_for_keys(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the latest call for each key in ``keys``, omitting keys with no calls."""
    return _latest_calls_for_merge_join(responses).join(
        keys, "request_key", "left_semi"
    )


def left_join_latest_calls(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join each key to its latest call, with nulls if never requested. Older bodies are never parsed."""
    return keys.join(_latest_calls_for_merge_join(responses), "request_key", "left")


def call_failed() -> Column:
    """Return whether a call received no response or a non-2xx status."""
    return isnull("http_status") | ~col("http_status").between(200, 299)


def is_transient_failure() -> Column:
    """Return whether a call had a transient failure: no response, expired auth, throttling or a server error."""
    status = col("http_status")
    return status.isNull() | status.isin(401, 429) | (status >= 500)


def rejection(reason: Column | None = None, body: Column | None = None) -> Column:
    """Build the ``rejection`` column of a validated call, defaulting to the call's own reason and body."""
    reason = col("reason") if reason is None else reason
    body_col = "body" if body is None else body.alias("body")
    call = struct(
        "request_key", "response_id", "http_status", reason.alias("reason"), body_col
    )
    return when(reason.isNotNull(), call).alias("rejection")


def explode_accepted(validated: DataFrame, array_col: str, alias: str) -> DataFrame:
    """Explode ``array_col`` into one row per non-null element for accepted rows, keeping one row per rejection."""
    elements = explode_outer(when(isnull("rejection"), col(array_col)))
    return (
        validated.withColumn(alias, elements)
        .drop(array_col)
        .filter(isnotnull(alias) | isnotnull("rejection"))
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("rejection IS NULL").drop("rejection")


def get_rejections(validated: DataFrame) -> DataFrame:
    """Return the request key, response ID, HTTP status, reason and raw body of each rejection."""
    return validated.filter("rejection IS NOT NULL").select("rejection.*")
