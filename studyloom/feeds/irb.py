"""Institutional review board (IRB) feeds: a submission list and one detail record per study."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    exists,
    explode,
    from_json,
    isnotnull,
    isnull,
    parse_json,
    posexplode_outer,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from studyloom.feeds.responses import (
    CALL_ORDER,
    ENVELOPE,
    Feed,
    left_join_latest_calls,
    distinct_calls,
    distinct_keys,
    struct_schema,
    rejection,
)
from studyloom.functions.dates import parse_iso_timestamp_utc
from studyloom.functions.identifiers import digits_only
from studyloom.functions.json_values import restore_numbers, compact_json, string_only

# Submission types and study record fields, named as in the IRB system.
INITIAL_STUDY = "Initial Study"
MODIFICATION = "Modification"
CONTINUING_REVIEW = "Continuing Review"
REPORTABLE_EVENT = "Reportable New Information"
TEXT_FIELDS = (
    "piFirstName",
    "piMiddleName",
    "piLastName",
    "piEmail",
    "title",
    "shortTitle",
    "riskLevel",
    "dateApproved",
    "dateExpiration",
)
CATEGORY = "reportableNewInformation_category"
RELATED_STUDIES = "reportableNewInformation_relatedStudies"
DOCUMENTS = "reportableNewInformation_supportingDocuments"
DETERMINATION = "reportableNewInformation_rniDetermination"
JSON_FIELDS = (CATEGORY, RELATED_STUDIES, DOCUMENTS, DETERMINATION)
FIELDS = (*TEXT_FIELDS, *JSON_FIELDS)

_SUBMISSION_SCHEMA = struct_schema(
    "parentStudyID", "submissionType", "dateSubmitted", ID="variant"
)
SUBMISSION_LIST_FEED = Feed(f"array<{_SUBMISSION_SCHEMA}>", exact_numbers=True)


def detail_feed(fields: Sequence[str] = ()) -> Feed:
    """Build the study detail feed, with its schema pruned to the study ID and ``fields``."""
    field_types = {
        name: "variant" if name in JSON_FIELDS else "string" for name in fields
    }
    return Feed(
        struct_schema(parentStudyID="variant", **field_types),
        has_shape=lambda doc: string_only(doc["parentStudyID"]).isNotNull(),
        envelope=ENVELOPE,
        exact_numbers=bool(fields),
    )


def _parse_submission(element: Column) -> Column:
    """Convert a submission list element to the landed submissions schema, or null if it has no string ID."""
    submission_id = string_only(element["ID"])
    submission = struct(
        submission_id.alias("submission_id"),
        restore_numbers(element["parentStudyID"]).alias("parent_study_id"),
        restore_numbers(element["submissionType"]).alias("submission_type"),
        parse_iso_timestamp_utc(element["dateSubmitted"]).alias("submitted_at"),
        col("fetched_at").cast("date").cast("timestamp_ntz").alias("landed_at"),
    )
    return when(submission_id.isNotNull(), submission).alias("submission")


def extract_submissions(responses: DataFrame) -> DataFrame:
    """Return one row per submission in the usable submission list responses."""
    exploded = SUBMISSION_LIST_FEED.usable(responses).select(
        "fetched_at", explode("doc").alias("element")
    )
    return (
        exploded.select(_parse_submission(col("element")))
        .filter("submission IS NOT NULL")
        .select("submission.*")
    )


def validate_submissions(responses: DataFrame) -> DataFrame:
    """Validate submission lists, returning one row per element of each usable call and one per rejected call.

    Element rows have ``element_no`` and ``submission``. A usable call with an empty list yields one row with both
    null, because it still supersedes earlier responses.
    """
    calls = SUBMISSION_LIST_FEED.check(distinct_calls(responses))
    elements = when(isnull("reason"), col("doc"))
    # Re-parse the body only if it contains an invalid element, to capture that element's raw JSON.
    has_invalid_element = exists(
        elements, lambda element: string_only(element["ID"]).isNull()
    )
    raw_elements = coalesce(
        when(has_invalid_element, from_json("body", "array<string>")), array()
    )
    zipped = arrays_zip(elements.alias("members"), raw_elements.alias("text"))
    indexed = posexplode_outer(zipped).alias("place", "element")
    exploded = calls.select(
        "request_key",
        "http_status",
        *CALL_ORDER,
        rejection().alias("bad_call"),
        indexed,
    )
    exploded = exploded.select("*", _parse_submission(col("element.members")))
    id_error = rejection(
        when(isnotnull("place") & isnull("submission"), "no_id"), col("element.text")
    )
    error = coalesce("bad_call", id_error).alias("rejection")
    return exploded.select(
        "request_key",
        *CALL_ORDER,
        (col("place") + 1).alias("element_no"),
        "submission",
        error,
    )


def initial_submissions(submissions: DataFrame) -> DataFrame:
    """Filter to initial study submissions that have a parent study ID."""
    return submissions.filter(
        (col("submission_type") == INITIAL_STUDY) & isnotnull("parent_study_id")
    )


def study_keys(submissions: DataFrame) -> DataFrame:
    """Return the distinct lookup keys of studies that have an initial submission."""
    return distinct_keys(initial_submissions(submissions), "parent_study_id")


def _extract_field(name: str, json_as_text: bool) -> Column:
    value = col(f"doc.{name}")
    if name not in JSON_FIELDS:
        return restore_numbers(value)
    return (
        compact_json(value, "json_text", f"$.{ENVELOPE}.{name}", f"$.{name}")
        if json_as_text
        else value
    )


def check_studies(
    submissions: DataFrame,
    details: DataFrame,
    fields: Sequence[str] = FIELDS,
    json_as_text: bool = True,
) -> DataFrame:
    """Validate each study's latest call and return one row per study, with its IDs and ``fields``.

    The IDs come from the response and may not be unique. Free-form JSON fields are returned as compact JSON
    strings, or as variants if ``json_as_text`` is false.
    """
    calls = detail_feed(fields).check(
        left_join_latest_calls(study_keys(submissions), details)
    )
    study_id = col("doc.parentStudyID").cast("string")
    ids = study_id.alias("parentStudyID"), digits_only(study_id).alias(
        "simplifiedParentStudyID"
    )
    return calls.select(
        *ids,
        *[_extract_field(name, json_as_text).alias(name) for name in fields],
        rejection(),
    )


def with_variant_category(studies: DataFrame) -> DataFrame:
    """Convert the category to a variant for storage. Also keep its original text, which a variant may normalize."""
    return studies.withColumns(
        {CATEGORY: parse_json(CATEGORY), f"{CATEGORY}_text": col(CATEGORY)}
    )


def with_text_category(stored_studies: DataFrame) -> DataFrame:
    """Restore the stored category to its original text, so all four JSON columns are strings."""
    return stored_studies.withColumn(CATEGORY, col(f"{CATEGORY}_text")).drop(
        f"{CATEGORY}_text"
    )


def is_serious(determination: Column) -> Column:
    """Return whether the IRB determination variant is an object containing ``"serious": true``."""
    return to_json(try_variant_get(determination, "$.serious", "variant")).eqNullSafe(
        "true"
    )


def related_ids(related_studies: Column) -> Column:
    """Extract the non-empty string IDs from the ``related_studies`` variant."""
    entries = try_variant_get(related_studies, "$", "array<struct<ID: variant>>")
    ids = F.filter(
        transform(entries["ID"], string_only), lambda study_id: study_id != ""
    )
    return coalesce(ids, array())
