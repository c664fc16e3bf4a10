"""Scientific review feeds: a review list per study and a detail record per review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    exists,
    isnotnull,
    isnull,
    map_keys,
    when,
)

from studyloom.feeds import irb
from studyloom.feeds.responses import (
    ENVELOPE,
    Feed,
    accepted,
    left_join_latest_calls,
    distinct_keys,
    explode_accepted,
    struct_schema,
    rejection,
)
from studyloom.functions.json_values import restore_numbers
from studyloom.operators.open_schema import extract_dotted_records
from studyloom.operators.relational import salted_lookup_join

# The state that excludes a review, and the source system's standard review and detail fields.
DISCARDED = "Discarded"
FIELDS = (
    "ID",
    "parentStudyID",
    "state",
    "srStudyType",
    "piFirstName",
    "piMiddleName",
    "piLastName",
    "title",
    "submissionTypeID",
    "submissionType",
    "dateApproved",
    "annualDueDate",
    "quadrennialDueDate",
    "srModifiedDate",
    "srcWorkSpaceLink",
)
DETAIL_FIELDS = (
    "submissionType",
    "SRID",
    "SRName",
    "SRParentStudy",
    "followUpDueDate",
    "qRDueDate",
    "srSubmittedDate",
    "srExpeditedReviewSubmittedDate",
    "srMeetingDate",
    "dateApproved",
    "determination",
)


def list_feed(fields: Sequence[str] = ()) -> Feed:
    """Build the review list feed, with its schema pruned to each review's state and ``fields``."""
    return Feed(
        f"array<{struct_schema('state', *fields)}>",
        envelope=ENVELOPE,
        exact_numbers=bool(fields),
    )


def detail_feed(fields: Sequence[str] = ()) -> Feed:
    """Build the review detail feed, with its schema pruned to ``fields``."""
    return Feed(struct_schema(*fields), envelope=ENVELOPE, exact_numbers=bool(fields))


def _is_not_discarded(review: Column) -> Column:
    return review.isNotNull() & ~review["state"].eqNullSafe(DISCARDED)


def _extract_reviews(
    calls: DataFrame, fields: Sequence[str], **extra_cols: Column
) -> DataFrame:
    """Explode parsed ``calls`` into validated reviews. Each of ``extra_cols`` is an array with a value per review."""
    zipped = arrays_zip(
        col("doc").alias("usual"),
        *[values.alias(name) for name, values in extra_cols.items()],
    )
    reviews = explode_accepted(
        calls.select(zipped.alias("reviews"), rejection()), "reviews", "review"
    )
    record = col("review.usual")
    cols = [
        *(restore_numbers(record[name]).alias(name) for name in fields),
        *(f"review.{name}" for name in extra_cols),
    ]
    return reviews.filter(_is_not_discarded(record) | isnotnull("rejection")).select(
        *cols, "rejection"
    )


def validate_reviews(
    submissions: DataFrame, lists: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return a validated row with ``fields`` per non-discarded review, for studies with an initial submission."""
    return _extract_reviews(
        list_feed(fields).check(
            left_join_latest_calls(irb.study_keys(submissions), lists)
        ),
        fields,
    )


def validate_full_reviews(submissions: DataFrame, lists: DataFrame) -> DataFrame:
    """Validate reviews like :func:`validate_reviews`, adding an ``other_fields`` map of any extra fields.

    A body is sent to Python only if its call was accepted and a non-discarded review in it has extra fields.
    """
    all_fields_feed = Feed(
        "array<map<string, string>>", envelope=ENVELOPE, exact_numbers=True
    )
    calls = all_fields_feed.check(
        left_join_latest_calls(irb.study_keys(submissions), lists)
    )

    def has_extra_fields(review: Column) -> Column:
        return _is_not_discarded(review) & exists(
            map_keys(review), lambda name: ~name.isin(*FIELDS)
        )

    body_with_extras = when(
        isnull("reason") & exists("doc", has_extra_fields), col("body")
    )
    extra_fields = coalesce(
        extract_dotted_records(body_with_extras, ENVELOPE, without=FIELDS), array()
    )
    return _extract_reviews(calls, FIELDS, other_fields=extra_fields)


def detail_keys(reviews: DataFrame) -> DataFrame:
    """Return the distinct non-empty review IDs to look up."""
    return distinct_keys(reviews.filter(col("ID") != ""), "ID")


def validate_details(
    reviews: DataFrame, details: DataFrame, fields: Sequence[str] = DETAIL_FIELDS
) -> DataFrame:
    """Return a validated row per distinct review ``ID``, so each detail is parsed once even if its ID repeats."""
    calls = detail_feed(fields).check(
        left_join_latest_calls(detail_keys(reviews), details)
    )
    cols = [restore_numbers(col(f"doc.{name}")).alias(name) for name in fields]
    return calls.select(col("request_key").alias("ID"), *cols, rejection())


def join_review_details(reviews: DataFrame, validated_details: DataFrame) -> DataFrame:
    """Return the detail record for each review row whose detail call passed validation."""
    return salted_lookup_join(
        reviews.select("ID"), accepted(validated_details), "ID"
    ).drop("ID")
