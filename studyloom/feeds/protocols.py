"""Protocol system feeds: lists of protocol numbers and one detail document per protocol."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    explode,
    first,
    get,
    isnotnull,
    struct,
    transform,
    when,
)

from studyloom.feeds.responses import (
    Feed,
    accepted,
    left_join_latest_calls,
    distinct_keys,
    explode_accepted,
    struct_schema,
    rejection,
)
from studyloom.functions.identifiers import without_hyphens
from studyloom.functions.json_values import string_only, text_or_blank
from studyloom.functions.text import full_name

ACTIVE_LIST = "active"
LOOKBACK_YEARS = 5

# Published columns and enrollment form race categories, named as in the source system.
TEXT_COLUMNS = (
    "protocol_title",
    "accrual_inst",
    "accrual_status",
    "coord_site",
    "tracker_accrual_status",
    "research_type",
    "research_phase",
    "study_type",
    "start_date_of_study",
    "primary_completion_date",
    "date_first_part_enrolled",
    "irb_name",
    "z_number",
    "nct_number",
)
COLUMNS = (*TEXT_COLUMNS, "currentEnrollment", "plannedEnrollment")
RESULTS_COLUMNS = (
    "initialRegistrationToCTGov",
    "needsToComplyWithFDAAA",
    "reportingResultsRequired",
    "reportingInstitute",
    "resultsEnteredReleasedQA",
    "dateResultsFirstReleased",
    "dateResultsLastReleased",
    "resultsPublishedCTGov",
    "resultsPublishedWithinYear",
)
NAME_PARTS = ("firstName", "middleName", "lastName")
PLANNED_RACES = (
    "american_indian",
    "asian",
    "black",
    "hawaiian",
    "more_than_one_race",
    "white",
)
RACES = (*PLANNED_RACES, "unknowns")

# Possible values of tracker_accrual_status.
OPEN = "Open"
RUNNING_STATUSES = ("Pending", OPEN, "On Hold", "Closed to Accrual")
ENDED_STATUSES = ("Completed", "Terminated", "Withdrawn")

LIST_FEED = Feed(
    "struct<protocols: array<struct<protocolNumber: string>>>",
    lambda doc: doc["protocols"].isNotNull(),
)


def is_open() -> Column:
    """Return whether a protocol is open for enrollment."""
    return col("tracker_accrual_status") == OPEN


def list_names(as_of: datetime) -> list[str]:
    """Return the names of the lists to read: the active list and one for each of the last five calendar years."""
    return [
        ACTIVE_LIST,
        *(str(as_of.year - offset) for offset in range(LOOKBACK_YEARS)),
    ]


def extract_list_entries(lists: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode the named lists into rows of ``list_name`` and ``protocol_number``, keeping duplicates and nulls."""
    return LIST_FEED.usable(lists.filter(col("request_key").isin(*names))).select(
        col("request_key").alias("list_name"),
        explode("doc.protocols.protocolNumber").alias("protocol_number"),
    )


def validate_lists(lists: DataFrame, as_of: datetime) -> DataFrame:
    """Validate the run's lists and return one row per landed response, with its ``list_name`` and ``numbers``."""
    calls = LIST_FEED.check(lists.filter(col("request_key").isin(list_names(as_of))))
    protocol_numbers = col("doc.protocols.protocolNumber").alias("numbers")
    return calls.select(
        col("request_key").alias("list_name"), protocol_numbers, rejection()
    )


def listed_keys(lists: DataFrame, as_of: datetime) -> DataFrame:
    """Return the distinct protocol numbers to load."""
    return distinct_keys(
        extract_list_entries(lists, list_names(as_of)), "protocol_number"
    )


def active_keys(lists: DataFrame) -> DataFrame:
    """Return the distinct protocol numbers on the active list."""
    return distinct_keys(extract_list_entries(lists, [ACTIVE_LIST]), "protocol_number")


def _investigator_name(investigator: Column) -> Column:
    name = investigator["n"]
    parts = name["fn"], name["mn"], name["ln"].cast("string")
    return struct(*[part.alias(label) for part, label in zip(parts, NAME_PARTS)])


def _has_principal_investigator(investigators: Column) -> Column:
    return array_contains(investigators["r"], "PI")


def _principal_investigators(investigators: Column) -> Column:
    return array_distinct(
        transform(
            F.filter(investigators, lambda person: person["r"] == "PI"),
            _investigator_name,
        )
    )


def _first_form_count(forms: Column, race: str) -> Column:
    """Return the count for ``race`` on the first form, or null if it is not an integer.

    The form is selected by position because the source does not indicate which one is the latest.
    """
    return get(forms, 0)[f"total_{race}"].try_cast("bigint")


def _first_form_counts(forms: Column) -> Column:
    counts = [_first_form_count(forms, race).alias(f"total_{race}") for race in RACES]
    return when(get(forms, 0).isNotNull(), struct(*counts))


def _first_form_total(races: Sequence[str]) -> Callable[[Column], Column]:
    return lambda forms: reduce(add, [_first_form_count(forms, race) for race in races])


class _ColumnSpec(NamedTuple):
    """Definition of a protocol column: its source JSON field, that field's Spark type, and the transform to apply."""

    member: str
    declared: str
    derive: Callable[[Column], Column]


# Read counts as strings, because Spark would otherwise coerce true or 1.9 to the integer 1.
_FORM_SCHEMA = struct_schema(*(f"total_{race}" for race in RACES))
_FORMS_SCHEMA = f"array<{_FORM_SCHEMA}>"
_ROLES_SCHEMA = "array<struct<r: string>>"
_NAMES_SCHEMA = (
    "array<struct<r: string, n: struct<fn: string, mn: string, ln: string>>>"
)
_VARIANT_NAMES_SCHEMA = (
    "array<struct<r: string, n: struct<fn: string, mn: string, ln: variant>>>"
)

# When several columns share a source field, the later entry's type is used and must also support the earlier ones.
_COLUMN_SPECS = {
    **{
        name: _ColumnSpec(name, "variant", text_or_blank)
        for name in (*TEXT_COLUMNS, *RESULTS_COLUMNS)
    },
    "coord_site": _ColumnSpec("coord_site_name", "variant", text_or_blank),
    "stated_status": _ColumnSpec("tracker_accrual_status", "variant", string_only),
    "currentEnrollment": _ColumnSpec(
        "enrollment_forms", _FORMS_SCHEMA, _first_form_total(RACES)
    ),
    "plannedEnrollment": _ColumnSpec(
        "target_enrollments", _FORMS_SCHEMA, _first_form_total(PLANNED_RACES)
    ),
    "enrollment_form": _ColumnSpec(
        "enrollment_forms", _FORMS_SCHEMA, _first_form_counts
    ),
    "target_form": _ColumnSpec("target_enrollments", _FORMS_SCHEMA, _first_form_counts),
    "has_pi": _ColumnSpec("investigators", _ROLES_SCHEMA, _has_principal_investigator),
    "pis": _ColumnSpec("investigators", _NAMES_SCHEMA, _principal_investigators),
    "team": _ColumnSpec(
        "investigators", _VARIANT_NAMES_SCHEMA, lambda investigators: investigators
    ),
}


def detail_feed(columns: Sequence[str] = ()) -> Feed:
    """Build the protocol detail feed, with its schema pruned to the source fields required by ``columns``."""
    field_types = {
        spec.member: spec.declared
        for name, spec in _COLUMN_SPECS.items()
        if name in columns
    }
    return Feed(
        f"struct<responseCode: string, returnedProtocol: {struct_schema(**field_types)}>",
        has_shape=lambda doc: doc["returnedProtocol"].isNotNull(),
        is_refused=lambda doc: ~doc["responseCode"].eqNullSafe("200"),
    )


def _derive_columns(columns: Sequence[str]) -> list[Column]:
    specs = {name: _COLUMN_SPECS[name] for name in columns}
    return [
        col("request_key").alias("protocol_number"),
        *(
            spec.derive(col(f"doc.returnedProtocol.{spec.member}")).alias(name)
            for name, spec in specs.items()
        ),
    ]


def _is_found() -> Column:
    return col("doc.responseCode").eqNullSafe("200") & isnotnull("doc.returnedProtocol")


def parse_detail_calls(details: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse every response body in the detail log into ``columns`` and status flags, regardless of HTTP status.

    ``is_found`` means response code 200 with a protocol, and ``is_gone`` means response code 404.
    """
    is_gone = col("doc.responseCode").eqNullSafe("404").alias("is_gone")
    calls = detail_feed(columns).parse(details)
    return calls.select(
        "response_id",
        "fetched_at",
        *_derive_columns(columns),
        _is_found().alias("is_found"),
        is_gone,
    )


def get_found_calls(details: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the detail log and keep only the calls that returned a protocol."""
    return (
        parse_detail_calls(details, columns)
        .filter("is_found")
        .drop("is_found", "is_gone")
    )


def validate_protocols(
    lists: DataFrame,
    details: DataFrame,
    as_of: datetime,
    columns: Sequence[str],
    trust_http: bool = False,
) -> DataFrame:
    """Validate each listed protocol's latest call and return one row per protocol, with no fallback to older calls.

    Success is determined by the response code in the body, or by the HTTP status if ``trust_http`` is set.
    """
    calls = detail_feed(columns).check(
        left_join_latest_calls(listed_keys(lists, as_of), details)
    )
    is_http_success = col("http_status").eqNullSafe(200) & isnotnull(
        "doc.returnedProtocol"
    )
    is_valid = is_http_success if trust_http else _is_found()
    return calls.select(
        *_derive_columns(columns), rejection(when(~is_valid, col("reason")))
    )


def loaded_protocols(
    lists: DataFrame,
    details: DataFrame,
    as_of: datetime,
    columns: Sequence[str],
    trust_http: bool = False,
) -> DataFrame:
    """Return one row per accepted protocol that has a principal investigator, as the protocol table requires."""
    validated = validate_protocols(
        lists, details, as_of, [*columns, "has_pi"], trust_http
    )
    return accepted(validated).filter("has_pi").drop("has_pi")


def explode_team_members(protocols: DataFrame) -> DataFrame:
    """Explode ``team`` into one row per member with ``name`` and ``is_pi``, dropping members without a last name."""
    person = col("person")
    members = protocols.withColumn("person", explode("team")).filter(
        string_only(person["n"]["ln"]).isNotNull()
    )
    return members.withColumns(
        {"name": _investigator_name(person), "is_pi": person["r"].eqNullSafe("PI")}
    ).drop("team", "person")


def explode_pis(validated: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode the ``pis`` of validated protocols into the published schema: one row per protocol and distinct PI name."""
    normalized_number = without_hyphens("protocol_number")
    return explode_accepted(validated, "pis", "pi").select(
        "protocol_number",
        *(
            [normalized_number.alias("simpleProtocolNumber"), *columns]
            if columns
            else []
        ),
        normalized_number.alias("simplifiedProtocolNumber"),
        "pi.firstName",
        "pi.lastName",
        "pi.middleName",
        full_name(*[f"pi.{part}" for part in NAME_PARTS]).alias("piName"),
        "rejection",
    )


def collect_pis_by_protocol(table: DataFrame) -> DataFrame:
    """Aggregate a published protocol table to one row per protocol, collecting the PI names into ``pis``.

    All rows of a protocol come from the same document, so taking the first value of the other columns is safe.
    """
    return table.groupBy("protocol_number").agg(
        *[
            first(name).alias(name)
            for name in (*COLUMNS, *RESULTS_COLUMNS)
            if name in table.columns
        ],
        collect_list(struct(*NAME_PARTS)).alias("pis"),
    )
