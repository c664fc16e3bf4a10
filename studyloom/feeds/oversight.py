"""Safety oversight forms, exported on request for an allow-list of protocols."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    format_string,
    inline,
    isnull,
    map_concat,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
)

from studyloom.feeds.responses import (
    CALL_ORDER,
    Feed,
    distinct_calls,
    distinct_keys,
    struct_schema,
    rejection,
    require_usable_responses,
)
from studyloom.functions.json_values import restore_numbers, string_only
from studyloom.functions.text import string_map_literal
from studyloom.operators.ordering import with_row_id
from studyloom.operators.relational import salted_lookup_join

RECORD_ID = "protocol_number"
RECORDS_PER_REQUEST = 51

# Fields to export, and the form parameters that request flat JSON with raw codes from the export API.
FIELDS = (
    "pi",
    "current_enrollment",
    "study_risk_complexity",
    "upcoming_dsmc_date",
    "last_dsmc_review_date",
    "next_imv",
    "last_imv_date",
    "next_iqc",
    "study_database",
    "crada_comments",
    "mta_comments",
    "study_oversight",
    "method_add_oversight",
    "protocol_number",
    "planned_enroll_num",
)
EXPORT_SETTINGS = {
    "content": "record",
    "action": "export",
    "format": "json",
    "type": "flat",
    "rawOrLabel": "raw",
    "rawOrLabelHeaders": "raw",
    "returnFormat": "json",
}


def filter_allowed_records(
    records: DataFrame, allow_list: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Select ``fields`` from the records whose ID exactly matches an entry in the single-column ``allow_list``."""
    allowed_keys = distinct_keys(allow_list, allow_list.columns[0]).toDF(RECORD_ID)
    return salted_lookup_join(records, allowed_keys, RECORD_ID, "left_semi").select(
        *fields
    )


def build_export_requests(
    allow_list: DataFrame,
    fields: Sequence[str] = FIELDS,
    per_request: int = RECORDS_PER_REQUEST,
) -> DataFrame:
    """Split the sorted allow-list into request batches with ``batch_no``, ``records``, ``request_key`` and ``form``."""
    indexed = with_row_id(allow_list.toDF("record"), "place", start=0, order=["record"])
    batches = indexed.groupBy(
        (floor(col("place") / per_request) + 1).alias("batch_no")
    ).agg(sort_array(collect_list("record")).alias("records"))
    static_params = {
        **EXPORT_SETTINGS,
        **{f"fields[{index}]": name for index, name in enumerate(fields)},
    }
    record_param_names = transform(
        "records", lambda _, index: format_string("records[%d]", index)
    )
    form = map_concat(
        string_map_literal(static_params),
        map_from_arrays(record_param_names, "records"),
    )
    return batches.withColumns(
        {"request_key": format_string("batch-%07d", "batch_no"), "form": form}
    )


def export_feed(fields: Sequence[str] = FIELDS) -> Feed:
    """Build the feed that parses each export response as a JSON array of flat records."""
    return Feed(f"array<{struct_schema(*fields)}>")


def parse_exported_records(
    responses: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Parse export responses into records. Raise if any request has no usable response, even after retries."""
    usable_responses = export_feed(fields).usable(responses)
    require_usable_responses(responses, usable_responses, "oversight export")
    return usable_responses.select(inline("doc"))


def validate_exports(exports: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Validate export calls and return one row per call, with the requested ``records`` and the returned ``forms``.

    Each form is a struct of the record's ``number`` and the ``values`` of ``fields``.
    """
    field_types = {**dict.fromkeys(fields, "string"), RECORD_ID: "variant"}
    calls = Feed(f"array<{struct_schema(**field_types)}>", exact_numbers=True).check(
        distinct_calls(exports)
    )

    def parse_form(element: Column) -> Column:
        values = struct(
            *[
                restore_numbers(element[name].cast("string")).alias(name)
                for name in fields
            ]
        )
        return struct(
            string_only(element[RECORD_ID]).alias("number"), values.alias("values")
        )

    return calls.select(
        *CALL_ORDER, "records", transform("doc", parse_form).alias("forms"), rejection()
    )


def get_latest_usable_responses(
    validated: DataFrame, allow_list: DataFrame
) -> DataFrame:
    """For each allowed ``number``, return the ``response_id`` of the latest usable call that requested it, if any,
    and a ``stale`` flag that is true if a later call failed."""
    call = struct(*CALL_ORDER)
    calls = validated.select(
        explode("records").alias("number"),
        *CALL_ORDER,
        isnull("rejection").alias("usable"),
    )
    latest = calls.groupBy("number").agg(
        F.max(when(col("usable"), call)).alias("good"), F.max(call).alias("last")
    )
    allowed_keys = distinct_keys(allow_list, allow_list.columns[0]).toDF("number")
    return allowed_keys.join(latest, "number", "left").selectExpr(
        "number", "good.response_id", "last > good AS stale"
    )


def get_current_forms(validated: DataFrame, latest_responses: DataFrame) -> DataFrame:
    """Return each protocol number's forms from the response selected by :func:`get_latest_usable_responses`."""
    forms = validated.select("response_id", inline("forms"))
    return forms.join(latest_responses, ["response_id", "number"]).select(
        "values.*", "response_id", "stale"
    )
