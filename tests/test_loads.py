"""Tests for the warehouse outputs of load jobs: tables, quarantined records, backups and views."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest

from studyloom import clock
from studyloom.feeds import catalog, irb, protocols
from studyloom.jobs import all_jobs
from studyloom.operators.relational import literal_rows
from studyloom.plans import (
    compliance,
    documents,
    enrollment,
    loads,
    monitoring,
    nightly,
)
from studyloom.run import Run
from studyloom.sinks.warehouse import Warehouse
from studyloom.sources.landed import RESPONSE_TABLES
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    call,
    make_protocol_list,
    protocol,
    published,
    study,
    submission,
)


def test_invalid_protocol_calls_are_quarantined_idempotently(spark, landing, settings):
    # The truncated body is synthetic.
    calls = [
        call("no_answer", None, at(1), status=None),
        call("http_error", "{}", at(1), status=500),
        call("bad_json", '{"responseCode": 200, "ret', at(1)),
        call("refused", protocol(404), at(1)),
        call("bad_shape", {"responseCode": 200}, at(1)),
    ]
    reasons = [*(row["request_key"] for row in calls), "never_asked"]
    landing.add("protocol_lists", call("2024", make_protocol_list("good", *reasons)))
    landing.add(
        "protocol_details",
        call("good", protocol(), status=500),
        call("refused", protocol()),
        *calls,
    )
    for _ in range(2):
        assert to_multiset(
            loads.protocol_table(spark, landing.path, settings), "id", "protocol_number"
        ) == {(1, "good"): 1}
    rejects_df = published(spark, settings, "protocol_table_rejects")
    assert to_multiset(rejects_df, "request_key", "reason") == Counter(
        zip(reasons, reasons)
    )
    assert rejects_df.filter("reason = 'bad_json'").first().body == calls[2]["body"]
    future_settings = replace(settings, as_of=settings.as_of.replace(year=2029))
    assert loads.protocol_table(spark, landing.path, future_settings).isEmpty()


def test_failed_list_calls_are_quarantined(spark, landing, settings):
    failed_call = call("active", "", status=502)
    landing.add(
        "protocol_lists", failed_call, failed_call, call("2018", "", status=502)
    )
    landing.add("protocol_details")
    loads.investigator_table(spark, landing.path, settings)
    rejects_df = published(spark, settings, "investigator_table_rejects")
    assert to_multiset(rejects_df, "feed", "request_key", "reason") == {
        ("protocol_lists", "active", "http_error"): 1
    }


def test_extended_load_creates_backup_and_view(spark, small, settings):
    protocols_df = loads.protocol_table_extended(spark, small, settings)
    files = list(
        Path(settings.target, "backups", "protocol_table_extended_2024-06-15").glob(
            "*.csv"
        )
    )
    assert files and all(
        file.read_text().startswith('"id","TimeStamp",') for file in files
    )
    assert spark.table("protocol_results_fields").count() == len(
        to_multiset(protocols_df, "protocol_number")
    )


def test_bulk_load_reports_rejects_and_unfinished_crawls(spark, landing, settings):
    first_page = {"studies": [study("N1"), study(None)], "nextPageToken": "expired"}
    landing.add(
        "registry_pages",
        call("start-1", first_page),
        call("expired", "{}", status=410),
        call("stray", ""),
    )
    assert to_multiset(
        loads.registry_bulk_table(spark, landing.path, settings), "row_id", "nctId"
    ) == {(0, "N1"): 1}
    rejects_df = published(spark, settings, "registry_bulk_table_rejects")
    assert to_multiset(rejects_df, "request_key", "reason") == Counter(
        [("start-1", "no_study_id"), ("expired", "http_error")]
    )
    assert published(spark, settings, "unfinished_crawls").collect() == [
        ("start-1", "failed", "expired", 1, 2)
    ]


def test_irb_category_is_stored_as_variant(spark, small, settings):
    loads.irb_study_table(spark, small, settings)
    assert (
        dict(published(spark, settings, "irb_study_table").dtypes)[irb.CATEGORY]
        == "variant"
    )


def test_open_schema_tables_include_all_observed_fields(spark, landing, settings):
    reviews = [
        {"ID": "1", "committee": {"chair": {"ln": "Quill"}}},
        {"ID": "2", "tags": ["a"]},
    ]
    landing.add("irb_submissions", submission("S"))
    landing.add(
        "review_lists", call("S", [*reviews, {"state": "Discarded", "dropped": 1}])
    )
    expected = Counter([("1", "Quill", None), ("2", None, '["a"]')])
    loads.review_table(spark, landing.path, settings)
    reviews_df = published(spark, settings, "review_table")
    assert (
        to_multiset(reviews_df, "ID", "`committee.chair.ln`", "tags") == expected
        and "dropped" not in reviews_df.columns
    )
    documents.normalize_records(spark, landing.path, settings)
    normalized_df = published(spark, settings, "review_lists_normalized")
    assert (
        to_multiset(
            normalized_df.filter("dropped IS NULL"),
            "ID",
            "`committee.chair.ln`",
            "tags",
        )
        == expected
    )


def test_catalog_with_missing_field_is_not_published(spark, landing, settings):
    landing.add("catalog_batches", call("b", [dict.fromkeys(catalog.FIELDS)]))
    loads.protocol_catalog_table(spark, landing.path, settings)
    landing.add(
        "catalog_batches",
        call("b", [dict.fromkeys(set(catalog.FIELDS) - {"masking"}, "new")], at(1)),
    )
    with pytest.raises(ValueError, match="masking"):
        loads.protocol_catalog_table(spark, landing.path, settings)
    assert to_multiset(
        published(spark, settings, "protocol_catalog_table"), "sponsor"
    ) == {(None,): 1}


def test_oversight_applies_allow_list_and_field_selection(spark, small):
    protocol_number = (
        Run(spark, small).landed("oversight_records").first().protocol_number
    )
    allow_list_df = literal_rows(
        spark, "n", [protocol_number, protocol_number, "unknown"]
    )
    oversight_df = loads.oversight_table(
        spark,
        small,
        allow_list=allow_list_df,
        fields=["staff_notes", "protocol_number"],
    )
    assert oversight_df.columns == ["id", "TimeStamp", "staff_notes", "protocol_number"]
    assert set(to_multiset(oversight_df, "protocol_number")) == {(protocol_number,)}


def test_every_call_is_either_accepted_or_quarantined(spark, small, settings):
    rejects_df = monitoring.response_rejects(spark, small, settings)
    validated_df = published(spark, settings, "validated_responses")
    call_columns = ("feed", "response_id", "body")
    calls_df = Run(spark, small).landed_together(*RESPONSE_TABLES).distinct()
    assert to_multiset(validated_df, *call_columns) == to_multiset(
        calls_df, *call_columns
    )
    assert (
        validated_df.filter("verdict = 'accepted'").count()
        == calls_df.count() - rejects_df.count()
    )


def test_next_nightly_load_starts_new_attempt_after_interruption(
    spark, small, settings
):
    nightly.LoadAttempt.begin(Warehouse(spark, settings.target), settings.as_of)
    next_day_settings = replace(settings, as_of=settings.as_of + timedelta(days=1))
    assert (
        nightly.full_load(spark, small, next_day_settings, tables=["report_table"])
        .first()
        .TimeStamp
        == next_day_settings.as_of
    )


def test_reports_reuse_published_tables_without_landing_zone(spark, small, settings):
    jobs = all_jobs()
    for load in (
        "full_load",
        "protocol_table_extended",
        "review_table",
        "review_detail_table",
        "protocol_catalog_table",
    ):
        jobs[load](spark, small, settings)
    for report in (
        "compliance_summary",
        "compliance_study_detail",
        "results_flag_reconciliation",
        "study_crosswalk",
        "study_due_calendar",
        "review_turnaround",
        "reportable_event_counts",
    ):
        report_df = jobs[report](
            spark, "no landing zone", replace(settings, reuse_published=True)
        )
        assert_matches_sql(report, small, report_df.toArrow())


def test_load_timestamp_defaults_to_current_time(spark, small, monkeypatch):
    monkeypatch.setattr(clock, "_pinned", None)
    timestamp = loads.report_table(spark, small).first().TimeStamp
    assert abs(
        timestamp.replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=5)


def test_repeated_last_updated_time_call_has_no_side_effects(spark, small, settings):
    first_result = compliance.last_updated_time(spark, small, settings).collect()
    files = set(Path(settings.target).rglob("*"))
    next_day_settings = replace(settings, as_of=settings.as_of + timedelta(days=1))
    assert (
        compliance.last_updated_time(spark, small, next_day_settings).collect()
        == first_result
        == [(settings.as_of,)]
    )
    assert set(Path(settings.target).rglob("*")) == files


def forms(total_asian):
    return [
        {f"total_{race}": 0 for race in protocols.RACES} | {"total_asian": total_asian}
    ]


def test_non_integer_enrollment_total_is_null(spark, landing):
    totals = {"whole": 3, "fraction": 1.9, "boolean": True, "list": [1]}
    landing.add("protocol_lists", call("active", make_protocol_list(*totals)))
    landing.add(
        "protocol_details",
        *[call(key, protocol(enrollment_forms=forms(n))) for key, n in totals.items()],
    )
    protocols_df = loads.protocol_table(spark, landing.path).select(
        "protocol_number", "currentEnrollment"
    )
    assert dict(protocols_df.collect()) == dict.fromkeys(totals) | {"whole": 3}


def test_forecast_covers_only_loaded_protocols(spark, landing):
    def make_open_protocol(enrolled_count):
        return protocol(
            tracker_accrual_status="Open",
            enrollment_forms=forms(enrolled_count),
            target_enrollments=forms(100),
        )

    landing.add("protocol_lists", call("active", make_protocol_list("listed", "gone")))
    history = [
        call(key, make_open_protocol(day), at(day))
        for key in ("listed", "unlisted", "gone")
        for day in (0, 40)
    ]
    landing.add("protocol_details", *history, call("gone", protocol(404), at(41)))
    forecast_df = enrollment.accrual_forecast(spark, landing.path)
    assert to_multiset(forecast_df, "protocol_number", "days_to_target") == {
        ("listed", 60): 1
    }
