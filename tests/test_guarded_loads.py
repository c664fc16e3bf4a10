"""Tests for the quality gate and the warehouse tables loaded from raw list responses."""

from dataclasses import replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql.functions import udf

from studyloom import crosscheck
from studyloom.operators.relational import literal_rows
from studyloom.plans import gate, loads, raw_lists
from studyloom.sinks.warehouse import Warehouse
from studyloom.sources import landed
from tests.support import (
    RESPONSES_SCHEMA,
    SUBMISSIONS_SCHEMA,
    at,
    to_multiset,
    call,
    make_protocol_list,
    protocol,
    published,
    run_sql,
    submission,
)


def test_quality_checks_match_reference_sql(spark, small):
    def count_non_empty(table, predicate):
        log_table = gate.GATED_TABLES[table]
        sql = crosscheck.render_sql(table).replace(
            f"FROM {log_table}", f"FROM (SELECT * FROM {log_table} WHERE {predicate})"
        )
        columns = run_sql(small, sql).to_pydict()
        return {
            name: sum(v not in (None, "") for v in columns[name])
            for name in columns.keys() - {"TimeStamp"}
        }

    expected = set()
    for table in gate.GATED_TABLES:
        old_counts = count_non_empty(table, "fetched_at < '2024-06-01'")
        for candidate, predicate in ("partial", "fetched_at >= '2024-06-01'"), (
            "full",
            "true",
        ):
            new_counts = count_non_empty(table, predicate)
            passed = {
                name: 10 * new_counts[name] >= 9 * old_counts[name]
                for name in new_counts
            }
            expected |= {
                (
                    candidate,
                    table,
                    c,
                    old_counts[c],
                    new_counts[c],
                    passed[c],
                    all(passed.values()),
                )
                for c in new_counts
            }
            old_counts = new_counts if all(passed.values()) else old_counts
    assert set(to_multiset(gate.load_quality_gate(spark, small))) == expected


def test_gate_blocks_load_when_column_completeness_drops(spark, landing, settings):
    session = spark.newSession()

    def run_gate(num_titles, day, **options):
        bodies = {
            str(number): protocol(protocol_title=" " if number < num_titles else "")
            for number in range(10)
        }
        landing.add(
            "protocol_details",
            *[call(number, body, at(day)) for number, body in bodies.items()],
        )
        checks_df = gate.load_quality_gate(
            session, landing.path, settings, tables=["protocol_table"], **options
        )
        title_checks_df = checks_df.filter("column_name = 'protocol_title'").drop(
            "table_name", "column_name"
        )
        published_dfs = session.table("protocol_table"), published(
            spark, settings, "protocol_table"
        )
        return set(to_multiset(title_checks_df)), {
            df.filter("protocol_title != ''").count() for df in published_dfs
        }

    landing.add("protocol_lists", call("active", make_protocol_list(*"0123456789")))
    candidates = {"tonight": datetime.min}
    assert run_gate(10, 0) == (
        {("partial", 10, 0, False, False), ("full", 10, 10, True, True)},
        {10},
    )
    assert run_gate(9, 1, candidates=candidates) == (
        {("tonight", 10, 9, True, True)},
        {9},
    )
    assert run_gate(8, 2, candidates=candidates) == (
        {("tonight", 9, 8, False, False)},
        {9},
    )
    assert (
        Warehouse(spark, f"{settings.target}/candidates/tonight")
        .read("protocol_table")
        .count()
        == 10
    )
    assert published(spark, settings, "load_checks").filter("NOT passed").count() == 1
    assert run_gate(5, 3, candidates=candidates, allowed_loss=0.5) == (
        {("tonight", 9, 5, True, True)},
        {5},
    )


def test_gate_derives_keys_once_and_counts_each_version_once(
    spark, landing, settings, monkeypatch
):
    evaluation_count = spark.sparkContext.accumulator(0)
    counted_tables = []
    original_read_table = landed.read_table
    original_filled = gate._filled

    @udf("boolean")
    def record_evaluation(_):
        evaluation_count.add(1)
        return True

    def read_table_spy(session, folder, table):
        df = original_read_table(session, folder, table)
        return (
            df.filter(record_evaluation("submission_id"))
            if table == "irb_submissions"
            else df
        )

    monkeypatch.setattr(landed, "read_table", read_table_spy)
    monkeypatch.setattr(
        gate,
        "_filled",
        lambda table, *args: counted_tables.append(table)
        or original_filled(table, *args),
    )
    landing.add("irb_submissions", submission("A"), submission("B"))
    landing.add("irb_details", call("A", {"parentStudyID": "A"}))
    landing.add("review_lists", call("A", [{"ID": "R"}]))
    gate.load_quality_gate(
        spark, landing.path, settings, tables=["irb_study_table", "review_table"]
    )
    assert evaluation_count.value == 2
    assert sorted(counted_tables) == 3 * ["irb_study_table"] + 3 * ["review_table"]


def test_shared_keys_handle_edge_cases_and_are_recomputed_each_run(
    spark, landing, settings
):
    def run_study_id_checks():
        checks_df = gate.load_quality_gate(
            spark, landing.path, settings, tables=["irb_study_table"]
        )
        return set(
            to_multiset(
                checks_df.filter("column_name = 'parentStudyID'"),
                "candidate",
                "old_filled",
                "new_filled",
            )
        )

    duplicate_row = submission("A")
    landing.add(
        "irb_submissions",
        duplicate_row,
        duplicate_row,
        submission(""),
        submission(None),
        submission("B", kind=None),
    )
    landing.add(
        "irb_details",
        *[call(key, {"parentStudyID": f"id {key}"}) for key in ("A", "", "B", None)],
    )
    assert run_study_id_checks() == {("partial", 2, 0), ("full", 2, 2)}
    landing.add("irb_submissions", submission("B"))
    assert run_study_id_checks() == {("partial", 2, 0), ("full", 2, 3)}


def test_candidate_is_compared_with_last_published_version(spark, landing, settings):
    baseline_df = spark.createDataFrame(
        [("P", "")], "protocol_number string, retired string"
    )
    Warehouse(spark, settings.target).publish("protocol_table", baseline_df)
    landing.add("protocol_lists", call("active", make_protocol_list("P", "Q")))
    landing.add("protocol_details", call("P", protocol()), call("Q", protocol(), at(1)))
    start_times = {"none": at(2), "both": at(0), "one": at(1), "again": at(0)}
    checks_df = gate.load_quality_gate(
        spark, landing.path, settings, tables=["protocol_table"], candidates=start_times
    )
    number_checks_df = checks_df.filter("column_name = 'protocol_number'").select(
        "candidate", "old_filled", "published"
    )
    assert set(to_multiset(number_checks_df)) == {
        ("none", 1, False),
        ("both", 1, True),
        ("one", 2, False),
        ("again", 2, True),
    }
    assert set(
        to_multiset(checks_df.filter("column_name = 'retired'"), "candidate")
    ) == {("none",), ("both",)}


def test_submissions_are_published_for_downstream_irb_loads(spark, landing, settings):
    valid_submission = {
        "ID": "S1",
        "parentStudyID": "B",
        "submissionType": "Initial Study",
    }
    landing.add(
        "submission_lists",
        call("p1", [valid_submission, {"id": 7}]),
        call("p2", "down", status=503),
    )
    landing.add("irb_details", call("B", {"parentStudyID": "B"}))
    raw_lists.submission_list_table(spark, landing.path, settings)
    assert (
        published(spark, settings, "submission_list_table").columns
        == SUBMISSIONS_SCHEMA.names
    )
    rejects = to_multiset(
        published(spark, settings, "submission_list_table_rejects"), "reason", "body"
    )
    assert rejects == {("no_id", '{"id":7}'): 1, ("http_error", "down"): 1}
    assert published(spark, settings, "unanswered_submission_pages").collect() == [
        ("p2",)
    ]
    studies_df = loads.irb_study_table(
        spark, landing.path, replace(settings, reuse_published=True)
    )
    assert to_multiset(studies_df, "parentStudyID") == {("B",): 1}


def test_raw_exports_apply_allowlist_and_report_missing_records(
    spark, landing, settings
):
    valid_response = call(
        "first", [{"protocol_number": "A", "extra": 1}, {"protocol_number": "Z"}]
    )
    # The truncated body is synthetic test data.
    truncated_response = call("second", '[{"protocol_number": "B"}', at(1))
    schema = RESPONSES_SCHEMA.append(pa.field("records", pa.list_(pa.string())))
    landing.add(
        "oversight_exports",
        valid_response | {"records": ["A", "Z"]},
        truncated_response | {"records": ["A", "B"]},
        schema=schema,
    )
    result_df = raw_lists.oversight_export_table(
        spark, landing.path, settings, literal_rows(spark, "n", "AABC"), ["extra"]
    )
    assert result_df.collect() == [
        (1, settings.as_of, "1", valid_response["response_id"], True)
    ]
    assert set(
        to_multiset(published(spark, settings, "unanswered_oversight_records"))
    ) == {("B",), ("C",)}
    assert to_multiset(
        published(spark, settings, "oversight_export_table_rejects"), "reason"
    ) == {("bad_json",): 1}
