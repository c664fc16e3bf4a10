"""Tests for incremental merges and history tables with reruns and late-arriving data."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from studyloom.plans import history, incremental, nightly
from studyloom.reading import attach_views
from studyloom.sinks.warehouse import Warehouse
from studyloom.sources.landed import table_path
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    call,
    make_protocol_list,
    protocol,
    published,
    study,
)


def test_upsert_merges_only_changed_months_and_preserves_deletes(
    spark, landing, settings
):
    def run_upsert():
        result_df = incremental.protocol_upsert(spark, landing.path, settings)
        merge_count = len(
            list(Warehouse(spark, settings.target).versions("merged/current_protocols"))
        )
        return (
            dict(result_df.select("protocol_number", "protocol_title").collect()),
            merge_count,
        )

    landing.add(
        "protocol_details",
        call("kept", protocol(protocol_title="March"), at(0)),
        call("kept", protocol(protocol_title="April"), at(40)),
        call("deleted", protocol(), at(0)),
        call("deleted", {"responseCode": 404}, at(70)),
    )
    assert run_upsert() == run_upsert() == ({"kept": "April"}, 3)
    late_responses = [
        call(key, protocol(protocol_title="late"), at(5))
        for key in ("kept", "deleted", "new")
    ]
    landing.add("protocol_details", *late_responses)
    assert run_upsert() == ({"kept": "April", "new": "late"}, 4)


def test_incremental_sync_resumes_from_watermark(spark, small, landing, settings):
    schema = pq.read_schema(table_path(small, "publications"))

    def append_and_sync(*rows):
        landing.add(
            "publications",
            *[dict(zip(("pub_id", "title", "updated_at"), row)) for row in rows],
            schema=schema,
        )
        result_df = incremental.publication_incremental_sync(
            spark, landing.path, settings
        )
        return dict(result_df.select("pub_id", "title").collect())

    watermark = datetime(2024, 2, 1, 0, 0, 0, 500)
    initial_rows = (
        (1, "undated", None),
        (2, "old", datetime(2023, 5, 1)),
        (3, "a", watermark),
    )
    assert append_and_sync(*initial_rows) == {1: "undated", 2: "old", 3: "a"}
    assert append_and_sync((2, "new", datetime(2024, 3, 1)), (4, "b", watermark)) == {
        1: "undated",
        2: "new",
        3: "a",
        4: "b",
    }
    last_merge_df = published(spark, settings, "merged/current_publications")
    assert to_multiset(last_merge_df, "pub_id") == Counter([(1,), (2,), (3,), (4,)])
    assert append_and_sync((5, "misdated", datetime(2999, 1, 1)))[5] == "misdated"
    assert append_and_sync((6, "still seen", settings.as_of))[6] == "still seen"
    assert append_and_sync((7, "late and undated", None))[7] == "late and undated"


def test_merged_tables_are_exposed_as_views_in_reader_session(spark, landing, settings):
    landing.add(
        "protocol_details",
        call("a", protocol()),
        call("b", protocol()),
        call("b", protocol(404), at(40)),
    )
    result_df = incremental.protocol_upsert(spark, landing.path, settings)
    reader_session = spark.newSession()
    attach_views(reader_session, settings.target)
    assert [view.name for view in reader_session.catalog.listTables()] == [
        "current_protocols"
    ]
    assert (
        to_multiset(reader_session.table("current_protocols")) == to_multiset(result_df)
        and result_df.count() == 1
    )


def test_registry_merge_deduplicates_responses_and_skips_noop_writes(
    spark, landing, settings
):
    def run_merge():
        counts = dict(
            incremental.registry_merge(spark, landing.path, settings)
            .select("nctId", "candidates")
            .collect()
        )
        return counts, set(Path(settings.target).rglob("*"))

    lower_id_response = call("B", study("B"))
    duplicate_response = call("A", study("A"))
    landing.add("registry_pages", call("page", {"studies": [study("A"), study("C")]}))
    landing.add("registry_studies", duplicate_response)
    assert run_merge() == run_merge()
    landing.add("registry_studies", duplicate_response, lower_id_response)
    assert run_merge()[0] == {"A": 2, "B": 1, "C": 1}
    assert to_multiset(
        published(spark, settings, "merged/merged_registry"), "nctId"
    ) == {("B",): 1}


def test_full_load_can_maintain_latest_responses_incrementally(
    spark, landing, settings
):
    def load_and_get_titles(*calls):
        landing.add(
            "protocol_details",
            *[
                call(key, protocol(protocol_title=str(day)), at(day))
                for key, day in calls
            ],
        )
        nightly.full_load(
            spark, landing.path, settings, ["protocol_table"], keep_latest_calls=True
        )
        return set(
            to_multiset(
                published(spark, settings, "protocol_table"),
                "protocol_number",
                "protocol_title",
            )
        )

    landing.add("protocol_lists", call("active", make_protocol_list(*"ABC")))
    assert load_and_get_titles(("A", 1), ("A", 2), ("B", 5), ("C", 5)) == {
        ("A", "2"),
        ("B", "5"),
        ("C", "5"),
    }
    assert load_and_get_titles(("A", 3), ("B", 4)) == {
        ("A", "3"),
        ("B", "5"),
        ("C", "5"),
    }
    assert set(
        to_multiset(
            published(spark, settings, "merged/latest_protocol_details"), "request_key"
        )
    ) == {("A",), ("B",)}


def test_reruns_are_idempotent(spark, small, settings):
    for job in (
        incremental.registry_merge,
        history.protocol_history,
        history.response_archive,
    ):
        job(spark, small, settings)
        result_df = job(spark, small, settings)
        assert_matches_sql(job.__name__, small, result_df.toArrow())
    archive_df = spark.read.parquet(f"{settings.target}/response_archive")
    body_sizes_df = archive_df.selectExpr(
        "response_id", "fetch_day", "octet_length(body)"
    )
    assert to_multiset(body_sizes_df) == to_multiset(
        result_df.selectExpr("response_id", "date(first_fetched_at)", "body_bytes")
    )
