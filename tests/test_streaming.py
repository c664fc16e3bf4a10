"""Streaming results match batch results regardless of arrival order, restarts and crashes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from studyloom.feeds.irb import REPORTABLE_EVENT
from studyloom.jobs import all_jobs
from studyloom.sinks.merged_table import MergedTable
from studyloom.sinks.warehouse import Warehouse
from studyloom.sources.landed import table_path
from studyloom.streaming.protocol_streams import (
    stream_compliance_counts,
    stream_status_changes,
)
from studyloom.streaming.registry_streams import (
    live_registry_rejects,
    stream_registry_upsert,
)
from studyloom.streaming.submission_streams import (
    stream_new_studies,
    stream_safety_episodes,
    study_fetch_queue,
)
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

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}
STREAMED_TABLES = (
    "protocol_details",
    "registry_studies",
    "irb_details",
    "irb_submissions",
)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_despite_reordering_duplicates_and_crash(
    name, spark, small, landing, settings, monkeypatch
):
    def land_slice(start_fraction, end_fraction):
        for table in STREAMED_TABLES:
            rows = pq.read_table(table_path(small, table)).to_pylist()
            random.Random(7).shuffle(rows)
            landing.add(
                table,
                *rows[int(start_fraction * len(rows)) : int(end_fraction * len(rows))]
            )

    def run_stream():
        return STREAMING_JOBS[name](
            spark, landing.path, replace(settings, files_per_batch=1)
        )

    original_merge = MergedTable.merge

    def merge_then_crash_on_second_batch(table, changes, batch):
        original_merge(table, changes, batch)
        if batch == 1:
            raise InterruptedError("crashed on purpose")

    landing.add(
        "protocol_lists",
        *pq.read_table(table_path(small, "protocol_lists")).to_pylist()
    )
    land_slice(0.0, 0.4)
    land_slice(0.3, 0.7)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed on purpose"
    ):
        patch.setattr(MergedTable, "merge", merge_then_crash_on_second_batch)
        run_stream()
    land_slice(0.6, 1.0)
    assert_matches_sql(name, small, run_stream().toArrow())


def test_late_response_corrects_subsequent_status_change(spark, landing, settings):
    def process_status_updates(*updates):
        landing.add(
            "protocol_details",
            *[
                call("P", protocol(tracker_accrual_status=status), at(day))
                for day, status in updates
            ]
        )
        return set(
            to_multiset(
                stream_status_changes(spark, landing.path, settings),
                "changed_at",
                "old_status",
                "new_status",
            )
        )

    assert process_status_updates((1, "Open"), (5, "Closed")) == {
        (at(5), "Open", "Closed")
    }
    assert process_status_updates((3, "Closed")) == {(at(3), "Open", "Closed")}


def test_live_counts_retract_stale_contributions_and_track_as_of_date(
    spark, landing, settings
):
    def refresh_counts(year, *responses):
        landing.add("protocol_details", *responses)
        stream_compliance_counts(
            spark, landing.path, replace(settings, as_of=datetime(year, 6, 1))
        )
        return published(spark, settings, "live_compliance_counts").collect()

    landing.add("protocol_lists", call("active", make_protocol_list("P")))
    assert refresh_counts(
        2024, call("P", protocol(accrual_inst="A")), call("unlisted", protocol())
    ) == [("A", 1, 1, 1)]
    updated_protocol = protocol(
        accrual_inst="B",
        primary_completion_date="1/1/2025",
        tracker_accrual_status="Withdrawn",
    )
    assert refresh_counts(2024, call("P", updated_protocol, at(1))) == [("B", 1, 0, 0)]
    assert refresh_counts(2025) == [("B", 1, 0, 1)]


def test_polling_stream_processes_new_files_while_running(spark, landing, settings):
    session = spark.newSession()
    warehouse = Warehouse(spark, settings.target)

    def land_and_await_counts(protocol_number):
        previous_version = warehouse.current("live_compliance_counts")
        deadline = time.monotonic() + 300
        landing.add("protocol_details", call(protocol_number, protocol()))
        while warehouse.current("live_compliance_counts") == previous_version:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)
        return warehouse.read("live_compliance_counts").collect()

    landing.add("protocol_lists", call("active", make_protocol_list("P", "Q")))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_compliance_counts,
            session,
            landing.path,
            replace(settings, poll_seconds=1),
        )
        try:
            assert land_and_await_counts("P") == [("A", 1, 1, 1)]
            assert land_and_await_counts("Q") == [("A", 2, 2, 2)]
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().collect() == [("A", 2, 2, 2)]


def test_failed_lookup_is_quarantined_once(spark, landing, settings):
    failed_response = call("N", None, at(1), status=503)
    for responses in (call("N", study("N")), failed_response, failed_response), (
        failed_response,
    ):
        landing.add("registry_studies", *responses)
        assert to_multiset(
            stream_registry_upsert(spark, landing.path, settings), "nctId"
        ) == {("N",): 1}
    assert to_multiset(
        live_registry_rejects(Warehouse(spark, settings.target)), "reason"
    ) == {("http_error",): 1}


def test_episodes_use_one_file_per_bucket_despite_duplicate_and_invalid_rows(
    spark, landing, settings
):
    study_ids = [str(number) for number in range(100)]
    events = [
        submission(study_id, REPORTABLE_EVENT, at(day))
        for study_id in study_ids
        for day in (0, 40)
    ]
    invalid_events = [
        submission(study_id, REPORTABLE_EVENT, ts)
        for study_id, ts in ((None, at(0)), ("", at(0)), ("0", None))
    ]
    landing.add("irb_submissions", *events, *events, *invalid_events)
    episodes_df = stream_safety_episodes(spark, landing.path, settings)
    assert to_multiset(episodes_df) == {
        (study_id, at(day), at(day), 1): 1 for study_id in study_ids for day in (0, 40)
    }
    assert len(episodes_df.inputFiles()) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )

    landing.add("irb_submissions", *events, submission("0", REPORTABLE_EVENT, at(20)))
    merged_df = stream_safety_episodes(spark, landing.path, settings).filter(
        "parent_study_id = '0'"
    )
    assert merged_df.collect() == [("0", at(0), at(40), 3)]


def test_fetch_queue_deduplicates_studies(spark, landing, settings):
    for study_ids in "AAB", "BC":
        landing.add(
            "irb_submissions",
            *map(submission, study_ids),
            submission("D", "Modification")
        )
        stream_new_studies(spark, landing.path, settings)
    queue_df = study_fetch_queue(Warehouse(spark, settings.target))
    assert to_multiset(queue_df, "request_key") == {("A",): 1, ("B",): 1, ("C",): 1}


def test_fetch_queue_uses_one_file_per_bucket_despite_duplicate_and_invalid_rows(
    spark, landing, settings
):
    study_ids = ["", *map(str, range(100))]
    initial_submissions = [submission(study_id, when=None) for study_id in study_ids]
    landing.add(
        "irb_submissions",
        *initial_submissions,
        *initial_submissions,
        submission(None),
        submission("other", kind=None)
    )
    assert to_multiset(stream_new_studies(spark, landing.path, settings)) == {
        (study_id, at(1), None, 1): 1 for study_id in study_ids
    }
    queue_df = study_fetch_queue(Warehouse(spark, settings.target))
    assert to_multiset(queue_df, "request_key") == {
        (study_id,): 1 for study_id in study_ids
    }
    assert len(queue_df.inputFiles()) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
