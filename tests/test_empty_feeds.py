"""Tests that every job handles empty input tables without producing spurious rows."""

import pytest

from tests.support import offline_jobs, start_jobs

JOBS = offline_jobs()

# These jobs emit one row per table, feed or field regardless of input; the ingest still requests the protocol lists.
EXPECTED_ROW_COUNTS = {
    "full_load": 7,
    "feed_counts": 4,
    "date_text_audit": 7,
    "live_api_ingest": 1,
    "load_quality_gate": 122,
}


@pytest.fixture(scope="module")
def results(request, spark, empty):
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    yield from start_jobs(spark, {name: JOBS[name] for name in job_names}, empty)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(name, results):
    result = results[name].result()
    assert result.num_columns > 0
    assert result.num_rows == EXPECTED_ROW_COUNTS.get(name, 0)
