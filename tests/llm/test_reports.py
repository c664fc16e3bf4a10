"""Tests for reports on edge-case rows with conflicting column names, realistic tables and empty tables."""

import pytest

from studyloom.llm import expected_sql, queries
from tests.llm.corpus import documents, run_sql
from tests.support import assert_same_rows, start_jobs

EXPECTED_SQL_BY_REPORT = {
    "license_report": expected_sql.BASE_LICENSE_PLACES,
    "exact_duplicate_groups": expected_sql.EXACT_DUPLICATE_GROUPS,
    "quality_verdicts": expected_sql.BASE_QUALITY_STATISTICS,
    "source_mix": expected_sql.SOURCE_TARGETS,
    "url_verdicts": expected_sql.URL_VERDICTS,
}
REPORTS = (
    *EXPECTED_SQL_BY_REPORT,
    "toxicity_scores",
    "stored_token_ids",
    "near_duplicate_groups",
    "packed_pieces",
)


@pytest.fixture(scope="module", params=["odd_corpus", "small"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    yield from start_jobs(
        spark, {name: getattr(queries, name) for name in EXPECTED_SQL_BY_REPORT}, folder
    )


@pytest.fixture(scope="module")
def empty_results(spark, empty_corpus):
    yield from start_jobs(
        spark, {name: getattr(queries, name) for name in REPORTS}, empty_corpus
    )


@pytest.mark.parametrize("name", EXPECTED_SQL_BY_REPORT)
def test_report_matches_reference_sql(name, folder, results):
    assert_same_rows(
        results[name].result(), run_sql(folder, EXPECTED_SQL_BY_REPORT[name])
    )


@pytest.mark.parametrize("name", REPORTS)
def test_empty_tables_produce_no_rows(name, empty_results):
    assert empty_results[name].result().num_rows == 0


def test_toxicity_scoring_handles_edge_case_labels_and_texts(spark, odd_corpus):
    scores = queries.toxicity_scores(spark, odd_corpus).collect()
    assert sorted(row.doc_id for row in scores) == sorted(
        doc_id for doc_id, *_ in documents()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
