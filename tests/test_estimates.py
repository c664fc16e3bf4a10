"""Tests that approximate aggregates match exact results within their stated error bounds."""

import pytest

from studyloom import crosscheck
from studyloom.plans import estimates
from tests.support import run_sql


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.1")


def get_exact_rows(source, query_name):
    return [
        tuple(row.values())
        for row in run_sql(source, crosscheck.render_sql(query_name)).to_pylist()
    ]


def test_distinct_investigators(spark, source):
    estimated = {
        (ic, month): n
        for ic, month, n in estimates.approx_distinct_investigators(
            spark, source
        ).collect()
    }
    exact = {
        (ic, month): n
        for ic, month, n in get_exact_rows(source, "exact_distinct_investigators")
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_delay_quantiles(spark, source):
    delays_by_year = dict(get_exact_rows(source, "results_delays_by_year"))
    rows = estimates.approx_results_delay_quantiles(spark, source).collect()
    assert sorted(row.completion_year for row in rows) == sorted(delays_by_year)
    for year, count, *quantiles in rows:
        assert count == len(delays_by_year[year]) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, delay in enumerate(delays_by_year[year], 1)
                if delay == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_busiest_studies(spark, source):
    estimated = {
        (year, study): n
        for year, study, n in estimates.approx_busiest_studies(spark, source).collect()
    }
    for year, study, count, total in get_exact_rows(source, "yearly_submission_counts"):
        if (year, study) in estimated:
            assert (
                count * 200 >= total
                and abs(estimated.pop((year, study)) - count) * 200 <= total
            )
        else:
            assert count * 100 < total
    assert not estimated
