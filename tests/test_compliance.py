"""Tests for the compliance report against manually computed results."""

from datetime import datetime

import pytest

from studyloom.functions.dates import timestamp_ntz_literal
from studyloom.plans.compliance_counts import summarize

PROTOCOLS = [
    ("A", "Interventional", "Open", "01/10/2024", "r1"),
    ("A", "Interventional", "Open", "01/10/2024", "r1"),
    ("A", "Interventional", "Withdrawn", "3/5/2020", "r2"),
    ("A", "Interventional", None, "12/31/2030", "N/A"),
    ("B", "Interventional", "Open", "", "r4"),
    ("B", "Interventional", "Open", "02/29/2020", "r5"),
    (None, "Interventional", "Open", "01/01/2020", "r6"),
    ("C", "Observational", "Open", "01/01/2020", "r7"),
    ("D", "Interventional", "Withdrawn", None, None),
]
REGISTRY = [
    ("r1", "2019-01-01", "2022-01", "2023-06-01"),
    ("r2", "2021-03-06", "2020-03-05", "2021-04-01"),
    ("r4", "", "2020-01-01", ""),
    ("r5", None, "2020-02-29", ""),
    ("r6", "2018-01-01", "2020-01-01", "2020-06-01"),
]


def report(spark, registry_rows=REGISTRY, now=datetime(2024, 6, 15, 12), **options):
    protocol_columns = [
        "accrual_inst",
        "study_type",
        "tracker_accrual_status",
        "primary_completion_date",
        "nct_number",
    ]
    registry_columns = [
        "nctId",
        "firstSubmitDate",
        "primaryCompletionDate",
        "lastUpdateSubmitDate",
    ]
    input_dfs = spark.createDataFrame(
        PROTOCOLS, protocol_columns
    ), spark.createDataFrame(registry_rows, registry_columns)
    return summarize(*input_dfs, timestamp_ntz_literal(now), **options).collect()


def test_counts_and_order(spark):
    assert report(spark) == [
        ("A", 4, 3, 3, 2, 1, None, 3, 2),
        ("B", 2, 2, 2, None, None, 1, None, 2),
        ("D", 1, *[None] * 7),
        (None, 1, *[None] * 7),
    ]


def test_duplicate_registry_row_affects_only_registry_counts(spark):
    assert report(spark, [*REGISTRY, REGISTRY[1]])[0] == (
        "A",
        4,
        3,
        3,
        2,
        2,
        None,
        4,
        2,
    )


def test_blank_dates_can_be_treated_as_unknown(spark):
    assert report(spark, blank_is_earliest=False)[1] == ("B", 2, 2, 1, *[None] * 5)


@pytest.mark.parametrize(
    "now, completed", [(datetime(2024, 1, 10), 1), (datetime(2024, 1, 10, 0, 0, 1), 3)]
)
def test_study_is_completed_only_after_start_of_completion_date(spark, now, completed):
    assert report(spark, now=now)[0].completed_protocol_count == completed
