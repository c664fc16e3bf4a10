"""Tests for column functions against manually computed values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from studyloom.functions import dates, identifiers, text

CASES = {
    dates.us_date: {
        "3/5/2020": date(2020, 3, 5),
        "02/29/2020": date(2020, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "02/30/2020",
                "3/5/20",
                " 3/5/2020",
                "3/5/2020\n",
                "2020-03-05",
                "1/1/0000",
                "",
                None,
            ]
        ),
    },
    dates.iso_date: {
        "2020": date(2020, 1, 1),
        "2020-3": date(2020, 3, 1),
        "2020-03-5": date(2020, 3, 5),
        **dict.fromkeys(
            [
                "2020-13",
                "2020-03-05T10:00",
                "20200305",
                "2020-",
                "2020 ",
                "२०२०",
                "0000",
                "",
                None,
            ]
        ),
    },
    dates.iso_period_end: {
        "2020": date(2020, 12, 31),
        "2020-2": date(2020, 2, 29),
        "2020-2-3": date(2020, 2, 3),
    },
    dates.a_year_after: {
        "2020-02-29": date(2021, 2, 28),
        "2019-02-28": date(2020, 2, 28),
    },
    identifiers.without_hyphens: {
        "21-X-N007": "21XN007",
        "000042 ": "000042 ",
        None: None,
    },
    identifiers.digits_only: {"21-X-N007": "21007", "abc": "", "٣1": "1"},
    identifiers.study_digits: {"IRB007": "007", "abc": None},
    identifiers.report_number: {
        "1 ABC XY000042-05": "ABCXY00004205",
        "-7": "",
        "": "",
        "1\ta": "\ta",
        None: None,
    },
    identifiers.funding_project: {"ZQA03": "ZQA", "03": None, "3": None, None: None},
    identifiers.is_placeholder: {
        None: True,
        "": True,
        "N/A": True,
        "None": True,
        "n/a": False,
        " ": False,
    },
    identifiers.is_registry_number: {
        "NCT01234567": True,
        "NCT01234567\n": False,
        "nct01234567": False,
        None: False,
    },
    text.ascii_lower: {"ÉaB": "Éab"},
    text.distinct_words: {"B-2, a; b é\u212a": ["2", "a", "b"], "?": [], None: None},
    text.plain_count: {"007": 7, "~12": None, "1234567890": None, "-1": None, "": None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    input_df = spark.createDataFrame(
        [(value,) for value in CASES[function]], "value string"
    )
    assert (
        dict(input_df.select("value", function(col("value"))).collect())
        == CASES[function]
    )


def test_full_name_renders_or_skips_missing_parts(spark):
    people_df = spark.createDataFrame(
        [("Ada", "", "Quill"), ("Ada", None, "Quill")], "a string, b string, c string"
    )
    names_df = people_df.select(
        text.full_name("a", "b", "c"), text.full_name("a", "b", "c", skip_missing=True)
    )
    assert names_df.collect() == [
        ("Ada  Quill", "Ada Quill"),
        ("Ada None Quill", "Ada Quill"),
    ]


@pytest.mark.parametrize(
    "time, expected",
    [
        (datetime(2020, 2, 3, 15, 4, 5), "02/03/2020 15:04 PM"),
        (datetime(2024, 3, 10, 2, 30), "03/10/2024 02:30 AM"),
    ],
)
def test_format_load_time(spark, time, expected):
    assert (
        spark.range(1)
        .select(dates.format_load_time(dates.timestamp_ntz_literal(time)))
        .first()[0]
        == expected
    )
