"""Tests for strict parsing, JSON text preservation and schemaless documents. Malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from studyloom.functions.json_values import (
    restore_numbers,
    compact_json,
    protect_numbers,
    string_only,
    text_or_blank,
)
from studyloom.operators import open_schema
from studyloom.operators.parsing import parse_documents

VALID_JSON = [
    '{"a": 1}',
    " [1] \n",
    "null",
    "5",
    '"x"',
    '{"a": 1, "a": 2}',
    '{"a": "\\ud800"}',
    "[1.50, -0, 2E+3]",
]
INVALID_JSON = [
    *[
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": [1',
        "{'a': 1}",
        "[NaN]",
        "[01]",
        "[1,]",
        "{1.5: 2}",
        '["\t"]',
        '["\\x"]',
    ],
    *['{"a": 1} x', "{}{}", "1, 2", "[1]]", "1]}}", '1], "b": [2', '1], "b": []}}'],
]

TEXTS = st.text('ab"\\/{}[]:,uD8\n\t é😀1.e-', max_size=8)
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=12,
)


def make_body_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "body string").coalesce(1)


def parse_field_a(spark, texts, *columns):
    protected_df = make_body_df(spark, texts).withColumn(
        "text", protect_numbers(col("body"))
    )
    return (
        parse_documents(protected_df, col("text"), "struct<a: variant>")
        .select(*columns)
        .collect()
    )


def test_both_parsers_accept_only_well_formed_json(spark):
    df = make_body_df(spark, VALID_JSON + INVALID_JSON)
    expected = [True] * len(VALID_JSON) + [False] * len(INVALID_JSON)
    for text_col in col("body"), protect_numbers(col("body")):
        assert [
            row.is_json for row in parse_documents(df, text_col, "string").collect()
        ] == expected
    assert [
        leaves is not None
        for (leaves,) in df.select(open_schema.extract_leaves("body")).collect()
    ] == expected


def test_unwraps_envelope_even_when_payload_is_null(spark):
    texts = [
        '{"data": {"a": 1}}',
        '{"a": 2}',
        '{"data": null, "a": 3}',
        '{"data": [], "a": 4}',
    ]
    parsed_df = parse_documents(
        make_body_df(spark, texts), col("body"), "struct<a: int>", envelope="data"
    )
    assert [row.doc for row in parsed_df.collect()] == [(1,), (2,), None, None]


def project_to_schema(value, schema):
    """Project ``value`` onto a schema given as nested lists, dicts and ``str``."""
    if value is None or schema is str:
        return value
    if type(value) is not type(schema):
        return None
    if isinstance(schema, list):
        return [project_to_schema(item, schema[0]) for item in value]
    return {
        name: project_to_schema(value.get(name), field_schema)
        for name, field_schema in schema.items()
    }


def or_schema_mismatch(valid_strategy):
    return st.one_of(
        valid_strategy,
        valid_strategy,
        st.sampled_from([None, "", "x", 0, True, [], [[1]], {}, {"other": [{}]}]),
    )


PEOPLE = or_schema_mismatch(
    st.lists(
        or_schema_mismatch(
            st.fixed_dictionaries({}, optional={"name": TEXTS, "other": VALUES})
        )
    )
)
TEAMS = or_schema_mismatch(
    st.fixed_dictionaries({"other": VALUES, "people": PEOPLE, "after": TEXTS})
)


@given(st.lists(TEAMS, min_size=30, max_size=30))
def test_type_mismatch_nulls_only_the_affected_value(spark, teams):
    schema = "struct<people: array<struct<name: string>>, after: string>"
    parsed = parse_documents(
        make_body_df(spark, map(json.dumps, teams)), col("body"), schema
    ).toArrow()
    assert all(parsed["is_json"].to_pylist())
    assert parsed["doc"].to_pylist() == [
        project_to_schema(team, {"people": [{"name": str}], "after": str})
        for team in teams
    ]


def test_rejects_truncated_documents(spark):
    text = '{"data": [{"a": [1, 2]}, {"a": []}], "b": [{"c": "]}"}]}'
    truncated = [text[:stop] for stop in range(len(text))] + [
        text[start:] for start in range(1, len(text))
    ]
    parsed_df = parse_documents(
        make_body_df(spark, truncated),
        col("body"),
        "array<struct<a: array<int>>>",
        envelope="data",
    )
    assert parsed_df.filter("is_json OR doc IS NOT NULL").isEmpty()


def test_missing_field_is_blank_and_null_is_preserved(spark):
    texts = [
        "{}",
        '{"a": null}',
        '{"a": "x"}',
        '{"a": {"b": null}}',
        '{"a": {"b": 7}}',
        '{"a": {}}',
    ]
    rows = parse_field_a(
        spark, texts, text_or_blank(col("doc.a")), text_or_blank(col("doc.a"), "b")
    )
    assert rows == [
        ("", ""),
        (None, None),
        ("x", ""),
        ('{"b":null}', None),
        ('{"b":7}', "7"),
        ("{}", ""),
    ]


def test_numeric_literals_are_preserved_and_not_treated_as_strings(spark):
    numbers = ["1.50", "1e3", "-0", "12", "9" * 50]
    value_col = col("doc.a")
    texts = [f'{{"x": "\\" 2.0", "a": {number}}}' for number in numbers]
    assert parse_field_a(
        spark, texts, restore_numbers(value_col.cast("string")), string_only(value_col)
    ) == [(n, None) for n in numbers]


@given(st.lists(VALUES, min_size=30, max_size=30), st.booleans())
def test_compact_json_matches_json_dumps(spark, values, ensure_ascii):
    texts = [
        json.dumps({"a": value}, indent=1, ensure_ascii=ensure_ascii)
        for value in values
    ]
    expected = [
        None if v is None else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        for v in values
    ]
    assert [
        text
        for (text,) in parse_field_a(
            spark, texts, compact_json(col("doc.a"), "text", "$.a")
        )
    ] == expected


def evaluate_on_body(spark, text, column):
    return make_body_df(spark, [text]).select(column).first()[0]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('{"b":{"x":1},"a":{"x":2.50},"e":[],"z":null}', {"x": "2.50", "z": None}),
        (
            '{"t":["p",true],"v":[{"ph":[7,8]}]}',
            {"t_1": "p", "t_2": "true", "ph_1_1": "7", "ph_2_1": "8"},
        ),
        ('{"a":[1],"a_1":null,"A_1":2}', {"a_1": None, "A_1": "2"}),
        ('"\\u00e9"', {"": "é"}),
    ],
)
def test_extract_leaves(spark, text, expected):
    assert evaluate_on_body(spark, text, open_schema.extract_leaves("body")) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ('[{"a":1},2]', [{"a": "1"}, {"": "2"}]),
        ('{"z":[{"a":1},3],"b":3}', [{"a_1": "1", "_2": "3"}]),
        ("5", []),
    ],
)
def test_extract_leaf_records(spark, text, expected):
    assert (
        evaluate_on_body(spark, text, open_schema.extract_leaf_records("body"))
        == expected
    )


def test_dotted_records_flatten_objects_and_preserve_arrays(spark):
    text = '{"data": [{"a": {"b": 1, "c": {}}, "l": [1.0, {"z": "\\u00e9", "y": null}]}, 4]}'
    expected = [{"a.b": "1", "l": '[1.0,{"z":"é","y":null}]'}, None]
    assert (
        evaluate_on_body(
            spark, text, open_schema.extract_dotted_records("body", "data")
        )
        == expected
    )


def test_typed_paths_are_distinct_by_path_and_type(spark):
    typed_paths = evaluate_on_body(
        spark,
        '{"a": [1, 2.5, null, {"b": true}], "a[]": 3, "c": {}}',
        open_schema.extract_typed_paths("body"),
    )
    assert sorted(typed_paths) == [
        ("$", "object"),
        ("$.a", "array"),
        ("$.a[]", "null"),
        ("$.a[]", "number"),
        ("$.a[]", "object"),
        ("$.a[].b", "boolean"),
        ("$.c", "object"),
    ]


def test_expand_map_column_creates_one_column_per_key(spark):
    records = [(1, {"ID": "a", "x.y": "b"}), (2, {"id": "c", "N": "d"})]
    wide_df = open_schema.expand_map_column(
        spark.createDataFrame(records, "n int, cells map<string,string>"), "cells"
    )
    assert wide_df.columns == ["n", "ID", "N_", "id_", "x.y"]
    assert wide_df.collect() == [(1, "a", None, None, "b"), (2, None, "d", "c", None)]
