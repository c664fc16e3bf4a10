"""Tests that unusually large or deeply nested documents are read without truncation."""

import json

import pytest
from pyspark.sql.functions import col

from studyloom.feeds import irb
from studyloom.operators.parsing import MAX_DEPTH_WITH_VARIANTS, parse_documents
from studyloom.plans import documents, linking, loads
from tests.support import (
    to_multiset,
    call,
    make_protocol_list,
    person,
    protocol,
    published,
    study,
    submission,
)


def test_long_title_matching_uses_all_tokens(spark, landing):
    tokens = [f"w{i}" for i in range(20_000)]
    landing.add("protocol_lists", call("active", make_protocol_list("P")))
    landing.add(
        "protocol_details", call("P", protocol(protocol_title=" ".join(tokens)))
    )
    titles = {"enough": tokens[4000:], "one short": tokens[4001:]}
    studies = [
        study(study_id, {"officialTitle": " ".join(title)})
        for study_id, title in titles.items()
    ]
    landing.add("registry_pages", call("page", {"studies": studies}))
    assert linking.registry_title_matches(spark, landing.path).collect() == [
        ("P", "enough", 0.8)
    ]


def test_loads_thousands_of_investigators_per_protocol(spark, landing):
    investigators = [person("Ada", f"Quill {i % 3000}") for i in range(4000)]
    landing.add("protocol_lists", call("active", make_protocol_list("P")))
    landing.add("protocol_details", call("P", protocol(investigators=investigators)))
    assert loads.investigator_table(spark, landing.path).count() == 3000


def test_large_nested_json_is_preserved_verbatim(spark, landing):
    attachments = (
        "[" + ",".join(['{"z":1.50,"name":"\\"é😀\\\\","a":[null]}'] * 60_000) + "]"
    )
    landing.add("irb_submissions", submission("S"))
    landing.add(
        "irb_details",
        call("S", f'{{"parentStudyID": "S", "{irb.DOCUMENTS}": {attachments}}}'),
    )
    assert (
        loads.irb_study_table(spark, landing.path).first()[irb.DOCUMENTS] == attachments
    )


def test_deeply_nested_document_is_fully_flattened(spark, landing, settings):
    depth = 990
    review = (
        '{"ID": "R", "a": '
        + '{"a": ' * (depth - 1)
        + json.dumps("bottom")
        + "}" * depth
    )
    landing.add("irb_submissions", submission("S"))
    landing.add("review_lists", call("S", f"[{review}]"))
    leaves_df = documents.flatten_leaves(spark, landing.path, table="review_lists")
    assert dict(leaves_df.select("leaf_name", "leaf_value").collect()) == {
        "ID_1": "R",
        "a_1": "bottom",
    }
    loads.review_table(spark, landing.path, settings)
    assert (
        published(spark, settings, "review_table").first()[".".join("a" * depth)]
        == "bottom"
    )


@pytest.mark.parametrize(
    "opening, closing, name", [('{"a":', "}", "a"), ("[", "]", "_1" * 30_000)], ids="{["
)
def test_extracts_leaves_at_any_depth(spark, landing, opening, closing, name):
    # The second body is a synthetic truncated response.
    landing.add(
        "protocol_details",
        call("P", opening * 30_000 + "7" + closing * 30_000),
        call("Q", opening * 30_000),
    )
    assert to_multiset(
        documents.flatten_leaves(spark, landing.path), "leaf_name", "leaf_value"
    ) == {(name, "7"): 1}


def test_depth_limit_applies_only_to_schemas_with_variants(spark):
    def parse_nested(depth, schema, field="unused"):
        body = f'{{"data": {{"{field}": {"[" * depth}{"]" * depth}, "a": "x"}}}}'
        parsed_df = parse_documents(
            spark.createDataFrame([(body,)], ["body"]), col("body"), schema, "data"
        )
        return tuple(parsed_df.select("is_json", "doc.a").first())

    variant_schema = "struct<a: string, v: variant>"
    assert parse_nested(30_000, "struct<a: string>") == (True, "x")
    assert parse_nested(MAX_DEPTH_WITH_VARIANTS - 10, variant_schema) == (True, "x")
    assert parse_nested(MAX_DEPTH_WITH_VARIANTS - 10, variant_schema, field="v") == (
        True,
        "x",
    )
    assert parse_nested(MAX_DEPTH_WITH_VARIANTS, variant_schema) == (False, None)


def test_very_wide_review_does_not_block_load(spark, landing, settings):
    wide_review = {"ID": "wide", "n": {f"k{i}": i for i in range(10_001)}}
    landing.add("irb_submissions", submission("S"))
    landing.add("review_lists", call("S", [wide_review, {"ID": "usual"}]))
    assert to_multiset(loads.review_table(spark, landing.path, settings), "ID") == {
        ("wide",): 1,
        ("usual",): 1,
    }
    assert to_multiset(published(spark, settings, "review_table"), "`n.k10000`") == {
        ("10000",): 1,
        (None,): 1,
    }
    assert (
        len(
            published(spark, settings, "review_records")
            .filter("ID = 'wide'")
            .first()
            .other_fields
        )
        == 10_001
    )
