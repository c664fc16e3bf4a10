"""Tests for the Bloom filter cascade and for URL rule matching against brute force. All hosts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from studyloom.llm.bloom_cascade import Cascade
from studyloom.llm.url_filter import evaluate_urls, build_rule_table
from tests.llm.corpus import PAGES_SCHEMA, frame
from tests.support import to_multiset


def test_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(40_000).select(
        "id", col("id").cast("string").alias("key")
    )
    cascade = Cascade.build(universe_df.filter("id % 20 = 0"), universe_df)
    assert len(cascade.levels) > 2
    assert 64 * sum(len(level.words) for level in cascade.levels) < 20 * 2000
    assert universe_df.filter(
        cascade.contains(col("key")) != (col("id") % 20 == 0)
    ).isEmpty()


@pytest.mark.parametrize("rules_per_cascade", [1000, 25])
def test_longest_matching_rule_takes_precedence(spark, rules_per_cascade):
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/é"], k=rng.randint(0, 2)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(40)
    ]
    urls = [
        (rng.choice([None, 1, n]), generate_host(), generate_path()) for n in range(300)
    ]

    def build_expected_row(page_id, host, path):
        matching_rules = [
            (v, h, p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(
            ((len(h + p), len(h), v, h + p) for v, h, p in matching_rules),
            default=("unlisted", None),
        )
        return page_id, host, path, rule, verdict

    pages_df = frame(
        spark,
        [(page_id, f"http://{host.upper()}{path}?q") for page_id, host, path in urls],
        PAGES_SCHEMA,
    )
    rules_df = build_rule_table(spark, [*rules, ("block", None, "/")])
    verdicts_df = evaluate_urls(pages_df, rules_df, "unlisted", rules_per_cascade)
    assert to_multiset(verdicts_df) == Counter(build_expected_row(*url) for url in urls)
    assert not re.search(
        "Join|EvalPython", verdicts_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_rules_use_default_verdict_and_invalid_rules_raise(spark):
    pages_df = frame(spark, [(1, "http://a.example/"), (2, None)], PAGES_SCHEMA)
    assert to_multiset(
        evaluate_urls(pages_df, build_rule_table(spark, [])), "rule", "verdict"
    ) == {(None, "allow"): 2}
    with pytest.raises(ValueError, match="allow or block"):
        evaluate_urls(pages_df, build_rule_table(spark, [("deny", "example", "/")]))
