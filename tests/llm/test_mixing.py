"""Tests for source mixing: target sizes, sampling rates and per-document copy counts."""

import math
from collections import Counter

import pytest

from studyloom.llm import rows
from studyloom.llm.mixing import Mixture, mix_sources, plan_mix
from tests.llm.corpus import frame
from tests.support import to_multiset

DOCS = [
    (n, "w " * (1 + n % 7), "en", "a" if n < 1500 else "b" if n < 1950 else None)
    for n in range(2000)
]


def test_sampled_sizes_approximate_capped_targets(spark):
    plan = plan_mix(frame(spark, DOCS), Mixture((1, 2, 3))).collect()
    sizes, targets = (
        {row.source: row[name] for row in plan} for name in ("source_size", "target")
    )
    remaining_budget = sum(sizes.values()) - 3 * sizes[None]
    assert targets == pytest.approx(
        {
            "a": remaining_budget / 3,
            "b": 2 * remaining_budget / 3,
            None: 3 * sizes[None],
        }
    )
    sampled_sizes = Counter()
    for row in plan:
        assert row.copies in (math.floor(row.rate), math.ceil(row.rate))
        sampled_sizes[row.source] += row.copies * row.size
    assert sampled_sizes == pytest.approx(targets, rel=0.01)


def test_single_draw_assigns_extra_copies_at_fractional_rate(spark):
    mixture = Mixture(
        {"a": 1.0}, total=1.3 * sum(1 + n % 7 for n in range(1500)), draws=1
    )
    copies = to_multiset(plan_mix(frame(spark, DOCS), mixture), "source", "copies")
    assert copies.keys() == {("a", 1), ("a", 2), ("b", 0), (None, 0)}
    assert copies["a", 2] / 1500 == pytest.approx(0.3, abs=0.04)


def test_mix_matches_plan_regardless_of_partitioning_and_join_strategy(
    spark, scattered, monkeypatch
):
    edge_case_docs = [
        *DOCS[::10],
        DOCS[0],
        DOCS[0],
        (None, "x y", None, "b"),
        (None, None, None, "c"),
    ]
    planned_copies = Counter()
    for row in plan_mix(frame(spark, edge_case_docs), Mixture((1, 2, 3))).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    monkeypatch.setattr(rows, "BROADCAST_CELLS", 0)
    docs_df = frame(scattered, edge_case_docs[::-1]).repartition(5)
    mixed_df = mix_sources(docs_df, Mixture((1, 2, 3)))
    assert mixed_df.dtypes == docs_df.dtypes
    assert to_multiset(mixed_df, "doc_id", "source") == +planned_copies
