"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from studyloom.llm import rows
from studyloom.llm.queries import read_corpus_table
from studyloom.operators.staging import stage
from tests.llm.corpus import LONG_TEXT, frame, generate_text, write_corpus
from tests.support import to_multiset
from tests.test_plans_at_scale import executed_plan


def test_every_stage_takes_effect(spark, tmp_path):
    clean_docs = [
        (n, generate_text(n), "en", "a" if n < 40 else None) for n in range(50)
    ] + [(50, LONG_TEXT, None, "a")]
    # The low-quality documents are synthetic.
    low_quality_docs = [
        (100, None),
        (101, "too short"),
        (102, generate_text(102).replace(" ", "### ")),
        (103, "again and " * 60),
    ]
    duplicates = [(200, clean_docs[1][1]), (None, clean_docs[2][1]), clean_docs[3]]
    corpus_dir = write_corpus(
        tmp_path,
        [*clean_docs, *low_quality_docs, *duplicates, (300, f"{LONG_TEXT} coda")],
    )

    docs_df, ids_by_stage = read_corpus_table(spark, corpus_dir), {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, stage(
            transform(spark, docs_df, corpus_dir)
        )
        assert docs_df.dtypes == input_dtypes
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in to_multiset(docs_df, "doc_id").elements()
        )
    assert ids_by_stage["quality_rules"] == Counter([*range(51), 200, None, 3, 300])
    assert ids_by_stage["exact_dedup"] == Counter([*range(51), 300])
    assert ids_by_stage["near_dedup"] == Counter(range(51))
    assert all(ids_by_stage["source_mixing"][n] == 3 for n in range(40, 50))

    first_pieces_df = corpus_pipeline.run(spark, corpus_dir).filter("start = 0")
    assert (
        Counter(row.doc_id for row in first_pieces_df.collect())
        == ids_by_stage["source_mixing"]
    )


def test_empty_corpus_produces_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_near_dedup_uses_sort_merge_join_for_probes(spark, probe_joins):
    docs_df = frame(spark, [(n, generate_text(n % 20)) for n in range(30)])
    assert to_multiset(corpus_pipeline.near_dedup(spark, docs_df, ""), "doc_id") == {
        (n,): 1 for n in range(20)
    }
    assert probe_joins == ["SortMergeJoin"]


@pytest.mark.parametrize(
    "cells, join", [(29, "SortMergeJoin"), (30, "BroadcastHashJoin")]
)
def test_broadcast_threshold_counts_all_three_fields_of_dropped_keys(
    scattered, monkeypatch, cells, join
):
    monkeypatch.setattr(rows, "BROADCAST_CELLS", cells)
    deduped_df = corpus_pipeline.near_dedup(
        scattered, frame(scattered, [(n, generate_text(0)) for n in range(11)]), ""
    )
    assert join in executed_plan(deduped_df)
    assert to_multiset(deduped_df, "doc_id") == {(0,): 1}
