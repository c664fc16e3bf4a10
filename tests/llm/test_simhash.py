"""Tests for SimHash and its multi-index search against brute-force reference implementations."""

import random
import re
import tracemalloc
from itertools import chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from studyloom.llm import simhash
from studyloom.llm.queries import near_duplicate_groups
from studyloom.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicates,
    iter_shingle_chunks,
)
from studyloom.operators import graph, staging
from studyloom.operators.staging import stage
from tests.llm.corpus import documents, frame, generate_text, split_words, write_corpus
from tests.support import to_multiset
from tests.test_plans_at_scale import executed_plan


def reference_shingles(text, size=3):
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in split_words(text)
    ]
    return [
        " ".join(words[start : start + size]).encode()
        for start in range(max(len(words) - size + 1, bool(words)))
    ]


def reference_simhash(text):
    hashes = [xxh64_intdigest(shingle, 42) for shingle in reference_shingles(text)]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@settings(max_examples=500)
@given(
    st.text("aBÉ\u00a0\x1c \n\x0b", max_size=40), st.integers(1, 5), st.integers(1, 12)
)
def test_chunking_does_not_drop_or_duplicate_shingles(text, size, chunk_bytes):
    assert list(
        chain.from_iterable(iter_shingle_chunks(text.encode(), size, chunk_bytes))
    ) == reference_shingles(text, size)


def test_shingling_peak_memory_is_below_half_input_size():
    data = b"shingle " * 500_000
    tracemalloc.start()
    n_shingles = sum(1 for chunk in iter_shingle_chunks(data, 3) for _ in chunk)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_shingles == 499_998
    assert peak_bytes < len(data) / 2


def test_fingerprints_and_components_match_brute_force(spark, odd_corpus):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text, *_ in documents()}
    component_ids = reference_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ],
    )
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in component_ids.items()
    )
    expected = {
        (doc_id, f"{value:016x}", component_ids[doc_id]): 1
        for doc_id, value in fingerprints.items()
    }
    assert to_multiset(near_duplicate_groups(spark, odd_corpus)) == expected


@pytest.mark.parametrize("distance, segments", [(3, 2), (3, 4), (7, 3)])
def test_hamming_edges_preserve_components_with_skewed_buckets(
    scattered, distance, segments
):
    rng = random.Random(distance)
    unsigned = [0, 2**64 - 1]
    for _ in range(400):
        bits = rng.sample(
            rng.choice([range(64), range(20), range(44, 64)]),
            rng.randint(distance - 1, distance + 1),
        )
        unsigned.append(rng.choice(unsigned) ^ sum(1 << bit for bit in bits))
    signed = {value - 2**64 * (value >> 63) for value in unsigned}
    fingerprints_df = scattered.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    actual_edges = find_hamming_edges(
        fingerprints_df, distance, segments, page_size=3
    ).collect()
    all_edges = [
        (a, b)
        for a in signed
        for b in signed
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert reference_components(signed, actual_edges) == reference_components(
        signed, all_edges
    )


def test_dedup_keeps_one_row_per_component_with_duplicate_rows_and_null_ids(spark):
    text = generate_text(1)
    docs_df = frame(
        spark,
        [
            (None, text),
            (9, text),
            (4, text.upper().replace("É", "é")),
            (7, "b"),
            (7, "b"),
            (None, "c"),
        ],
    )
    expected = {(None, 4): 1, (9, 4): 1, (4, 4): 1, (7, 7): 2, (None, None): 1}
    assert (
        to_multiset(find_near_duplicates(docs_df), "doc_id", "component_id") == expected
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df, "doc_id") == {(4,): 1, (7,): 1, (None,): 1}


def test_probes_are_shuffled_even_when_fingerprints_fit_broadcast_threshold(
    spark, tmp_path, probe_joins
):
    session = spark.newSession()
    # The staged fingerprints take a fifth of this threshold, but their 68,000 probes exceed it several times over.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "256k")
    corpus_dir = write_corpus(tmp_path, [(n, f"word{n % 2000}") for n in range(2100)])
    groups_df = near_duplicate_groups(session, corpus_dir)
    assert to_multiset(groups_df, "doc_id", "component_id") == {
        (n, n % 2000): 1 for n in range(2100)
    }
    assert probe_joins == ["SortMergeJoin"]


def test_groups_many_near_duplicates_without_broadcasting_graph(spark, monkeypatch):
    plans = []

    def recording_stage(df):
        plans.append(executed_plan(df))
        return stage(df)

    for module in graph, simhash, staging:
        monkeypatch.setattr(module, "stage", recording_stage)
    # Each text is cast to its fingerprint, and pairs differ by one bit. Once staged, the data looks small enough to broadcast.
    monkeypatch.setattr(simhash, "simhash", lambda text, _: text.cast("long"))
    docs_df = spark.range(52_000).selectExpr(
        "id AS doc_id", "string(xxhash64(id DIV 2) ^ (id % 2)) AS text"
    )
    groups_df = recording_stage(find_near_duplicates(docs_df))
    assert to_multiset(groups_df, "doc_id", "component_id") == {
        (n, n - n % 2): 1 for n in range(52_000)
    }
    broadcast_joins = re.findall(r"BroadcastHashJoin .*", "\n".join(plans))
    assert [
        join
        for join in broadcast_joins
        if re.search(r"\b(src|dst|group|node|_salt)#", join)
    ] == []
