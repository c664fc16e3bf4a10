"""Tests for exact deduplication, including chunked fingerprints and hash collision handling."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from studyloom.llm import rows
from studyloom.llm.exact_dedup import (
    PolynomialHash,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.corpus import frame, generate_text, split_words
from tests.support import to_multiset

DUPLICATE_DOCS = [
    (5, "a b", "en"),
    (5, "a b", "de"),
    (5, "ab"),
    (None, "a b"),
    (5, "c"),
    (None, "d"),
    (None, "d"),
    (6, None),
]


def test_chunked_fingerprint_matches_full_text_hash(spark):
    texts = ["", "é", "abcdefg", "abcdefgh", "\x00" * 9, generate_text(1)]
    hasher = PolynomialHash(chunk_bytes=7)
    fingerprints_df = compute_fingerprints(frame(spark, list(enumerate(texts))), hasher)
    actual = dict(fingerprints_df.select("key.doc_id", "fingerprint").collect())
    for doc_id, text in enumerate(texts):
        normalized = "".join(split_words(text)).encode()
        expected_hash = (
            sum(
                byte * hasher.base**position for position, byte in enumerate(normalized)
            )
            % hasher.modulus
        )
        assert actual[doc_id] == (len(normalized), expected_hash)


def test_resolves_fingerprint_collisions_without_broadcast(scattered, monkeypatch):
    monkeypatch.setattr(rows, "BROADCAST_CELLS", 0)
    texts = ["abcde", "ab cde", "abced", "abc ed", "a bced", "edcba", "abcde"]
    byte_sum_hasher = PolynomialHash(chunk_bytes=2, base=1)
    groups_df = find_exact_duplicates(
        frame(scattered, list(enumerate(texts))), byte_sum_hasher
    )
    assert [row[1:3] for row in sorted(groups_df.collect())] == [
        (1, 3),
        (1, 3),
        (3, 3),
        (3, 3),
        (3, 3),
        (5, 1),
        (1, 3),
    ]


def test_groups_duplicate_rows_and_null_ids(spark):
    assert to_multiset(find_exact_duplicates(frame(spark, DUPLICATE_DOCS))) == {
        (5, 5, 4, True): 1,
        (5, 5, 4, False): 2,
        (None, 5, 4, False): 1,
        (5, 5, 1, True): 1,
        (None, None, 2, True): 1,
        (None, None, 2, False): 1,
        (6, 6, 1, True): 1,
    }


def test_large_duplicate_group_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(rows, "COPIES_PER_BLOCK", 7)
    groups_df = find_exact_duplicates(
        frame(spark, [(None, None)] * 200 + [(1, "a")] * 7 + [(2, "b")] * 8)
    )
    actual = groups_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.group_size for row in actual) == {200: 200, 7: 7, 8: 8}
    assert Counter(row.doc_id for row in actual if row.kept) == {None: 1, 1: 1, 2: 1}
    assert max(Counter(row.task for row in actual).values()) < 100


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = frame(spark, DUPLICATE_DOCS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in to_multiset(deduped_df).elements()) == Counter(
        [(5, "a b"), (5, "c"), (None, "d"), (6, None)]
    )
