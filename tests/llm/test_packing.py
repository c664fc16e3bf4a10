"""Tests for sequence packing: subset sums against brute force, and round trips of packed sequences."""

from collections import Counter, defaultdict
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studyloom.llm.packing import (
    closest_subset_sum,
    pack_documents,
    place_pieces,
    plan_windows,
)
from studyloom.llm.queries import packed_pieces
from studyloom.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import documents, frame, generate_text
from tests.support import to_multiset


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 3), max_size=5),
    st.integers(0, 60),
)
def test_closest_subset_sum_matches_brute_force(available, capacity):
    sums = (
        np.dot(counts, list(available))
        for counts in product(*(range(n + 1) for n in available.values()))
    )
    subset = closest_subset_sum(available, capacity)
    assert subset <= Counter(available)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)


@settings(max_examples=50)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_plan_covers_all_pieces_with_size_bounded_by_distinct_lengths(histogram):
    plan = plan_windows(histogram, 64)
    planned_counts = Counter()
    for window, repeats in plan:
        assert sum(window.elements()) <= 64
        planned_counts.update(
            {length: count * repeats for length, count in window.items()}
        )
    assert planned_counts == histogram
    assert len(plan) <= 7 * len(histogram)


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, scattered, odd_corpus, encode
):
    pieces = packed_pieces(scattered, odd_corpus).collect()
    token_ids = {
        doc_id: np.array([*encode(text), 0], "<u4") for doc_id, text, *_ in documents()
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length].tobytes()
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 1024
    )
    assert sequence_lengths.total() > 0.98 * 1024 * len(sequence_lengths)
    assert to_multiset(packed_pieces(spark, odd_corpus)) == Counter(map(tuple, pieces))


def test_sequences_preserve_duplicates_and_are_padded(spark, encode):
    docs = [(1, generate_text(1, 25))] * 3 + [(None, generate_text(2, 3)), (3, None)]
    actual = defaultdict(Counter)
    for row in pack_documents(
        frame(spark, docs), get_tokenizer_path(), capacity=24, end_id=9, pad_id=5
    ).collect():
        token_ids = np.frombuffer(row.ids, "<u4").tolist()
        assert token_ids[row.n_tokens :] == [5] * (24 - row.n_tokens) * (
            row.n_tokens.bit_count() > 1
        )
        for piece in row.pieces:
            actual[piece.doc_id].update(
                enumerate(token_ids[piece.offset :][: piece.length], piece.start)
            )
    for (doc_id, text), copies in Counter(docs).items():
        assert actual[doc_id] == dict.fromkeys(enumerate([*encode(text), 9]), copies)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 to 8"):
        place_pieces(spark.range(7, 10).toDF("length"), capacity=8)
