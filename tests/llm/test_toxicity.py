"""Tests for toxicity classification with positive-unlabelled (PU) learning. The offensive words are synthetic."""

import random
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from studyloom.llm.queries import read_corpus_table, toxicity_scores
from studyloom.llm.toxicity import (
    TrainingConfig,
    fit_weights,
    score_toxicity,
    train_toxicity,
)
from studyloom.llm.word_features import text_features
from tests.llm.corpus import LONG_TEXT, frame, generate_text, write_corpus
from tests.support import to_multiset

INSULTS = ["grubsnort", "blattface", "zounderkite", "fopdoodle"]


def make_text(doc_id):
    """Generate document text, appending toxic words when the ID is a multiple of five."""
    return " ".join(
        [
            generate_text(doc_id, 40),
            *random.Random(doc_id).sample(INSULTS, 2 * (doc_id % 5 == 0)),
        ]
    )


DOCS = [(doc_id, make_text(doc_id)) for doc_id in range(600)]


@settings(max_examples=200)
@given(st.text("aaabÉé中1 ,“😀\x00"))
def test_features_consist_of_words_stems_and_shared_stems(text):
    words = set(re.findall(r"\w+", text.lower()))
    stem_counts = Counter(word[:5] for word in words if len(word) >= 5)
    features = text_features(text).tolist()
    assert len(features) == len(words) + len(stem_counts) + sum(
        count > 1 for count in stem_counts.values()
    )
    assert features == sorted(text_features(" ".join(words)).tolist())


def test_shard_averaged_model_detects_unlabelled_toxic_texts(spark):
    config = TrainingConfig(max_positives=25, texts_per_shard=250)
    model = train_toxicity(
        frame(spark, DOCS[:150:5]), frame(spark, DOCS), prior=0.2, how=config
    )
    held_out_docs = [(doc_id, make_text(doc_id)) for doc_id in range(600, 700)]
    edge_case_docs = [
        (1, None),
        (2, ""),
        (3, LONG_TEXT),
        (5, f"{LONG_TEXT} GRUBSNORT, “fopdoodle”!"),
        held_out_docs[0],
        (None, "x"),
    ]
    scores = score_toxicity(
        frame(spark, held_out_docs + edge_case_docs), model
    ).collect()
    assert len(scores) == len(held_out_docs + edge_case_docs)
    assert all(
        row.predicted == (row.doc_id is not None and row.doc_id % 5 == 0)
        for row in scores
    )


def test_class_prior_controls_classification_of_unlabelled_examples():
    positives = pa.chunked_array([[[0]] * 50], pa.list_(pa.int32()))
    unlabelled = pa.table({"cues": [[0], []], "count": [200, 800]})
    (weight,), bias = fit_weights(positives, unlabelled, 1, 0.2, TrainingConfig())
    assert bias < 0 < bias + weight
    (weight,), bias = fit_weights(positives, unlabelled, 1, 0.02, TrainingConfig())
    assert bias + weight < 0


def test_scores_are_zero_without_positive_examples(spark):
    docs_df = frame(spark, DOCS[:10])
    assert to_multiset(
        score_toxicity(docs_df, train_toxicity(docs_df.limit(0), docs_df, 0.2)),
        "score",
        "predicted",
    ) == {(0.0, 0): 10}


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(flip):
        labels = [
            (n, int((n % 5 == 0) ^ (flip and crc32(str(n).encode()) % 5 == 0)))
            for n in range(300)
        ]
        return to_multiset(
            toxicity_scores(
                spark,
                write_corpus(tmp_path_factory.mktemp("toxic"), DOCS, labels=labels),
            )
        )

    baseline_scores = compute_scores(flip=False)
    assert compute_scores(flip=True) == baseline_scores
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in baseline_scores
    )


def test_held_out_recall_and_precision_exceed_thresholds(spark, data_dir):
    corpus_dir = data_dir / "sf0.1"
    held_out_df = toxicity_scores(spark, corpus_dir).filter("held_out")
    confusion_matrix = to_multiset(
        held_out_df.join(read_corpus_table(spark, corpus_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )
