"""Tests for text statistics against pure-Python reference implementations."""

import random
import unicodedata
from collections import Counter

from pyspark.sql.functions import col

from studyloom.llm.text_statistics import text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, frame, split_words


def count_words_in_repeated_trigrams(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


def character_counts(text):
    categories = [unicodedata.category(character) for character in text]
    return (
        sum(character in "#*$%&|<>" for character in text),
        categories.count("Lu"),
        sum(character in "0123456789" for character in text),
        sum(category[0] in "PS" for category in categories),
    )


def test_repetition_and_character_counts_match_brute_force(spark):
    rng = random.Random(0)
    small_vocab_texts = [
        " ".join(rng.choices("abcd", k=length))
        for length in range(30)
        for _ in range(5)
    ]
    # With this many trigrams, some 32-bit hashes collide even though every trigram is unique.
    unique_words_text = " ".join(map(str, range(300_000)))
    texts = [*EDGE_CASE_TEXTS, *small_vocab_texts, unique_words_text]
    stats_df = text_statistics(frame(spark, list(enumerate(texts))), col("doc_id"))
    actual = stats_df.select(
        "doc_id", "n_repeat_words", "n_symbols", "n_capitals", "n_digits", "n_marks"
    ).collect()
    expected = [
        (n, count_words_in_repeated_trigrams(text), *character_counts(text or ""))
        for n, text in enumerate(texts)
    ]
    assert sorted(map(tuple, actual)) == expected
