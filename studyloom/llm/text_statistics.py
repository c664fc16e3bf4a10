"""Per-row text statistics computed with Spark built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from studyloom.llm.expressions import WORD, let, split_words, text_or_empty

_WINDOW_WORDS = 3
# These characters dominate typical text and are in no counted class. Stripping them once shortens every class's scan.
_UNCOUNTED_CHARS = "[a-z ]+"


def text_statistics(docs: DataFrame, *passthrough_columns: Column) -> DataFrame:
    """Return ``passthrough_columns`` and the counts below for each row's full text, all 0 if it is null or blank.

    ``n_words`` and ``word_chars`` (code points in words). ``n_symbols``, ``n_capitals``, ``n_digits`` and
    ``n_marks`` (punctuation and symbols). ``n_lines`` (lines containing a word) and ``n_dup_lines`` (those that
    duplicate an earlier line). ``n_repeat_words`` (words in any three-word window that occurs more than once).
    """
    text, words, lines, stripped_text, windows = map(
        col, ("text", "words", "lines", "rest", "windows")
    )
    tokenized = docs.select(
        *passthrough_columns, text_or_empty().alias("text")
    ).withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
            "rest": regexp_replace(text, _UNCOUNTED_CHARS, ""),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _count_characters(stripped_text, r"[#*$%&|<>]"),
        "n_capitals": _count_characters(stripped_text, r"\p{Lu}"),
        "n_digits": _count_characters(stripped_text, r"[0-9]"),
        "n_marks": _count_characters(stripped_text, r"[\p{P}\p{S}]"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words, windows),
    }
    tokenized = tokenized.withColumn("windows", _sorted_window_hashes(words))
    stats = tokenized.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return stats.drop("text", "words", "lines", "rest", "windows")


def _count_characters(text: Column, character_class: str) -> Column:
    return regexp_count(text, lit(character_class))


def _sorted_window_hashes(words: Column) -> Column:
    """Return a sorted array of one long per window: its hash in the high 32 bits, its start index in the low 32.

    Outside a lambda, Spark sorts the longs without boxing.
    """
    n_windows = greatest(size(words) - (_WINDOW_WORDS - 1), lit(0))
    first, second, third = (
        F.slice(words, offset + 1, n_windows) for offset in range(_WINDOW_WORDS)
    )

    def hash_windows(second_words: Column, third_words: Column) -> Column:
        def pack_hash_and_start(word: Column, start: Column) -> Column:
            window_hash = xxhash64(
                word, get(second_words, start), get(third_words, start)
            )
            return shiftleft(window_hash, 32).bitwiseOR(start)

        return transform(first, pack_hash_and_start)

    hashes = let(
        second,
        lambda second_words: let(
            third, lambda third_words: hash_windows(second_words, third_words)
        ),
    )
    return sort_array(hashes)


def _count_words_in_repeated_windows(words: Column, windows: Column) -> Column:
    """Count the words covered by repeated ``windows``. Only windows with matching hashes are compared by text."""

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        window = concat_ws(
            " ", *(get(words, start + offset) for offset in range(_WINDOW_WORDS))
        )
        return struct(window.alias("window"), start.alias("start"))

    candidates = _adjacent_duplicates(
        windows, lambda left, right: shiftright(left.bitwiseXOR(right), 32) == 0
    )
    unpacked = sort_array(transform(array_distinct(candidates), unpack_window))
    repeated = let(
        unpacked,
        lambda ordered: _adjacent_duplicates(
            ordered, lambda left, right: left["window"] == right["window"]
        ),
    )
    starts = array_distinct(repeated["start"])
    word_indices = flatten(
        transform(
            starts,
            lambda start: array(*(start + offset for offset in range(_WINDOW_WORDS))),
        )
    )
    return size(array_distinct(word_indices))


def _adjacent_duplicates(
    sorted_items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return both items of every adjacent pair that satisfies ``is_match``. An item may appear twice."""

    def pair_if_match(item: Column, next_item: Column) -> Column:
        return call_function(
            "if", is_match(item, next_item), array(item, next_item), array()
        )

    return flatten(
        zip_with(
            sorted_items, F.slice(sorted_items, 2, size(sorted_items)), pair_if_match
        )
    )
