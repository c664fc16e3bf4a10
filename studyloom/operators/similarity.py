"""An exact set-similarity join."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    get,
    isnotnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from studyloom.operators.relational import lookup_join, union_all
from studyloom.operators.staging import stage

_SIDES = ("left", "right")
_MAX_PAIRED_SET_SIZE = 50


def jaccard_similarity_join(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return distinct row pairs whose ``words`` (a sorted set) have a Jaccard ``similarity`` of at least ``threshold``.

    Identical sets are deduplicated before matching. With words ordered by ascending frequency, similar sets can skip
    only a few words before their second shared word. Candidate pairs must therefore share two prefix words at
    compatible positions (the positional filter of Xiao et al., 2008), which produces no false negatives.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("The threshold must lie above 1/2 and at most at 1")
    sides = [
        df.select("words", struct(*df.drop("words").columns).alias(side))
        for side, df in zip(_SIDES, (left, right))
    ]
    records = stage(
        union_all(sides).withColumn("digest", unhex(sha2(to_json("words"), 256)))
    )
    sets = stage(_distinct_sets(records))
    matches = _verify_candidates(
        _find_candidate_pairs(stage(_rank_words_by_rarity(sets)), threshold),
        sets,
        threshold,
    )
    for side in _SIDES:
        df = records.filter(col(side).isNotNull()).select(
            col("digest").alias(f"{side}_digest"), side
        )
        matches = lookup_join(df.distinct(), matches, f"{side}_digest", "inner")
    return matches.select("left.*", "right.*", "similarity")


def _distinct_sets(records: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets, flag the sides containing each, and add a ``set`` id that is cheap to shuffle."""
    side_flags = [(count(side) > 0).alias(f"in_{side}") for side in _SIDES]
    sets = (
        records.filter(F.size("words") > 0)
        .groupBy("digest")
        .agg(first("words").alias("words"), *side_flags)
    )
    return sets.withColumn("set", monotonically_increasing_id())


def _verify_candidates(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the digests and exact ``similarity`` of the candidate pairs that meet the threshold."""
    for side in _SIDES:
        side_sets = sets.select(
            [col(name).alias(f"{side}_{name}") for name in ("set", "digest", "words")]
        )
        pairs = lookup_join(pairs, side_sets, f"{side}_set")
    intersection_size = F.size(array_intersect("left_words", "right_words"))
    union_size = F.size("left_words") + F.size("right_words") - intersection_size
    matches = pairs.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return matches.select(
        "left_digest",
        "right_digest",
        (intersection_size / union_size).alias("similarity"),
    )


def _rank_words_by_rarity(sets: DataFrame) -> DataFrame:
    """Return each set with its ``size`` and its words sorted by ascending frequency as ``ranked``."""
    words = sets.select("set", "in_left", "in_right", explode("words").alias("word"))
    ranked_words = sort_array(collect_list(struct("count", "word")))["word"]
    return (
        lookup_join(words, words.groupBy("word").count(), "word", "inner")
        .groupBy("set", "in_left", "in_right")
        .agg(count("*").alias("size"), ranked_words.alias("ranked"))
    )


def _build_prefix_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate the prefix words that could be a set's first overlap with a similar set, with the number ``skipped``.

    Signatures are word pairs, ``first`` and ``second``. A large set has too many pairs and a singleton has none, so
    those emit single words. A set that could match both a small and a large set emits both kinds.
    """
    size, skipped = col("size"), col("skipped")
    max_skips = (
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    ).cast("int")
    prefix_positions = sets.withColumn("skipped", explode(sequence(lit(0), max_skips)))
    emits_single_words = (size == 1) | (size > int(_MAX_PAIRED_SET_SIZE * threshold))
    prefix_words = when(
        size.between(2, _MAX_PAIRED_SET_SIZE), F.slice("ranked", 1, skipped + 1)
    ).otherwise(array())
    null_placeholder = when(emits_single_words, array(lit(None))).otherwise(array())
    signatures = prefix_positions.withColumn(
        "first", explode(concat(prefix_words, null_placeholder))
    )
    return signatures.withColumn(
        "second", get("ranked", skipped + isnotnull("first").cast("int"))
    )


def _find_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of sets that share a prefix signature and could still meet the threshold."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    size, skipped = col("size"), col("skipped")
    signatures = _build_prefix_signatures(sets, threshold)

    def to_band(skips: Column) -> Column:
        return ceil(log2(skips + 1))

    def build_join_side(side: str, bands: Column) -> DataFrame:
        df = signatures.filter(f"in_{side}").withColumn("band", bands)
        df = df.select(
            xxhash64("first", "second", "band"), "set", "size", size - skipped
        )
        return df.toDF("signature", f"{side}_set", f"{side}_size", f"{side}_rest")

    # The more words one side skips, the fewer the other can: (size - skipped) / (size + other_skips) >= threshold.
    max_other_skips = floor((size - skipped) * denominator / numerator) - size
    left = build_join_side(
        "left", explode(sequence(lit(0).cast("bigint"), to_band(max_other_skips)))
    )
    max_overlap = least("left_rest", "right_rest")
    return (
        lookup_join(
            left, build_join_side("right", to_band(skipped)), "signature", "inner"
        )
        .filter(
            max_overlap * denominator
            >= (col("left_size") + col("right_size") - max_overlap) * numerator
        )
        .select("left_set", "right_set")
        .distinct()
    )
