"""Quality filtering: reject documents whose statistics are outliers for their language and source.

Uses only built-in functions. Texts are scanned once, and estimates are fitted on a few features per document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    when,
    xxhash64,
)

from studyloom.llm.robust_covariance import (
    chi_square_quantile,
    fit_minimum_covariance_determinant,
    with_mahalanobis_distance,
)
from studyloom.llm.rows import join_lookup, drop_rows_by_key, row_key
from studyloom.llm.text_statistics import text_statistics
from studyloom.operators.relational import lookup_join
from studyloom.operators.staging import stage, stage_and_count

# Each entry pairs a statistic, transformed to be closer to normally distributed, with its minimum meaningful scale.
# Without that floor, a single symbol would make a document an outlier in a source that usually has none.
FEATURES = (
    ("ln(greatest(word_chars, 1) / greatest(n_words, 1))", 0.10),
    ("ln(1 + n_symbols / greatest(n_words, 1))", 0.04),
    ("asin(sqrt(n_capitals / greatest(word_chars, 1)))", 0.07),
    ("asin(sqrt(n_digits / greatest(word_chars, 1)))", 0.10),
    ("asin(sqrt(n_marks / greatest(word_chars, 1)))", 0.05),
    ("n_dup_lines / greatest(n_lines, 1)", 0.15),
    ("n_repeat_words / greatest(n_words, 1)", 0.15),
)

_GLOBAL_STRATUM = 0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents.

    Attributes:
        min_words: Minimum word count required by the base rules.
        max_repeat_percent: Maximum percentage of words in repeated trigrams allowed by the base rules.
        support: Fraction of each group used for its estimate; the rest can be outliers without affecting it.
        tail: A document is an outlier if the tail probability of its distance, assuming normality, is below this.
        min_group: Minimum number of distinct texts per group. Smaller (language, source) groups fall back to the
            language-level estimate, and smaller languages fall back to the corpus-level estimate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    tail: float = 1e-6
    min_group: int = 100


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's ``doc_id``, :func:`text_statistics`, ``base_failed``, ``distance`` and ``kept``.

    Documents that pass the base rules get their Mahalanobis distance from the minimum covariance determinant
    estimate for their ``lang`` and ``source``; the rest get a null distance and are excluded from fitting. Null, empty
    and blank texts have no words and fail. A null language or source is treated like any other value. Duplicate texts
    within a group, including duplicate rows, get the same result and are deduplicated before fitting, so they cannot
    skew the estimate. A group of distinct texts with identical feature vectors is kept. Other columns are ignored,
    and empty input returns no rows.
    """
    return _compute_verdicts(docs, rules).select("key.doc_id", "*").drop("key")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop the rows rejected by :func:`evaluate_quality`, preserving all columns regardless of name."""
    verdicts = stage(_compute_verdicts(docs, rules).select("key", "kept"))
    return drop_rows_by_key(docs, _quality_row_key(), verdicts.filter("NOT kept"))


def _stratum_key(*columns: str) -> Column:
    return xxhash64(
        *(part for name in columns for part in (isnull(name), col(name).cast("string")))
    )


def _quality_row_key() -> Column:
    return row_key(_stratum_key("lang", "source"))


def _compute_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    stratum_keys = _stratum_key("lang", "source").alias("own"), _stratum_key(
        "lang"
    ).alias("wide")
    stats_df = stage(text_statistics(docs, _quality_row_key(), *stratum_keys))
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    stats_df = stats_df.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | too_repetitive
    )
    features = [
        F.expr(f"rint(100 * ({expr}) / {min_scale}D) / 100 AS x{i}")
        for i, (expr, min_scale) in enumerate(FEATURES)
    ]

    eligible_df = stage(
        stats_df.filter("NOT base_failed")
        .withColumn("key", col("key.content"))
        .distinct()
    )
    stratum_lookup, n_groups = stage_and_count(
        _assign_strata(eligible_df, rules.min_group)
    )
    exploded_df = eligible_df.select(
        explode(array("own", "wide", lit(_GLOBAL_STRATUM))).alias("stratum"), "*"
    )
    training_df = join_lookup(
        exploded_df, stratum_lookup.select("stratum"), n_groups, "stratum", "left_semi"
    )
    estimates = fit_minimum_covariance_determinant(
        stage(training_df.select("stratum", *features)), len(features), rules.support
    )

    joined_df = join_lookup(
        join_lookup(stats_df.select("*", *features), stratum_lookup, n_groups, "own"),
        *estimates,
        "stratum",
    )
    distance = when(~col("base_failed"), col("distance"))
    max_distance = math.sqrt(chi_square_quantile(1 - rules.tail, len(features)))
    return with_mahalanobis_distance(joined_df, len(features)).select(
        *stats_df.drop("own", "wide").columns,
        distance.alias("distance"),
        coalesce(distance <= max_distance, lit(False)).alias("kept"),
    )


def _assign_strata(eligible_df: DataFrame, min_group_size: int) -> DataFrame:
    """Map each group, keyed by ``own``, to the most specific ``stratum`` that has enough documents."""
    group_counts = eligible_df.groupBy("own", "wide").count()
    language_counts = group_counts.groupBy("wide").agg(
        F.sum("count").alias("in_language")
    )
    stratum = (
        when(col("count") >= min_group_size, col("own"))
        .when(col("in_language") >= min_group_size, col("wide"))
        .otherwise(_GLOBAL_STRATUM)
    )
    return lookup_join(group_counts, language_counts, "wide").select(
        "own", stratum.alias("stratum")
    )
