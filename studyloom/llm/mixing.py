"""Mix sources to target weights by upsampling and downsampling documents, using only built-in functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    md5,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from studyloom.llm.expressions import WORD, nested_literal, unit_hash, text_or_empty
from studyloom.llm.rows import join_lookup
from studyloom.operators.ordering import with_row_id
from studyloom.operators.staging import stage, stage_and_count


@dataclass(frozen=True)
class Mixture:
    """Configuration for the target data mixture. Sizes are measured in words.

    Attributes:
        weights: A mapping from source name to weight (``None`` for a null source; unlisted sources get 0), or a
            sequence cycled over the sources in code point order, nulls last.
        max_repeats: Caps each source's target at this multiple of its size. The excess is redistributed by weight.
        total: Total size of the mixture. Defaults to the corpus size.
        seed: Seed for the hash that selects which documents get an extra copy.
        draws: Number of seeds to try per source. The seed whose sample is closest to the target size is used,
            which matters for small sources with a few long documents. With 1, the first draw is always used.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    max_repeats: float = 3.0
    total: int | None = None
    seed: int = 0
    draws: int = 16


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size``, its source's ``source_size``, ``target`` and
    ``rate``, and its number of ``copies`` in the mixture.

    The sampling rate is ``target / source_size``. Each document gets ``floor(rate)`` copies, plus one more with
    probability equal to the fractional part. Sampling hashes the ID and text, so results are deterministic
    regardless of partitioning. Null and blank texts have size 0, and a source of size 0 has rate 0. Null is treated
    as a separate source. Duplicate rows are each counted and get the same number of copies. Other columns are
    ignored, and empty input returns no rows.
    """
    doc_sizes = _compute_doc_sizes(docs)
    plan_df = join_lookup(
        doc_sizes, *_compute_sampling_rates(doc_sizes, mixture), "source_key"
    )
    return plan_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        _copy_count().alias("copies"),
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`, preserving all columns regardless of name."""
    rows = docs.select(_source_key(), _sampling_hash(), struct("*").alias("row"))
    plan_df = join_lookup(
        rows, *_compute_sampling_rates(_compute_doc_sizes(docs), mixture), "source_key"
    )
    return plan_df.select(
        "row", explode(array_repeat(lit(0), _copy_count().cast("int")))
    ).select("row.*")


def _source_key() -> Column:
    return coalesce(md5(col("source").cast("string")), lit("")).alias("source_key")


def _sampling_hash() -> Column:
    return xxhash64(col("doc_id").cast("long"), text_or_empty()).alias("ticket")


def _gets_extra_copy(seed: Column) -> Column:
    return unit_hash(seed.cast("long"), "ticket") < col("rate") - floor("rate")


def _copy_count() -> Column:
    return floor("rate") + _gets_extra_copy(col("seed")).cast("long")


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size")
    id_columns = col("doc_id").cast("long"), col("source").cast("string")
    return stage(docs.select(*id_columns, _source_key(), _sampling_hash(), size))


def _compute_sampling_rates(
    doc_sizes: DataFrame, mixture: Mixture
) -> tuple[DataFrame, int]:
    """Return each source's ``source_size``, ``target``, ``rate`` and ``seed``, along with the number of sources."""
    sources, n_sources = stage_and_count(
        doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
    )
    sources = _with_weights(sources, mixture.weights).withColumn(
        "most", col("source_size") * float(mixture.max_repeats)
    )
    target = least(
        "most", col("weight") * _solve_words_per_weight(sources, mixture.total)
    )
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    rates = sources.select(
        "source_key", "source_size", target.alias("target"), rate.alias("rate")
    )

    target_extra_words = col("target") - floor("rate") * col("source_size")
    seed_errors = []
    for draw in range(mixture.draws):
        seed = lit(mixture.seed * mixture.draws + draw)
        extra_words = F.sum(when(_gets_extra_copy(seed), col("size")).otherwise(0))
        seed_errors.append(
            struct(
                F.abs(extra_words - target_extra_words).alias("miss"),
                seed.alias("seed"),
            )
        )
    best_seed = array_min(array(*seed_errors))["seed"].alias("seed")
    return (
        stage(
            join_lookup(doc_sizes, rates, n_sources, "source_key")
            .groupBy(*rates.columns)
            .agg(best_seed)
        ),
        n_sources,
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = nested_literal(
            {name: value for name, value in weights.items() if name is not None},
            "map<string,double>",
        )
        weight = when(isnull("source"), weights.get(None, 0.0)).otherwise(
            try_element_at(weight_map, col("source"))
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    ranked_df = with_row_id(
        sources, "rank", start=0, order=[col("source").asc_nulls_last()]
    )
    weight_index = (col("rank") % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", get(nested_literal(list(weights), "array<double>"), weight_index)
    )


def _solve_words_per_weight(sources: DataFrame, total: int | None) -> float:
    """Solve for words per unit weight by water-filling until the total is met or all sources hit their ``most`` cap."""
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= col("most")
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, col("most"))),
            F.sum(when(~is_capped, col("weight"))),
        )
        corpus_size, capped_size, uncapped_weight = sources.agg(*sums).first()
        if not uncapped_weight:
            return words_per_weight
        next_estimate = (
            (corpus_size if total is None else total) - (capped_size or 0)
        ) / uncapped_weight
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
