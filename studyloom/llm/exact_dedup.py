"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

The fingerprint of the bytes ``b`` is ``sum(b[i] * base ** i) % modulus``. A chunk at offset ``o`` contributes its own
fingerprint times ``base ** o``, so the chunks of a large document are hashed by different tasks and summed.
Matching fingerprints only identify candidates: each is compared with the canonical row to confirm it is a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_replace,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from studyloom.llm.expressions import WHITE_SPACE, text_or_empty
from studyloom.llm.rows import (
    join_lookup,
    deduplicate_by_group,
    replicate_rows,
    row_key,
)
from studyloom.operators.relational import salted_lookup_join, union_all
from studyloom.operators.staging import stage, stage_and_count


@dataclass(frozen=True)
class PolynomialHash:
    """Fingerprint parameters. They never affect the resulting groups; a weak hash only causes more comparisons."""

    chunk_bytes: int = 1 << 15
    base: int = 0x1D2B_7F4A_9C35_E681
    modulus: int = (1 << 61) - 1


def find_exact_duplicates(
    docs: DataFrame,
    config: PolynomialHash = PolynomialHash(),
    summarise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    Texts are compared with ASCII whitespace removed, so null, empty and blank texts form one group. The row with
    the most code points is kept; ties go to the smallest ``doc_id``, nulls last. Repeated rows are treated like
    any other duplicates: each is returned and counted, and at most one is kept. Other columns are ignored, and
    empty input returns no rows. ``summarise`` adds a ``summary`` of the compared bytes, such as a digest,
    without another pass over the texts.
    """
    members = replicate_rows(_assign_groups(docs, config, summarise))
    return members.select(
        "key.doc_id",
        col("leader.doc_id").alias("keep_id"),
        "group_size",
        expr("key = leader AND copy = 1").alias("kept"),
        *(["summary"] if summarise else []),
    )


def drop_exact_duplicates(
    docs: DataFrame, config: PolynomialHash = PolynomialHash()
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, preserving all columns regardless of name."""
    return deduplicate_by_group(docs, _assign_groups(docs, config), weight="copies")


def compute_fingerprints(
    docs: DataFrame,
    config: PolynomialHash = PolynomialHash(),
    summarise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each distinct row's ``key``, ``n_chars``, number of ``copies`` and ``fingerprint`` (length and hash).

    Single-chunk texts are hashed map-side. Only the chunks of longer texts are shuffled.
    """
    summary = [summarise(col("body")).alias("summary")] if summarise else []
    bodies = docs.select(
        row_key(), length(text_or_empty()).alias("n_chars"), _normalized_body()
    )
    chunks = _explode_chunks(
        bodies.select("*", length("body").alias("n_bytes"), *summary),
        config.chunk_bytes,
    )
    hash_udf = _make_chunk_hasher(config)
    is_single_chunk = col("n_bytes") <= config.chunk_bytes
    partially_hashed = chunks.withColumns(
        {
            "term": hash_udf(when(is_single_chunk, col("chunk")), "offset"),
            "chunk": when(~is_single_chunk, col("chunk")),
        }
    )
    shuffled = partially_hashed.groupBy(*partially_hashed.columns).agg(
        count("*").alias("copies")
    )
    terms = shuffled.withColumn(
        "term", coalesce("term", hash_udf("chunk", "offset")).cast("decimal(28, 0)")
    )
    hash_value = (F.sum("term") % config.modulus).cast("long").alias("value")
    group_cols = terms.drop("offset", "chunk", "term").columns
    return (
        terms.groupBy(*group_cols)
        .agg(struct("n_bytes", hash_value).alias("fingerprint"))
        .drop("n_bytes")
    )


def _normalized_body() -> Column:
    return regexp_replace(text_or_empty(), WHITE_SPACE, "").cast("binary").alias("body")


def _explode_chunks(bodies: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``body`` into one row per ``chunk``, with its ``offset``. An empty body produces one chunk."""
    offsets = sequence(lit(0), greatest(length("body") - 1, lit(0)), lit(chunk_bytes))
    chunks = transform(
        offsets,
        lambda pos: struct(
            pos.alias("offset"), substring("body", pos + 1, chunk_bytes).alias("chunk")
        ),
    )
    return bodies.select("*", inline_outer(chunks)).drop("body")


def _make_chunk_hasher(config: PolynomialHash) -> Callable[..., Column]:
    """Build a UDF that maps a chunk and offset to its term in the document fingerprint, or null for a null chunk."""
    size = config.chunk_bytes
    base = config.base
    modulus = config.modulus

    @arrow_udf("long")
    def hash_chunks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        powers = np.fromiter(
            accumulate(repeat(base, size), lambda acc, x: acc * x % modulus, initial=1),
            np.int64,
        )
        # Split the powers into 32-bit halves so the dot products do not overflow int64.
        halves = np.stack([powers >> 32, powers & 0xFFFFFFFF])

        def hash_at_offset(chunk: bytes, offset: int) -> int:
            high, low = (
                halves[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)
            ).tolist()
            return ((high << 32) + low) * pow(base, offset, modulus) % modulus

        for chunks, offsets in batches:
            pairs = zip(chunks, offsets.to_pylist())
            terms = [
                hash_at_offset(chunk.as_py(), offset) if chunk.is_valid else None
                for chunk, offset in pairs
            ]
            yield pa.array(terms, pa.int64())

    return hash_chunks


def _assign_groups(
    docs: DataFrame,
    config: PolynomialHash,
    summarise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each distinct row's ``key``, number of ``copies``, canonical row key (``leader``) and ``group_size``."""
    fingerprints = stage(compute_fingerprints(docs, config, summarise))
    grouped = union_all(
        _verify_groups(docs, fingerprints.drop("summary"), config.chunk_bytes)
    )
    sizes = grouped.groupBy("leader").agg(F.sum("copies").alias("group_size"))
    members = fingerprints.join(
        salted_lookup_join(grouped.select("key", "leader"), sizes, "leader"),
        "key",
        "left",
    )
    singleton_defaults = {
        "leader": coalesce("leader", "key"),
        "group_size": coalesce("group_size", "copies"),
    }
    return members.withColumns(singleton_defaults)


def _verify_groups(
    docs: DataFrame, pending: DataFrame, chunk_bytes: int
) -> Iterator[DataFrame]:
    """Yield rows that share a fingerprint, each with the canonical row (``leader``) its text is verified to match.

    Rows that differ from their canonical row are regrouped under a new one in the next pass. Only one pass is
    needed unless fingerprints collide.
    """
    while True:
        leader = F.min(struct(-col("n_chars"), "key"))["key"].alias("leader")
        leaders = (
            pending.groupBy("fingerprint")
            .agg(leader, count("*").alias("rows"))
            .filter("rows > 1")
            .drop("rows")
        )
        candidates, n_rows = stage_and_count(
            salted_lookup_join(pending, leaders, "fingerprint")
        )
        texts = join_lookup(
            docs.select(row_key(), "text"),
            candidates.select("key", "leader"),
            n_rows,
            "key",
            "inner",
        )
        collisions, n_collisions = stage_and_count(
            _find_hash_collisions(texts, chunk_bytes)
        )
        if not n_collisions:
            yield candidates
            return
        yield candidates.join(collisions, "key", "left_anti")
        pending = stage(candidates.join(collisions, "key", "left_semi").drop("leader"))


def _find_hash_collisions(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the keys of texts that differ from their canonical row's text, comparing one chunk at a time."""
    chunks = _explode_chunks(
        texts.select("key", "leader", _normalized_body()), chunk_bytes
    )
    chunks = stage(
        chunks.select("key", struct("leader", "offset").alias("place"), "chunk")
    )
    canonical_chunks = chunks.filter("key = place.leader").select(
        "place", col("chunk").alias("original")
    )
    chunk_pairs = salted_lookup_join(
        chunks.filter("key != place.leader"), canonical_chunks, "place"
    )
    return chunk_pairs.filter("chunk != original").select("key").distinct()
