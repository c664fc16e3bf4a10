"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints that differ in at most ``d`` bits differ in at most ``d // m`` bits in one of ``m`` segments. Each
segment therefore has a hash table, each fingerprint probes the small Hamming ball around its own segments, and the
full distance of every candidate is verified. No pair within the distance is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from studyloom.llm.expressions import WHITE_SPACE, nested_literal, text_or_empty
from studyloom.llm.rows import join_lookup, deduplicate_by_group, row_key
from studyloom.operators.graph import connected_components
from studyloom.operators.relational import (
    lookup_join,
    salted_lookup_join,
    hint_shuffle_if_large,
)
from studyloom.operators.staging import stage, stage_and_count

_SEED = 42
_WHITE_SPACE_PATTERN = re.compile(WHITE_SPACE.encode())
# A chunk this size has fewer than 2 ** 16 words, so its per-bit counts fit in uint16.
_CHUNK_BYTES = 1 << 16


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, n_segments: int = 2
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` of each row in ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. A connected component is
    identified by its smallest ``doc_id`` (null only if all its ids are null). A text shorter than a shingle counts as
    one shingle. Null, empty and blank texts have fingerprint zero and are matched like any other. Duplicate rows are
    all returned, other columns are ignored, and empty input produces no rows.
    """
    members = _assign_components(docs, shingle_words, max_distance, n_segments)
    return members.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, n_segments: int = 2
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per :func:`find_near_duplicates` component, preserving all columns."""
    return deduplicate_by_group(
        docs, _assign_components(docs, shingle_words, max_distance, n_segments)
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash: the bits set in over half the XXH64 hashes of the text's ASCII-lowercased word shingles."""

    def hash_text(data: bytes) -> int:
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        for shingles in iter_shingle_chunks(data, shingle_words):
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            n_shingles += len(hashes)
        return np.packbits(2 * bit_counts > n_shingles).view("<i8").item()

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([hash_text(data.as_py()) for data in texts], pa.int64())

    return fingerprint(coalesce(text, lit("")).cast("binary"))


def iter_shingle_chunks(
    data: bytes, shingle_words: int, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[Iterator[bytes]]:
    """Yield a text's lowercased shingles in chunks, to avoid holding all the words of a large text in memory."""
    start, words, has_full_shingle = 0, [], False
    while start < len(data):
        separator = _WHITE_SPACE_PATTERN.search(data, start + chunk_bytes)
        end = separator.end() if separator else len(data)
        words += data[start:end].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, has_full_shingle = words[len(words) - shingle_words + 1 :], True
        start = end
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int = 2,
    page_size: int = 256,
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be unique on ``fingerprint``. A bucket with more than ``page_size`` entries is split into
    pages that go to different tasks, and each probe checks every page. Tasks return a spanning forest of the edges
    they verify, so a large cluster of near duplicates does not produce a quadratic number of pairs.
    """
    if not 2 <= n_segments <= 64:
        raise ValueError("a fingerprint is cut into 2 to 64 segments")
    entries = _explode_probe_buckets(fingerprints, n_segments, radius=0)
    page_counts = entries.groupBy("cell").agg(
        ceil(count("*") / page_size).alias("pages")
    )
    hot_buckets, n_hot_buckets = stage_and_count(page_counts.filter("pages > 1"))
    n_pages = coalesce("pages", lit(1))

    def assign_pages(df: DataFrame, page_number: Column) -> DataFrame:
        numbered = join_lookup(df, hot_buckets, n_hot_buckets, "cell").select(
            "cell", "fingerprint", page_number.alias("number")
        )
        return numbered.select(xxhash64("cell", "number").alias("page"), "fingerprint")

    index = assign_pages(entries, pmod(xxhash64("fingerprint"), n_pages))
    index = index.groupBy("page").agg(collect_list("fingerprint").alias("matches"))
    probes = _explode_probe_buckets(
        fingerprints, n_segments, radius=max_distance // n_segments
    )
    # Spark's size estimate ignores the dozens of probes per fingerprint. Without the hint, it may broadcast them all.
    joined = lookup_join(
        assign_pages(probes, explode(sequence(lit(0), n_pages - 1))),
        index.hint("merge"),
        "page",
        "inner",
    )
    candidates = joined.filter("matches != array(fingerprint)").select(
        "fingerprint", "matches"
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = batch["matches"].flatten().to_numpy()
            queries = np.repeat(
                batch["fingerprint"].to_numpy(),
                batch["matches"].value_lengths().to_numpy(),
            )
            within_distance = (
                np.bitwise_count((queries ^ matches).view(np.uint64)) <= max_distance
            )
            yield pa.record_batch(
                list(
                    _spanning_forest(queries[within_distance], matches[within_distance])
                ),
                ["src", "dst"],
            )

    # A retried task may return a different spanning forest. Materialize the result so a shuffle cannot mix attempts.
    return stage(candidates.mapInArrow(verify_candidates, "src long, dst long"))


def _explode_probe_buckets(
    fingerprints: DataFrame, n_segments: int, radius: int
) -> DataFrame:
    """Pair each fingerprint with the buckets (``cell``) within ``radius`` bits of one of its segments.

    For two neighbouring buckets, only the higher probes the lower, since each edge only needs to be found once.
    """
    probe_specs = [
        {
            "low": low,
            "mask": (1 << high - low) - 1,
            "flips": sum(1 << bit for bit in bits),
        }
        for low, high in pairwise(64 * i // n_segments for i in range(n_segments + 1))
        for distance in range(radius + 1)
        for bits in combinations(range(high - low), distance)
    ]
    exploded = fingerprints.select(
        "fingerprint",
        inline(
            nested_literal(probe_specs, "array<struct<low:int,mask:long,flips:long>>")
        ),
    )
    segment = expr("shiftright(fingerprint, low) & mask")
    neighbour = segment.bitwiseXOR(col("flips"))
    return exploded.filter(neighbour <= segment).select(
        "fingerprint", (neighbour * 64 + col("low")).alias("cell")
    )


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((ancestor := root[root]) != root).any():
            root = ancestor
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, n_segments: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``. Identical fingerprints share one graph node."""
    fingerprints = stage(
        docs.select(
            row_key(), simhash(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    fingerprint_groups = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("first"), count("*").alias("rows")
    )
    nodes, n_nodes = stage_and_count(fingerprint_groups)
    components = hint_shuffle_if_large(
        connected_components(find_hamming_edges(nodes, max_distance, n_segments)),
        n_nodes,
    )
    duplicates = nodes.join(
        components, nodes["fingerprint"] == components["node"], "left"
    )
    duplicates = duplicates.filter("rows > 1 OR component IS NOT NULL")
    component = coalesce("component", "fingerprint").alias("component")
    duplicates, n_duplicates = stage_and_count(
        duplicates.select("fingerprint", "first", component)
    )
    leaders = duplicates.groupBy("component").agg(F.min("first").alias("leader"))
    leader_lookup = salted_lookup_join(
        duplicates, leaders, "component", table_rows=n_duplicates
    ).select("fingerprint", "leader")
    members = salted_lookup_join(
        fingerprints, leader_lookup, "fingerprint", "left", table_rows=n_duplicates
    )
    return members.withColumn("leader", coalesce("leader", "key"))
