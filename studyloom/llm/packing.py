"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Chunks of equal length are interchangeable, so packing is planned for the whole corpus from a length histogram,
whose size depends only on the capacity. Spark then ranks the chunks by length and assigns each to a slot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from studyloom.llm.batches import slice_batches, split_bytes
from studyloom.llm.expressions import decodable_text
from studyloom.llm.tokenizing import ID_TYPE, Encoder
from studyloom.operators.ordering import with_row_id
from studyloom.operators.staging import stage

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "slot_offset",
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Pack ``docs`` into sequences with :func:`split_documents`, :func:`place_pieces` and :func:`assemble_sequences`."""
    return assemble_sequences(
        place_pieces(split_documents(docs, tokenizer, capacity, end_id), capacity),
        capacity,
        pad_id,
    )


def split_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of ``capacity`` tokens plus any remainder.

    Documents that fit are never split. Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``
    (little-endian uint32). Null or empty text yields only ``end_id``. Rows with a null or duplicate ``doc_id`` are
    processed normally, since mixing duplicates documents on purpose. Other columns are ignored, and empty input
    returns no rows.
    """
    encoder = Encoder(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids, doc_offsets = encoder.encode(batch["text"], end_id)
            doc_tokens = np.diff(doc_offsets)
            chunk_counts = -(-doc_tokens // capacity)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = (
                np.arange(len(row_indices))
                - (np.cumsum(chunk_counts) - chunk_counts)[row_indices]
            ) * capacity
            chunk_offsets = np.append(doc_offsets[row_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": doc_tokens[row_indices],
                    "ids": split_bytes(ids, chunk_offsets).cast(pa.binary()),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), decodable_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def place_pieces(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign a gapless, zero-based ``sequence_id`` and ``offset`` to chunks with a ``length`` of 1 to ``capacity``.

    Existing columns with those two names are replaced; all others are preserved. Chunks of equal length are assigned
    slots in row-hash order, which randomizes the corpus order independently of partitioning.
    """
    chunks = chunks.drop("sequence_id", "offset")
    sort_keys = col("length").cast("long"), xxhash64("*").alias("tie")
    rows = stage(chunks.select(*sort_keys, struct("*").alias("piece")))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length of 1 to {capacity}")
    ranked_df = with_row_id(rows, "rank", start=0, order=["length", "tie"])
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_windows(histogram, capacity))
    )
    assigned_chunks = ranked_df.join(
        broadcast(slots),
        expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
    )
    return assigned_chunks.selectExpr(
        "piece.*",
        "first_sequence + rank - first_rank AS sequence_id",
        "slot_offset AS offset",
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per sequence, with ``sequence_id``, ``n_tokens``, ``pieces`` and ``ids``.

    Sequences are padded to ``capacity`` unless their token count is a power of two. Each group holds at most
    ``capacity`` tokens.
    """
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    ).alias("parts")
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(
        token_ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        when(bit_count("n_tokens") == 1, token_ids).otherwise(padded_ids).alias("ids"),
    )


def plan_windows(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter[int], int]]:
    """Return pairs of a packing pattern (chunk counts by length) and the number of sequences that use it.

    Each pattern combines the longest remaining chunk with the chunks that minimize slack. It is repeated as often
    as possible, which at least halves the count of one length, so the plan stays small for any corpus.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    plan = []
    while remaining:
        longest = next(iter(remaining))
        pattern = closest_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        ) + Counter([longest])
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        plan.append((pattern, repeats))
    return plan


def closest_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return counts of the lengths with the largest sum not exceeding ``capacity``, preferring earlier lengths.

    ``reachable`` is a bitset: bit ``s`` is set if a subset of the lengths seen so far sums to ``s``.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        if reachable >> capacity:
            break
        if length <= capacity:
            history.append((length, reachable))
            for _ in range(min(count, capacity // length)):
                reachable |= (reachable << length) & capacity_mask
    total = reachable.bit_length() - 1
    selected_counts = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            selected_counts[length] += 1
    return selected_counts


def _build_slot_table(plan: list[tuple[Counter[int], int]]) -> pa.Table:
    """Map each slot in each packing pattern to a range of chunk ranks, where chunks are ranked by length."""
    slots, first_sequence = [], 0
    for pattern, repeats in plan:
        offset = 0
        for length in sorted(pattern.elements(), reverse=True):
            slots.append((length, first_sequence, offset, repeats))
            offset += length
        first_sequence += repeats
    lengths, first_sequences, offsets, counts = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    end_ranks = np.cumsum(counts)
    return pa.table(
        [lengths, end_ranks - counts, end_ranks, first_sequences, offsets],
        _SLOT_COLUMNS,
    )
