"""Helpers for keying, sampling, replicating and dropping corpus rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from studyloom.llm.expressions import unit_hash, text_or_empty
from studyloom.operators.relational import lookup_join
from studyloom.operators.staging import stage_and_count

# Broadcast threshold in cells (rows times fields, each a few bytes wide).
BROADCAST_CELLS = 1_000_000
# Maximum number of copies of a row generated in a single block.
COPIES_PER_BLOCK = 100_000


def row_key(*extra_columns: Column) -> Column:
    """Build a fixed-width ``key`` that distinguishes rows even if their ``doc_id`` is null or duplicated.

    Keys sort by ``doc_id``, nulls last. Rows with the same ``doc_id``, text and ``extra_columns`` share a key.
    """
    doc_id = col("doc_id").cast("long")
    content_hash = xxhash64(text_or_empty(), *extra_columns)
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        content_hash.alias("content"),
    ).alias("key")


def join_lookup(
    df: DataFrame, table: DataFrame, table_rows: int, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` of ``table_rows`` fixed-width rows.

    Small tables are broadcast. Otherwise both sides are shuffled in a way that lets Spark split hot keys.
    """
    if table_rows * _count_leaf_fields(table.schema) <= BROADCAST_CELLS:
        return df.join(broadcast(table), key, how)
    return lookup_join(df, table, key, how)


def bounded_sample(
    df: DataFrame, max_rows: int, total: int | None = None, *columns: Column
) -> DataFrame:
    """Sample up to ``max_rows`` rows for model fitting, choosing those with the lowest hash.

    ``total`` is the input row count, if known, and sets the fraction each task keeps before the final limit. If given,
    ``columns`` are computed in those tasks and returned instead of the input columns.
    """
    sample_hash = unit_hash(*df.columns)
    fraction = (1.2 * max_rows + 100) / max(df.count() if total is None else total, 1)
    sampled = df.filter(sample_hash < fraction).select(
        *(columns or df.columns), sample_hash.alias("_draw")
    )
    return sampled.orderBy("_draw").limit(max_rows).drop("_draw")


def replicate_rows(df: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, adding a 1-based ``copy`` index. Rows need a ``key`` and ``copies`` >= 1.

    Rows with very high copy counts are first split into blocks, which are repartitioned across tasks.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needs_split = col("copies") > COPIES_PER_BLOCK
    block_start = col("copy")
    blocks = df.filter(needs_split).withColumn(
        "copy", explode(sequence(lit(1), "copies", lit(COPIES_PER_BLOCK)))
    )
    blocks = blocks.repartition(n_partitions, "key", "copy").union(
        df.filter(~needs_split).withColumn("copy", lit(1))
    )
    return blocks.withColumn(
        "copy",
        explode(
            sequence(block_start, least(block_start + COPIES_PER_BLOCK - 1, "copies"))
        ),
    )


def drop_rows_by_key(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """Remove the rows of ``docs`` whose ``key`` appears in ``dropped``, preserving all columns."""
    dropped, n_keys = stage_and_count(dropped.select("key").distinct())
    return join_lookup(
        _wrap_with_key(docs, key), dropped, n_keys, "key", "left_anti"
    ).select("row.*")


def deduplicate_by_group(
    docs: DataFrame, members: DataFrame, weight: str | None = None
) -> DataFrame:
    """Keep one row of ``docs`` per group. ``members`` maps each row's ``key`` to the key of its group's ``leader``.

    If a member represents all rows with its key, ``weight`` names the column that holds their count.
    """
    is_leader = (col("key") == col("leader")).alias("leads")
    key_counts = members.groupBy("key", is_leader).agg(
        F.sum(weight or lit(1)).alias("count")
    )
    duplicate_keys, n_keys = stage_and_count(
        key_counts.filter("NOT leads OR count > 1")
    )
    keyed = _wrap_with_key(docs, row_key())
    deduplicated = join_lookup(
        keyed, duplicate_keys.select("key"), n_keys, "key", "left_anti"
    )
    duplicate_leader_keys = duplicate_keys.filter("leads").select("key")
    if not duplicate_leader_keys.isEmpty():
        leader_rows = join_lookup(
            keyed, duplicate_leader_keys, n_keys, "key", "left_semi"
        )
        deduplicated = deduplicated.union(
            leader_rows.groupBy("key").agg(min_by("row", xxhash64(to_json("row"))))
        )
    return deduplicated.select("row.*")


def _count_leaf_fields(kind: DataType) -> int:
    """Count leaf fields recursively, since a struct such as a :func:`row_key` is as wide as all its fields."""
    return (
        sum(_count_leaf_fields(field.dataType) for field in kind)
        if isinstance(kind, StructType)
        else 1
    )


def _wrap_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Select the key and nest the original columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(key, struct("*").alias("row"))
