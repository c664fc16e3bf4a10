"""Helpers for deduplication, joins, unions and SQL queries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

# Keeps a broadcast of narrow rows under 10 MB.
_MAX_BROADCAST_ROWS = 50_000


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key; nulls sort lowest.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    values = struct(*rows.drop(*keys).columns)
    latest = rows.groupBy(*keys).agg(max_by(values, struct(*order)).alias("_winner"))
    return latest.select(*keys, "_winner.*")


def hint_shuffle_if_large(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a sort-merge join if a narrow ``df`` of up to ``max_rows`` rows may be too large to broadcast.

    Spark estimates size from the compressed stored data and ignores rows added by an explode. Without the hint, it
    may collect many times its broadcast threshold into one process.
    """
    return df.hint("merge") if max_rows > _MAX_BROADCAST_ROWS else df


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a ``lookup_df`` with few rows per key.

    Adaptive query execution splits a skewed partition only when both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A side that was just aggregated by the key would prevent that,
    so the key's hash is added as a second join key, which no adjacent operator is partitioned by.
    """
    key_hash = xxhash64(key).alias("_key_hash")
    joined = rows.select("*", key_hash).join(
        lookup_df.select("*", key_hash), [key, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    table_rows: int = 0,
) -> DataFrame:
    """Join like :func:`lookup_join`, salting stored ``rows`` that compress too well for Spark to detect their skew.

    The keys are counted first. A key that would fill more than half a shuffle partition is split over several,
    and its ``lookup_df`` rows are replicated to each. Fewer than two keys per partition can be that large, which
    bounds the broadcast. ``table_rows``, if known, bounds the rows of ``lookup_df`` for :func:`hint_shuffle_if_large`.
    """
    max_salts = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_fraction = col("count") / max(rows.count(), 1)
    salt_counts = (
        rows.groupBy(key)
        .count()
        .select(key, ceil(row_fraction * max_salts).alias("_salts"))
    )
    hot_keys = broadcast(salt_counts.filter("_salts > 1"))
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_salts")

    salted = add_salt(rows, pmod(spark_partition_id(), n_salts))
    replicated = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(
        hint_shuffle_if_large(replicated, table_rows), [key, "_salt"], how
    ).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_rows(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Build a one-column DataFrame from a few string literals or config values, without using Python workers."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values)).cast("array<string>")).alias(column)
    )


def bind_tables(query: str, **sources: str) -> str:
    """Prefix ``query`` with CTEs that bind each keyword name to the given table or view."""
    return (
        "WITH "
        + ", ".join(
            f"{name} AS (SELECT * FROM {source})" for name, source in sources.items()
        )
        + f"\n{query}"
    )


def query_dataframes(query: str, **tables: DataFrame) -> DataFrame:
    """Run a SQL ``query`` with each DataFrame available as a table under its keyword name."""
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(
        bind_tables(escaped_query, **{name: f"{{{name}}}" for name in tables}), **tables
    )
