"""Global ordering without a single-partition window.

Rows are range-partitioned, so a hot key can span as many partitions as needed. Each partition is
processed independently, and only one count per partition is combined globally.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    from_json,
    get,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from studyloom.operators.staging import stage

PARTITION_ID_COL = "_slice"
ROW_INDEX_COL = "_place"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def _stage_row_positions(rows: DataFrame) -> DataFrame:
    """Add each row's partition id and index in that partition. Staging keeps both stable if an executor is lost."""
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return stage(
        rows.withColumns(
            {PARTITION_ID_COL: spark_partition_id(), ROW_INDEX_COL: row_index}
        )
    )


def with_sort_positions(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``PARTITION_ID_COL`` and ``ROW_INDEX_COL`` (0-based), which together sort the rows by ``order``.

    Ties are broken by input partition, so even a large group of equal rows is split across partitions.
    """
    tagged = rows.withColumn("_origin", spark_partition_id())
    return _stage_row_positions(
        tagged.repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .drop("_origin")
    )


def _count_in_earlier_partitions(
    df: DataFrame, weight_col: str | None = None
) -> Column:
    """Count the rows of ``df`` in partitions before the current row's, optionally weighted by ``weight_col``."""
    partition_counts = dict(
        df.groupBy(PARTITION_ID_COL).agg(F.sum(weight_col or lit(1))).collect()
    )
    sizes = [
        partition_counts.get(partition_id, 0)
        for partition_id in range(max(partition_counts, default=-1) + 1)
    ]
    # Encoding the array as JSON sends it to the JVM in one call, regardless of its length.
    offsets = from_json(lit(json.dumps([0, *accumulate(sizes)])), "array<bigint>")
    return get(offsets, least(PARTITION_ID_COL, lit(len(sizes))))


def with_row_id(
    rows: DataFrame,
    name: str = "id",
    start: int = 1,
    order: Sequence[Column | str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Prepend a consecutive ``bigint`` id column. The result is staged, so ids are stable across reads.

    Without ``order`` the ids follow the existing partitions and nothing is shuffled. With ``where``, only
    matching rows are numbered and the others get null.
    """
    matches_first = [] if where is None else [where.desc()]
    if order:
        indexed = with_sort_positions(rows, [*matches_first, *order])
    else:
        indexed = _stage_row_positions(
            rows.sortWithinPartitions(*matches_first) if matches_first else rows
        )
    needs_id = lit(True) if where is None else where
    row_id = (
        _count_in_earlier_partitions(indexed.filter(needs_id))
        + col(ROW_INDEX_COL)
        + start
    )
    return indexed.select(when(needs_id, row_id).alias(name), "*").drop(
        PARTITION_ID_COL, ROW_INDEX_COL
    )


def number_parquet_rows(
    table: DataFrame, name: str = "id", start: int = 1
) -> DataFrame:
    """Add ids like :func:`with_row_id` to a full, unfiltered Parquet table without staging a copy of it.

    A row's id is its index in its file plus the row count of all preceding files, computed without reading
    any data column. Spark broadcasts those offsets if their stored size allows.
    """
    indexed = table.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    files = _stage_row_positions(indexed.groupBy("_file").count())
    local_offset = F.sum("count").over(
        Window.partitionBy(PARTITION_ID_COL).orderBy(ROW_INDEX_COL)
    ) - col("count")
    offsets = files.select(
        "_file",
        (_count_in_earlier_partitions(files, "count") + local_offset).alias("_offset"),
    )
    row_id = col("_offset") + col("_row") + start
    return (
        indexed.join(offsets, "_file")
        .select(row_id.alias(name), "*")
        .drop("_file", "_offset", "_row")
    )


def with_running_count(
    rows: DataFrame, order: Sequence[Column | str], condition: Column, name: str
) -> DataFrame:
    """Add a running count of rows matching ``condition`` in global ``order``, including the current row."""
    indexed = with_sort_positions(rows, order)
    window = (
        Window.partitionBy(PARTITION_ID_COL)
        .orderBy(ROW_INDEX_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_count = _count_in_earlier_partitions(indexed.filter(condition)) + count_if(
        condition
    ).over(window)
    return indexed.withColumn(name, running_count).drop(PARTITION_ID_COL, ROW_INDEX_COL)
