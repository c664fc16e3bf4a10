"""Reader for JSON Lines files in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim

from studyloom.operators.parsing import parse_documents


def read_daily_json_lines(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the files in ``<folder>/fetch_day=<yyyy-MM-dd>/``, returning one row per non-blank line.

    The columns are ``fetch_day``, the raw ``line``, and ``doc``: the line parsed with ``schema``, or null if it
    is corrupt. Unlike Spark's JSON reader, this never partially parses a truncated line or explodes an array.
    """
    raw_df = spark.read.text(folder)
    fetch_day = col("fetch_day") if "fetch_day" in raw_df.columns else lit(None)
    lines = raw_df.select(
        fetch_day.cast("date").alias("fetch_day"), col("value").alias("line")
    )
    return parse_documents(lines.filter(trim("line") != ""), col("line"), schema).drop(
        "is_json"
    )
