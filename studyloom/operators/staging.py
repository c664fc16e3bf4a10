"""Materialize intermediate results so they survive executor loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from studyloom.folders import new_scratch_folder


def stage(
    rows: DataFrame, partition_by: str | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Compute ``rows`` once into a Parquet table under ``spark.checkpoint.dir`` and read them from there.

    This cuts the lineage, and later steps get column pruning and true sizes to plan their joins with.
    ``spark`` is the session to read with, if not that of ``rows``.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_folder(spark, "stage")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def stage_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage ``rows`` and, in the same pass, count those matching ``condition`` (all rows by default)."""
    observation = Observation()
    match_count = count("*") if condition is None else count_if(condition)
    staged = stage(rows.observe(observation, match_count.alias("matches")))
    return staged, observation.get["matches"]
