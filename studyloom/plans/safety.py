"""Event counts and related-study graphs derived from IRB safety reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    transform,
    try_parse_json,
    try_variant_get,
)

from studyloom.feeds import irb
from studyloom.functions.json_values import string_only
from studyloom.operators.graph import connected_components, nearest_source
from studyloom.operators.staging import stage
from studyloom.plans import inputs, loads
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings


def reportable_event_counts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count studies with reportable events by category and risk level, using the published variant column.

    A record's category can be a single value or an array. ``serious_studies`` counts studies with a serious IRB
    determination.
    """
    run = Run(spark, source, settings)
    studies = (
        run.warehouse.read("irb_study_table")
        if settings.reuse_published
        else loads.load_irb_studies(run)
    )
    categories = coalesce(
        try_variant_get(irb.CATEGORY, "$", "array<variant>"), array(irb.CATEGORY)
    )
    return (
        studies.withColumn("serious", irb.is_serious(try_parse_json(irb.DETERMINATION)))
        .withColumn("category", explode(transform(categories, string_only)))
        .filter("category IS NOT NULL")
        .groupBy("category", "riskLevel", "parentStudyID")
        .agg(bool_or("serious").alias("serious"))
        .groupBy("category", "riskLevel")
        .agg(count("*").alias("studies"), count_if("serious").alias("serious_studies"))
    )


def related_study_groups(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the connected components of studies linked by safety reports.

    Edges are undirected, and a linked study does not need its own record. ``group_id`` is the smallest study ID in
    the component.
    """
    records = inputs.irb_rows(Run(spark, source, settings), irb.RELATED_STUDIES)
    # Add a self-loop so that an isolated study forms its own component.
    neighbor_ids = array_append(
        irb.related_ids(col(irb.RELATED_STUDIES)), col("parentStudyID")
    )
    edges = records.select("parentStudyID", explode(neighbor_ids))
    return connected_components(edges).toDF("study_id", "group_id", "group_size")


def serious_event_reach(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return studies connected by safety reports to a study with a serious finding, with the shortest path length.

    ``nearest_serious`` is the closest such study, with ties broken by smallest ID. ``hops`` is 0 for a study that
    has a serious finding itself.
    """
    records = stage(
        inputs.irb_rows(
            Run(spark, source, settings), irb.RELATED_STUDIES, irb.DETERMINATION
        ).select(
            "parentStudyID",
            irb.related_ids(col(irb.RELATED_STUDIES)).alias("related"),
            irb.is_serious(col(irb.DETERMINATION)).alias("serious"),
        )
    )
    edges = records.select("parentStudyID", explode("related"))
    distances = nearest_source(edges, records.filter("serious").select("parentStudyID"))
    return distances.toDF("study_id", "hops", "nearest_serious")
