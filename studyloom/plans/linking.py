"""Record linkage for studies across source systems."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
    struct,
    trim,
    try_variant_get,
    when,
)

from studyloom.feeds import registry
from studyloom.functions.identifiers import (
    digits_only,
    is_registry_number,
    normalize_protocol_number,
    report_number,
    study_digits,
    without_hyphens,
)
from studyloom.functions.text import ascii_lower, distinct_words
from studyloom.operators.graph import connected_components
from studyloom.operators.relational import lookup_join, union_all
from studyloom.operators.similarity import jaccard_similarity_join
from studyloom.plans import inputs
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings

# Maps protocol column names to their catalog equivalents.
_CATALOG_COLUMN_MAP = {
    "tracker_accrual_status": "protocolStatus",
    "research_phase": "protocolPhase",
    "study_type": "protocolCategory",
}


def identifier_collisions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find distinct raw identifiers that collide under one of the three normalization rules.

    Check this before joining feeds on normalized keys. The rules are ``no_hyphens`` for protocol numbers, ``digits``
    for IRB study IDs and ``report`` for report IDs.
    """
    run = Run(spark, source, settings)
    rules = [
        ("no_hyphens", without_hyphens, "protocol_details", "request_key"),
        ("no_hyphens", without_hyphens, "oversight_records", "protocol_number"),
        ("digits", digits_only, "irb_submissions", "parent_study_id"),
        ("report", report_number, "project_reports", "rpid"),
    ]
    identifiers = union_all(
        run.landed(table)
        .select(lit(rule_name), normalize(column), column)
        .toDF("id_rule", "cleaned", "raw")
        for rule_name, normalize, table, column in rules
    )
    return (
        identifiers.filter("raw IS NOT NULL")
        .distinct()
        .groupBy("id_rule", "cleaned")
        .agg(
            count("*").alias("raw_count"),
            F.min("raw").alias("least_raw"),
            F.max("raw").alias("greatest_raw"),
        )
        .filter("raw_count > 1")
    )


def study_crosswalk(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish a crosswalk of study IDs across the protocol, IRB, catalog and oversight systems, matched on digits.

    The ID is null for a system that lacks the study. ``ambiguous`` is true when one system has multiple IDs with the
    same digits, in which case the minimum is reported.
    """
    run = Run(spark, source, settings)
    ids_by_system = {
        "protocol_number": inputs.protocol_rows(run),
        "irb_id": inputs.irb_rows(run).select("parentStudyID"),
        "catalog_id": inputs.catalog_rows(run).select("formattedProtocolNumber"),
        "oversight_id": inputs.oversight_rows(run).select("protocol_number"),
    }
    crosswalk = (
        union_all(df.toDF(name) for name, df in ids_by_system.items())
        .groupBy(study_digits(coalesce(*ids_by_system)).alias("study_digits"))
        .agg(
            *[F.min(name).alias(name) for name in ids_by_system],
            reduce(
                add, [F.min(name).isNotNull().cast("int") for name in ids_by_system]
            ).alias("feeds"),
            reduce(
                or_, [~F.min(name).eqNullSafe(F.max(name)) for name in ids_by_system]
            ).alias("ambiguous"),
        )
        .filter("study_digits IS NOT NULL")
    )
    return run.warehouse.publish("study_crosswalk", crosswalk)


def catalog_conflicts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find status, phase and study type mismatches between the catalog and the protocol system.

    Blank values and differences in case or surrounding spaces are ignored.
    """
    run = Run(spark, source, settings)
    protocol_fields = (
        inputs.protocol_rows(run, *_CATALOG_COLUMN_MAP)
        .unpivot("protocol_number", None, "field_name", "protocol_value")
        .withColumn(
            "subject",
            struct(
                normalize_protocol_number("protocol_number").alias("number"),
                "field_name",
            ),
        )
    )
    catalog_records = inputs.catalog_rows(run).select(
        normalize_protocol_number("formattedProtocolNumber"),
        *_CATALOG_COLUMN_MAP.values(),
    )
    catalog_fields = (
        catalog_records.toDF("number", *_CATALOG_COLUMN_MAP)
        .unpivot("number", None, "field_name", "catalog_value")
        .filter("number IS NOT NULL")
        .select(struct("number", "field_name").alias("subject"), "catalog_value")
        .distinct()
    )
    protocol_value, catalog_value = (
        nullif(ascii_lower(trim(column)), lit(""))
        for column in ("protocol_value", "catalog_value")
    )
    return (
        lookup_join(protocol_fields, catalog_fields, "subject", "inner")
        .filter(protocol_value != catalog_value)
        .drop("subject")
    )


def study_identity_clusters(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster the protocol numbers, registry numbers, retired numbers and secondary IDs that refer to one study.

    Edges link each protocol to its registry number, and each registry response to its request key and every ID it
    lists. Hyphens are ignored. Each connected component is a cluster, with its minimum identifier as the cluster ID.
    """
    run = Run(spark, source, settings)

    def build_edges(df: DataFrame, identifier: Column, linked_ids: Column) -> DataFrame:
        pairs = df.select(identifier.alias("one"), explode(linked_ids).alias("other"))
        return pairs.select(
            [without_hyphens(column).alias(column) for column in pairs.columns]
        )

    nct_number = when(is_registry_number(col("nct_number")), col("nct_number"))
    protocol_edges = build_edges(
        inputs.protocol_rows(run, "nct_number"),
        col("protocol_number"),
        array("protocol_number", nct_number),
    )
    identification = registry.identification_module(col("doc"))
    aliases = concat(
        array(
            "request_key",
            try_variant_get(identification["orgStudyIdInfo"], "$.id", "string"),
        ),
        coalesce(identification["secondaryIdInfos"]["id"], array()),
    )
    responses = registry.LOOKUP_FEED.usable(run.landed("registry_studies"))
    registry_edges = build_edges(
        responses, registry.registry_number(col("doc")), aliases
    )
    valid_edges = protocol_edges.unionByName(registry_edges).filter(
        "one != '' AND other != ''"
    )
    return connected_components(valid_edges).toDF(
        "study_identifier", "cluster_id", "cluster_size"
    )


def registry_title_matches(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    threshold: float = 0.8,
) -> DataFrame:
    """Match protocols without a registry number to registry entries by title similarity.

    ``similarity`` is the Jaccard similarity of the two titles' word sets. Every pair at or above ``threshold``
    is returned.
    """
    run = Run(spark, source, settings)
    unregistered = (
        inputs.protocol_rows(run, "nct_number", "protocol_title")
        .filter(~is_registry_number(col("nct_number")))
        .select("protocol_number", distinct_words("protocol_title").alias("words"))
    )
    studies = registry.extract_page_studies(
        run.landed("registry_pages"), settings.study_url
    )
    entries = studies.select("nctId", distinct_words("title").alias("words"))
    matches = jaccard_similarity_join(unregistered, entries, Fraction(str(threshold)))
    return matches.groupBy("protocol_number", "nctId").agg(
        F.max("similarity").alias("similarity")
    )
