"""Cost and publication metrics for funded projects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, zeroifnull

from studyloom.functions.identifiers import (
    funding_project,
    report_number,
    strip_separators,
)
from studyloom.operators.relational import lookup_join, salted_lookup_join, union_all
from studyloom.plans import inputs
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings


def protocol_publications(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the annual reports and papers of each protocol's funding project.

    The project key is the funding number without its support year. Protocols that share a project each get its full
    counts, and a paper linked to several of the project's reports is counted once.
    """
    run = Run(spark, source, settings)
    projects = project_output(run.landed("project_reports"), run.landed("publications"))
    protocol_rows = inputs.protocol_rows(run, "z_number").withColumn(
        "project", own_project()
    )
    joined = lookup_join(protocol_rows, projects, "project").select(
        "protocol_number", *projects.columns
    )
    return joined.fillna(0, ["reports", "papers"])


def own_project() -> Column:
    """Derive a protocol's funding ``project`` key from its ``z_number``."""
    return funding_project(strip_separators("z_number"))


def project_output(reports: DataFrame, publications: DataFrame) -> DataFrame:
    """Return the report count, paper count, latest fiscal year and latest publication date per ``project``."""
    reports = reports.select(
        "report_id",
        "fiscal_year",
        funding_project(report_number("rpid")).alias("project"),
    )
    papers = (
        salted_lookup_join(publications, reports, "report_id")
        .groupBy("project", "pub_id")
        .agg(F.max("published_on").alias("published_on"))
    )
    return (
        union_all([reports, papers])
        .groupBy("project")
        .agg(
            count("report_id").alias("reports"),
            F.max("fiscal_year").alias("last_fiscal_year"),
            count("pub_id").alias("papers"),
            F.max("published_on").alias("last_published_on"),
        )
    )


def institute_research_output(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate project cost, distinct papers and citations by institute and fiscal year.

    A paper is attributed to every institute and year with a report linked to it, using the maximum citation count
    across its rows.
    """
    run = Run(spark, source, settings)
    group_cols = ("institute", "fiscal_year")
    reports = run.landed("project_reports").select(
        "report_id", *group_cols, "total_cost"
    )
    publications = run.landed("publications")
    citations = publications.groupBy("pub_id").agg(
        F.max("citations").alias("citations")
    )
    papers = (
        salted_lookup_join(publications, reports, "report_id")
        .select(*group_cols, "pub_id")
        .distinct()
    )
    return (
        union_all([reports, lookup_join(papers, citations, "pub_id")])
        .groupBy(*group_cols)
        .agg(
            count("report_id").alias("reports"),
            F.sum("total_cost").alias("total_cost"),
            count("pub_id").alias("papers"),
            zeroifnull(F.sum("citations")).alias("citations"),
        )
        .withColumn(
            "cost_per_paper", try_divide(col("total_cost").cast("double"), "papers")
        )
    )
