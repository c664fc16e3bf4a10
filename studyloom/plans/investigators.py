"""Reports on study investigators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_min,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    inline_outer,
    levenshtein,
    row_number,
    struct,
    transform,
    trim,
    zeroifnull,
)

from studyloom.feeds.protocols import NAME_PARTS, is_open, explode_team_members
from studyloom.functions.identifiers import study_digits
from studyloom.functions.text import ascii_lower
from studyloom.operators.graph import team_pagerank
from studyloom.operators.relational import lookup_join
from studyloom.plans import inputs
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings


def top_investigators(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS, places: int = 10
) -> DataFrame:
    """Return each institute's top principal investigators, ranked by open protocol count and then by enrollment.

    A protocol with several PIs counts fully for each. Ties are broken by name, so ``place`` is unique per institute.
    """
    columns = "accrual_inst", "tracker_accrual_status", "currentEnrollment", "pis"
    workloads = (
        inputs.protocol_rows(Run(spark, source, settings), *columns)
        .select("*", inline_outer("pis"))
        .groupBy(col("accrual_inst").alias("ic"), *NAME_PARTS)
        .agg(
            count("*").alias("protocols"),
            count_if(is_open()).alias("open_protocols"),
            zeroifnull(F.sum("currentEnrollment")).alias("enrolled"),
        )
    )
    name_order = map(asc_nulls_last, ("lastName", "firstName", "middleName"))
    rank_window = Window.partitionBy("ic").orderBy(
        desc("open_protocols"), desc("enrolled"), *name_order
    )
    # Spark applies this limit in each task before the shuffle, so no partition receives all of a large institute's rows.
    top_pis = workloads.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )
    return top_pis.select(
        "ic", "place", *NAME_PARTS, "protocols", "open_protocols", "enrolled"
    )


def _normalize_name(first_name: Column, last_name: Column) -> Column:
    return ascii_lower(array_join(array(trim(first_name), trim(last_name)), " ", ""))


def pi_name_conflicts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find studies whose PI in the IRB system matches none of the protocol's PIs, and report the closest name.

    The comparison ignores middle names, surrounding spaces and ASCII case. A small edit ``distance`` suggests a
    typo, while a large one suggests a PI change recorded in only one system.
    """
    run = Run(spark, source, settings)
    protocol_pis = inputs.protocol_rows(run, "pis").select(
        "protocol_number",
        study_digits("protocol_number").alias("digits"),
        transform(
            "pis", lambda pi: _normalize_name(pi["firstName"], pi["lastName"])
        ).alias("names"),
    )
    irb_pis = inputs.irb_rows(run, "piFirstName", "piLastName").select(
        "parentStudyID",
        col("simplifiedParentStudyID").alias("digits"),
        _normalize_name(col("piFirstName"), col("piLastName")).alias("board_name"),
    )

    def with_edit_distance(name: Column) -> Column:
        return struct(
            levenshtein(name, "board_name").alias("distance"),
            name.alias("closest_name"),
        )

    return (
        lookup_join(protocol_pis, irb_pis.distinct(), "digits", "inner")
        .filter(~array_contains("names", col("board_name")))
        .withColumn("best", array_min(transform("names", with_edit_distance)))
        .select(
            "protocol_number",
            "parentStudyID",
            "board_name",
            "best.closest_name",
            "best.distance",
        )
    )


def investigator_influence(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    iterations: int = 20,
) -> DataFrame:
    """Compute investigator centrality using PageRank, with edges from each study's team members to its PIs.

    Each distinct full name is a node, and edges are weighted by the number of shared protocols. Scores sum to 1.
    """
    teams = explode_team_members(
        inputs.protocol_rows(Run(spark, source, settings), "team")
    )
    members = teams.groupBy(
        col("name").alias("node"), col("protocol_number").alias("team")
    ).agg(bool_or("is_pi").alias("leads"))
    return team_pagerank(members, iterations).select("node.*", "score")
