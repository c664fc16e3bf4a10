"""Reports on actual versus planned enrollment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from studyloom.feeds.protocols import PLANNED_RACES, RACES, get_found_calls, is_open
from studyloom.feeds.responses import CALL_ORDER
from studyloom.functions.identifiers import normalize_protocol_number
from studyloom.functions.text import plain_count
from studyloom.operators.relational import lookup_join, union_all
from studyloom.plans import inputs
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings


def _sum_or_zero(column: Column | str) -> Column:
    return zeroifnull(F.sum(column))


def enrollment_progress(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare actual and planned enrollment by institute and accrual status, for protocols that report both.

    ``protocols`` counts every protocol in the group, and ``measured`` counts those with a non-null enrollment and a
    positive target. The sums, ``at_target`` and ``fill_rate`` include only measured protocols.
    """
    columns = (
        "accrual_inst",
        "tracker_accrual_status",
        "currentEnrollment",
        "plannedEnrollment",
    )
    enrolled = col("currentEnrollment")
    planned = col("plannedEnrollment")
    is_measured = enrolled.isNotNull() & (planned > 0)
    return (
        inputs.protocol_rows(Run(spark, source, settings), *columns)
        .groupBy(col("accrual_inst").alias("ic"), "tracker_accrual_status")
        .agg(
            count("*").alias("protocols"),
            count_if(is_measured).alias("measured"),
            _sum_or_zero(when(is_measured, enrolled)).alias("enrolled"),
            _sum_or_zero(when(is_measured, planned)).alias("planned"),
            count_if(is_measured & (enrolled >= planned)).alias("at_target"),
        )
        .withColumn("fill_rate", try_divide("enrolled", "planned"))
    )


def enrollment_by_race(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum actual and planned enrollment by institute and race, using each protocol's first form of each type.

    Returns seven rows per institute. Missing forms and fields contribute zero. The ``unknowns`` category has no
    target, so its planned value is null.
    """
    totals = (
        inputs.protocol_rows(
            Run(spark, source, settings),
            "accrual_inst",
            "enrollment_form",
            "target_form",
        )
        .groupBy(col("accrual_inst").alias("ic"))
        .agg(array(*map(_race_totals, RACES)).alias("races"))
    )
    enrolled_share = try_divide(
        "enrolled", F.sum("enrolled").over(Window.partitionBy("ic"))
    )
    return totals.select("ic", inline("races")).withColumn(
        "enrolled_share", enrolled_share
    )


def _race_totals(race: str) -> Column:
    planned = (
        _sum_or_zero(f"target_form.total_{race}")
        if race in PLANNED_RACES
        else lit(None).cast("bigint")
    )
    enrolled = _sum_or_zero(f"enrollment_form.total_{race}")
    return struct(
        lit(race).alias("race"), enrolled.alias("enrolled"), planned.alias("planned")
    )


def enrollment_reconciliation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find protocols whose enrollment exceeds the catalog's accrual ceiling or differs from the oversight record.

    The join key is the protocol number, ignoring spaces, hyphens and case. If several records match, the maximum
    value is used. Non-numeric values such as ``~12`` are ignored.
    """
    run = Run(spark, source, settings)
    ceilings = inputs.catalog_rows(run).select(
        normalize_protocol_number("formattedProtocolNumber").alias("number"),
        plain_count(col("accrualCeiling")).alias("ceiling"),
    )
    oversight_counts = inputs.oversight_rows(run).select(
        normalize_protocol_number("protocol_number").alias("number"),
        plain_count(col("current_enrollment")).alias("recorded"),
    )
    reference_counts = (
        union_all([ceilings, oversight_counts])
        .groupBy("number")
        .agg(
            F.max("ceiling").alias("accrual_ceiling"),
            F.max("recorded").alias("oversight_enrollment"),
        )
    )
    protocols = inputs.protocol_rows(run, "currentEnrollment").withColumn(
        "number", normalize_protocol_number("protocol_number")
    )
    enrolled = col("currentEnrollment")
    return (
        lookup_join(protocols, reference_counts, "number", "inner")
        .drop("number")
        .withColumn(
            "over_ceiling", (enrolled > col("accrual_ceiling")).eqNullSafe(True)
        )
        .withColumn(
            "counts_differ", (enrolled != col("oversight_enrollment")).eqNullSafe(True)
        )
        .filter("over_ceiling OR counts_differ")
    )


def accrual_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS, min_days: int = 30
) -> DataFrame:
    """Forecast when each open, under-enrolled protocol will reach its target at its observed accrual rate.

    Only protocols in the protocol table are included. The rate is measured between the first and last calls with a
    non-null enrollment, which must be at least ``min_days`` apart. A protocol with no increase over that period is
    flagged as ``stalled`` and has a null ``days_to_target``.
    """
    run = Run(spark, source, settings)
    protocols = inputs.protocol_rows(
        run, "accrual_inst", "tracker_accrual_status", "plannedEnrollment"
    )
    calls = get_found_calls(run.landed("protocol_details"), ["currentEnrollment"])
    observation = when(
        isnotnull("currentEnrollment"), struct(*CALL_ORDER, "currentEnrollment")
    )
    observation_bounds = calls.groupBy("protocol_number").agg(
        F.min(observation).alias("first"), F.max(observation).alias("last")
    )
    enrolled = col("enrolled")
    planned = col("planned")
    gained = col("gained")
    days_observed = col("days_observed")
    return (
        protocols.filter(is_open())
        .join(observation_bounds, "protocol_number")
        .select(
            "protocol_number",
            col("accrual_inst").alias("ic"),
            col("last.currentEnrollment").alias("enrolled"),
            col("plannedEnrollment").alias("planned"),
            (col("last.currentEnrollment") - col("first.currentEnrollment")).alias(
                "gained"
            ),
            datediff("last.fetched_at", "first.fetched_at").alias("days_observed"),
        )
        .filter((days_observed >= min_days) & (enrolled < planned))
        .withColumn("stalled", gained <= 0)
        .withColumn(
            "days_to_target",
            when(gained > 0, ceil((planned - enrolled) * days_observed / gained)),
        )
    )
