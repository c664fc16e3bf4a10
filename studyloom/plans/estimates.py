"""Approximate aggregations using sketches: fixed-size summaries that are built per partition and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    substring,
    xxhash64,
    year,
)

from studyloom.feeds import protocols, registry
from studyloom.functions.dates import iso_date
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings

# 2^14 registers: at most 16 KB per sketch, with a standard error below 1%.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_PERCENTILES = (50, 90, 99)

# Tracking this many items keeps the count error below 0.1% of the year's rows. A 0.75% threshold therefore includes
# every study above 1% and none below 0.5%, and fewer than _MAX_CANDIDATES studies can meet it.
_MAX_TRACKED_ITEMS = 4_000
_MAX_CANDIDATES = 200
_HEAVY_HITTER_THRESHOLD = 0.0075


def approx_distinct_investigators(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct study team members per institute, by month and overall.

    Publishes one HyperLogLog sketch per institute and month as ``investigator_sketches``. The overall estimates
    come from merging the monthly sketches.
    """
    run = Run(spark, source, settings)
    month = substring(col("fetched_at").cast("string"), 1, 7)
    calls = protocols.get_found_calls(
        run.landed("protocol_details"), ["accrual_inst", "team"]
    )
    members = protocols.explode_team_members(
        calls.withColumns({"ic": col("accrual_inst"), "fetch_month": month})
    )
    # xxhash64 skips nulls, so include null flags to distinguish which part of the name is missing.
    name_hash = xxhash64("name", isnull("name.firstName"), isnull("name.middleName"))
    monthly = members.groupBy("ic", "fetch_month").agg(
        hll_sketch_agg(name_hash, _HLL_BITS).alias("sketch")
    )
    sketches = run.warehouse.publish("investigator_sketches", monthly)
    overall = sketches.groupBy("ic").agg(
        lit("all").alias("fetch_month"), hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(overall).select(
        "ic", "fetch_month", hll_sketch_estimate("sketch").alias("people")
    )


def approx_results_delay_quantiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate registry-wide p50, p90 and p99 days from primary completion to results, by completion year.

    ``observations`` is exact. Each quantile is an observed delay with a relative rank error of at most 1/10,000.
    """
    studies = registry.extract_page_studies(
        Run(spark, source, settings).landed("registry_pages"), settings.study_url
    )
    date_exprs = iso_date("primaryCompletionDate").alias("completed"), iso_date(
        "resultsFirstSubmitDate"
    ).alias("reported")
    observations = studies.select("nctId", *date_exprs)
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = percentile_approx(
        datediff("reported", "completed"), probabilities, _QUANTILE_ACCURACY
    )
    return (
        observations.dropna()
        .distinct()
        .groupBy(year("completed").alias("completion_year"))
        .agg(
            count("*").alias("observations"),
            *[
                quantiles[index].alias(f"p{percentile}_days")
                for index, percentile in enumerate(_PERCENTILES)
            ],
        )
    )


def approx_busiest_studies(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find studies with roughly 1% or more of a year's IRB submissions, in a single bounded-memory pass."""
    submissions = Run(spark, source, settings).landed("irb_submissions")
    top_k = call_function(
        "approx_top_k",
        col("parent_study_id"),
        lit(_MAX_CANDIDATES),
        lit(_MAX_TRACKED_ITEMS),
    )
    return (
        submissions.filter("parent_study_id != '' AND submitted_at IS NOT NULL")
        .groupBy(year("submitted_at").alias("submission_year"))
        .agg(count("*").alias("total"), top_k.alias("frequent"))
        .select(
            "submission_year",
            "total",
            inline("frequent").alias("parent_study_id", "row_estimate"),
        )
        .filter(col("row_estimate") >= col("total") * _HEAVY_HITTER_THRESHOLD)
        .drop("total")
    )
