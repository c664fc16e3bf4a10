"""Physical plan properties that affect performance on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from studyloom.feeds import reviews
from studyloom.operators import chains
from studyloom.operators.relational import lookup_join, salted_lookup_join
from studyloom.plans import enrollment, ethics, investigators, linking, research
from studyloom.run import Run
from tests.support import to_multiset


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000, numPartitions=8).withColumn(
        "key", least("id", lit(1000))
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("key").count().filter("count > 0"), "key", how
    )
    assert "skew=true" in executed_plan(
        joined_df.groupBy("key").agg(F.max(struct("*")))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_distributes_duplicate_rows_and_matches_plain_join(scattered, how):
    ids_df = scattered.range(9000, numPartitions=12)
    skewed_df = ids_df.select(
        when(col("id") % 3 == 0, 1).when(col("id") > 2, col("id")).alias("key")
    )
    lookup_df = (
        scattered.range(8000).toDF("key").withColumn("value", explode(lit(["a", "b"])))
    )
    joined_df = salted_lookup_join(skewed_df, lookup_df, "key", how)
    assert to_multiset(joined_df) == to_multiset(skewed_df.join(lookup_df, "key", how))
    assert (
        max(to_multiset(joined_df, spark_partition_id()).values())
        < 0.25 * joined_df.count()
    )


@pytest.mark.parametrize(
    "job, parses",
    [
        (enrollment.enrollment_progress, 2),
        (investigators.top_investigators, 2),
        (ethics.irb_approval_lapses, 3),
        (ethics.review_turnaround, 2),
        (research.protocol_publications, 2),
    ],
)
def test_reports_stay_in_jvm_and_parse_each_feed_once(spark, small, job, parses):
    plan = executed_plan(job(spark, small))
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)
    assert sum("start of document" in node for node in plan.splitlines()) == parses


def test_pointer_jumps_reuse_node_exchange_within_iteration(scattered, monkeypatch):
    iteration_dfs = []
    stage_and_count = chains.stage_and_count
    monkeypatch.setattr(
        chains,
        "stage_and_count",
        lambda df, condition: iteration_dfs.append(df)
        or stage_and_count(df, condition),
    )
    chains.follow_chains(
        scattered.range(10).selectExpr(
            "id AS node", "id + 1 AS next", "id = 0 AS is_start"
        )
    )
    plans = [executed_plan(df) for df in iteration_dfs[1:3]]
    assert [plan.count("ReusedExchange") for plan in plans] == [2, 2]


def test_top_n_limit_is_applied_before_shuffle(spark, small):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        executed_plan(investigators.top_investigators(spark, small)),
    )


def test_body_column_is_pruned_when_only_keys_are_needed(spark, small):
    assert "body" not in executed_plan(linking.identifier_collisions(spark, small))


def test_python_udf_receives_only_accepted_reviews_with_extra_fields(spark, small):
    run = Run(spark, small)
    plan = executed_plan(
        reviews.validate_full_reviews(
            run.landed("irb_submissions"), run.landed("review_lists")
        )
    )
    (udf_node,) = [node for node in plan.splitlines() if "ArrowEvalPython" in node]
    assert re.search(
        r"walk_batch\(CASE WHEN .*exists\(.*map_keys.* THEN body#\d+ END\)", udf_node
    )
