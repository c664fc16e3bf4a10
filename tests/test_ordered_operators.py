"""Tests comparing order-dependent operators with brute-force results, using a hot key spanning several partitions."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from studyloom.operators.ordering import (
    PARTITION_ID_COL,
    with_sort_positions,
    number_parquet_rows,
    with_row_id,
)
from studyloom.operators.sequences import (
    as_of_join,
    count_following,
    merge_sessions,
    runs,
)
from tests.support import at, to_multiset


def skewed_key(rng):
    return "hot" if rng.random() < 0.7 else rng.choice("abcxyz")


def test_duplicate_rows_are_distributed_across_partitions(scattered):
    duplicates_df = scattered.range(8000, numPartitions=16).select(
        lit("hot").alias("key")
    )
    assert (
        max(
            to_multiset(
                with_sort_positions(duplicates_df, ["key"]), PARTITION_ID_COL
            ).values()
        )
        <= 2000
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_ids_are_independent_of_partitioning(scattered, partitions):
    rng = random.Random(1)
    rows = [(skewed_key(rng), rng.randrange(5)) for _ in range(400)]
    df = scattered.createDataFrame(rows, "key string, n int").repartition(partitions)
    numbered_df = with_row_id(df, order=["key", "n"])
    assert sorted(numbered_df.collect()) == [
        (row_id, *row) for row_id, row in enumerate(sorted(rows), 1)
    ]


def test_unordered_ids_skip_empty_partitions_and_excluded_rows(scattered):
    df = scattered.range(100, numPartitions=10).toDF("n").filter("n < 15 OR n > 60")
    numbered_rows = with_row_id(df, start=0, where=col("n").between(5, 77)).collect()
    assert sorted(row.id for row in numbered_rows if 5 <= row.n <= 77) == list(
        range(27)
    )
    assert {row.id for row in numbered_rows if not 5 <= row.n <= 77} == {None}


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_parquet_row_ids_are_contiguous_across_file_splits(spark, tmp_path, coalesce):
    session = spark.newSession()
    path = str(tmp_path / "table")
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    df = session.range(20_000, numPartitions=3).select(xxhash64("id").alias("n"))
    df.write.option("parquet.block.size", 4096).parquet(path)
    numbered_df = number_parquet_rows(session.read.parquet(path), start=0)
    assert sorted(to_multiset(numbered_df, "id").elements()) == [
        (row_id,) for row_id in range(20_000)
    ]
    assert numbered_df.columns == ["id", "n"] and to_multiset(
        numbered_df, "n"
    ) == to_multiset(df)


@pytest.mark.parametrize("change_rate", [0.0, 0.02, 0.7])
def test_runs(scattered, change_rate):
    rng, state, rows = random.Random(2), None, []
    for time in range(500):
        state = rng.choice([None, "", "on"]) if rng.random() < change_rate else state
        rows.append((skewed_key(rng), time, state))
    expected = Counter()
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        groups = [
            (value, [row[1] for row in run])
            for value, run in groupby(key_rows, lambda row: row[2])
        ]
        for run_no, (value, times) in enumerate(groups, 1):
            next_start = groups[run_no][1][0] if run_no < len(groups) else None
            expected[
                key, value, run_no, len(times), times[0], times[-1], next_start
            ] += 1
    runs_df = runs(
        scattered.createDataFrame(rows, "key string, t int, value string"),
        ["key"],
        ["t"],
        ["value"],
    )
    assert (
        to_multiset(
            runs_df, "key", "value", "run_no", "length", "first.t", "last.t", "next.t"
        )
        == expected
    )


@pytest.mark.parametrize("fact_count", [3, 200])
def test_as_of_join(scattered, fact_count):
    rng = random.Random(3)
    facts = [(skewed_key(rng), rng.randrange(60), value) for value in range(fact_count)]
    probes = [(skewed_key(rng), rng.randrange(60)) for _ in range(400)]
    expected = Counter(
        (
            key,
            time,
            max(
                [(t, value) for k, t, value in facts if k == key and t <= time],
                default=(0, None),
            )[1],
        )
        for key, time in probes
    )
    joined_df = as_of_join(
        scattered.createDataFrame(
            [*probes, (None, 70), ("hot", None)], "key string, t int"
        ),
        scattered.createDataFrame(
            [*facts, (None, 1, -1), ("hot", None, -1)], "key string, t int, value int"
        ),
        "key",
        "t",
        "value",
    )
    assert to_multiset(joined_df) == expected + Counter(
        [(None, 70, None), ("hot", None, None)]
    )


def test_count_following(scattered):
    rng = random.Random(4)
    window_duration = timedelta(hours=3)
    events = [(skewed_key(rng), at(9, rng.randrange(40))) for _ in range(200)]
    probes = [
        (probe_id, skewed_key(rng), at(9, rng.randrange(40))) for probe_id in range(200)
    ]
    expected = Counter()
    for probe_id, key, start in probes:
        times = [
            time
            for event_key, time in events
            if event_key == key and start <= time <= start + window_duration
        ]
        expected[probe_id, key, start, len(times), min(times, default=None)] += 1
    counts_df = count_following(
        scattered.createDataFrame(probes, "n int, key string, t timestamp_ntz"),
        scattered.createDataFrame(events, "key string, t timestamp_ntz"),
        "key",
        "t",
        window_duration,
    )
    assert to_multiset(counts_df) == expected


def test_incremental_sessionization_matches_batch(scattered):
    rng, gap = random.Random(5), timedelta(hours=5)
    events = [(skewed_key(rng), at(0, rng.randrange(600))) for _ in range(300)]
    expected = []
    for key, time in sorted(events):
        if expected and expected[-1][0] == key and time - expected[-1][2] < gap:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))

    def sessionize(batch):
        schema = "key string, started_at timestamp_ntz, ended_at timestamp_ntz, event_count bigint"
        return merge_sessions(
            scattered.createDataFrame([(k, t, t, 1) for k, t in batch], schema),
            "key",
            gap,
        )

    incremental_df = merge_sessions(
        sessionize(events[:150]).union(sessionize(events[150:])), "key", gap
    )
    assert (
        to_multiset(sessionize(events))
        == to_multiset(incremental_df)
        == Counter(expected)
    )
