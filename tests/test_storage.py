"""Published tables, merged tables, backups, databases and scratch directories."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from studyloom import folders
from studyloom.operators.staging import stage
from studyloom.sinks.csv_backup import restore_backup, write_backup
from studyloom.sinks.database import replace_table
from studyloom.sinks.merged_table import MergedTable
from studyloom.sinks.warehouse import Warehouse
from studyloom.sources.database import Database, DatabaseView, read_table
from tests.support import to_multiset

LONG_TEXT = "x" * 40_000
EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    "007",
    "\\N",
    "\\\\N",
    "a\r\nb",
    "\r",
    '"',
    '\\"',
    *",#",
    "None",
    "é😀",
    LONG_TEXT,
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_publish_atomically_replaces_rows_and_schema(spark, warehouse):
    warehouse.publish("t", spark.range(3))
    fail_on_last_row = when(col("id") < 8, 1).otherwise(
        raise_error("broken on purpose")
    )
    with pytest.raises(Exception, match="broken on purpose"):
        warehouse.publish("t", spark.range(9).select(fail_on_last_row))
    assert to_multiset(warehouse.read("t")) == Counter([(0,), (1,), (2,)])
    warehouse.publish("t", spark.range(1).select(lit("new").alias("word")))
    assert [row.asDict() for row in warehouse.read("t").collect()] == [{"word": "new"}]


def test_reading_unpublished_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("t")


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_merge_is_idempotent_across_compactions(spark, warehouse):
    table = MergedTable(warehouse, "sums", "id", add_up, rewrite_every=3, buckets=1)
    for batch_id in 0, 1, 1, 2, 3, 3, 4:
        table.merge(spark.range(batch_id + 1).withColumn("n", lit(1)), batch_id)
    assert dict(table.read().collect()) == {0: 5, 1: 4, 2: 3, 3: 2, 4: 1}
    assert dict(table.read(spark.range(3, 9)).collect()) == {3: 2, 4: 1}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_single_key_batch_reads_and_rewrites_one_bucket(spark, warehouse):
    MergedTable(warehouse, "sums", "id", add_up, buckets=5).merge(
        spark.range(100).withColumn("n", lit(1)), "all"
    )
    reopened = MergedTable(
        Warehouse(spark, warehouse.root), "sums", "id", add_up, rewrite_every=3
    )
    initial_files = set(reopened.read().inputFiles())
    single_key_df = spark.range(7, 8)
    for batch_id in range(4):
        reopened.merge(single_key_df.withColumn("n", lit(1)), batch_id)
    assert dict(reopened.read().collect()) == dict.fromkeys(range(100), 1) | {7: 5}
    assert (
        len(initial_files),
        len(initial_files & set(reopened.read().inputFiles())),
    ) == (5, 4)
    assert (
        len(
            {
                Path(file).parent.name.split("-")[1]
                for file in reopened.read(single_key_df).inputFiles()
            }
        )
        == 1
    )
    assert len(reopened.superseded_parts()) == 3


@pytest.mark.parametrize("at_first", [False, True])
def test_merged_table_preserves_initial_bucketing_scheme(spark, warehouse, at_first):
    keys = [None, "", *"abcdefghijkl"]
    df = spark.createDataFrame([(key, 1) for key in 2 * keys], "id string, n bigint")
    MergedTable(warehouse, "sums", "id", add_up, as_shuffled=at_first).merge(df, "all")
    reopened = MergedTable(
        warehouse, "sums", "id", add_up, rewrite_every=2, as_shuffled=not at_first
    )
    for batch_id in range(2):
        reopened.merge(df.filter("id IS NULL OR id < 'b'"), batch_id)
    assert dict(reopened.read().collect()) == dict.fromkeys(keys, 2) | {
        None: 6,
        "": 6,
        "a": 6,
    }
    assert dict(reopened.read(df.select("id").filter("id IN ('', 'k')")).collect()) == {
        "": 6,
        "k": 2,
    }


def test_backup_round_trip_and_rerun(spark, tmp_path):
    df = spark.createDataFrame(
        [
            (index, datetime(2024, 3, 10, 2, 30, 0, 5), text, text, None)
            for index, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "id bigint, at timestamp_ntz, a string, b string, n bigint",
    )
    first_day = date(2024, 6, 14)
    second_day = date(2024, 6, 15)
    write_backup(df.filter("id = 1"), str(tmp_path), "t", first_day)
    write_backup(df.filter("id = 2"), str(tmp_path), "t", second_day)
    write_backup(df, str(tmp_path), "t", second_day)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "t_2024-06-14",
        "t_2024-06-15",
    ]
    assert to_multiset(
        restore_backup(spark, str(tmp_path), "t", second_day, df.schema)
    ) == to_multiset(df)
    assert restore_backup(spark, str(tmp_path), "t", first_day, df.schema).count() == 1
    with pytest.raises(ValueError, match="header"):
        restore_backup(
            spark,
            str(tmp_path),
            "t",
            second_day,
            df.select("id", "at", "b", "a", "n").schema,
        )


@given(
    st.lists(
        st.none() | st.text() | st.text('\\N",\r\n\x00\ufeff\x85 #', max_size=5),
        min_size=40,
        max_size=40,
    )
)
def test_backup_round_trips_arbitrary_text(spark, tmp_path, texts):
    df = spark.createDataFrame(
        list(zip(texts, reversed(texts))), "a string, b string"
    ).coalesce(1)
    write_backup(df, str(tmp_path), "t", date(2024, 6, 15))
    assert to_multiset(
        restore_backup(spark, str(tmp_path), "t", date(2024, 6, 15), df.schema)
    ) == to_multiset(df)


def test_restore_rejects_incomplete_backup(spark, tmp_path):
    (tmp_path / "t_2024-06-15").mkdir()
    (tmp_path / "t_2024-06-15" / "part-0.csv").write_text("id\n1\n")
    with pytest.raises(FileNotFoundError):
        restore_backup(
            spark, str(tmp_path), "t", date(2024, 6, 15), spark.range(1).schema
        )


@pytest.mark.parametrize("ranges", [{"Year": 1}, {"Year": 50}, {"Year": 3, "id": 2}])
def test_database_round_trip(spark, database, ranges):
    years = [None, -5, 2020, 2020, 2021, 9999]
    df = spark.createDataFrame(
        [
            (
                2**62 + index,
                years[index % 6],
                text,
                Decimal("0.10"),
                0.1,
                datetime(2024, 3, 10, 2, 30, 0, 123456),
            )
            for index, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "id bigint, Year int, someText string, cost decimal(14,2), staff double, at timestamp_ntz",
    )
    replace_table(spark.range(99), database, "reports")
    replace_table(df, database, "reports")
    actual_df = read_table(spark, database, "reports", ranges)
    assert actual_df.dtypes == df.dtypes
    assert to_multiset(actual_df) == to_multiset(df)


def test_failed_database_write_preserves_existing_table(spark, database):
    replace_table(spark.range(3), database, "t")
    fail_on_last_row = when(col("id") < 8, col("id")).otherwise(
        raise_error("broken on purpose")
    )
    with pytest.raises(Exception, match="broken on purpose"):
        replace_table(
            spark.range(9).select(fail_on_last_row.alias("id")), database, "t"
        )
    assert to_multiset(read_table(spark, database, "t", {"id": 2})) == to_multiset(
        spark.range(3)
    )


def test_schema_change_updates_dependent_views_or_rolls_back(spark, database):
    views = {
        "inner_view": DatabaseView("SELECT * FROM t", ["t"]),
        "outer_view": DatabaseView(
            'SELECT * FROM inner_view WHERE "id" IN (SELECT "id" FROM u)',
            ["inner_view", "u"],
        ),
    }
    database = replace(database, views=views)
    replace_table(spark.range(9), database, "t")
    replace_table(spark.range(1, 5), database, "u")
    replace_table(spark.range(2).withColumn("added", lit(7)), database, "t")
    assert read_table(spark, database, "outer_view", {"id": 1}).collect() == [(1, 7)]
    with pytest.raises(Exception, match="'id'"):
        replace_table(spark.range(2).toDF("breaks_the_view"), database, "t")
    assert read_table(spark, database, "outer_view", {"id": 1}).collect() == [(1, 7)]


def test_truncate_preserves_table_schema(spark, database):
    replace_table(
        spark.createDataFrame([(7, 1), (8, 2)], "id bigint, note int"), database, "t"
    )
    replace_table(spark.range(1), replace(database, options={"truncate": "true"}), "t")
    assert read_table(spark, database, "t", {"id": 1}).collect() == [(0, None)]


def test_table_is_rewritten_when_task_retry_inserts_duplicates(
    spark, database, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def simulate_task_retry(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", simulate_task_retry)
    replace_table(spark.range(5), database, "t")
    assert read_table(spark, database, "t", {"id": 2}).count() == 5


def test_database_repr_omits_credentials():
    # Dummy password used only in this test.
    assert "hunter2" not in repr(
        Database("jdbc:x://host?password=hunter2", {"password": "hunter2"})
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    unscoped_df = stage(spark.range(2))
    with folders.scratch_scope(spark):
        scoped_files = stage(spark.range(2)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in scoped_files)
    assert not any(folders.exists(spark, file) for file in scoped_files)
    assert unscoped_df.count() == 2
