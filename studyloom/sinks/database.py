"""Write reporting tables to a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from studyloom.sources.database import Database

_MAX_ATTEMPTS = 3

# Maximum number of concurrent write tasks, unless overridden by numPartitions in the database options.
_MAX_CONNECTIONS = 8

# Serialize table swaps because concurrently loaded tables may share a dependent view.
_swap_lock = Lock()


def replace_table(df: DataFrame, database: Database, table: str) -> None:
    """Replace a database table's data and schema. Variant columns are written as JSON strings.

    Data is staged in ``<table>_loading``, so a failed write leaves the existing table intact. A single transaction then
    drops the dependent views declared in ``database.views``, swaps the table and recreates them. With the JDBC
    ``truncate`` option, the table is truncated and reloaded in place instead, which preserves grants and undeclared
    views but exposes partial data to readers. ``df`` is evaluated more than once, so materialize it first.
    """
    df = df.withColumns(
        {name: to_json(f"`{name}`") for name, dtype in df.dtypes if dtype == "variant"}
    )
    if database.options.get("truncate") == "true":
        _overwrite_table(df, database, table)
        return
    _overwrite_table(df, database, f"{table}_loading")
    with _swap_lock, _transaction(df.sparkSession, database) as connection:
        for statement in _swap_statements(database, table, _existing_names(connection)):
            connection.createStatement().execute(statement)


def _swap_statements(
    database: Database, table: str, existing_names: Collection[str]
) -> Iterator[str]:
    """Yield the DDL statements that swap in the staging table.

    Dependent views are dropped in reverse dependency order and recreated only if all their sources exist.
    """
    dependent_views: list[str] = []
    for name, view in database.views.items():
        if {table, *dependent_views}.intersection(view.reads):
            dependent_views.append(name)
    yield from (
        f"DROP VIEW {name}"
        for name in reversed(dependent_views)
        if name.lower() in existing_names
    )
    if table.lower() in existing_names:
        yield f"DROP TABLE {table}"
    rename_sql = (
        "RENAME TABLE {} TO {}"
        if database.url.startswith("jdbc:derby:")
        else "ALTER TABLE {} RENAME TO {}"
    )
    yield rename_sql.format(f"{table}_loading", table)
    available_names = {*existing_names, table.lower()}
    for name in dependent_views:
        if available_names.issuperset(map(str.lower, database.views[name].reads)):
            available_names.add(name.lower())
            yield f"CREATE VIEW {name} AS {database.views[name].query}"


def _existing_names(connection: JavaObject) -> set[str]:
    """Return the lowercase names of the tables and views in the connection's schema."""
    names = set()
    with closing(
        connection.getMetaData().getTables(
            connection.getCatalog(), connection.getSchema(), "%", None
        )
    ) as rs:
        while rs.next():
            names.add(rs.getString("TABLE_NAME").lower())
    return names


def _overwrite_table(df: DataFrame, database: Database, table: str) -> None:
    """Overwrite a table with batched inserts over parallel connections.

    Each task commits independently, so if an executor is lost just after a commit, the task retry inserts duplicates.
    To guard against this, the row count is validated and the write is retried on a mismatch.
    """
    expected_count = df.count()
    properties = {"numPartitions": str(_MAX_CONNECTIONS), **database.properties}
    for _ in range(_MAX_ATTEMPTS):
        df.write.jdbc(database.url, table, mode="overwrite", properties=properties)
        (actual_count,) = database.ask(
            df.sparkSession, f"SELECT COUNT(*) AS n FROM {table}"
        )
        if actual_count == expected_count:
            return
    raise RuntimeError(
        f"{table} holds {actual_count} rows instead of {expected_count} after {_MAX_ATTEMPTS} attempts"
    )


@contextmanager
def _transaction(spark: SparkSession, database: Database) -> Iterator[JavaObject]:
    properties = spark._jvm.java.util.Properties()
    for name, value in database.options.items():
        properties.setProperty(name, value)
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    ) as connection:
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        except Exception:
            connection.rollback()
            raise
