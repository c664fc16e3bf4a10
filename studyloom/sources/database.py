"""Parallel reads of relational tables over JDBC."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from itertools import pairwise, product

from pyspark.sql import DataFrame, Row, SparkSession


@dataclass(frozen=True)
class DatabaseView:
    """A view definition: its ``query`` in the database's SQL dialect, and the tables and views it ``reads``."""

    query: str
    reads: Collection[str]


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. They are sent only to the database and are never persisted or printed.

    Attributes:
        url: The JDBC URL.
        options: Connector options such as ``user``, ``password`` or ``fetchsize``.
        quote: The database's identifier quote character.
        views: The views to maintain over tables that loads replace, in dependency order.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    quote: str = '"'
    views: Mapping[str, DatabaseView] = field(default_factory=dict)

    @property
    def properties(self) -> dict[str, str]:
        """JDBC properties: defaults tuned for bulk transfer, overridden by ``options``."""
        return {
            "fetchsize": "10000",
            "batchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
        }

    def ask(self, spark: SparkSession, query: str) -> Row:
        """Push an aggregate query down to the database and return its single result row."""
        return spark.read.jdbc(
            self.url, f"({query}) answer", properties=self.properties
        ).collect()[0]


@dataclass(frozen=True)
class DatabaseTable:
    """A source database table and the ``ranges`` that :func:`read_table` uses to partition the read."""

    database: Database
    name: str
    ranges: Mapping[str, int]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table lazily, as of the time an action runs. Filters are pushed down to the database."""
        return read_table(spark, self.database, self.name, self.ranges)


def read_table(
    spark: SparkSession, database: Database, table: str, ranges: Mapping[str, int]
) -> DataFrame:
    """Read a full table in parallel, range-partitioned on integer columns, using the database's schema.

    ``ranges`` maps each partition column to its number of ranges. Add a second, finer-grained column if the
    first is skewed: ``{"fiscal_year": 4, "report_id": 8}`` gives 32 partitions. Every row is read exactly
    once, even if a partition column is null.
    """
    if not ranges:
        raise ValueError(f"Name at least one integer column by which to split {table}")
    conditions_per_column = []
    for name, num_ranges in ranges.items():
        column = f"{database.quote}{name}{database.quote}"
        low, high = database.ask(
            spark, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
        )
        conditions_per_column.append(
            range_conditions(column, int(low or 0), int(high or 0), num_ranges)
        )
    predicates = [
        " AND ".join(conditions) for conditions in product(*conditions_per_column)
    ]
    return spark.read.jdbc(
        database.url, table, predicates=predicates, properties=database.properties
    )


def range_conditions(column: str, low: int, high: int, num_ranges: int) -> list[str]:
    """Build up to ``num_ranges`` disjoint SQL predicates covering all values, including null and out-of-range ones."""
    bounds = sorted(
        {low + (high - low + 1) * i // num_ranges for i in range(1, num_ranges)} - {low}
    )
    if not bounds:
        return ["1 = 1"]
    inner_conditions = [
        f"({column} >= {start} AND {column} < {stop})"
        for start, stop in pairwise(bounds)
    ]
    return [
        f"({column} < {bounds[0]} OR {column} IS NULL)",
        *inner_conditions,
        f"{column} >= {bounds[-1]}",
    ]
