"""Execution context for a job run: its source, target and as-of timestamp."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from studyloom import clock
from studyloom.folders import new_scratch_folder
from studyloom.functions.dates import day, timestamp_ntz_literal
from studyloom.operators.relational import union_all
from studyloom.settings import DEFAULTS, Settings
from studyloom.sinks.warehouse import Warehouse
from studyloom.sources import landed

T = TypeVar("T")


@dataclass
class Run:
    """The Spark session, landing zone and settings for one job run.

    ``label`` tags the table versions written by the run's loads. ``warehouse`` defaults to the configured target.
    ``given`` maps raw table names to DataFrames that override them.
    """

    spark: SparkSession
    source: str
    settings: Settings = DEFAULTS
    label: str = "load"
    warehouse: Warehouse | None = None
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.settings.as_of is None:
            self.settings = replace(self.settings, as_of=clock.now())
        if self.warehouse is None:
            self.warehouse = Warehouse(
                self.spark,
                self.settings.target or new_scratch_folder(self.spark, "warehouse"),
            )

    @property
    def now(self) -> Column:
        """The run timestamp as a literal column."""
        return timestamp_ntz_literal(self.settings.as_of)

    @property
    def today(self) -> Column:
        """The run date as a literal column."""
        return day(self.settings.as_of)

    def at(self, as_of: datetime, label: str = "load") -> Run:
        """Return a run with the same landing zone and warehouse but a different as-of timestamp."""
        return replace(self, settings=replace(self.settings, as_of=as_of), label=label)

    def reading(self, **tables: DataFrame) -> Run:
        """Return a copy of this run with the given raw tables overridden."""
        return replace(self, given={**self.given, **tables})

    def landed(self, table: str) -> DataFrame:
        """Read a raw table from its override, its configured source database or the landing zone, in that order."""
        if table in self.given:
            return self.given[table]
        if table in self.settings.source_tables:
            return self.settings.source_tables[table].read(self.spark)
        return landed.read_table(self.spark, str(self.source), table)

    def landed_together(self, *tables: str) -> DataFrame:
        """Union several response logs, adding a ``feed`` column with the source table name."""
        return union_all(
            self.landed(table).withColumn("feed", lit(table)) for table in tables
        )

    def stream(self, table: str) -> DataFrame:
        """Read a raw table from the landing zone as a streaming DataFrame."""
        return landed.stream_table(
            self.spark, str(self.source), table, self.settings.files_per_batch
        )

    def side_by_side(self, *steps: Callable[[], T]) -> list[T]:
        """Run independent steps as concurrent Spark jobs and wait for all of them to finish."""
        inherit_session = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(len(steps)) as pool:
            futures = [
                pool.submit(copy_context().run, inherit_session(step)) for step in steps
            ]
        return [future.result() for future in futures]
