"""Versioned Parquet tables, stored as one directory per version.

Each load writes to ``<root>/<table>/<number>_<label>``, and readers use the highest version with a ``_SUCCESS``
marker. Data and schema are therefore replaced atomically, a failed load has no effect, and the label records
progress atomically with the data. Versions are never overwritten or deleted.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from studyloom import folders

_log = logging.getLogger(__name__)

_VERSION_FOLDER = re.compile(r"(\d+)_([\w.-]+)")


class TableVersion(NamedTuple):
    """A single version of a table."""

    number: int
    label: str
    path: str


class Warehouse:
    """Reads and writes versioned tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}
        self._contents: dict[str, list[str]] = {}

    def path(self, *parts: str) -> str:
        """Build a path under the root directory."""
        return "/".join((self.root, *parts))

    def publish(
        self,
        table: str,
        df: DataFrame,
        label: str = "load",
        partition_by: str | None = None,
    ) -> DataFrame:
        """Write ``df`` as the table's new current version and return a DataFrame that reads from it."""
        version_number = (
            max((version.number for version in self._started(table)), default=0) + 1
        )
        folder = f"{version_number:06d}_{label}"
        if not _VERSION_FOLDER.fullmatch(folder):
            raise ValueError(
                f"A label holds only letters, digits, '_', '.' and '-', not {label!r}"
            )
        path = self.path(table, folder)
        self.write_version(
            table,
            df.write.partitionBy(partition_by) if partition_by else df.write,
            path,
        )
        self._schemas[path] = df.schema
        return self.read_versions(path)

    def write_version(self, table: str, writer: DataFrameWriter, path: str) -> None:
        """Write a version's data files, followed by the success marker."""
        _log.info("Publishing %s to %s", table, path)
        writer.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(path)

    def read(self, table: str) -> DataFrame:
        """Read the table's current version."""
        version = self.current(table)
        if version is None:
            raise FileNotFoundError(f"{table} has not been published under {self.root}")
        return self.read_versions(version.path)

    def read_versions(self, *paths: str) -> DataFrame:
        """Read one or more versions that share a schema."""
        schema = self._schemas.get(paths[0])
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )

    def tables(self) -> list[str]:
        """List the names of all published tables."""
        return sorted(
            filter(self.current, folders.list_children(self.spark, self.root))
        )

    def current(self, table: str) -> TableVersion | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.versions(table), None)

    def versions(self, table: str) -> Iterator[TableVersion]:
        """Yield the committed versions, newest first."""
        for version in sorted(self._started(table), reverse=True):
            if version.path in self._contents or folders.has_success_marker(
                self.spark, version.path
            ):
                yield version

    def partitions(self, version: TableVersion) -> list[str]:
        """List a committed version's partition directories. Versions are immutable, so the listing is cached."""
        if version.path not in self._contents:
            self._contents[version.path] = [
                name
                for name in folders.list_children(self.spark, version.path)
                if "=" in name
            ]
        return self._contents[version.path]

    def _started(self, table: str) -> list[TableVersion]:
        matches = map(
            _VERSION_FOLDER.fullmatch,
            folders.list_children(self.spark, self.path(table)),
        )
        return [
            TableVersion(int(match[1]), match[2], self.path(table, match[0]))
            for match in matches
            if match
        ]
