"""Incrementally updated merge-on-read tables, stored as Parquet and hash-partitioned by key."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from studyloom.operators.relational import latest_per_key, lookup_join
from studyloom.sinks.warehouse import Warehouse

_PART_PATTERN = re.compile(r"part=(whole|changes)-(\d+)")
_AS_SHUFFLED = "_as_shuffled"


@dataclass(frozen=True)
class MergedTable:
    """A table under ``<target>/merged``. Reads apply ``combine`` to each bucket's latest base part and later deltas.

    ``combine`` defines the merge logic, such as keeping the latest row per key or summing values. It must preserve the
    columns, give the same result whether applied all at once or incrementally, and only combine rows with the same
    ``key``.

    A batch appends deltas (``changes``) to the affected buckets without reading them. A bucket that has accumulated
    ``rewrite_every`` parts is instead compacted into a new base part (``whole``). Lookups read only the buckets of the
    requested keys. The first batch fixes the bucket count: ``buckets`` if set, otherwise the session's shuffle
    partition count.

    Spark does not rebalance the micro-batches of a stateful stream, so each task writes a file to every bucket.
    With ``as_shuffled``, a string key's bucket matches its shuffle partition, so data last shuffled by that key
    produces one file per bucket. The first batch also fixes this setting.
    """

    warehouse: Warehouse
    name: str
    key: str
    combine: Callable[[DataFrame], DataFrame]
    rewrite_every: int = 16
    buckets: int | None = None
    as_shuffled: bool = False

    @classmethod
    def latest_wins(
        cls,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        order: Sequence[Column | str],
    ) -> MergedTable:
        """Create an upsert table that keeps the row with the greatest ``order`` per key, regardless of batch order."""
        return cls(
            warehouse, name, keys[0], partial(latest_per_key, keys=keys, order=order)
        )

    @classmethod
    def distinct_rows(cls, warehouse: Warehouse, name: str, key: str) -> MergedTable:
        """Create a table that deduplicates rows across all batches."""
        return cls(warehouse, name, key, lambda df: df.distinct())

    def merge(self, changes: DataFrame, batch_id: str | int) -> None:
        """Merge a batch atomically. Replaying the most recent batch is a no-op."""
        if str(batch_id) == self.last_batch():
            return
        spark = self.warehouse.spark
        if not self.warehouse.current(self._layout):
            empty_df = spark.range(0).select(
                lit(None).cast(self.combine(changes).schema.toNullable()).alias("row")
            )
            num_buckets = self.buckets or spark.conf.get("spark.sql.shuffle.partitions")
            label = (
                f"{num_buckets}{_AS_SHUFFLED}" if self.as_shuffled else str(num_buckets)
            )
            self.warehouse.publish(self._layout, empty_df.select("row.*"), label)
        to_compact = {
            bucket: parts
            for bucket, parts in self._parts().items()
            if len(parts) >= self.rewrite_every
        }
        merged = self.combine(
            self._stored(to_compact.values()).unionByName(changes)
            if to_compact
            else changes
        )
        part_type = when(self._bucket.isin(list(to_compact)), "whole").otherwise(
            "changes"
        )
        partitioned = merged.withColumn(
            "part", concat_ws("-", part_type, self._bucket)
        ).hint("rebalance", "part")
        self.warehouse.publish(
            self._folder, partitioned, str(batch_id), partition_by="part"
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the merged table, optionally filtered to the keys in the single-column DataFrame ``keys``."""
        if not self.last_batch():
            raise FileNotFoundError(
                f"Nothing has been merged into {self.warehouse.path(self._folder)}"
            )
        parts = self._parts()
        if keys is not None:
            keys = keys.toDF(self.key)
            parts = {
                bucket: parts[bucket]
                for (bucket,) in keys.select(self._bucket).distinct().collect()
            }
        df = self._stored(parts.values())
        if keys is not None:
            df = lookup_join(df, keys.distinct(), self.key, "left_semi")
        return (
            self.combine(df) if any(len(paths) > 1 for paths in parts.values()) else df
        )

    def batches(self) -> set[str]:
        """Return the IDs of all merged batches."""
        return {version.label for version in self.warehouse.versions(self._folder)}

    def last_batch(self) -> str | None:
        """Return the ID of the most recently merged batch, or ``None`` if the table does not exist yet."""
        version = self.warehouse.current(self._folder)
        return version.label if version else None

    def superseded_parts(self) -> set[str]:
        """Return the partition directories superseded by compaction, for a retention job to expire."""
        versions = self.warehouse.versions(self._folder)
        all_paths = {
            f"{version.path}/{name}"
            for version in versions
            for name in self.warehouse.partitions(version)
        }
        return all_paths.difference(*self._parts().values())

    @property
    def _folder(self) -> str:
        return f"merged/{self.name}"

    @property
    def _layout(self) -> str:
        """Name of the empty table that stores the schema. Its label encodes the bucket count and hashing scheme."""
        return f"{self._folder}/layout"

    @cached_property
    def _schema(self) -> StructType:
        return self.warehouse.read(self._layout).schema

    @cached_property
    def _bucket(self) -> Column:
        num_buckets, as_shuffled, _ = self.warehouse.current(
            self._layout
        ).label.partition(_AS_SHUFFLED)
        hash_fn = F.hash if as_shuffled else xxhash64
        return pmod(hash_fn(col(self.key).cast("string")), lit(int(num_buckets)))

    def _parts(self) -> dict[int, list[str]]:
        """Return each bucket's partition directories, newest first, up to and including its latest base part."""
        parts = defaultdict(list)
        buckets_with_base = set()
        for version in self.warehouse.versions(self._folder):
            for match in map(
                _PART_PATTERN.fullmatch, self.warehouse.partitions(version)
            ):
                if (bucket := int(match[2])) not in buckets_with_base:
                    parts[bucket].append(f"{version.path}/{match[0]}")
                    if match[1] == "whole":
                        buckets_with_base.add(bucket)
        return parts

    def _stored(self, parts: Iterable[list[str]]) -> DataFrame:
        return self.warehouse.spark.read.schema(self._schema).parquet(
            *chain.from_iterable(parts)
        )
