"""Exact membership over a known universe of keys by a cascade of Bloom filters (Larisch et al., 2017).

The first level holds the listed keys, the second the other keys that the first lets through, the third the listed
keys that the second lets through, and so on until a level errs on none. A key is listed if it passes an odd number
of levels in a row. The size follows the list, and the universe only by its logarithm. All of it is built and probed
with built-in functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    explode,
    expr,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from studyloom.llm.expressions import nested_literal
from studyloom.operators.staging import stage_and_count

# The share of wrong keys that pass each level after the first. A larger one saves bits but takes more levels.
_LATER_LEVEL_ERROR_RATE = 1 / 16


@dataclass(frozen=True)
class BloomFilter:
    """One level: its bits in 64-bit ``words``, and how many seeded ``hashes`` of a key are set."""

    seed: int
    hashes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, error_rate: float, seed: int
    ) -> BloomFilter:
        """A filter for the column ``key``. Tasks set the bits, and only the finished words are collected."""
        hashes = max(1, round(-math.log2(error_rate)))
        n_words = math.ceil(n_keys * hashes / math.log(2) / 64)
        bits = transform(
            _hash_indices(hashes),
            lambda draw: _bit_position(col("key"), seed, draw, n_words),
        )
        set_bits = keys.select(explode(bits).alias("bit")).groupBy(expr("bit DIV 64"))
        words = dict(
            set_bits.agg(expr("bit_or(shiftleft(1L, int(bit % 64)))")).collect()
        )
        return cls(
            seed, hashes, tuple(words.get(number, 0) for number in range(n_words))
        )

    def passes(self, key: Column) -> Column:
        """True for every key of the filter, and for a few others."""
        words = nested_literal(self.words, "array<long>")

        def is_set(draw: Column) -> Column:
            bit = _bit_position(key, self.seed, draw, len(self.words))
            return (
                getbit(
                    get(words, shiftright(bit, 6).cast("int")), (bit % 64).cast("int")
                )
                == 1
            )

        return forall(_hash_indices(self.hashes), is_set)


@dataclass(frozen=True)
class Cascade:
    """The levels, first to last."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> Cascade:
        """The cascade that tells the keys of ``listed`` from the rest of ``universe``.

        Both have a non-null ``key`` that may repeat. The universe is read twice, and only the keys that pass the
        first level are shuffled: its error rate is chosen to let about as many wrong keys through as are listed.
        """
        listed, n_listed = stage_and_count(listed.select("key").distinct())
        if not n_listed:
            return cls(())
        (n_universe,) = universe.agg(approx_count_distinct("key")).first()
        levels = [
            BloomFilter.of(
                listed,
                n_listed,
                min(n_listed / max(n_universe, 1), _LATER_LEVEL_ERROR_RATE),
                seed=0,
            )
        ]
        passing = universe.filter(levels[0].passes(col("key"))).select(
            "key", lit(False).alias("listed")
        )
        both = (
            passing.union(listed.select("key", lit(True)))
            .groupBy("key")
            .agg(bool_or("listed").alias("listed"))
        )
        mistaken, n_mistaken = stage_and_count(both.filter("NOT listed").select("key"))
        other_side = listed
        while n_mistaken:
            levels.append(
                BloomFilter.of(
                    mistaken, n_mistaken, _LATER_LEVEL_ERROR_RATE, seed=len(levels)
                )
            )
            passing = other_side.filter(levels[-1].passes(col("key")))
            other_side = mistaken
            mistaken, n_mistaken = stage_and_count(passing)
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Whether the key is listed. Exact for listed keys and those of the universe, and for no others."""
        inside = lit(False)
        for level in reversed(self.levels):
            inside = level.passes(key) & ~inside
        return inside


def _hash_indices(hashes: int) -> Column:
    return sequence(lit(1), lit(hashes))


def _bit_position(key: Column, seed: int, draw: Column, n_words: int) -> Column:
    return pmod(xxhash64(lit(seed), draw, key), lit(64 * n_words))
