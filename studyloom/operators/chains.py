"""Traverse chains of ``next`` pointers, which may have any length, merge or contain cycles.

Chains are split into segments at every start node and merge point. Pointer jumping assigns nodes to segments, then
accumulates totals across segments. Individual walks are never materialized, so the cost does not depend on how many
walks share a segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from studyloom.operators.relational import lookup_join, union_all
from studyloom.operators.staging import stage, stage_and_count

_JUMPS_PER_PASS = 3


@dataclass(frozen=True)
class Chains:
    """Result of a chain traversal.

    Attributes:
        members: Each ``node`` with its ``segment``, which is identified by its first node.
        legs: One row per segment, with its sums of the ``weights`` and the ``target`` segment it points to.
        ahead: The rows of ``legs`` after pointer jumping has converged.
        has_rings: Whether any segment is on a cycle or leads into one.
    """

    members: DataFrame
    legs: DataFrame
    ahead: DataFrame
    has_rings: bool
    weights: Sequence[str]

    def reached(self) -> DataFrame:
        """Return each distinct ``node`` that is reachable from a start node."""
        segments = self.ahead.filter("reached").select("segment")
        return lookup_join(self.members, segments, "segment", "left_semi").select(
            "node"
        )

    def walks(self) -> DataFrame:
        """Return one row per ``start``, with the summed weights of its walk and its ``stop`` node.

        ``stop`` is a node with no ``next``, an unknown node or, if the walk ``loops``, the first node it would revisit.
        """
        walks = self.ahead.filter("target IS NULL").withColumn("loops", lit(False))
        if self.has_rings:
            acyclic_segments = _resolve_cycles(
                self.legs, self.ahead.filter("target IS NOT NULL"), self.weights
            )
            cyclic_walks, _ = _jump_until_converged(acyclic_segments, self.weights)
            walks = walks.unionByName(cyclic_walks.withColumn("loops", lit(True)))
        return walks.filter("is_start").select(
            col("segment").alias("start"), "stop", "loops", *self.weights
        )


def follow_chains(nodes: DataFrame, weights: Sequence[str] = ()) -> Chains:
    """Traverse from every start node until ``next`` is null, unknown or already visited.

    ``nodes`` has one row per ``node``, with ``next``, ``is_start`` and the ``weights``. It is read several times.
    """
    members = _assign_segments(nodes.select("node", "next", "is_start", *weights))
    tail = max_by(struct("node", "next"), "place")
    segments = members.groupBy("segment").agg(
        tail["next"].alias("target"),
        coalesce(tail["next"], tail["node"]).alias("stop"),
        bool_or("is_start").alias("is_start"),
        *[zeroifnull(F.sum(name)).alias(name) for name in weights],
    )
    segments = stage(
        segments.selectExpr(
            "*", "segment AS least_seen", "is_start AS reached", "true AS is_target"
        )
    )
    return Chains(members, segments, *_jump_until_converged(segments, weights), weights)


def _assign_segments(nodes: DataFrame) -> DataFrame:
    """Assign each node to a segment by pointer jumping backwards to the segment's head.

    Cycles with no entry point have no head. Their nodes are unreachable and are dropped.
    """
    predecessors = nodes.groupBy(col("next").alias("target")).agg(
        when(count("*") == 1, F.min("node")).alias("only_predecessor")
    )
    is_head = col("is_start") | col("only_predecessor").isNull()
    is_resolved = col("settled")
    active, frontier_size = stage_and_count(
        nodes.join(
            predecessors.withColumnRenamed("target", "node"), "node", "left"
        ).select(
            *nodes.columns,
            when(is_head, col("node"))
            .otherwise(col("only_predecessor"))
            .alias("segment"),
            (~is_head).cast("bigint").alias("place"),
            is_head.alias("settled"),
        ),
        ~is_resolved,
    )
    # Each pass writes only the nodes that were still unresolved when it began.
    resolved_dfs = [active.filter(is_resolved)]
    search_depth = 1
    while frontier_size:
        active = active.filter(~is_resolved)
        jump_table = union_all([*resolved_dfs, active]).selectExpr(
            "node AS segment",
            "segment AS further",
            "place AS distance",
            "settled AS sees_head",
        )
        # Every jump uses the same rows and columns of this table, so Spark reads and shuffles it only once.
        for _ in range(_JUMPS_PER_PASS):
            active = lookup_join(active, jump_table, "segment", "left").selectExpr(
                *nodes.columns,
                "further AS segment",
                "place + distance AS place",
                "settled OR sees_head AS settled",
            )
        search_depth *= _JUMPS_PER_PASS + 1
        # A segment can extend further only if one of its nodes lies at the limit of the current search depth.
        active, frontier_size = stage_and_count(
            active, is_resolved & (col("place") == search_depth - 1)
        )
        resolved_dfs.append(active.filter(is_resolved))
    return union_all(resolved_dfs).drop("settled")


def _jump_until_converged(
    segments: DataFrame, weights: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Apply pointer doubling until convergence, and return the segments and whether any still has a ``target``.

    Such segments are on a cycle or lead into one. Those on a cycle keep ``is_target`` and share a ``least_seen``.
    """
    while True:
        successors = segments.select(
            col("segment").alias("target"), struct("*").alias("onward")
        )
        inbound = segments.groupBy(col("target").alias("segment")).agg(
            bool_or("reached").alias("by_a_walk")
        )
        jumped = lookup_join(
            segments.join(inbound, "segment", "left"), successors, "target"
        )
        updates = {
            "target": col("onward.target"),
            "stop": coalesce("onward.stop", "stop"),
            "least_seen": least("least_seen", "onward.least_seen"),
            "reached": col("reached") | col("by_a_walk").eqNullSafe(True),
            "is_target": isnotnull("by_a_walk"),
            **{name: col(name) + zeroifnull(f"onward.{name}") for name in weights},
        }
        state_cols = "least_seen", "reached", "is_target"
        changed = struct(isnull("target"), *state_cols) != struct(
            updates["target"].isNull(), *map(updates.get, state_cols)
        )
        jumped = jumped.withColumns({**updates, "learnt": changed}).drop(
            "onward", "by_a_walk"
        )
        metrics = Observation()
        segments, n_changed = stage_and_count(
            jumped.observe(metrics, count("target").alias("targets")), col("learnt")
        )
        has_targets = metrics.get["targets"] > 0
        if not (n_changed and has_targets):
            return segments.drop("learnt"), has_targets


def _resolve_cycles(
    segments: DataFrame, nonterminating: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """Break cycles in the ``nonterminating`` segments: a walk ends on entering a cycle and adds its total weights."""
    cycle_id = when(col("is_target"), col("least_seen")).alias("ring")
    segments = segments.join(nonterminating.select("segment", cycle_id), "segment")
    on_cycle = segments.filter("ring IS NOT NULL")
    totals = on_cycle.groupBy("ring").agg(
        count("*").alias("legs"), *[F.sum(name).alias(name) for name in weights]
    )
    terminal = lookup_join(
        on_cycle.drop("target", *weights), totals, "ring"
    ).withColumn("stop", col("segment"))
    return stage(
        union_all([segments.filter("ring IS NULL"), terminal]).drop("ring", "legs")
    )
