"""Graph algorithms implemented with joins and aggregations.

Long chains take a logarithmic number of iterations, high-degree nodes are only aggregated over or joined through
:func:`lookup_join`, and every iteration is staged so that losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from studyloom.operators.relational import lookup_join, hint_shuffle_if_large, union_all
from studyloom.operators.staging import stage, stage_and_count

_JUMPS_PER_PASS = 2
_LOW_DEGREE_THRESHOLD = 4
_MAX_SHORTCUT_LENGTH = 1 << 24
_ITERATIONS_PER_STAGE = 4


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (identified by its minimum node) and the component's ``size``.

    ``edge_list`` has two columns and is undirected. A self-loop adds its node without connecting it to any other.
    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): neighbours are merged into groups, and the
    process repeats on the smaller graph formed by the edges between groups.
    """
    edges, n_edges = stage_and_count(_undirected(edge_list))
    levels: list[tuple[DataFrame, int]] = []
    while n_edges or not levels:
        groups, n_nodes = stage_and_count(
            _contract_neighbors(edges, n_edges, seed=len(levels))
        )
        levels.append((groups, n_nodes))
        labels = hint_shuffle_if_large(groups, n_nodes)
        relabelled = lookup_join(
            lookup_join(edges, labels.toDF("src", "a"), "src"),
            labels.toDF("dst", "b"),
            "dst",
        )
        edges, n_edges = stage_and_count(
            _undirected(relabelled.select("a", "b").filter("a != b"))
        )

    members, n_members = levels.pop()
    for finer_groups, n_nodes in reversed(levels):
        merged = lookup_join(
            finer_groups,
            hint_shuffle_if_large(members, n_members).toDF("group", "coarser"),
            "group",
        )
        members = merged.select("node", coalesce("coarser", "group").alias("group"))
        n_members = n_nodes
    members = stage(members)
    components = members.groupBy("group").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(
        members, hint_shuffle_if_large(components, n_members), "group"
    ).drop("group")


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(
        least(*edges.columns).alias("src"), greatest(*edges.columns).alias("dst")
    ).distinct()


def _contract_neighbors(edges: DataFrame, n_edges: int, seed: int) -> DataFrame:
    """Group nodes by pointing each at its lowest-ranked neighbour and following those pointers.

    Every pointer chain ends in two nodes that point at each other, so the smaller of the last two nodes visited is
    the group label. A node follows its pointer even if its own rank is lower, and a hub is merged with all its
    leaves in one iteration.
    """
    adjacency = edges.selectExpr(
        "inline(array(struct(src AS node, dst AS id), struct(dst AS node, src AS id)))"
    )
    ranked_neighbor = struct(xxhash64(lit(seed), "id").alias("rank"), "id")
    groups = adjacency.groupBy("node").agg(F.min(ranked_neighbor)["id"].alias("group"))
    pointers = hint_shuffle_if_large(groups, 2 * n_edges).toDF("group", "up")
    for _ in range(_JUMPS_PER_PASS):
        groups = (
            lookup_join(groups, pointers, "group")
            .select("node", "group", "up")
            .toDF("node", "below", "group")
        )
    return groups.select("node", least("below", "group").alias("group"))


def nearest_source(edge_list: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` of an undirected graph with its nearest ``source`` and distance in ``hops``.

    Ties go to the smallest source. Edges are relaxed until no route improves. Each iteration also adds shortcuts of
    twice the previous length through low-degree nodes, so a chain takes a logarithmic number of iterations; dense
    subgraphs take one per hop. Shortcuts never change the result.
    """
    base_edges = _undirected(edge_list).filter("src != dst")
    edges, n_edges = stage_and_count(
        base_edges.union(base_edges.select("dst", "src")).withColumn("length", lit(1))
    )
    source_node = col(sources.columns[0])
    best_routes = sources.select(
        source_node.alias("node"), _route(lit(0), source_node)
    ).distinct()
    candidates = _extend_routes(best_routes, edges)
    shortcuts = edges
    shortcut_length = 1
    can_double = True
    while True:
        routes, n_improved = stage_and_count(
            _keep_shortest_routes(best_routes, candidates), col("improved")
        )
        best_routes = routes.drop("improved")
        if not n_improved:
            return best_routes.select("node", "route.*")
        candidates = _extend_routes(routes.filter("improved"), edges)
        # Shortcuts could double indefinitely around a cycle, but no shortest route exceeds the undirected edge count.
        if can_double and shortcut_length < min(n_edges // 2, _MAX_SHORTCUT_LENGTH):
            shortcuts, can_double = stage_and_count(_compose_shortcuts(shortcuts))
            candidates = candidates.union(_extend_routes(best_routes, shortcuts))
            edges = edges.unionByName(shortcuts)
            shortcut_length = 2 * shortcut_length


def _route(hops: Column, source: Column) -> Column:
    return struct(hops.alias("hops"), source.alias("source")).alias("route")


def _extend_routes(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each route along every outgoing edge of its node."""
    extended_route = _route(col("route.hops") + col("length"), col("route.source"))
    outgoing_edges = lookup_join(
        edges, routes.withColumnRenamed("node", "src"), "src", "inner"
    )
    return outgoing_edges.select(col("dst").alias("node"), extended_route)


def _keep_shortest_routes(best_routes: DataFrame, candidates: DataFrame) -> DataFrame:
    return (
        union_all([best_routes.withColumn("known", col("route")), candidates])
        .groupBy("node")
        .agg(
            F.min("route").alias("route"),
            (~F.min("route").eqNullSafe(F.min("known"))).alias("improved"),
        )
    )


def _compose_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Combine pairs of shortcuts that meet at a low-degree node into shortcuts of twice the length."""
    low_degree = (
        shortcuts.groupBy("src")
        .count()
        .filter(col("count").between(2, _LOW_DEGREE_THRESHOLD))
        .select("src")
    )
    return (
        lookup_join(shortcuts, low_degree, "src", "left_semi")
        .groupBy("src", "length")
        .agg(collect_list("dst").alias("ends"))
        .select(
            explode("ends").alias("src"), "ends", (col("length") * 2).alias("length")
        )
        .select("src", explode("ends").alias("dst"), "length")
        .filter("src != dst")
        .distinct()
    )


def team_pagerank(
    members: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank with an edge from each team member to every other member who leads that team.

    ``members`` has one row per ``node`` and ``team``, with the boolean ``leads``. The result has each ``node``
    and its ``score``. Member-to-leader edges are never materialized. Scores propagate through intermediate pools:
    one per team, one per leader to cancel self-contributions, and a global one for teleportation and dangling nodes.
    """
    members = stage(members)
    leader_flag = col("leads").cast("int")
    unique_id = monotonically_increasing_id()
    teams = stage(
        members.groupBy("team")
        .agg(F.sum(leader_flag).alias("leaders"))
        .withColumn("team_no", unique_id)
    )
    memberships = lookup_join(members, teams, "team")
    node_aggs = F.sum(col("leaders") - leader_flag).alias("out"), F.sum(
        leader_flag
    ).alias("teams_led")
    nodes, n_nodes = stage_and_count(
        memberships.groupBy("node").agg(*node_aggs).withColumn("node_no", unique_id)
    )
    memberships = lookup_join(memberships, nodes, "node")

    uniform_weight = lit(1 / max(n_nodes, 1))
    has_out_edges = col("out") > 0
    edge_weight = damping / col("out")
    team_pool = col("team_no") + 1
    self_loop_pool = -col("node_no") - 1
    global_pool = lit(0)
    self_loop_nodes = nodes.filter(has_out_edges & (col("teams_led") > 0))
    node_to_pool = _stage_transitions(
        (memberships.filter(has_out_edges), team_pool, edge_weight),
        (self_loop_nodes, self_loop_pool, col("teams_led") * edge_weight),
        (nodes, global_pool, when(has_out_edges, 1 - damping).otherwise(1.0)),
    )
    pool_to_node = _stage_transitions(
        (memberships.filter("leads"), team_pool, lit(1.0)),
        (self_loop_nodes, self_loop_pool, lit(-1.0)),
        (nodes, global_pool, uniform_weight),
    )

    scores = nodes.select("node_no", uniform_weight.alias("score"))
    weighted_sum = F.sum(col("rate") * col("score")).alias("score")
    for iteration in range(1, iterations + 1):
        pool_scores = (
            lookup_join(node_to_pool, scores, "node_no", "inner")
            .groupBy("pool")
            .agg(weighted_sum)
        )
        scores = (
            lookup_join(pool_to_node, pool_scores, "pool", "inner")
            .groupBy("node_no")
            .agg(weighted_sum)
        )
        if iteration % _ITERATIONS_PER_STAGE == 0 and iteration < iterations:
            scores = stage(scores)
    return nodes.join(scores, "node_no").select("node", "score")


def _stage_transitions(*transitions: tuple[DataFrame, Column, Column]) -> DataFrame:
    """Union ``(df, pool, rate)`` transitions into one staged table of ``node_no``, ``pool`` and ``rate``."""
    tables = (
        df.select("node_no", pool.alias("pool"), rate.alias("rate"))
        for df, pool, rate in transitions
    )
    return stage(union_all(tables))
