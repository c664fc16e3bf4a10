"""Tests for graph, chain and similarity operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from studyloom.folders import list_children, get_shared_root
from studyloom.operators.chains import follow_chains
from studyloom.operators.graph import (
    connected_components,
    nearest_source,
    team_pagerank,
)
from studyloom.operators.similarity import jaccard_similarity_join
from tests.support import to_multiset


@pytest.fixture(scope="module")
def links():
    """Build an edge list with a long shuffled chain, a star, a cycle, an isolated self-loop and random edges."""
    rng = random.Random(1)
    chain_nodes = [0, *rng.sample(range(1, 300), 299)]
    star_edges = [(1000, leaf) for leaf in range(1001, 1100)]
    cycle_edges = list(pairwise([2000, 2001, 2002, 2003, 2000]))
    random_edges = [
        (rng.randrange(3000, 3100), rng.randrange(3000, 3100)) for _ in range(90)
    ]
    return [
        *pairwise(chain_nodes),
        *star_edges,
        *star_edges,
        *cycle_edges,
        (2500, 2500),
        *random_edges,
    ]


def distances(edges, start):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    hops_by_node, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - hops_by_node.keys():
            hops_by_node[neighbour] = hops_by_node[node] + 1
            queue.append(neighbour)
    return hops_by_node


def test_connected_components(scattered, links):
    reachable = {node: distances(links, node) for edge in links for node in edge}
    expected = Counter(
        (node, min(component), len(component)) for node, component in reachable.items()
    )
    assert (
        to_multiset(
            connected_components(scattered.createDataFrame(links, "a int, b int"))
        )
        == expected
    )


def test_star_graph_contracts_in_same_number_of_passes_as_single_edge(spark):
    def count_staged_tables(num_leaves):
        scratch_dir = f"{get_shared_root(spark)}/studyloom"
        initial_count = len(list_children(spark, scratch_dir))
        components_df = connected_components(
            spark.range(1, num_leaves + 1).selectExpr("0L AS hub", "id")
        )
        assert to_multiset(components_df) == {
            (node, 0, num_leaves + 1): 1 for node in range(num_leaves + 1)
        }
        return len(list_children(spark, scratch_dir)) - initial_count

    assert count_staged_tables(2000) == count_staged_tables(1)


def assert_nearest_sources(spark, edges, sources):
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in distances(edges, source).items():
            candidates_by_node[node].append((hops, source))
    result_df = nearest_source(
        spark.createDataFrame(edges, "a int, b int"),
        spark.createDataFrame(sources, "int"),
    )
    assert to_multiset(result_df) == Counter(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_nearest_source(scattered, links):
    assert_nearest_sources(
        scattered, links, [0, 1001, 1002, 2000, 2002, 3001, 3050, 9999]
    )


def test_nearest_source_handles_paths_longer_than_shortcut_edges(spark):
    dense_edges = [(node, node + step) for node in range(30) for step in (1, 2, 3)]
    assert_nearest_sources(spark, [*dense_edges, *pairwise([100, 101, 102, 100])], [0])


def test_team_pagerank_matches_matrix_power_iteration(spark):
    rng, num_nodes = random.Random(2), 30
    members = [
        (node, team, rng.random() < 0.4)
        for team in range(25)
        for node in rng.sample(range(num_nodes), team % 5)
    ]
    members += [(node, 100 + node, True) for node in range(num_nodes)]
    weights = np.zeros((num_nodes, num_nodes))
    for src, src_team, _ in members:
        for dst, dst_team, is_lead in members:
            weights[src, dst] += src_team == dst_team and is_lead and src != dst
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(6):
        expected = 0.15 / num_nodes + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    scores = dict(
        team_pagerank(
            spark.createDataFrame(members, "node string, team string, leads boolean"), 6
        ).collect()
    )
    assert [scores[str(node)] for node in range(num_nodes)] == pytest.approx(
        expected, rel=1e-12
    )


def test_follow_chains_handles_long_merging_and_cyclic_chains(scattered):
    rng = random.Random(3)
    successors = {node: node + 1 for node in range(300)}
    successors |= {
        node: rng.choice([None, *range(1000, 1070)]) for node in range(1000, 1060)
    }
    successors |= {2000: 2001, 2001: 2000, 3000: 3000, 3001: 3000}
    # A long path leading into a long cycle, both split into many segments by start nodes.
    successors |= {node: node + 1 for node in range(4000, 4060)} | {4060: 4025}
    start_nodes = {
        0,
        16,
        17,
        3001,
        *rng.sample(range(1000, 1060), 15),
        *range(4000, 4060, 3),
    }
    expected = {}
    for start in start_nodes:
        node, expected[start] = start, []
        while node in successors and node not in expected[start]:
            expected[start].append(node)
            node = successors[node]
    nodes = [
        (node, next_node, node in start_nodes, 1, node**2)
        for node, next_node in successors.items()
    ]
    nodes_df = scattered.createDataFrame(
        nodes, "node int, next int, is_start boolean, one int, square int"
    )
    chains = follow_chains(nodes_df, ["one", "square"])
    for start, stop, has_cycle, length, sum_of_squares in (
        walks := chains.walks().collect()
    ):
        walk, next_node = expected[start], successors[expected[start][-1]]
        assert (stop, has_cycle) == (
            walk[-1] if next_node is None else next_node,
            next_node in walk,
        )
        assert (length, sum_of_squares) == (len(walk), sum(node**2 for node in walk))
    assert sorted(walk.start for walk in walks) == sorted(start_nodes)
    assert to_multiset(chains.reached()) == Counter(
        {(node,) for walk in expected.values() for node in walk}
    )


def test_follow_chains_handles_null_nodes_and_null_start_flags(scattered):
    nodes = [
        (node, node + 1, None if node == 6 else node == 0, 1) for node in range(30)
    ]
    nodes += [(None, 40, None, 1), (40, 41, True, 1), (41, None, False, 1)]
    chains = follow_chains(
        scattered.createDataFrame(
            nodes, "node int, next int, is_start boolean, one int"
        ),
        ["one"],
    )
    assert to_multiset(chains.walks()) == {(0, 6, False, 6): 1, (40, 41, False, 2): 1}
    assert to_multiset(chains.reached()) == {(node,): 1 for node in (*range(6), 40, 41)}


@pytest.mark.parametrize(
    "sizes",
    [[0, 1, 2, 4, 5, 10, 15, 40], [31, 40, 41, 49, 50, 51, 60]],
    ids=["short", "long"],
)
@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(3, 5)])
def test_jaccard_similarity_join_finds_all_matching_pairs(spark, threshold, sizes):
    rng = random.Random(4)
    words = [f"w{number}" for number in range(max(sizes) + 5)]
    left = [set(rng.sample(words, rng.choice(sizes))) for _ in range(150)]
    right = [base ^ set(rng.sample(words, rng.randrange(7))) for base in left * 2]
    expected = Counter(
        (i, j, len(a & b) / len(a | b))
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if a and Fraction(len(a & b), len(a | b)) >= threshold
    )
    input_dfs = [
        spark.createDataFrame(
            list(enumerate(map(sorted, word_sets))),
            f"{id_column} int, words array<string>",
        )
        for id_column, word_sets in (("i", left), ("j", right))
    ]
    assert to_multiset(jaccard_similarity_join(*input_dfs, threshold)) == expected
