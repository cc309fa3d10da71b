"""Tests for the graph operators on difficult topologies, distributed across many tasks."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from starloom.execution import create_local_dataframe
from starloom.operators import linking
from starloom.operators.graphs import connected_components, page_rank, shortest_paths
from starloom.sources.layouts import STRING, columns


def create_edges_df(spark, edges):
    return create_local_dataframe(
        spark,
        [{"src": src, "dst": dst} for src, dst in edges],
        columns(src=STRING, dst=STRING),
    )


def compute_hop_counts(spark, edges):
    paths_df = shortest_paths(
        create_edges_df(spark, [(str(src), str(dst)) for src, dst in edges])
    )
    return {(int(src), int(dst)): hops for src, dst, hops in paths_df.collect()}


def test_connected_components_on_chain_star_and_random_graphs(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(linking, "LINKS_PER_CHUNK", 100)
    rng = Random(1)
    chain, star, random_nodes = (
        [f"{shape}{i:04}" for i in range(600)] for shape in ("chain", "star", "tangle")
    )
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *(
            (node, rng.choice(random_nodes[:i]))
            for i, node in enumerate(random_nodes)
            if i
            for _ in range(2)
        ),
        ("alone", "alone"),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in sorted(
        connected_components(create_edges_df(spark, edges)).collect()
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [["alone"], chain, star, random_nodes]


def test_page_rank_is_invariant_to_weight_scaling(spark):
    def compute_ranks(weight):
        edges_df = create_edges_df(
            spark, [("a", "b"), ("a", "c"), ("b", "c")]
        ).selectExpr("*", f"double('{weight}') AS weight")
        return {
            node: rank for node, rank, _ in page_rank(edges_df, iterations=2).collect()
        }

    assert compute_ranks(5e-324) == pytest.approx(compute_ranks(1))


def test_shortest_paths_match_bfs_on_random_graph_with_long_chain(spark):
    rng = Random(1)
    edges = [
        *((rng.randrange(60), rng.randrange(60)) for _ in range(180)),
        *pairwise(range(59, 85)),
    ]
    expected = {}
    for start in range(85):
        frontier, hops = {start}, 0
        while frontier := {
            dst
            for src, dst in edges
            if src in frontier and (start, dst) not in expected
        }:
            hops += 1
            expected.update({(start, dst): hops for dst in frontier})
    assert compute_hop_counts(spark, edges) == expected


@pytest.mark.parametrize("length", [1, 4, 9])
def test_shortest_paths_on_cycle_graph(spark, length):
    hops = compute_hop_counts(
        spark, [(node, (node + 1) % length) for node in range(length)] * 2
    )
    assert hops == {
        (src, dst): (dst - src - 1) % length + 1
        for src in range(length)
        for dst in range(length)
    }
