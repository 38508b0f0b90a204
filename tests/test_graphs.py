"""Test that graph traversals match reference searches in far fewer passes than the graph depth."""

import random

import pytest
from pyspark.sql import functions as F

from holdfast.operators import (
    connected_components,
    follow_chains,
    graphs,
    nearest_sources,
    reachable,
)
from holdfast.session import materialize
from tests.comparison import sort_null_safe, rows
from tests.fleet import create_df


@pytest.fixture
def tiny_batches(spark_with):
    """Return a session with Arrow batches so small that few edges can be resolved within a task."""
    return spark_with({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})


@pytest.fixture
def passes(monkeypatch):
    """Record every intermediate DataFrame that a traversal materializes."""
    materialized = []

    def materialize_spy(df):
        materialized.append(df)
        return materialize(df)

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    return materialized


def breadth_first_search(edges, sources):
    visited, frontier, hops = {}, {source: source for source in sources}, 0
    while frontier:
        visited |= {node: (hops, source) for node, source in frontier.items()}
        candidates = [
            (dst, frontier[src])
            for src, dst in edges
            if src in frontier and dst not in visited
        ]
        frontier, hops = dict(sorted(candidates, reverse=True)), hops + 1
    return sort_null_safe((node, *distance) for node, distance in visited.items())


def search(spark, edges, sources):
    edges_df = create_df(spark, "src int, dst int", edges).withColumn(
        "near", F.col("dst")
    )
    return rows(nearest_sources(edges_df, create_df(spark, "node int", zip(sources))))


def test_follow_chains_handles_roots_missing_parents_and_cycles(tiny_batches, passes):
    rng = random.Random(11)
    chain = rng.sample(range(300), 300)
    cycle = rng.sample(range(300, 340), 40)
    parents = (
        dict(zip(chain, [None, *chain]))
        | dict(zip(cycle, [cycle[-1], *cycle]))
        | {400: 400, 401: 400, 402: 999}
    )
    parents |= {node: rng.choice(list(parents)) for node in range(500, 560)}

    def walk_to_root(node):
        path = [node]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return None, None, None
            path.append(parents[path[-1]])
        return path[-1], len(path), sum(path)

    nodes = create_df(tiny_batches, "node int, parent int", parents.items())
    node = F.col("node")
    chains = follow_chains(
        nodes, node, F.col("parent"), label=node, near=["node"], weight=node
    )
    assert rows(chains.drop("parent")) == sort_null_safe(
        (start, *walk_to_root(start)) for start in parents
    )
    assert len(passes) < 15


@pytest.mark.parametrize("edge_count", [90, 900])
def test_nearest_sources_matches_breadth_first_search(tiny_batches, edge_count):
    """The sparse graph has low-degree nodes to build shortcut edges through. The dense graph has only hubs."""
    rng = random.Random(edge_count)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(edge_count)]
    assert search(tiny_batches, edges, [3, 17, 99]) == breadth_first_search(
        edges, [3, 17, 99]
    )


def test_nearest_sources_traverses_deep_branching_graph_in_few_passes(spark, passes):
    edges = [(node, node + step) for node in range(400) for step in (1, 2)]
    assert search(spark, edges, [0]) == breadth_first_search(edges, [0])
    assert len(passes) < 25


def test_shortest_paths_traverses_long_shuffled_chain_by_path_doubling(
    tiny_batches, passes
):
    chain = random.Random(1).sample(range(500), 500)
    edges = create_df(
        tiny_batches, "src int, dst int", zip(chain, chain[1:])
    ).withColumn("hops", F.lit(1))
    result = graphs.shortest_paths(
        edges,
        create_df(tiny_batches, "node int, hops int, source int", [(chain[0], 0, 0)]),
    )
    assert rows(result, "hops", "node") == list(enumerate(chain))
    assert len(passes) < 25


def test_reachable_matches_breadth_first_search_per_group(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(70), rng.randrange(70)) for _ in range(90)] + [
        (n, n + 1) for n in range(69, 200)
    ]
    sources = {"a": [3, 17], "b": [17], "c": [69, 150], "d": [999]}
    sources_df = create_df(
        spark,
        "group string, node int",
        [(group, node) for group, nodes in sources.items() for node in nodes],
    )
    expected = [
        (group, node)
        for group, nodes in sources.items()
        for node, _, _ in breadth_first_search(edges, nodes)
    ]
    assert (
        rows(reachable(create_df(spark, "src int, dst int", edges), sources_df))
        == expected
    )


def test_connected_components_are_labelled_by_minimum_node(tiny_batches):
    rng = random.Random(2)
    chain = rng.sample(range(80), 80)
    edges = [
        *zip(chain, chain[1:]),
        *[(120, leaf) for leaf in range(100, 110)],
        (200, 200),
    ]
    nodes = sorted({node for edge in edges for node in edge} | {300})
    labels = connected_components(
        create_df(tiny_batches, "node int", zip(nodes)),
        create_df(tiny_batches, "src int, dst int", edges),
    )
    assert rows(labels) == [(node, node // 100 * 100) for node in nodes]
