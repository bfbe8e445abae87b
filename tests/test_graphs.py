"""Tests comparing graph algorithms with brute-force reference results."""

import random

import numpy as np
import pytest

from fareloom.operators import graphs
from fareloom.queries import bookings, expected
from tests.support import compare
from tests.support.feeds import make_df

WEIGHTED_EDGE_SCHEMA = "origin string, destination string, weight bigint"


def exact_pagerank(edges):
    """Compute exact PageRank as the stationary distribution of the full transition matrix."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for origin, destination, weight in edges:
        transitions[nodes.index(origin), nodes.index(destination)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


def test_connected_components_handles_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(100, node) for node in range(101, 200)]
        + [(7, 7), (1, 0)]
    )
    edges += [(rng.randrange(300, 400), rng.randrange(400, 500)) for _ in range(90)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    components_df = graphs.connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    )
    compare.assert_same_rows(
        components_df.collect(),
        [
            (node, min(component), len(component))
            for node, component in component_by_node.items()
        ],
    )


def test_shortest_paths_are_directed_and_break_ties_by_smallest_first_stop(spark):
    routes_df = make_df(
        spark,
        "origin string, destination string",
        ["AC", "AB", "BD", "CD", "DE", "ED", "EE"],
    )
    paths = {
        row.origin + row.destination: (row.legs, row.first_stop)
        for row in graphs.shortest_paths(routes_df).collect()
    }
    direct_paths = {
        route: (1, route[1]) for route in ["AC", "AB", "BD", "CD", "DE", "ED"]
    }
    assert paths == direct_paths | {
        "AD": (2, "B"),
        "AE": (3, "B"),
        "BE": (2, "D"),
        "CE": (2, "D"),
    }


IRREGULAR_EDGES = [
    ("A", "B", 1),
    ("B", "A", 1),
    ("B", "C", 4),
    ("A", "D", 3),
    ("E", "A", 2),
    ("D", "C", 1),
    ("F", "G", 9),
]


def test_pagerank_handles_dangling_and_unreachable_nodes(spark):
    ranks_df = graphs.pagerank(make_df(spark, WEIGHTED_EDGE_SCHEMA, IRREGULAR_EDGES))
    assert {row.node: row.score for row in ranks_df.collect()} == pytest.approx(
        exact_pagerank(IRREGULAR_EDGES), abs=1e-10
    )


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not converged"):
        graphs.pagerank(
            make_df(spark, WEIGHTED_EDGE_SCHEMA, IRREGULAR_EDGES), max_passes=1
        )


def test_airport_rank_matches_exact_pagerank(spark, sample_store):
    segments = compare.connect(sample_store).sql(expected.sql("current_segments"))
    edges = (
        segments.filter("is_live AND origin <> destination")
        .aggregate("origin, destination, count(*)")
        .fetchall()
    )
    ranks = bookings.airport_rank(spark, sample_store).collect()
    assert {row.airport: row.score for row in ranks} == pytest.approx(
        exact_pagerank(edges), abs=1e-10
    )
    assert all(
        row.departures
        == sum(
            segment_count for origin, _, segment_count in edges if origin == row.airport
        )
        for row in ranks
    )
