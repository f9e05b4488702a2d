"""Tests for the graph jobs against a reference BFS on the same edges."""

import random
from collections import deque
from functools import partial
from pathlib import Path

import pytest

from tests.support import sort_rows, rows
from tierhouse.operators.components import connected_components
from tierhouse.runtime import run_concurrently


def random_edges(seed: int, num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


GRAPHS = {
    "empty": [],
    "self_loop": [(1, 1), (2, 1)],
    "chain_of_a_power_of_two": [(n, n + 1) for n in range(8)],
    "long_chain": [(n, n + 1) for n in range(70)],
    "ring_with_a_tail": [(n, (n + 1) % 11) for n in range(11)]
    + [(20, 0), (21, 20), (0, 30)],
    "short_cuts_beside_a_cycle": [(a, b) for a in range(12) for b in range(a)]
    + [(50, 51), (51, 50)],
    "hub": [(n, 0) for n in range(1, 99)],
    "hourglass": [(n, 50) for n in range(49)]
    + [(50, n) for n in range(51, 99)]
    + [(98, 99), (99, 99)],
    "sparse": random_edges(1, 90, 80),
}


def bfs_distances(edges, start) -> dict[int, int]:
    distances, queue = {}, deque([(start, 0)])
    while queue:
        node, hops = queue.popleft()
        for src, dst in edges:
            if src == node and dst not in distances:
                distances[dst] = hops + 1
                queue.append((dst, hops + 1))
    return distances


@pytest.fixture
def on_every_graph(spark):
    """Return a function that runs a job on all graphs concurrently and checks each result against a reference."""

    def check(job, compute_expected):
        def run_job(edges):
            return rows(job(spark.createDataFrame(edges, "src int, dst int")))

        actual = run_concurrently(
            spark, [partial(run_job, edges) for edges in GRAPHS.values()]
        )
        assert dict(zip(GRAPHS, actual)) == {
            name: sort_rows(compute_expected(edges)) for name, edges in GRAPHS.items()
        }

    return check


def test_connected_components(spark, on_every_graph):
    def compute_expected(edges):
        undirected_edges = edges + [(dst, src) for src, dst in edges]
        components = {
            node: {node, *bfs_distances(undirected_edges, node)} for node in range(100)
        }
        return [
            (node, min(component), len(component))
            for node, component in components.items()
        ]

    on_every_graph(
        partial(connected_components, spark.range(100).selectExpr("int(id) AS node")),
        compute_expected,
    )
