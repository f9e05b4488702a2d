"""Tests for feedback edge sets against an exhaustive search, and on graphs with too many cycles to enumerate."""

import random
from functools import cache
from graphlib import TopologicalSorter

import pytest

from tests.support import rows
from tierhouse.operators.cycle_cuts import find_feedback_edges
from tierhouse.plans.metadata.lineage import lineage_cycle_cuts
from tierhouse.runtime import create_local_df

_rng = random.Random(3)
GRAPH_SHAPES = {
    "chain": [(0, 1), (1, 2), (0, 2)],
    "loops": [(0, 0), (0, 1), (1, 0), (1, 1)],
    "ring": [(n, (n + 1) % 9) for n in range(9)],
    "flower": [
        (0, 1),
        (1, 0),
        (0, 2),
        (2, 3),
        (3, 0),
        (0, 4),
        (4, 5),
        (5, 6),
        (6, 0),
        (6, 7),
    ],
    "lanes": [(0, 1), (0, 2), (0, 3), (1, 4), (2, 4), (3, 4), (0, 4), (4, 5), (5, 0)],
    "clique": [(a, b) for a in range(5) for b in range(5) if a != b],
    **{
        f"random{n}": [divmod(pair, 8) for pair in _rng.sample(range(64), 9 + n)]
        for n in range(24)
    },
}
COSTS = {
    (f"{shape}.{a}", f"{shape}.{b}"): _rng.randint(1, 9)
    for shape, edges in GRAPH_SHAPES.items()
    for a, b in edges
}
# Every node has an edge to all later nodes, plus a single back edge from the last node to the first.
COSTS |= {(f"stray.{a}", f"stray.{b}"): 8 for b in range(7) for a in range(b)} | {
    ("stray.6", "stray.0"): 1
}


def assert_no_cycle(edges) -> None:
    sorter = TopologicalSorter()
    for src, dst in edges:
        sorter.add(src, dst)
    sorter.prepare()


@cache
def reached_from(node: str) -> frozenset[str]:
    visited = {node}
    while frontier := {dst for src, dst in COSTS if src in visited} - visited:
        visited |= frontier
    return frozenset(visited)


def component_of(node: str) -> frozenset[str]:
    return frozenset(
        other for other in reached_from(node) if node in reached_from(other)
    )


@cache
def least_cost(nodes: frozenset[str]) -> int:
    """Return the minimum cut cost over all node orderings. Placing a node last cuts its edges to `nodes`."""
    costs = (
        least_cost(nodes - {last}) + sum(COSTS.get((last, other), 0) for other in nodes)
        for last in nodes
    )
    return min(costs, default=0)


def test_cuts_break_all_cycles_and_are_optimal_when_flagged(spark):
    edges = create_local_df(
        spark,
        [(*edge, cost) for edge, cost in COSTS.items()],
        "src string, dst string, cost int",
    )
    cuts = find_feedback_edges(edges).collect()
    assert_no_cycle(COSTS.keys() - {(cut.src, cut.dst) for cut in cuts})
    assert len(set(cuts)) == len(cuts)
    for cut in cuts:
        assert cut.component == min(component_of(cut.src)) == min(component_of(cut.dst))
        assert cut.cost == COSTS[cut.src, cut.dst]

    is_optimal = {cut.component: cut.is_least for cut in cuts}
    cost_ratios = {
        name: sum(cut.cost for cut in cuts if cut.component == name)
        / least_cost(component_of(name))
        for name in is_optimal
    }
    assert {cost_ratios[name] for name in is_optimal if is_optimal[name]} == {1}
    assert (
        all(is_optimal[f"{shape}.0"] for shape in ("loops", "ring", "flower", "lanes"))
        and not is_optimal["clique.0"]
    )
    assert cost_ratios["stray.0"] == 1 and max(cost_ratios.values()) < 2


def test_finds_minimum_cost_cuts_in_large_ring_and_hub(spark):
    """The hub's two fan-outs form 400 million cycles."""
    edges = spark.sql(
        """SELECT id AS src, (id + 1) % 20000 AS dst, if(id IN (777, 9999), 1, 2) AS cost FROM range(20000)
        UNION ALL SELECT stack(2, -1L, id, 1, id, -2L, 1) FROM range(100000, 120000)
        UNION ALL SELECT stack(2, -2L, id, 1, id, -3L, 1) FROM range(200000, 220000)
        UNION ALL SELECT -3, -1, 19999"""
    )
    assert rows(find_feedback_edges(edges)) == [
        (-3, -1, 19_999, -3, True),
        (777, 778, 1, 0, True),
    ]
