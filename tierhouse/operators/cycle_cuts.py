"""Find a low-cost feedback arc set of a directed graph without enumerating its cycles.

Within each strongly connected component (SCC), three reduction rules preserve the minimum cut cost:

- A *chain node*, with in-degree and out-degree 1, is replaced by one edge representing the cheaper of its two.
- Parallel edges are merged into one edge whose cost is the sum of theirs.
- Self-loops are cut.

Each pass contracts about a third of all chain nodes. This gives exact results for simple cycles of any length,
cycles sharing a hub and cycles with parallel paths. What the rules cannot reduce is a *kernel*, for which the
problem is NP-hard. There, the nodes with the lowest incoming or outgoing cost are removed in growing batches,
as in the Eades-Lin-Smyth heuristic, and the remainder is contracted again. Finally, the cut edges are mapped
back through the passes to the original edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.components import with_endpoint_attribute
from tierhouse.operators.condensation import find_strongly_connected_components
from tierhouse.operators.joins import skew_aware_join
from tierhouse.operators.reports import top_n
from tierhouse.runtime import materialize, release_stages, row_count, temporary_stages

# A component with a lower fraction of chain nodes is treated as a kernel: more passes would barely shrink it.
MIN_CONTRACTION_RATIO = 0.05
# Growth factor for the number of nodes removed from each kernel per batch.
BATCH_GROWTH = 8

# An edge's ``name`` is the smallest input edge it represents, and is used as a tie-breaker.
_EDGE_COLUMNS = ("component", "src", "dst", "cost", "name")
_ENDPOINTS_EXPR = "stack(2, src, true, dst, dst, false, src) AS (node, leaves, other)"


def find_feedback_edges(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, cost, component, is_least)`` for the edges to remove to make the graph acyclic.

    ``edges`` holds distinct ``(src, dst, cost)`` rows with positive integer costs. Every cut edge lies on a
    cycle in its ``component``, which is identified by its smallest node. ``is_least`` means the component's
    cut is known to be optimal; otherwise a cheaper one may exist. Among equal-cost edges on a simple
    cycle, the smallest by ``src`` and ``dst`` is cut.
    """
    with temporary_stages() as keep:
        cyclic_edges = _find_cyclic_edges(
            materialize(
                edges.selectExpr(
                    "src", "dst", "bigint(cost)", "struct(src, dst) AS name"
                )
            )
        )
        kernel_edges, passes = _contract(cyclic_edges)
        kernel_components = materialize(
            kernel_edges.selectExpr("component", "true AS has_knot").distinct()
        )
        cuts, batch_size = cyclic_edges.filter("src = dst").select("src", "dst"), 1
        while row_count(kernel_edges):
            flagged_edges = _remove_node_batch(kernel_edges, batch_size)
            kernel_edges, new_passes = _contract(
                _find_cyclic_edges(
                    flagged_edges.filter("is_cut IS NULL").drop("component")
                )
            )
            cuts = cuts.union(flagged_edges.filter("is_cut").select("src", "dst"))
            passes, batch_size = passes + new_passes, batch_size * BATCH_GROWTH

        for shortcuts in reversed(passes):
            cut_shortcuts = skew_aware_join(
                shortcuts.filter("src != dst"),
                cuts,
                ["src", "dst"],
                "left_semi",
                row_key="node",
            )
            origin_edges = cut_shortcuts.union(shortcuts.filter("src = dst")).select(
                "origin.*"
            )
            previous_cuts, cuts = cuts, materialize(cuts.union(origin_edges))
            release_stages(previous_cuts)
        feedback_edges = skew_aware_join(
            cyclic_edges, cuts, ["src", "dst"], "left_semi", row_key="src"
        )
        feedback_edges = skew_aware_join(
            feedback_edges, kernel_components, "component", row_key="name"
        )
        return keep(
            materialize(
                feedback_edges.selectExpr(
                    "src", "dst", "cost", "component", "has_knot IS NULL AS is_least"
                )
            )
        )


def _find_cyclic_edges(edges: DataFrame) -> DataFrame:
    """Materialize the edges that lie on a cycle, each labeled with its ``component``."""
    node_components = materialize(
        find_strongly_connected_components(
            edges.selectExpr("src AS node").distinct(), edges
        )
    )
    internal_edges = with_endpoint_attribute(
        edges, node_components, "component"
    ).filter("src_component = dst_component")
    return materialize(
        internal_edges.withColumnRenamed("src_component", "component").select(
            *_EDGE_COLUMNS
        )
    )


def _contract(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Contract SCCs, returning the materialized kernel edges and each pass's shortcut edges with their ``origin``.

    The rules preserve strong connectivity, so a node of degree 2 always has one incoming and one outgoing edge.
    """
    edges = materialize(edges.filter("src != dst"))
    passes = []
    while row_count(edges):
        endpoints = edges.selectExpr(
            "component",
            "struct(cost, name, struct(src, dst) AS origin) AS edge",
            _ENDPOINTS_EXPR,
        )
        nodes = endpoints.groupBy("component", "node").agg(
            F.expr("count(*) = 2 AS is_link"),
            F.expr(
                f"bool_and(xxhash64(node, {len(passes)}) < xxhash64(other, {len(passes)})) AS wins_draw"
            ),
            F.min_by("other", "leaves").alias("src"),
            F.max_by("other", "leaves").alias("dst"),
            F.min("edge").alias("cheaper"),
        )
        nodes = materialize(nodes)
        chain_ratios = nodes.groupBy("component").agg(
            F.expr("avg(int(is_link)) AS share")
        )
        reducible_components = materialize(
            chain_ratios.filter(F.col("share") >= MIN_CONTRACTION_RATIO)
        )
        if not row_count(reducible_components):
            break
        chain_nodes = skew_aware_join(
            nodes.filter("is_link AND wins_draw"),
            reducible_components,
            "component",
            "left_semi",
            row_key="node",
        )
        shortcuts = materialize(
            chain_nodes.select("node", "component", "src", "dst", "cheaper.*")
        )
        remaining_edges = skew_aware_join(
            edges, shortcuts, {"src": "node"}, "left_anti"
        )
        remaining_edges = skew_aware_join(
            remaining_edges, shortcuts, {"dst": "node"}, "left_anti", keys_from=edges
        )
        parallel_edges = remaining_edges.union(
            shortcuts.filter("src != dst").select(*_EDGE_COLUMNS)
        ).groupBy("component", "src", "dst")
        previous_edges = edges
        edges = materialize(
            parallel_edges.agg(F.sum("cost").alias("cost"), F.min("name").alias("name"))
        )
        release_stages(previous_edges, nodes, reducible_components)
        passes.append(shortcuts)
    return edges, passes


def _remove_node_batch(kernel_edges: DataFrame, batch_size: int) -> DataFrame:
    """Select ``batch_size`` nodes to remove from each kernel and materialize the edges with an ``is_cut`` flag.

    The flag is null for edges not incident to a selected node. A selected node's incoming or outgoing edges
    are cut, whichever cost less. No cycle can then pass through it, so its other edges are safe to keep.
    For an edge between two selected nodes, the node ranked first determines the flag.
    """
    node_costs = (
        kernel_edges.selectExpr("component", "cost", _ENDPOINTS_EXPR)
        .groupBy("component", "node")
        .agg(
            F.expr("sum(cost) FILTER (WHERE leaves) AS outward"),
            F.expr("sum(cost) FILTER (WHERE NOT leaves) AS inward"),
        )
    )
    order_by = [
        F.least("inward", "outward"),
        F.greatest("inward", "outward").desc(),
        "node",
    ]
    selected_nodes = top_n(node_costs, order_by, batch_size, ["component"])
    removal_order = materialize(
        selected_nodes.selectExpr(
            "node", "struct(rank, outward <= inward AS cuts_outward) AS turn"
        )
    )
    is_cut = "if(src_turn IS NULL OR dst_turn.rank < src_turn.rank, NOT dst_turn.cuts_outward, src_turn.cuts_outward)"
    return materialize(
        with_endpoint_attribute(kernel_edges, removal_order, "turn").selectExpr(
            *_EDGE_COLUMNS, f"{is_cut} AS is_cut"
        )
    )
