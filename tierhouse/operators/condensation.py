"""Find strongly connected components (SCCs) and topological depths without computing the transitive closure.

Both use iterative graph reduction. Each iteration drops source and sink nodes, and *bypasses* a random
independent set of low-degree nodes by joining their incoming and outgoing edges into shortcuts. This
preserves paths between the remaining nodes and shrinks any chain or cycle by about a third, so the
number of iterations is logarithmic in its length. Results for removed nodes are then derived from
their neighbours by processing the reductions in reverse order.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.components import assign_component_ids, with_endpoint_attribute
from tierhouse.operators.joins import join_dimension
from tierhouse.runtime import (
    get_stage_metric,
    materialize,
    release_stages,
    row_count,
    temporary_stages,
)

# Bypass a node only if that adds at most this many edges, so hubs remain until their degree drops.
MAX_SHORTCUTS = 64
# An iteration that retains more than this fraction of the edges has stalled on a dense subgraph.
STALL_RATIO = 0.95

_REMAINING_EDGE_FILTER = (
    "src_fate IS NULL AND dst_fate IS NULL AND src IS DISTINCT FROM dst"
)


def find_strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest node in each ``node``'s SCC, and the component's ``size``."""
    with temporary_stages() as retain_stage:
        edges = materialize(
            edges.filter("src != dst").selectExpr("src", "dst", "1 AS hops")
        )
        reductions, label_dfs, edge_count = (
            [],
            [edges.selectExpr("src AS node", "src AS label").limit(0)],
            row_count(edges),
        )
        for seed in count():
            if not edge_count:
                break
            reductions.append(_reduce_graph(edges, seed))
            previous, edges, edge_count = (
                edge_count,
                reductions[-1].filter(_REMAINING_EDGE_FILTER),
                get_stage_metric(reductions[-1], "remaining"),
            )
            if edge_count > STALL_RATIO * previous:
                scc_labels, edges = _split_by_colours(edges, seed)
                label_dfs, edge_count = [*label_dfs, scc_labels], row_count(edges)

        labels = materialize(reduce(DataFrame.union, label_dfs))
        for reduction in reversed(reductions):
            if get_stage_metric(reduction, "bypassing"):
                previous, labels = labels, materialize(
                    labels.union(_label_bypassed_nodes(reduction, labels))
                )
                release_stages(previous)
        retain_stage(labels)
    return assign_component_ids(nodes, labels)


def condense(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the condensation DAG: the distinct ``(src, dst)`` edges between different components."""
    cross_edges = with_endpoint_attribute(edges, components, "component").filter(
        "src_component != dst_component"
    )
    return cross_edges.selectExpr(
        "src_component AS src", "dst_component AS dst"
    ).distinct()


def longest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, depth)``, the length of the longest path from each node. The graph must be a DAG."""
    with temporary_stages() as retain_stage:
        # A sentinel edge to null lets a path end at any node. Its length accumulates removed downstream nodes.
        weighted_edges = edges.selectExpr("src", "dst", "1 AS hops").union(
            nodes.selectExpr("node", "NULL", "0")
        )
        reductions = [_reduce_graph(materialize(weighted_edges), seed=0)]
        while get_stage_metric(reductions[-1], "remaining"):
            reductions.append(
                _reduce_graph(
                    reductions[-1].filter(_REMAINING_EDGE_FILTER), seed=len(reductions)
                )
            )

        depths = nodes.selectExpr("node", "0 AS depth").limit(0)
        for reduction in reversed(reductions):
            out_edges = reduction.filter("src_fate IS NOT NULL AND dst_fate IS NULL")
            out_edges = join_dimension(out_edges, depths, {"dst": "node"}, ["depth"])
            resolved_depths = out_edges.groupBy("src").agg(
                F.expr("max(hops + coalesce(depth, 0))")
            )
            previous_depths, depths = depths, materialize(depths.union(resolved_depths))
            release_stages(previous_depths)
        return retain_stage(depths)


def _reduce_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Materialize the edges and longest shortcuts, marking each endpoint's ``fate`` as dropped, bypassed or null."""
    edges = edges.select("src", "dst", "hops")
    endpoints = edges.selectExpr(
        "stack(2, src, dst, 0, 1, dst, src, 1, 0) AS (node, other, enters, leaves)"
    )
    nodes = (
        endpoints.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.expr("double(sum(enters)) * sum(leaves) AS shortcuts"),
            F.expr(
                f"bool_and(other IS NULL OR xxhash64(node, {seed}) < xxhash64(other, {seed})) AS wins_draw"
            ),
        )
    )
    removed_nodes = nodes.filter(
        f"shortcuts = 0 OR wins_draw AND shortcuts <= {MAX_SHORTCUTS}"
    )
    node_statuses = materialize(
        removed_nodes.selectExpr(
            "node", "if(shortcuts = 0, 'dropped', 'bypassed') AS fate"
        )
    )
    marked_edges = materialize(with_endpoint_attribute(edges, node_statuses, "fate"))

    in_edges = marked_edges.filter("dst_fate = 'bypassed'").selectExpr(
        "src", "src_fate", "dst AS via", "hops AS before"
    )
    out_edges = marked_edges.filter("src_fate = 'bypassed'").selectExpr(
        "src AS via", "dst", "dst_fate", "hops"
    )
    shortcuts = (
        in_edges.join(out_edges, "via")
        .withColumn("hops", F.expr("before + hops"))
        .select(*marked_edges.columns)
    )
    merged_edges = (
        marked_edges.union(shortcuts)
        .groupBy("src", "dst", "src_fate", "dst_fate")
        .agg(F.max("hops").alias("hops"))
    )
    reduction = materialize(
        merged_edges,
        remaining=f"count_if({_REMAINING_EDGE_FILTER})",
        bypassing="count_if(src_fate = 'bypassed')",
    )
    release_stages(node_statuses, marked_edges)
    return reduction


def _label_bypassed_nodes(reduction: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for each bypassed node with a predecessor and a successor in the same SCC."""
    endpoints_expr = "stack(2, src, src_fate, dst, true, dst, dst_fate, src, false) AS (node, fate, other, leaves)"
    endpoints = reduction.selectExpr(endpoints_expr).filter("fate = 'bypassed'")
    neighbour_labels = join_dimension(
        endpoints, labels, {"other": "node"}, ["label"], row_key="node"
    )
    grouped = neighbour_labels.groupBy(
        "node", F.coalesce("label", "other").alias("label")
    )
    return (
        grouped.agg(F.expr("min(leaves) != max(leaves) AS is_on_both"))
        .filter("is_on_both")
        .drop("is_on_both")
    )


def _split_by_colours(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return ``(node, label)`` for some complete SCCs of a dense graph, and the edges that may lie within other SCCs.

    Label propagation gives each node two colours: its lowest-ranked descendant and ancestor, including itself.
    Members of an SCC share both colours. Nodes whose two colours are the same node form that node's SCC.
    """
    edges = edges.select("src", "dst", "hops")
    key_columns = ["is_forward", "node"]
    adjacency = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (is_forward, node, asked)"
    )
    nodes = (
        adjacency.select("node")
        .distinct()
        .selectExpr("explode(array(true, false)) AS is_forward", "node")
    )
    colours = materialize(
        nodes.selectExpr("*", f"struct(xxhash64(node, {seed}) AS rank, node) AS colour")
    )
    while True:
        # Pointer jumping: look up the current colour's node as well as the neighbours to converge faster on long paths.
        lookups = adjacency.union(colours.select(*key_columns, "colour.node"))
        candidate_colours = join_dimension(
            lookups, colours, {"is_forward": "is_forward", "asked": "node"}, ["colour"]
        )
        current_colours = colours.selectExpr(*key_columns, "colour", "colour AS held")
        min_colours = current_colours.union(
            candidate_colours.selectExpr(*key_columns, "colour", "NULL")
        ).groupBy(*key_columns)
        min_colours = min_colours.agg(
            F.min("colour").alias("colour"),
            F.expr("min(colour) < min(held) AS has_changed"),
        )
        previous_colours = colours
        colours = materialize(min_colours, changed="count_if(has_changed)")
        release_stages(previous_colours)
        if not get_stage_metric(colours, "changed"):
            break

    pair_expr = "struct(max_by(colour.node, is_forward) AS ahead, min_by(colour.node, is_forward) AS behind) AS pair"
    colour_pairs = materialize(colours.groupBy("node").agg(F.expr(pair_expr)))
    unresolved_edges = with_endpoint_attribute(edges, colour_pairs, "pair").filter(
        "src_pair = dst_pair AND src_pair.ahead != src_pair.behind"
    )
    scc_labels = colour_pairs.filter("pair.ahead = pair.behind").select(
        "node", "pair.ahead"
    )
    return scc_labels, materialize(unresolved_edges.select("src", "dst", "hops"))
