"""Reachability counts and distances in a directed graph, without materializing the transitive closure.

Two structures make the number of reachable pairs grow quadratically, and both are handled separately:

- A *chain* or cycle of nodes with in-degree and out-degree 1 is contracted into its head node.
- A *hub*, a node with many incoming and outgoing paths, is never traversed. Each node gets two labels
  instead: the first hubs on its outgoing paths and the last hubs on its incoming paths, with distances.
  Nodes with equal labels form an equivalence class, and reachability via hubs is computed per class pair.

Only pairs connected by a hub-free path are enumerated, and they are used to correct the class-level
counts. The result is exact for any graph, with or without cycles.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.joins import join_dimension, skew_aware_join
from tierhouse.runtime import get_stage_metric, materialize, release_stages, row_count

# Fan-out threshold: a node becomes a hub when joining through it would exceed this many pairs per input path.
PAIRS_PER_PATH = 16


def count_dependents(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each node's transitive dependents, returning ``(node, direct, dependents, marked, max_hops)``.

    Expects ``(node, is_marked)`` rows and distinct edges between those nodes. A node's dependents are
    the other nodes with a path to it; ``direct`` counts those one edge away. ``max_hops`` is the
    maximum shortest-path distance from a dependent, or 0 if there are none.
    """
    edges = materialize(edges.filter("src != dst").select("src", "dst"))
    positions = _compute_chain_positions(nodes, edges)
    chains = positions.groupBy(F.col("head").alias("node")).agg(
        F.count("*").alias("weight"), F.sum("mark").alias("marks")
    )
    chains = materialize(chains)
    non_heads = materialize(
        positions.filter("offset > 0").select("node", "head", "offset")
    )
    contracted = skew_aware_join(edges, non_heads, {"dst": "node"}, "left_anti")
    contracted = skew_aware_join(
        contracted, non_heads, {"src": "node"}, keys_from=edges
    )
    contracted = contracted.selectExpr(
        "coalesce(head, src) AS src", "dst", "coalesce(offset, 0) + 1 AS hops"
    )
    chain_reach = materialize(_reach_by_hub_labels(chains, contracted))
    # Within a chain, a node is always reachable from its predecessors, but from its successors only via a cycle.
    return skew_aware_join(
        positions, chain_reach, {"head": "node"}, row_key="node"
    ).selectExpr(
        "node",
        "direct",
        "reached + if(loop IS NULL, offset, weight - 1) AS dependents",
        "reached_marks + if(loop IS NULL, marks_so_far, marks) - mark AS marked",
        "greatest(offset + farthest, loop - 1) AS max_hops",
    )


def _compute_chain_positions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Materialize each node's chain ``head``, ``offset`` from the head and cumulative mark count ``marks_so_far``.

    Chain heads are found by pointer jumping. The head of a cycle is its smallest node.
    """
    endpoints = edges.selectExpr("stack(2, dst, 0, src, 0, src, 0, NULL, 1)")
    degrees = nodes.selectExpr(
        "node", "int(is_marked) AS mark", "NULL AS before", "0 AS leaves"
    ).union(endpoints)
    degrees = degrees.groupBy("node").agg(
        F.sum("mark").alias("mark"),
        F.count("before").alias("direct"),
        F.expr(
            "if(count(before) = 1 AND sum(leaves) = 1, min(before), NULL) AS before"
        ),
    )
    degrees = materialize(degrees)
    links = degrees.filter("before IS NOT NULL")
    links = skew_aware_join(
        links,
        links.selectExpr("node", "node AS pointer"),
        {"before": "node"},
        part_of=degrees,
    )
    initial_pos = "struct(pointer IS NOT NULL AS follows, node AS head, 0 AS offset, mark AS marks_so_far) AS place"
    state = materialize(
        links.selectExpr("node", "pointer", "mark AS passed", initial_pos),
        moved="count(pointer)",
    )
    stride = 1
    while get_stage_metric(state, "moved"):
        ancestor_cols = {"next_pointer": "pointer", "more": "passed", "seen": "place"}
        candidate_pos = f"""struct(seen.follows, seen.head, seen.offset + {stride} AS offset,
            seen.marks_so_far + passed AS marks_so_far)"""
        next_state = join_dimension(
            state, state, {"pointer": "node"}, ancestor_cols, row_key="node"
        ).selectExpr(
            "node",
            "next_pointer AS pointer",
            "passed + coalesce(more, 0) AS passed",
            f"if(seen IS NULL, place, least(place, {candidate_pos})) AS place",
            f"seen IS NOT NULL AND {candidate_pos} < place AS has_moved",
        )
        previous_state = state
        state = materialize(next_state, moved="count_if(has_moved)")
        stride = 2 * stride
        release_stages(previous_state)
    positions = join_dimension(
        degrees, state, "node", ["place"], row_key="node"
    ).selectExpr(
        *("node", "mark", "direct"),
        "coalesce(place.head, node) AS head",
        "coalesce(place.offset, 0) AS offset",
        "coalesce(place.marks_so_far, mark) AS marks_so_far",
    )
    return materialize(positions)


def _reach_by_hub_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add reachability metrics to ``(node, weight, marks)`` rows using hub labeling.

    ``reached`` and ``reached_marks`` sum the weights and marks of all other nodes that can reach a node.
    ``farthest`` is their maximum distance, and ``loop`` is the length of the shortest cycle through the node.
    """
    paths, hubs = _paths_between_hubs(edges, PAIRS_PER_PATH)
    paths = skew_aware_join(
        paths,
        hubs.selectExpr("node", "true AS from_hub"),
        {"src": "node"},
        part_of=hubs,
    )
    paths = skew_aware_join(
        paths, hubs.selectExpr("node", "true AS to_hub"), {"dst": "node"}, part_of=hubs
    )
    paths = materialize(paths.drop("steps").fillna(False))
    hub_paths = _paths_between_hubs(paths.filter("from_hub AND to_hub"), math.inf)[
        0
    ].drop("steps")
    nodes, labels = _build_label_classes(nodes, paths, hubs)
    distances = _class_distances(
        labels, hub_paths.union(hubs.selectExpr("node", "node", "0"))
    )

    # Include self-pairs so that each node can be subtracted from the count of its own class.
    local = (
        paths.filter("NOT from_hub AND NOT to_hub")
        .select("src", "dst", "hops")
        .union(hub_paths.filter("src = dst"))
    )
    local = (
        local.union(nodes.selectExpr("node", "node", "NULL"))
        .groupBy("src", "dst")
        .agg(F.min("hops").alias("hops"))
    )
    local = materialize(local)
    pairs = join_dimension(
        local, nodes, {"src": "node"}, ["weight", "marks", "src_class"]
    )
    pairs = materialize(
        join_dimension(pairs, nodes, {"dst": "node"}, ["dst_class"], keys_from=local)
    )
    pairs = join_dimension(
        pairs, distances, ["src_class", "dst_class"], {"by_hubs": "hops"}
    )
    corrections = (
        pairs.groupBy("dst", "by_hubs")
        .agg(
            F.expr(
                "struct(by_hubs AS hops, sum(weight) AS weight, sum(marks) AS marks) AS ring"
            ),
            F.expr("sum(weight) FILTER (WHERE src != dst) AS reached"),
            F.expr("sum(marks) FILTER (WHERE src != dst) AS reached_marks"),
            F.expr("max(least(hops, by_hubs)) FILTER (WHERE src != dst) AS farthest"),
            F.expr(
                "min(least(hops, nullif(by_hubs, 0))) FILTER (WHERE src = dst) AS loop"
            ),
        )
        .groupBy(F.col("dst").alias("node"))
        .agg(
            F.expr("collect_list(ring) FILTER (WHERE by_hubs IS NOT NULL) AS listed"),
            *(F.sum(name).alias(name) for name in ("reached", "reached_marks")),
            F.max("farthest").alias("farthest"),
            F.min("loop").alias("loop"),
        )
    )
    # Each layer (an entry in `rings`) aggregates the nodes that reach a class at one distance.
    # A layer contributes nothing if all its nodes are already covered by the enumerated pairs.
    layers = distances.groupBy("dst_class", "hops").agg(
        F.sum("weight").alias("weight"), F.sum("marks").alias("marks")
    )
    layers = materialize(
        layers.groupBy("dst_class").agg(
            F.expr("collect_list(struct(hops, weight, marks)) AS rings")
        )
    )
    array_sum = "coalesce(aggregate({}, 0L, (so_far, one) -> so_far + one), 0)".format
    return (
        skew_aware_join(nodes, layers, "dst_class", row_key="node")
        .join(corrections, "node")
        .selectExpr(
            *("node", "weight", "marks", "loop"),
            f"coalesce(reached, 0) + {array_sum('rings.weight')} - {array_sum('listed.weight')} AS reached",
            f"coalesce(reached_marks, 0) + {array_sum('rings.marks')} - {array_sum('listed.marks')} AS reached_marks",
            "greatest(0, farthest, array_max(array_except(rings, listed).hops)) AS farthest",
        )
    )


def _paths_between_hubs(
    edges: DataFrame, max_fanout: float
) -> tuple[DataFrame, DataFrame]:
    """Materialize all shortest paths with no intermediate hub as ``(src, dst, hops, steps)``, along with the hubs.

    Each iteration doubles the maximum number of ``steps``. A node becomes a hub before a join through it
    would exceed ``max_fanout`` pairs per input path.
    """
    paths = materialize(edges.selectExpr("src", "dst", "hops", "1 AS steps"))
    stride = 1
    hubs = paths.selectExpr("src AS node").limit(0)
    while row_count(paths):
        endpoints = paths.selectExpr(
            f"stack(2, dst, int(steps = {stride}), 0, src, 0, 1) AS (node, heads, tails)"
        )
        endpoints = endpoints.withColumn("is_hub", F.lit(False)).union(
            hubs.selectExpr("node", "0", "0", "true")
        )
        pairs = F.sum("heads").cast("double") * F.sum("tails")
        is_hub = F.bool_or("is_hub") | (
            pairs / max_fanout > F.sum("heads") + F.sum("tails")
        )
        via_nodes = (
            endpoints.groupBy("node")
            .agg(is_hub.alias("is_hub"), pairs.alias("pairs"))
            .filter("is_hub OR pairs > 0")
        )
        via_nodes = materialize(
            via_nodes.drop("pairs"), passable="count_if(NOT is_hub)"
        )
        hubs = via_nodes.filter("is_hub").select("node")
        if not get_stage_metric(via_nodes, "passable"):
            break
        prefixes = paths.filter(f"steps = {stride}").selectExpr(
            "src", "dst AS via", "hops AS before"
        )
        suffixes = skew_aware_join(
            paths, hubs, {"src": "node"}, "left_anti", part_of=via_nodes
        )
        extended = skew_aware_join(
            prefixes, suffixes, {"via": "src"}, "inner", part_of=paths
        )
        shortest = paths.union(
            extended.selectExpr("src", "dst", "before + hops", f"steps + {stride}")
        ).groupBy("src", "dst")
        shortest = shortest.agg(F.min(F.struct("hops", "steps")).alias("best")).select(
            "src", "dst", "best.*"
        )
        previous_paths = paths
        paths = materialize(shortest)
        stride = 2 * stride
        release_stages(previous_paths)
    return paths, materialize(hubs)


def _build_label_classes(
    nodes: DataFrame, paths: DataFrame, hubs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the nodes with their ``src_class`` and ``dst_class``, and each class's label and totals.

    A hub's label contains only itself. A label may be too large for one row, so two hashes of it form the class ID.
    """
    outbound = paths.filter("to_hub AND NOT from_hub").selectExpr(
        "src AS node", "true AS is_src", "dst AS hub", "hops"
    )
    inbound = paths.filter("from_hub AND NOT to_hub").selectExpr(
        "dst", "false", "src", "hops"
    )
    labels = outbound.union(inbound).union(
        hubs.selectExpr("node", "explode(array(true, false))", "node", "0")
    )
    labels = materialize(
        labels.groupBy("node", "is_src", "hub").agg(F.min("hops").alias("hops"))
    )

    def hash_label(predicate: str) -> Column:
        return F.struct(
            *(
                F.expr(
                    f"bit_xor(xxhash64({seed}, hub, hops)) FILTER (WHERE {predicate})"
                )
                for seed in (1, 2)
            )
        )

    class_ids = hash_label("is_src").alias("src_class"), hash_label("NOT is_src").alias(
        "dst_class"
    )
    classes = labels.groupBy("node").agg(*class_ids)
    nodes = materialize(nodes.join(classes, "node", "left"))
    memberships = nodes.selectExpr(
        "*", "stack(2, true, src_class, false, dst_class) AS (is_src, class)"
    )
    sums = (F.sum(name).alias(name) for name in ("weight", "marks"))
    representatives = memberships.groupBy("is_src", "class").agg(
        F.min("node").alias("node"), *sums
    )
    return nodes, materialize(
        representatives.join(labels, ["node", "is_src"]).drop("node")
    )


def _class_distances(labels: DataFrame, hub_paths: DataFrame) -> DataFrame:
    """Materialize ``(src_class, weight, marks, dst_class, hops)`` for every pair of classes connected via hubs."""
    src_cols = ["src_class", "weight", "marks"]
    sources = labels.filter("is_src").selectExpr(
        "class AS src_class", "weight", "marks", "hub AS src", "hops AS before"
    )
    targets = labels.filter("NOT is_src").selectExpr(
        "hub AS dst", "class AS dst_class", "hops"
    )
    to_hubs = skew_aware_join(sources, hub_paths, "src", "inner").groupBy(
        *src_cols, "dst"
    )
    to_hubs = materialize(to_hubs.agg(F.expr("min(before + hops) AS before")))
    class_pairs = skew_aware_join(
        to_hubs, targets, "dst", "inner", part_of=labels
    ).groupBy(*src_cols, "dst_class")
    return materialize(class_pairs.agg(F.expr("min(before + hops) AS hops")))
