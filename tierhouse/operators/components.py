"""Find the connected components of a ``(src, dst)`` edge table in few iterations, even for high-diameter graphs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.joins import join_dimension, skew_aware_join
from tierhouse.runtime import materialize, release_stages, row_count


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)``, ignoring edge direction. A component's id is its smallest node."""
    return assign_component_ids(nodes, find_connected_components(edges))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return materialized ``(node, label)`` rows for nodes with an edge to another node. Connected nodes share a label.

    Each iteration contracts every node into a nearby node and rewrites the edges between the contracted
    nodes. A star collapses in a single iteration.
    """
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    active_edges = materialize(symmetric_edges.filter("src != dst"))
    mappings = []
    while row_count(active_edges) or not mappings:
        mapping = _merge_with_neighbours(active_edges, seed=len(mappings))
        cross_edges = with_endpoint_attribute(active_edges, mapping, "label").filter(
            "src_label != dst_label"
        )
        contracted_edges = materialize(
            cross_edges.selectExpr("src_label AS src", "dst_label AS dst").distinct()
        )
        release_stages(active_edges)
        active_edges = contracted_edges
        mappings = [*mappings, mapping]
    release_stages(active_edges)
    # Compose the mappings starting from the last (smallest), so the full node set is joined only once.
    return reduce(_compose_labels, reversed(mappings))


def assign_component_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``component`` and its ``size`` from ``(node, label)`` rows. An unlabelled node uses its own id as its label."""
    labelled_nodes = join_dimension(nodes, labels, "node", ["label"], row_key="node")
    labelled_nodes = materialize(
        labelled_nodes.withColumn("label", F.coalesce("label", "node"))
    )
    release_stages(labels)
    components = materialize(
        labelled_nodes.groupBy("label").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
    )
    return skew_aware_join(labelled_nodes, components, "label", row_key="node").drop(
        "label"
    )


def with_endpoint_attribute(
    edges: DataFrame, nodes: DataFrame, column: str
) -> DataFrame:
    """Join a node attribute onto edges as ``src_<column>`` and ``dst_<column>``. ``nodes`` must be unique on ``node``."""
    enriched_edges = join_dimension(
        edges, nodes, {"src": "node"}, {f"src_{column}": column}
    )
    return join_dimension(
        enriched_edges,
        nodes,
        {"dst": "node"},
        {f"dst_{column}": column},
        keys_from=edges,
    )


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two label mappings. The join is salted because a hub's neighbours share a label, skewing the key."""
    relabelled = join_dimension(
        earlier, later, {"label": "node"}, {"next": "label"}, row_key="node"
    )
    composed = materialize(
        relabelled.selectExpr("node", "coalesce(next, label) AS label")
    )
    release_stages(later, earlier)
    return composed


def _merge_with_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its parent (its lowest-ranked neighbour), or with its grandparent if that ranks lower."""
    ranked_neighbour = F.struct(
        F.xxhash64("dst", F.lit(seed)).alias("rank"), F.col("dst").alias("node")
    )
    parents = materialize(
        edges.groupBy("src").agg(F.min(ranked_neighbour).alias("pick"))
    )
    parent_pointers = parents.withColumn("via", F.col("pick.node"))
    with_grandparents = join_dimension(
        parent_pointers, parents, {"via": "src"}, {"next_pick": "pick"}, row_key="src"
    )
    labels = materialize(
        with_grandparents.selectExpr(
            "src AS node", "least(pick, next_pick).node AS label"
        )
    )
    release_stages(parents)
    return labels
