"""Build duplicate groups from edges between distinct fingerprints. Each group is identified by its canonical document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.components import find_connected_components
from tierhouse.operators.joins import skew_aware_join
from tierhouse.runtime import materialize, temporary_stages


def aggregate_nodes(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key``, with the row count as ``rows`` and the minimum locator (null ids last) in ``first``."""
    first_locator = F.min(F.struct(F.col("locator.doc_id").isNull(), "locator")).alias(
        "first"
    )
    return df.groupBy(key).agg(first_locator, F.count("*").alias("rows"), *aggregates)


def find_duplicate_groups(nodes: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Materialize ``(key, keeper, rows)`` for nodes in components with multiple rows. Edges reference ``node`` ids."""
    with temporary_stages() as retain:
        projected = nodes.select("node", key, "first", "rows")
        labelled = skew_aware_join(
            projected, find_connected_components(edges), "node", row_key="node"
        )
        members = labelled.filter("label IS NOT NULL OR rows > 1").withColumn(
            "label", F.coalesce("label", "node")
        )
        members = materialize(members.drop("node"))
        components = members.groupBy("label").agg(
            F.min("first")["locator"].alias("keeper"), F.sum("rows").alias("rows")
        )
        groups = skew_aware_join(
            members.select(key, "label"), materialize(components), "label", row_key=key
        )
        return retain(materialize(groups.drop("label")))


def with_groups(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Add ``doc_id``, ``component_id``, ``component_size`` and ``kept``. Ungrouped rows become singleton components."""
    canonical_locator = F.coalesce("keeper", "locator")
    group_cols = {
        "doc_id": F.col("locator.doc_id"),
        "component_id": canonical_locator["doc_id"],
        "component_size": F.coalesce("rows", F.lit(1)),
        "kept": F.col("locator") == canonical_locator,
    }
    return (
        skew_aware_join(df, groups, key).withColumns(group_cols).drop("keeper", "rows")
    )
