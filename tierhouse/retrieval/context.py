"""Expand search hits with the sibling and upstream tables a model needs.

Hits are rows of ``(request_id, table_name, reason, hops)``. Tables are deduplicated per request,
keeping the first applicable reason in ``HIT_REASONS``.
"""

from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse import conventions as rules
from tierhouse.catalog.lineage import read_edges, within_catalog
from tierhouse.functions.text import starts_with_any
from tierhouse.operators.graph import nearest_seeds
from tierhouse.operators.joins import skew_aware_join
from tierhouse.retrieval.search import HITS_PER_ENTITY, entity_queries, knn_search
from tierhouse.runtime import materialize, run_concurrently

HIT_REASONS = ("search", "sibling", "lineage")


def search_hits(
    catalog: DataFrame,
    vectors: DataFrame,
    requests: DataFrame,
    k: int = HITS_PER_ENTITY,
) -> tuple[DataFrame, DataFrame]:
    """Find the catalog tables among the exact ``k`` nearest neighbours of each request entity.

    Returns the hits and the full catalog projected to the columns needed to expand them.
    """

    def search() -> DataFrame:
        neighbours = knn_search(
            vectors.select("id", "table_name", "embedding"), entity_queries(requests), k
        )
        return materialize(neighbours.select("request_id", "table_name").distinct())

    metadata = catalog.select(
        "table_name",
        "layer",
        "group_id",
        "base_table",
        "reads",
        "is_source",
        "is_landed",
    )
    candidates, tables = run_concurrently(
        requests.sparkSession, [search, partial(materialize, metadata)]
    )
    hits = candidates.join(tables, "table_name", "left_semi")
    return (
        hits.selectExpr("request_id", "table_name", "'search' AS reason", "0 AS hops"),
        tables,
    )


def expand_siblings(
    hits: DataFrame, tables: DataFrame, by: Literal["prefix", "group"] = "prefix"
) -> DataFrame:
    """Add tables that share a name ``prefix`` or business ``group`` with a source-table hit.

    A prefix is the first four underscore-separated segments of a name, or all of a three-segment name.
    Sibling keys are deduplicated per request before the join, so hits that share a key don't cause fan-out.
    """
    name = F.col("table_name")
    if by == "prefix":
        candidates = tables.filter(
            starts_with_any(name, *rules.SOURCE_PREFIXES)
            & (F.size(F.split(name, "_")) >= 3)
        )
        sibling_key = F.substring_index(name, "_", 4)
        join_keys = F.array_distinct(
            F.array(F.substring_index(name, "_", 3), sibling_key)
        )
    elif by == "group":
        candidates = tables.filter(
            (F.col("layer") == rules.LANDED_LAYER)
            & (F.col("group_id") != rules.DEFAULT_GROUP_ID)
        )
        sibling_key = F.col("group_id")
        join_keys = F.array("group_id")
    else:
        raise ValueError(f"siblings are found by 'prefix' or 'group', not by {by!r}")
    hit_keys = materialize(
        hits.join(candidates, "table_name")
        .select("request_id", sibling_key.alias("family"))
        .distinct()
    )
    siblings = skew_aware_join(
        candidates.select("table_name", F.explode(join_keys).alias("family")),
        hit_keys,
        "family",
        "inner",
    )
    return _merge_hits(
        hits,
        siblings.selectExpr(
            "request_id", "table_name", "'sibling' AS reason", "0 AS hops"
        ),
    )


def expand_base_tables(hits: DataFrame, tables: DataFrame) -> DataFrame:
    """Add the base table of each wide table and report among the hits, if it exists in the catalog."""
    derived_tables = tables.filter(
        F.col("layer").isin(*rules.WIDE_LAYERS, *rules.REPORT_LAYERS)
    )
    edges = within_catalog(
        derived_tables.selectExpr("table_name", "base_table AS dst"), tables
    )
    base_hits = hits.join(edges, "table_name")
    return _merge_hits(
        hits,
        base_hits.selectExpr(
            "request_id", "dst AS table_name", "'lineage' AS reason", "1 AS hops"
        ),
    )


def expand_lineage(
    hits: DataFrame, tables: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Add all catalog tables upstream of the hits, limited to ``max_hops`` hops if given."""
    hits = materialize(hits)
    seeds = hits.selectExpr("request_id", "table_name AS node")
    upstream = nearest_seeds(
        seeds, within_catalog(read_edges(tables), tables), per=["request_id"]
    )
    if max_hops is not None:
        upstream = upstream.filter(F.col("hops") <= max_hops)
    return _merge_hits(
        hits,
        upstream.selectExpr(
            "request_id", "node AS table_name", "'lineage' AS reason", "hops"
        ),
    )


def classify_hits(hits: DataFrame, tables: DataFrame) -> DataFrame:
    """Flag each hit as a documented source table, an ingested ODS table or a wide table. Flags may overlap."""
    flags = tables.select("table_name", "is_source", F.col("is_landed").alias("is_ods"))
    is_wide = starts_with_any(F.col("table_name"), *rules.WIDE_PREFIXES)
    return hits.join(flags, "table_name").select(
        *hits.columns, "is_source", "is_ods", is_wide.alias("is_wide")
    )


def retrieve_context(
    catalog: DataFrame,
    vectors: DataFrame,
    requests: DataFrame,
    k: int = HITS_PER_ENTITY,
) -> DataFrame:
    """Retrieve and classify each request's vector hits, their siblings by name prefix and their base tables."""
    hits, tables = search_hits(catalog, vectors, requests, k)
    return classify_hits(
        expand_base_tables(expand_siblings(hits, tables), tables), tables
    )


def retrieve_group_context(
    catalog: DataFrame,
    vectors: DataFrame,
    requests: DataFrame,
    k: int = HITS_PER_ENTITY,
) -> DataFrame:
    """Retrieve each request's vector hits, expanded by business group and then by upstream lineage."""
    hits, tables = search_hits(catalog, vectors, requests, k)
    return expand_lineage(expand_siblings(hits, tables, by="group"), tables)


def _merge_hits(hits: DataFrame, new_hits: DataFrame) -> DataFrame:
    precedence = F.array_position(F.lit(list(HIT_REASONS)), F.col("reason")).alias(
        "precedence"
    )
    best_hit = F.min(F.struct(precedence, "hops", "reason")).alias("best")
    merged = (
        hits.unionByName(new_hits).groupBy("request_id", "table_name").agg(best_hit)
    )
    return merged.select("request_id", "table_name", "best.reason", "best.hops")
