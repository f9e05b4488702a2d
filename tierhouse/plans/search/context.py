"""Jobs that retrieve the catalog tables relevant to report requests."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans.metadata.catalog import load_catalog, load_outline
from tierhouse.retrieval import context, knowledge, wording
from tierhouse.retrieval.embedding import Encoder
from tierhouse.retrieval.search import HITS_PER_REQUEST
from tierhouse.sources.warehouse import Warehouse
from tierhouse.sources.workspace import REQUESTS, TABLE_VECTORS, read_workspace

__all__ = [
    "find_tables",
    "knowledge_index_rebuild",
    "request_context",
    "request_context_by_group",
    "text_table_search",
]


def knowledge_index_rebuild(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Rebuild the searchable knowledge base from a workspace's catalog."""
    return knowledge.rebuild_knowledge_base(
        Warehouse(spark, location), read_workspace(spark, source_dir), encoder
    )


def find_tables(
    spark: SparkSession, location: str, text: str, k: int = HITS_PER_REQUEST
) -> DataFrame:
    """Search a warehouse's stored knowledge base for the ``k`` tables most similar to ``text``."""
    request = spark.createDataFrame(
        [(1, text)], "request_id bigint, request_text string"
    )
    return knowledge.search_knowledge_base(Warehouse(spark, location), request, k).drop(
        "request_id"
    )


def text_table_search(
    spark: SparkSession, source_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Return the top five catalog tables per request by text similarity; no stored vectors are needed."""
    requests = REQUESTS.read(spark, source_dir).selectExpr(
        "request_id", "request_text", "entities.entity AS terms"
    )
    return wording.search_by_text(
        load_catalog(spark, source_dir), requests, encoder=encoder
    )


def _read_search_inputs(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        load_outline(spark, source_dir),
        TABLE_VECTORS.read(spark, source_dir),
        REQUESTS.read(spark, source_dir),
    )


def request_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each request's vector hits and their sibling and base tables, classified by table type."""
    return context.retrieve_context(*_read_search_inputs(spark, source_dir)).drop(
        "hops"
    )


def request_context_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each request's vector hits, expanded by business group and then by upstream lineage."""
    return context.retrieve_group_context(*_read_search_inputs(spark, source_dir))
