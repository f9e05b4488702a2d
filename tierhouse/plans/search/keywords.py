"""Jobs for searching the catalog by business term: glossary, keyword index and hybrid search."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierhouse.catalog.glossary import GLOSSARY, rebuild_glossary
from tierhouse.catalog.rendering import render_search_text
from tierhouse.operators.joins import skew_aware_join
from tierhouse.plans.metadata.catalog import load_catalog
from tierhouse.plans.search.context import text_table_search
from tierhouse.retrieval.hybrid import (
    hybrid_search,
    build_request_queries,
    measure_hit_overlap,
)
from tierhouse.retrieval.keywords import (
    KEYWORD_INDEX,
    expand_terms,
    keyword_search,
    rebuild_keyword_index,
)
from tierhouse.retrieval.search import HITS_PER_ENTITY
from tierhouse.runtime import (
    create_local_df,
    materialize,
    run_concurrently,
    temporary_stages,
)
from tierhouse.sources.model import Model
from tierhouse.sources.warehouse import Warehouse
from tierhouse.sources.workspace import REQUESTS, TABLE_VECTORS

__all__ = [
    "catalog_term_glossary",
    "find_tables_by_keyword",
    "hybrid_table_search",
    "keyword_index_rebuild",
]

REQUEST_TERMS = Model(
    "meta_request_term",
    "每个需求扩展后的检索词",
    {
        "request_id": "需求ID",
        "text": "检索的原文",
        "term": "检索词",
        "weight": "权重",
        "is_added": "是否由术语表补充",
    },
    partition_by=None,
    order_by=["request_id"],
)
SEARCH_OVERLAP = Model(
    "meta_search_overlap",
    "混合检索对文本向量检索结果的覆盖",
    {
        "baseline_hits": "文本向量检索的命中数",
        "shared_hits": "混合检索也找到的命中数",
        "share": "覆盖比例",
    },
    partition_by=None,
    order_by=(),
)


def catalog_term_glossary(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Build a glossary mapping business terms to technical keywords, and store it for later searches."""
    return rebuild_glossary(Warehouse(spark, location), load_catalog(spark, source_dir))


def keyword_index_rebuild(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the glossary and the keyword index from a single catalog read, and return the index."""
    warehouse = Warehouse(spark, location)
    with temporary_stages():
        rendered = render_search_text(load_catalog(spark, source_dir))
        catalog = materialize(
            rendered.select(
                "table_name", "logic_summary", "description", "columns", "search_text"
            )
        )
        tasks = [
            partial(rebuild, warehouse, catalog)
            for rebuild in (rebuild_keyword_index, rebuild_glossary)
        ]
        return run_concurrently(spark, tasks)[0]


def find_tables_by_keyword(
    spark: SparkSession, location: str, text: str, k: int = HITS_PER_ENTITY
) -> DataFrame:
    """Search a warehouse's stored keyword index for ``text``, using the stored glossary for query expansion."""
    warehouse = Warehouse(spark, location)
    terms = expand_terms(
        create_local_df(spark, [(text,)], "text string"), warehouse.read(GLOSSARY.name)
    )
    return keyword_search(
        warehouse.read(KEYWORD_INDEX.name), materialize(terms), k
    ).drop("text")


def hybrid_table_search(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Retrieve each request's tables by keyword and vector search, and fuse the two rankings.

    Expanded query terms are written to ``meta_request_term``. The catalog is read only if the glossary,
    index or overlap table is missing, or if ``rebuild`` is set. Each rebuild also runs the text search as a
    baseline and writes the fraction of its hits that hybrid search also returns to ``meta_search_overlap``.
    """
    warehouse = Warehouse(spark, location)
    queries = build_request_queries(REQUESTS.read(spark, source_dir))
    rebuild = rebuild or not all(
        warehouse.is_loaded(model.name)
        for model in (GLOSSARY, KEYWORD_INDEX, SEARCH_OVERLAP)
    )

    def search() -> DataFrame:
        if rebuild:
            keyword_index_rebuild(spark, source_dir, warehouse.location)
        terms = materialize(expand_terms(queries, warehouse.read(GLOSSARY.name)))
        query_texts = queries.select("request_id", "text").distinct()
        warehouse.replace(
            REQUEST_TERMS, skew_aware_join(query_texts, terms, "text", "inner")
        )
        index = warehouse.read(KEYWORD_INDEX.name)
        vectors = TABLE_VECTORS.read(spark, source_dir)
        return materialize(hybrid_search(queries, terms, index, vectors))

    with temporary_stages() as retain:
        if not rebuild:
            return retain(search())
        hits, baseline = run_concurrently(
            spark, [search, lambda: materialize(text_table_search(spark, source_dir))]
        )
        warehouse.replace(SEARCH_OVERLAP, measure_hit_overlap(hits, baseline))
        return retain(hits)
