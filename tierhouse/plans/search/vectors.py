"""Jobs that embed text and build and search the table vector index.

Given a ``location``, the searches use the IVF index stored there and read only the inverted lists they probe.
Rerun ``ivf_index_build`` after the vectors change.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.retrieval import search
from tierhouse.retrieval.embedding import Encoder, embed_texts
from tierhouse.retrieval.index import IvfIndex, build_ivf_index, load_index, save_index
from tierhouse.sources.warehouse import Warehouse
from tierhouse.sources.workspace import DOCUMENTS, REQUESTS, TABLE_VECTORS

__all__ = [
    "embed_documents",
    "entity_table_search",
    "exact_table_search",
    "ivf_index_build",
    "ivf_recall_curve",
    "ivf_table_search",
]

TABLE_INDEX = "meta_table_index"
EVALUATED_PROBE_COUNTS = (1, 2, 5, 10, 20, 128)

_HIT_COLUMNS = ("request_id", "hit_rank", "id AS vector_id", "table_name", "distance")


def _load_or_build_table_index(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> IvfIndex:
    """Load the index at ``location``, building and saving it if missing. With no location, build it without saving."""
    if location is None:
        return build_ivf_index(TABLE_VECTORS.read(spark, source_dir))
    warehouse = Warehouse(spark, location)
    try:
        return load_index(warehouse, TABLE_INDEX)
    except LookupError:
        return save_index(
            warehouse, TABLE_INDEX, _load_or_build_table_index(spark, source_dir)
        )


def _read_request_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return REQUESTS.read(spark, source_dir).select("request_id", "embedding")


def embed_documents(
    spark: SparkSession, source_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Embed each document's full text as one vector; blank documents get a null embedding."""
    embedded = embed_texts(
        DOCUMENTS.read_spread(spark, source_dir), "text", encoder=encoder
    )
    return embedded.select(
        "doc_id", F.array_size("embedding").alias("dimension"), "embedding"
    )


def ivf_index_build(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Train centroids on the table vectors and store each vector in its nearest centroid's inverted list."""
    index = save_index(
        Warehouse(spark, location),
        TABLE_INDEX,
        _load_or_build_table_index(spark, source_dir),
    )
    return index.vectors.select("id", "table_name", "list_id", "centre_distance")


def exact_table_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five nearest table vectors per request using exact k-NN search."""
    hits = search.knn_search(
        TABLE_VECTORS.read(spark, source_dir), _read_request_vectors(spark, source_dir)
    )
    return hits.selectExpr(*_HIT_COLUMNS)


def ivf_table_search(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Return the five approximate nearest table vectors per request, probing ten inverted lists."""
    hits = search.ivf_search(
        _load_or_build_table_index(spark, source_dir, location),
        _read_request_vectors(spark, source_dir),
    )
    return hits.selectExpr(*_HIT_COLUMNS)


def entity_table_search(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Search the index for each request's business entities and return the deduplicated tables."""
    return search.multi_entity_search(
        _load_or_build_table_index(spark, source_dir, location),
        REQUESTS.read(spark, source_dir),
    )


def ivf_recall_curve(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Measure recall and the fraction of vectors scanned at each probe count, for tuning that setting."""
    index = _load_or_build_table_index(spark, source_dir, location)
    return search.recall_curve(
        index, _read_request_vectors(spark, source_dir), EVALUATED_PROBE_COUNTS
    )
