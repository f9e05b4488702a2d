"""The searchable knowledge base of catalog tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.catalog.records import find_invalid_files, read_catalog
from tierhouse.catalog.rendering import render_search_text
from tierhouse.catalog.store import as_document, store_problems
from tierhouse.retrieval.embedding import DIMENSION, Encoder, embed_texts
from tierhouse.retrieval.index import build_ivf_index, load_index, save_index
from tierhouse.retrieval.search import HITS_PER_REQUEST, ivf_search
from tierhouse.runtime import materialize, run_concurrently
from tierhouse.sources.warehouse import Warehouse

KNOWLEDGE_BASE = "meta_knowledge"
MAX_TEXT_BYTES = 65_535


def rebuild_knowledge_base(
    warehouse: Warehouse,
    files: DataFrame,
    encoder: Encoder | None = None,
    dim: int = DIMENSION,
) -> DataFrame:
    """Overwrite the stored table texts, records and vectors, and return each table's indexing status.

    Texts over ``MAX_TEXT_BYTES`` are skipped rather than truncated. They are recorded, along with any
    invalid files, in the ``meta_knowledge_skipped`` table.
    """
    texts = materialize(
        render_search_text(read_catalog(files)).select(
            F.monotonically_increasing_id().alias("id"),
            F.col("table_name").alias("table_name", metadata={"comment": "表名"}),
            F.col("search_text").alias("text", metadata={"comment": "检索文本"}),
            as_document(F.col("table_name"), F.col("record")).alias(
                "metadata_json", metadata={"comment": "元数据文档"}
            ),
            F.octet_length("search_text").alias("text_bytes"),
        )
    )
    within_limit = F.col("text_bytes") <= MAX_TEXT_BYTES
    oversized_df = texts.filter(~within_limit).select(
        "table_name", F.lit(f"the text is longer than {MAX_TEXT_BYTES} bytes")
    )

    def index_texts() -> DataFrame:
        valid_df = (
            texts.filter(within_limit)
            .drop("text_bytes")
            .repartition(warehouse.spark.sparkContext.defaultParallelism, "id")
        )
        vectors = materialize(embed_texts(valid_df, "text", dim, encoder))
        return save_index(warehouse, KNOWLEDGE_BASE, build_ivf_index(vectors)).vectors

    write_skipped = partial(
        store_problems,
        warehouse,
        find_invalid_files(files).union(oversized_df),
        f"{KNOWLEDGE_BASE}_skipped",
    )
    stored_vectors, _ = run_concurrently(warehouse.spark, [index_texts, write_skipped])
    indexed_df = stored_vectors.select(
        "table_name", "id", F.array_size("embedding").alias("dimension"), "list_id"
    )
    return texts.select("table_name", "text_bytes", within_limit.alias("indexed")).join(
        indexed_df, "table_name", "left"
    )


def search_knowledge_base(
    warehouse: Warehouse,
    requests: DataFrame,
    k: int = HITS_PER_REQUEST,
    encoder: Encoder | None = None,
    dim: int = DIMENSION,
) -> DataFrame:
    """Return the records nearest to each ``request_text``. The encoder must match the one used for indexing."""
    queries = embed_texts(
        requests.select("request_id", "request_text"), "request_text", dim, encoder
    )
    hits = ivf_search(
        load_index(warehouse, KNOWLEDGE_BASE), queries.drop("request_text"), k
    )
    return hits.select(
        "request_id", "hit_rank", "table_name", "distance", "metadata_json"
    )
