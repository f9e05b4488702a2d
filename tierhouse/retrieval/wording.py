"""Match requests to catalog tables by text similarity, embedding both with the same encoder."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.catalog.rendering import render_search_text, summary
from tierhouse.functions.general import size_or_zero
from tierhouse.functions.text import remove_empty_strings
from tierhouse.functions.vectors import as_matrix, as_vectors
from tierhouse.operators.reports import top_n
from tierhouse.retrieval.embedding import DIMENSION, Encoder, embed_texts
from tierhouse.retrieval.search import HITS_PER_REQUEST, knn_search

# Weight of a table's heading (name and purpose) relative to its full text.
HEADING_WEIGHT = 3.0
_CONJUNCTION = r"和|与|以及|、|\sand\s"


def embed_tables(
    catalog: DataFrame, encoder: Encoder | None = None, dim: int = DIMENSION
) -> DataFrame:
    """Return ``(id, table_name, embedding)`` for each catalog table.

    Most of a table's text is a column list shared with many other tables, whereas a request names a
    subject. The normalized embedding is therefore weighted toward the heading (table name and purpose).
    """

    @F.arrow_udf("array<float>")
    def combine_embeddings(
        heading_embeddings: pa.Array, text_embeddings: pa.Array
    ) -> pa.Array:
        weighted_sum = HEADING_WEIGHT * as_matrix(heading_embeddings) + as_matrix(
            text_embeddings
        )
        norms = np.linalg.norm(weighted_sum, axis=1, keepdims=True)
        return as_vectors(weighted_sum / np.where(norms > 0, norms, 1))

    name_words = F.array_join(
        F.array_distinct(F.split("table_name", r"[_\-0-9]+")), " "
    )
    texts = (
        render_search_text(catalog)
        .select(
            "table_name",
            "search_text",
            F.concat_ws(" ", name_words, summary()).alias("heading"),
        )
        .repartition(catalog.sparkSession.sparkContext.defaultParallelism, "table_name")
    )
    headings_df = embed_texts(texts, "heading", dim, encoder).withColumnRenamed(
        "embedding", "of_heading"
    )
    return embed_texts(headings_df, "search_text", dim, encoder).select(
        F.xxhash64("table_name").alias("id"),
        "table_name",
        combine_embeddings(F.coalesce("of_heading", "embedding"), "embedding").alias(
            "embedding"
        ),
    )


def embed_requests(
    requests: DataFrame, encoder: Encoder | None = None, dim: int = DIMENSION
) -> DataFrame:
    """Add an ``embedding`` to ``(request_id, request_text, terms)`` rows and embed their terms as ``entities``.

    Terms inferred from the request text get an embedding but a null name, since they may include unrelated words.
    """
    explicit_flags = requests.selectExpr("request_id", "size(terms) > 0 AS is_stated")
    terms = embed_texts(_extract_terms(requests), "entity", dim, encoder).join(
        explicit_flags, "request_id"
    )
    terms = terms.withColumn("entity", F.when(F.col("is_stated"), F.col("entity")))
    sorted_terms = F.array_sort(
        F.collect_list(
            F.struct("entity_no", F.struct("entity", "embedding").alias("item"))
        )
    )
    entities = terms.groupBy("request_id").agg(sorted_terms["item"].alias("entities"))
    return embed_texts(requests.drop("terms"), "request_text", dim, encoder).join(
        entities, "request_id", "left"
    )


def search_by_text(
    catalog: DataFrame,
    requests: DataFrame,
    k: int = HITS_PER_REQUEST,
    encoder: Encoder | None = None,
    dim: int = DIMENSION,
) -> DataFrame:
    """Return the top ``k`` catalog tables for each ``(request_id, request_text, terms)`` row.

    Terms are searched separately and their results merged round-robin, so that no single subject
    dominates. The selected hits are then ranked by distance.
    """
    queries = embed_texts(_extract_terms(requests), "entity", dim, encoder)
    candidates = (
        knn_search(embed_tables(catalog, encoder, dim), queries, k)
        .groupBy("request_id", "table_name")
        .agg(
            F.min("hit_rank").alias("turn"),
            F.min(F.struct("distance", "entity")).alias("best"),
        )
        .selectExpr(
            "request_id",
            "table_name",
            "turn",
            "best.distance",
            "best.entity AS matched_wording",
        )
    )
    selected_df = top_n(
        candidates, ["turn", "distance", "table_name"], k, per=["request_id"]
    )
    ranked_df = top_n(
        selected_df, ["distance", "table_name"], k, per=["request_id"], rank="hit_rank"
    )
    return ranked_df.select(
        "request_id", "hit_rank", "table_name", "distance", "matched_wording"
    )


def _extract_terms(requests: DataFrame) -> DataFrame:
    """Explode each request's distinct terms, falling back to splitting its text on conjunctions."""
    explicit_terms = remove_empty_strings("terms")
    terms = F.when(size_or_zero(explicit_terms) > 0, explicit_terms).otherwise(
        F.split("request_text", _CONJUNCTION)
    )
    return requests.select(
        "request_id", F.posexplode(F.array_distinct(terms)).alias("entity_no", "entity")
    )
