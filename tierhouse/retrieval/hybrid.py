"""Hybrid table search combining keyword and vector retrieval.

Vector search finds semantic matches, while keyword search finds exact terms in names and comments.
Their scores are not comparable, so the results are combined with reciprocal rank fusion (RRF).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.numeric import ratio
from tierhouse.operators.joins import skew_aware_join
from tierhouse.retrieval.keywords import keyword_search
from tierhouse.retrieval.search import HITS_PER_ENTITY, knn_search
from tierhouse.runtime import materialize

# RRF smoothing constant. Larger values favour tables found by both searches over a top rank in just one.
RRF_RANK_CONSTANT = 60


def build_request_queries(requests: DataFrame) -> DataFrame:
    """Return one ``(request_id, entity_no, text, embedding)`` row per entity.

    If ``entities`` is null, fall back to the request's own text and embedding.
    """
    fallback = F.array(F.struct(F.col("request_text").alias("entity"), "embedding"))
    exploded = requests.select(
        "request_id", F.posexplode(F.coalesce("entities", fallback))
    )
    return exploded.selectExpr(
        "request_id", "pos AS entity_no", "col.entity AS text", "col.embedding"
    )


def hybrid_search(
    queries: DataFrame,
    terms: DataFrame,
    index: DataFrame,
    vectors: DataFrame,
    k: int = HITS_PER_ENTITY,
) -> DataFrame:
    """Fuse each query's top ``k`` keyword and vector hits into one row per request and indexed table.

    ``terms`` holds the weighted terms of the query texts. ``keyword_score``, ``keyword_rank`` and
    ``vector_rank`` are the table's best values across the request's queries, or null if that search missed it.
    Vectors are ranked before tables no longer in the index are filtered out. ``fused_rank`` orders each
    request's tables by RRF score, breaking ties by ascending table name.
    """
    key_cols = ["request_id", "table_name"]
    hits_by_text = materialize(keyword_search(index, terms, k))
    indexed_tables = index.select("table_name").distinct()
    keyword_hits = skew_aware_join(
        queries.select("request_id", "text"), hits_by_text, "text", "inner"
    )
    neighbours = materialize(
        knn_search(
            vectors.select("id", "table_name", "embedding"), queries.drop("text"), k
        )
    )
    vector_hits = skew_aware_join(
        neighbours, materialize(indexed_tables), "table_name", "left_semi"
    )
    hits = keyword_hits.selectExpr(
        *key_cols, "score AS keyword_score", "hit_rank AS keyword_rank"
    ).unionByName(
        vector_hits.selectExpr(*key_cols, "hit_rank AS vector_rank"),
        allowMissingColumns=True,
    )
    rank_cols = "keyword_rank", "vector_rank"
    rank_window = Window.partitionBy("request_id").orderBy(
        F.desc("fused_score"), "table_name"
    )
    return (
        hits.groupBy(*key_cols)
        .agg(
            F.max("keyword_score").alias("keyword_score"),
            *(F.min(rank).alias(rank) for rank in rank_cols)
        )
        .withColumn(
            "fused_score",
            sum(
                F.coalesce(1 / (RRF_RANK_CONSTANT + F.col(rank)), F.lit(0.0))
                for rank in rank_cols
            ),
        )
        .withColumn("fused_rank", F.row_number().over(rank_window))
    )


def measure_hit_overlap(hits: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return one row with the count and fraction of baseline ``(request_id, table_name)`` pairs also in ``hits``."""
    key_cols = ["request_id", "table_name"]
    joined = baseline.select(*key_cols).join(
        hits.selectExpr(*key_cols, "true AS is_found"), key_cols, "left"
    )
    counts = joined.agg(
        F.count("*").alias("baseline_hits"), F.count("is_found").alias("shared_hits")
    )
    return counts.withColumn(
        "share", ratio(F.col("shared_hits"), F.col("baseline_hits"))
    )
