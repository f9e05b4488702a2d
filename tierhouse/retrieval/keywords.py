"""BM25 keyword search over a stored inverted index, with glossary-based query expansion.

Each posting stores the precomputed BM25 score for its term and table, so a search is one join and one sum.
Common terms do not become hot keys: range partitioning splits long posting lists evenly, and query terms
are either broadcast or joined to the postings on a salted key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.general import size_or_zero, prevent_inlining
from tierhouse.functions.text import search_terms
from tierhouse.operators.joins import skew_aware_join
from tierhouse.operators.reports import top_n
from tierhouse.operators.skipping import prune_by_keys
from tierhouse.runtime import (
    get_stage_metric,
    fits_broadcast,
    materialize,
    row_count,
    temporary_stages,
)
from tierhouse.sources.model import Model
from tierhouse.sources.warehouse import Warehouse

# BM25 parameters k1 (term frequency saturation) and b (document length normalization).
SATURATION, LENGTH_EFFECT = 1.2, 0.75
# Round scores before ranking so that floating-point summation order does not affect the result.
SCORE_DECIMALS = 6
# Texts and postings expand far beyond their file size, so task counts are based on the volume to aggregate.
TEXT_BYTES_PER_TASK = 2 * 2**20
MATCHES_PER_TASK = 500_000

KEYWORD_INDEX = Model(
    "meta_keyword_index",
    "检索文本的倒排索引",
    {
        "term": "检索词",
        "table_name": "表名",
        "frequency": "词频",
        "impact": "该词对该表的BM25得分",
    },
    partition_by=None,
    order_by=["term", "table_name"],
)


def rebuild_keyword_index(warehouse: Warehouse, texts: DataFrame) -> DataFrame:
    """Rebuild the stored index from ``(table_name, search_text)`` rows and return the saved table."""
    with temporary_stages():
        texts = materialize(texts.select("table_name", "search_text"))
        term_freqs = (
            texts.repartition(
                get_stage_metric(texts, "bytes") // TEXT_BYTES_PER_TASK + 1,
                "table_name",
            )
            .select(
                "table_name",
                prevent_inlining(search_terms(F.col("search_text"))).alias("terms"),
            )
            .select("table_name", size_or_zero("terms").alias("length"), "terms")
            .select("table_name", "length", F.explode("terms").alias("term"))
            .groupBy("table_name", "length", "term")
            .agg(F.count("*").alias("frequency"))
        )
        term_freqs, num_docs = materialize(
            term_freqs, terms="coalesce(sum(frequency), 1)"
        ), row_count(texts)
        doc_freqs = materialize(
            term_freqs.groupBy("term").agg(F.count("*").alias("holders"))
        )
        idf = F.log(1 + (num_docs - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
        relative_length = F.col("length") * (
            num_docs / get_stage_metric(term_freqs, "terms")
        )
        length_norm = SATURATION * (1 - LENGTH_EFFECT + LENGTH_EFFECT * relative_length)
        impact = (
            idf
            * (SATURATION + 1)
            * F.col("frequency")
            / (F.col("frequency") + length_norm)
        )
        postings = skew_aware_join(
            term_freqs, doc_freqs, "term", row_key="table_name"
        ).withColumn("impact", impact)
        postings = postings.select(*KEYWORD_INDEX.comments).repartitionByRange(
            *KEYWORD_INDEX.order_by
        )
        warehouse.replace(KEYWORD_INDEX, postings)
    return warehouse.read(KEYWORD_INDEX.name)


def expand_terms(queries: DataFrame, glossary: DataFrame) -> DataFrame:
    """Expand each distinct query ``text`` with glossary keywords, returning ``(text, term, weight, is_added)``.

    Original terms have weight 1. An added keyword is weighted by its highest strength with any original term.
    """
    query_terms = (
        queries.select("text")
        .distinct()
        .withColumn("term", F.explode(F.array_distinct(search_terms(F.col("text")))))
    )
    added_terms = skew_aware_join(
        query_terms, glossary.select("term", "keyword", "strength"), "term", "inner"
    )
    weighted_df = query_terms.selectExpr("*", "1D AS weight", "false AS is_added")
    weighted_df = weighted_df.union(
        added_terms.selectExpr("text", "keyword", "strength", "true")
    )
    return weighted_df.groupBy("text", "term").agg(
        F.max("weight").alias("weight"), F.min("is_added").alias("is_added")
    )


def keyword_search(index: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` tables per query text as ``(text, table_name, score, hit_rank)`` rows.

    ``terms`` holds ``(text, term, weight)`` rows. Ties are broken by ascending table name, and tables with
    no matching term are excluded. A search for few terms reads only the parts of a stored index that
    contain them. Each score is fully aggregated in one task, which emits only its top results. The task
    count scales with the number of matches to keep task size bounded.
    """
    postings = prune_by_keys(
        index.select("term", "table_name", "impact"), terms, "term"
    )
    match_count = (
        postings.groupBy("term")
        .count()
        .join(terms.select("term"), "term")
        .agg(F.sum("count"))
        .first()[0]
    )
    num_partitions = (match_count or 0) // MATCHES_PER_TASK + 1
    if fits_broadcast(terms):
        matches = postings.repartition(num_partitions, "table_name").join(
            F.broadcast(terms), "term"
        )
    else:
        matches = skew_aware_join(
            postings, terms, "term", "inner", row_key="table_name"
        )
        matches = matches.repartition(num_partitions, "text", "table_name")
    scores = matches.groupBy("text", "table_name").agg(
        F.sum(F.col("weight") * F.col("impact")).alias("score")
    )
    sort_order = [F.round("score", SCORE_DECIMALS).desc(), "table_name"]
    return top_n(scores, sort_order, k, per=["text"], rank="hit_rank")
