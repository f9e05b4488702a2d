"""Map business terms to technical keywords by mining the catalog's names and comments.

A column named ``supplier_id`` with the comment 供应商 is one co-occurrence of 供应 and ``supplier``.
Aggregating co-occurrences across the catalog produces a glossary without manual curation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.catalog.rendering import summary
from tierhouse.functions.text import search_terms
from tierhouse.operators.joins import skew_aware_join
from tierhouse.operators.reports import top_n
from tierhouse.runtime import materialize, temporary_stages
from tierhouse.sources.model import Model
from tierhouse.sources.warehouse import Warehouse

KEYWORDS_PER_TERM = 3
MIN_SHARED_ENTRIES = 2

GLOSSARY = Model(
    "meta_term_glossary",
    "业务术语对应的技术关键词",
    {
        "term": "业务术语",
        "keyword": "技术关键词",
        "rank": "关键词在该术语下的名次",
        "shared_entries": "两者同时出现的条目数",
        "term_entries": "描述含该术语的条目数",
        "keyword_entries": "名称含该关键词的条目数",
        "strength": "关联强度",
    },
    partition_by=None,
    order_by=["term"],
)


def mine_glossary(
    catalog: DataFrame,
    keywords_per_term: int = KEYWORDS_PER_TERM,
    min_cooccurrences: int = MIN_SHARED_ENTRIES,
) -> DataFrame:
    """Return the top keywords per term, ranked from 1 by strength, with ties broken by ascending keyword.

    An entry is a table or a column. Terms come from its description and keywords from its name.
    A pair's ``strength`` is the Dice coefficient of the sets of entries containing each. Most entries
    are duplicates, so they are grouped and counted before tokenization.
    """
    column_entries = F.expr(
        "transform(columns, one -> struct(one.name AS name, one.comment AS about))"
    )
    table_entry = F.array(
        F.struct(F.col("table_name").alias("name"), summary().alias("about"))
    )
    entry_counts = (
        catalog.select(
            F.inline(F.concat(table_entry, F.coalesce(column_entries, F.array())))
        )
        .groupBy("name", "about")
        .count()
    )
    terms, keywords = (
        F.array_distinct(search_terms(F.col(text_col)))
        for text_col in ("about", "name")
    )
    entries = materialize(
        entry_counts.select(terms.alias("terms"), keywords.alias("keywords"), "count")
    )

    def count_entries_by(*token_cols: str, count_col: str) -> DataFrame:
        exploded = entries
        for token_col in token_cols:
            exploded = exploded.withColumn(token_col, F.explode(f"{token_col}s"))
        return exploded.groupBy(*token_cols).agg(F.sum("count").alias(count_col))

    pairs = count_entries_by("term", "keyword", count_col="shared_entries")
    pairs = pair_stats = materialize(
        pairs.filter(f"term != keyword AND shared_entries >= {min_cooccurrences}")
    )
    for token_col in ("term", "keyword"):
        pair_stats = skew_aware_join(
            pair_stats,
            materialize(count_entries_by(token_col, count_col=f"{token_col}_entries")),
            token_col,
            keys_from=pairs,
        )
    scored = pair_stats.withColumn(
        "strength", F.expr("2 * shared_entries / (term_entries + keyword_entries)")
    )
    return top_n(
        scored, [F.desc("strength"), "keyword"], keywords_per_term, per=["term"]
    ).select(*GLOSSARY.comments)


def rebuild_glossary(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Rebuild the glossary from the catalog, overwrite the stored table and read it back."""
    with temporary_stages():
        warehouse.replace(GLOSSARY, mine_glossary(catalog))
    return warehouse.read(GLOSSARY.name)
