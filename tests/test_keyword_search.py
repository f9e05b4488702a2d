"""Tests for glossary mining, BM25 and rank fusion, using catalogs small enough to verify by hand."""

import json
import math

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    get_query_plan,
    rows,
    count_shuffled_rows,
    stages_run,
    make_workspace_files,
)
from tierhouse.catalog.glossary import mine_glossary
from tierhouse.catalog.records import read_catalog
from tierhouse.functions.text import search_terms
from tierhouse.plans.search import keywords as jobs
from tierhouse.retrieval.keywords import (
    expand_terms,
    keyword_search,
    rebuild_keyword_index,
)
from tierhouse.runtime import create_local_df


def record(summary: str | None, **columns: str | None) -> dict:
    return {
        "logic_summary": summary,
        "columns": [{"name": name, "comment": text} for name, text in columns.items()],
    }


def test_text_is_tokenized_into_ascii_words_and_chinese_bigrams(spark):
    texts = create_local_df(
        spark,
        [("Po_order2ID 供应商,表éK ｘ单a据\n",), ("12 _",), (None,)],
        "text string",
    )
    assert [
        terms for (terms,) in texts.select(search_terms(F.col("text"))).collect()
    ] == [
        ["po", "order", "id", "供应", "应商", "表", "单", "a", "据"],
        [],
        None,
    ]


def test_glossary_ranks_keywords_by_cooccurrence(spark):
    tables = {
        "user": record(
            "用户", user_id="用户 用户", user_name="用户名", id="ID", memo=None
        ),
        "log": record(None, user_id="用户", id="id", b_a_d_c="备注", a_b_c_d="备注"),
    }
    assert rows(
        mine_glossary(
            read_catalog(make_workspace_files(spark, {"metadata/ods/a.json": tables}))
        )
    ) == [
        ("备注", "a", 1, 2, 2, 2, 1.0),
        ("备注", "b", 2, 2, 2, 2, 1.0),
        ("备注", "c", 3, 2, 2, 2, 1.0),
        ("用户", "id", 2, 2, 4, 4, 0.5),
        ("用户", "user", 1, 4, 4, 4, 1.0),
    ]


def test_scores_match_reference_bm25_including_common_terms(
    spark, warehouse, without_broadcasts
):
    texts = {
        f"t{n:04}": ["common"] * (1 + n % 3)
        + ["rare"] * (n % 500 == 0)
        + ["pad"] * (n % 7)
        for n in range(3000)
    }
    texts["wordless"] = []
    mean_length = sum(map(len, texts.values())) / len(texts)
    doc_freq = {
        term: sum(term in words for words in texts.values())
        for term in ("common", "rare")
    }

    def bm25(term: str, words: list[str]) -> float:
        idf = math.log(1 + (len(texts) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        return (
            idf
            * 2.2
            * words.count(term)
            / (words.count(term) + 0.3 + 0.9 * len(words) / mean_length)
        )

    documents = [(name, " ".join(words)) for name, words in texts.items()]
    index = rebuild_keyword_index(
        warehouse,
        create_local_df(spark, documents, "table_name string, search_text string"),
    )
    entries = [("稀有", "rare", 0.25), ("少见", "rare", 0.5), ("稀有", "common", 0.9)]
    glossary = create_local_df(
        spark, entries, "term string, keyword string, strength double"
    )
    terms = expand_terms(
        create_local_df(spark, [("稀有 少见 Common common",), (None,)], "text string"),
        glossary,
    )
    assert rows(terms.drop("text")) == [
        ("common", 1, False),
        ("rare", 0.5, True),
        ("少见", 1, False),
        ("稀有", 1, False),
    ]

    scores = {
        name: bm25("common", words) + 0.5 * bm25("rare", words)
        for name, words in texts.items()
    }
    top_tables = sorted(scores, key=lambda name: (-round(scores[name], 6), name))[:20]
    hits = keyword_search(index, terms, k=20)
    assert rows(hits.select("hit_rank", "table_name", "score")) == [
        (rank, name, pytest.approx(scores[name]))
        for rank, name in enumerate(top_tables, start=1)
    ]
    assert "In(term, [common,rare," in get_query_plan(hits)


def test_chinese_terms_match_latin_names_and_index_is_reused_until_rebuilt(
    spark, warehouse, tmp_path
):
    def write_sources(name: str, tables: dict) -> str:
        vectors = [
            ("gone", [0.0]),
            ("bills", [1.0]),
            ("bills", [2.0]),
            ("vendor", [3.0]),
        ]
        requests = [
            {
                "request_id": 1,
                "request_text": "厂商",
                "embedding": None,
                "entities": None,
            },
            {
                "request_id": 2,
                "request_text": "厂商",
                "embedding": [0.0],
                "entities": [],
            },
            {
                "request_id": 3,
                "request_text": "",
                "entities": [{"entity": "bills", "embedding": [0.0]}, None],
            },
        ]
        inputs = {
            "meta_file": [
                {"path": "metadata/ods/a.json", "content": json.dumps(tables)}
            ],
            "meta_vector": [
                {"id": n, "table_name": table, "embedding": vec}
                for n, (table, vec) in enumerate(vectors)
            ],
            "report_request": requests,
        }
        return awkward.write_tables(tmp_path / name, inputs)

    tables = {
        "bills": record("", vendor="厂商"),
        "deals": record("", vendor="厂商"),
        "vendor": record(""),
    }
    hits = jobs.hybrid_table_search(
        spark, write_sources("first", tables), warehouse.location
    )
    assert rows(hits.drop("keyword_score")) == [
        (1, "bills", 1, None, 1 / 61, 1),
        (1, "deals", 2, None, 1 / 62, 2),
        (1, "vendor", 3, None, 1 / 63, 3),
        (3, "bills", 1, 2, 1 / 61 + 1 / 62, 1),
        (3, "vendor", None, 4, 1 / 64, 2),
    ]
    assert (1, "vendor", 0.8) in rows(
        warehouse.read(jobs.REQUEST_TERMS.name).select("request_id", "term", "weight")
    )
    # Text search returns all three tables for each of the three requests.
    assert rows(warehouse.read(jobs.SEARCH_OVERLAP.name)) == [(9, 5, 5 / 9)]

    updated_dir = write_sources("second", {"makers": record("厂商")})
    assert rows(
        jobs.hybrid_table_search(spark, updated_dir, warehouse.location)
    ) == rows(hits)
    jobs.keyword_index_rebuild(spark, updated_dir, warehouse.location)
    assert rows(
        jobs.find_tables_by_keyword(spark, warehouse.location, "厂商").select(
            "table_name"
        )
    ) == [("makers",)]


def test_scoring_tasks_scale_with_matches_and_only_top_k_are_shuffled(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "tierhouse.retrieval.keywords.MATCHES_PER_TASK", 5000, raising=False
    )
    index = spark.range(2000).selectExpr(
        "'common' AS term", "string(id) AS table_name", "double(id) AS impact"
    )
    terms = create_local_df(
        spark,
        [(str(n), "common", 1.0) for n in range(50)],
        "text string, term string, weight double",
    )
    with stages_run(spark) as stages:
        hits = rows(keyword_search(index, terms, k=2).select("hit_rank", "table_name"))
    assert hits == [(1, "1999")] * 50 + [(2, "1998")] * 50
    assert (
        count_shuffled_rows(stages) < 5000
        and max(stage.numTasks() for stage in stages) >= 20
    )
