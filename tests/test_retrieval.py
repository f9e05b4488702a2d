"""Tests for embedding, indexing and search, validated against brute-force results and held-out labels."""

import json
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    get_query_plan,
    reopen_warehouse,
    rows,
    run_sql,
    make_workspace_files,
)
from tierhouse.plans.metadata.catalog import load_catalog
from tierhouse.plans.metadata.sql import SEARCH_TEXTS
from tierhouse.plans.search import context, sql, vectors
from tierhouse.retrieval.context import expand_lineage
from tierhouse.retrieval.embedding import embed_texts
from tierhouse.retrieval.index import build_ivf_index, load_index, save_index
from tierhouse.retrieval.knowledge import KNOWLEDGE_BASE, rebuild_knowledge_base
from tierhouse.retrieval.wording import search_by_text
from tierhouse.sources.workspace import REQUESTS, TABLE_VECTORS

grid_points = st.lists(
    st.tuples(*[st.sampled_from([0.0, 0.1, 1000.0])] * 3), min_size=1, max_size=30
)


class TestEmbedding:
    def embed(self, spark, texts, **options):
        df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
        return [
            row.embedding
            for row in embed_texts(df, "text", **options).orderBy("id").collect()
        ]

    def test_returns_null_for_blank_text_and_unit_vector_otherwise(self, spark):
        embeddings = self.embed(
            spark,
            [
                None,
                "",
                " \t\r\n",
                "a",
                "?",
                "\N{NO-BREAK SPACE}",
                "📦",
                "订",
                "word " * 50_000,
            ],
        )
        assert embeddings[:3] == [None] * 3
        assert [len(vector) for vector in embeddings[3:]] == [768] * 6
        assert np.linalg.norm(embeddings[3:], axis=1) == pytest.approx(1, abs=1e-5)

    def test_embedding_is_deterministic_and_uses_full_text(self, spark):
        long_text = "订单 order " * 20_000
        baseline, changed_suffix, reordered_suffix, duplicate = self.embed(
            spark, [long_text + suffix for suffix in ("发货", "收货", "货发", "发货")]
        )
        assert baseline == duplicate == self.embed(spark, [long_text + "发货"])[0]
        assert changed_suffix != baseline != reordered_suffix

    @pytest.mark.parametrize("separator", [" ", ""])
    def test_near_duplicates_are_much_closer_than_unrelated_texts(
        self, spark, separator
    ):
        rng = random.Random(0)
        letters = (
            "abcdefghij"
            if separator
            else [chr(0x4E00 + offset) for offset in range(500)]
        )
        texts = [
            ["".join(rng.choices(letters, k=3)) for _ in range(100)] for _ in range(20)
        ]
        near_duplicates = [words[:95] + texts[0][:5] for words in texts]
        embeddings = np.array(
            self.embed(
                spark, [separator.join(words) for words in texts + near_duplicates]
            )
        )
        duplicate_dist, unrelated_dist = (
            np.linalg.norm(embeddings[1:20] - other, axis=1).mean()
            for other in (embeddings[21:], embeddings[:19])
        )
        assert duplicate_dist < unrelated_dist / 2

    def test_custom_encoder_must_match_dimension(self, spark):
        def encoder(texts):
            return np.array([[len(text), 1.0] for text in texts])

        assert self.embed(spark, ["abc", " ", None], dim=2, encoder=encoder) == [
            [3.0, 1.0],
            None,
            None,
        ]
        with pytest.raises(PySparkException, match="length 3"):
            self.embed(spark, ["abc"], dim=3, encoder=encoder)

    def test_returns_one_row_per_document(self, spark, awkward_dir):
        dimensions = [
            row[1]
            for row in rows(
                vectors.embed_documents(spark, awkward_dir).drop("embedding")
            )
        ]
        assert dimensions == [None] * 3 + [768] * 11


class TestIndex:
    @pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "awkward_dir"])
    def test_vectors_are_stored_unchanged_and_assigned_to_nearest_centroid(
        self, spark, warehouse, request, tables
    ):
        data_dir = request.getfixturevalue(tables)
        vectors.ivf_index_build(spark, data_dir, warehouse.location)
        index = load_index(reopen_warehouse(warehouse), vectors.TABLE_INDEX)
        assert_same_rows(
            index.vectors.select(*TABLE_VECTORS.comments),
            TABLE_VECTORS.read(spark, data_dir),
        )
        indexed_rows = index.vectors.collect()
        assert len(index.centres) <= min(
            128, len({tuple(row.embedding) for row in indexed_rows})
        )
        for row in indexed_rows:
            distances = np.linalg.norm(index.centres - row.embedding, axis=1)
            assert (row.list_id, row.centre_distance) == (
                distances.argmin(),
                pytest.approx(distances.min()),
            )

    def test_trained_centroids_have_lower_cost_than_random_centroids(
        self, spark, medium_dir
    ):
        points = np.array(
            pq.read_table(f"{medium_dir}/meta_vector.parquet")["embedding"].to_pylist()
        )
        random_centroids = np.random.default_rng(0).choice(
            np.unique(points, axis=0), 128, replace=False
        )

        def compute_cost(**options):
            index = build_ivf_index(TABLE_VECTORS.read(spark, medium_dir), **options)
            return index.vectors.selectExpr(
                "avg(centre_distance * centre_distance)"
            ).first()[0]

        assert compute_cost() < 0.7 * compute_cost(centroids=random_centroids)

    @pytest.mark.parametrize(("rare", "expected"), [(300, 128), (60, 61)])
    def test_centroid_seeding_includes_rare_vectors_among_duplicates(
        self, spark, rare, expected
    ):
        df = spark.range(50_000).selectExpr(
            "id", f"array(float(least(id, {rare})), 1F) AS embedding"
        )
        index = build_ivf_index(df)
        assert (
            len(index.centres)
            == index.vectors.select("list_id").distinct().count()
            == expected
        )

    def test_repeated_search_reuses_saved_index(
        self, spark, warehouse, medium_dir, monkeypatch
    ):
        expected = rows(vectors.ivf_table_search(spark, medium_dir, warehouse.location))
        monkeypatch.delattr(vectors, "build_ivf_index")
        assert (
            rows(vectors.ivf_table_search(spark, medium_dir, warehouse.location))
            == expected
        )
        assert "PartitionFilters: [list_id" in get_query_plan(
            vectors.entity_table_search(spark, medium_dir, warehouse.location)
        )

    def test_load_index_raises_after_failed_rebuild(
        self, spark, warehouse, awkward_dir
    ):
        index = build_ivf_index(TABLE_VECTORS.read(spark, awkward_dir), nlist=2)
        save_index(warehouse, "meta_index", index)
        failing = type(index)(
            index.centres + 1,
            index.vectors.filter("assert_true(id < 0, 'made-up failure') IS NULL"),
        )
        with pytest.raises(PySparkException, match="made-up"):
            save_index(warehouse, "meta_index", failing)
        with pytest.raises(LookupError):
            load_index(warehouse, "meta_index")


class TestSearch:
    def test_ten_probes_reach_90_percent_recall_with_exact_distances(
        self, spark, medium_dir
    ):
        exact_hits = {
            (request, hit): distance
            for request, _, hit, _, distance in run_sql(medium_dir, sql.NEAREST_TABLES)[
                1
            ]
        }
        ivf_hits = {
            (row.request_id, row.vector_id): row.distance
            for row in vectors.ivf_table_search(spark, medium_dir).collect()
        }
        common_keys = exact_hits.keys() & ivf_hits.keys()
        assert len(common_keys) >= 0.9 * len(exact_hits)
        assert [ivf_hits[key] for key in common_keys] == pytest.approx(
            [exact_hits[key] for key in common_keys]
        )

    def test_empty_tables_return_empty_results(self, spark, empty_dir):
        for job in (
            vectors.ivf_index_build,
            vectors.ivf_table_search,
            vectors.entity_table_search,
            vectors.embed_documents,
        ):
            assert job(spark, empty_dir).collect() == []
        for job in (context.knowledge_index_rebuild, context.text_table_search):
            assert job(spark, empty_dir).collect() == []
        assert rows(vectors.ivf_recall_curve(spark, empty_dir)) == [
            (n, 0, 0, None, None) for n in vectors.EVALUATED_PROBE_COUNTS
        ]

    def test_text_only_search_finds_tables_for_held_out_entities(
        self, spark, medium_dir
    ):
        catalog = load_catalog(spark, medium_dir)
        requests = REQUESTS.read(spark, medium_dir)
        summaries = dict(
            rows(catalog.selectExpr("table_name", "coalesce(logic_summary, '')"))
        )
        relevant_tables = {
            request: {
                name
                for name, summary in summaries.items()
                if any(entity in summary for entity in entities)
            }
            for request, entities in rows(
                requests.filter("entities IS NOT NULL").select(
                    "request_id", "entities.entity"
                )
            )
        }
        hits = search_by_text(
            catalog,
            requests.selectExpr("request_id", "request_text", "array('') AS terms"),
        )
        matched = {
            row.request_id
            for row in hits.collect()
            if row.table_name in relevant_tables.get(row.request_id, ())
        }
        answerable = [request for request, names in relevant_tables.items() if names]
        assert len(matched) >= 0.85 * len(answerable) > 10


def test_lineage_expansion_respects_max_hops(spark):
    tables = spark.createDataFrame(
        [("a", ["b", "gone"]), ("b", ["c"]), ("c", [])],
        "table_name string, reads array<string>",
    )
    hits = spark.sql(
        "SELECT 1 AS request_id, 'a' AS table_name, 'search' AS reason, 0 AS hops"
    )
    assert rows(expand_lineage(hits, tables, max_hops=1)) == [
        (1, "a", "search", 0),
        (1, "b", "lineage", 1),
    ]


class TestKnowledgeBase:
    def test_every_table_is_indexed_unless_its_text_is_too_long(
        self, spark, medium_dir
    ):
        sizes = {
            name: len(text.encode())
            for name, text in run_sql(medium_dir, SEARCH_TEXTS)[1]
        }
        result = context.knowledge_index_rebuild(spark, medium_dir).collect()
        assert {row.table_name: (row.text_bytes, row.indexed) for row in result} == {
            n: (s, s <= 65_535) for n, s in sizes.items()
        }
        indexed_rows = [row for row in result if row.indexed]
        assert len({row.id for row in indexed_rows}) == len(indexed_rows)
        assert all(
            row.dimension == 768 and 0 <= row.list_id < 128 for row in indexed_rows
        )

    def test_rebuild_overwrites_index_and_reports_skipped_entries(
        self, spark, warehouse
    ):
        rebuild_knowledge_base(
            warehouse,
            make_workspace_files(
                spark, {"metadata/a.json": {f"old_{n}": {} for n in range(5)}}
            ),
        )
        orders = {"logic_summary": "采购订单"}
        oversized = {"logic_summary": "长" * 22_000}
        files = {
            "metadata/a.json": {
                "orders": orders,
                "shipments": {"logic_summary": "发货"},
                "huge": oversized,
            },
            "metadata/b.json": "{",
        }
        result = rebuild_knowledge_base(warehouse, make_workspace_files(spark, files))
        assert rows(result.filter("NOT indexed").drop("text_bytes")) == [
            ("huge", False, None, None, None)
        ]
        assert rows(
            load_index(warehouse, KNOWLEDGE_BASE).vectors.select("table_name")
        ) == [("orders",), ("shipments",)]
        assert rows(warehouse.read(f"{KNOWLEDGE_BASE}_skipped").select("path")) == [
            ("huge",),
            ("metadata/b.json",),
        ]
        top_hit = context.find_tables(spark, warehouse.location, "订单", k=1).first()
        assert json.loads(top_hit.metadata_json) == {"orders": orders}


def test_vectors_are_sent_to_python_in_size_limited_arrow_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    points = spark.range(3000, numPartitions=1).selectExpr(
        "id", "array_repeat(float(id), 768) AS embedding"
    )
    indexed_df = build_ivf_index(points, centroids=np.zeros((1, 768))).vectors
    first_row_per_batch = indexed_df.mapInArrow(
        lambda batches: (batch[:1] for batch in batches), indexed_df.schema
    )
    assert len(first_row_per_batch.collect()) == 3
