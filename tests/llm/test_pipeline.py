"""Test the pipeline end to end on a synthetic corpus with one test case for each stage."""

import hashlib
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows
from tierhouse.runtime import materialize, get_shared_dir

COLUMNS = "doc_id bigint, text string, lang string"
BENCHMARK_ITEM = generate_text(99, 25)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 2000), "xx") for doc_id in range(100, 110)]
DIRTY_DOCS = [
    (120, "12 + 34 = 46", "xx"),
    (121, CLEAN_DOCS[0][1].replace(" ", ""), "xx"),
    (122, CLEAN_DOCS[1][1].upper() + " more", None),
    (123, f"{generate_text(1, 50)} {BENCHMARK_ITEM} {generate_text(2, 50)}", "xx"),
    CLEAN_DOCS[2],
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, CLEAN_DOCS + DIRTY_DOCS, COLUMNS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    documents(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_rerun_resumes_from_incomplete_stage(
    spark, source, tmp_path
):
    files_before = set(Path(get_shared_dir(spark)).rglob("part-*"))
    encoded_df = corpus_pipeline.run(spark, source, str(tmp_path))
    assert set(Path(get_shared_dir(spark)).rglob("part-*")) <= files_before
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, _ in CLEAN_DOCS
    ]
    assert rows(encoded_df.select("doc_id", "decoded_sha256")) == expected
    remaining_dirty_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}/0").filter("doc_id >= 120")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [
        sorted(row.doc_id for row in stage_df.collect())
        for stage_df in remaining_dirty_dfs
    ] == [[121, 122, 123], [122, 123], [123], [], []]

    (tmp_path / "byte_bpe/0/_SUCCESS").unlink()
    assert rows(corpus_pipeline.run(spark, source, str(tmp_path))) == rows(encoded_df)
    assert [path.parent.name for path in tmp_path.glob("*/1")] == ["byte_bpe"]


@pytest.mark.parametrize(
    ("given", "left"), [(EDGE_CASE_ROWS, 8), ([], 0)], ids=["odd rows", "no rows"]
)
def test_all_stages_except_the_last_preserve_schema(spark, source, given, left):
    docs = documents(spark, [(*row, "xx") for row in given], COLUMNS)
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, source))
    assert docs.count() == left


def test_removes_large_groups_across_partitions_with_shuffle_joins(
    spark, source, without_broadcasts
):
    """Exact duplicates, near-duplicates and benchmark-contaminated texts each make up almost a third of the rows."""
    dirty_texts = [generate_text(1, 60)] * 1500 + [
        f"{generate_text(2, 20)} " * 200 + f"tail{n}" for n in range(1500)
    ]
    dirty_texts += [
        f"{generate_text(n, 40)} {BENCHMARK_ITEM}" for n in range(2000, 3500)
    ]
    texts = [generate_text(n, 60) for n in range(200, 400)] + dirty_texts
    docs = materialize(
        documents(
            spark, [(n, text, "xx") for n, text in enumerate(texts)], COLUMNS
        ).repartition(23)
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, source))
    remaining_ids = [doc_id for (doc_id,) in rows(docs.select("doc_id"))]
    assert (
        remaining_ids[:202] == [*range(201), 1700]
        and all(1700 < doc_id < 3200 for doc_id in remaining_ids[202:])
        and len(remaining_ids) < 210
    )
