"""Test Merkle manifests against a plain Python reference that builds each tree level by level."""

import hashlib

from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import sort_rows, rows
from tierhouse.llm import jobs, merkle
from tierhouse.llm.merkle import (
    build_manifest,
    compute_root_from_proof,
    sibling_digests,
    verify_documents,
)

COLUMNS = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(leaves: list[str]) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each leaf's proof path, as its left and right siblings at every level."""
    level, paths, height = leaves, [[] for _ in leaves], 0
    while len(level) > 1:
        for leaf_index, path in enumerate(paths):
            i = leaf_index >> height
            path.append((level[i // 2 * 2 : i], level[i + 1 : i // 2 * 2 + 2]))
        level, height = [
            digest(*level[i : i + 2]) for i in range(0, len(level), 2)
        ], height + 1
    return level[0], paths


def reference_manifest(records: list[tuple]) -> list[tuple]:
    """Return the expected ``(row, subroot, root, path)`` for every row."""
    languages = sorted(
        {row[2] for row in records},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_records = sorted(
        records, key=lambda row: (row[0] is not None, row[0] or 0, leaf_hash(row))
    )
    groups = [[row for row in sorted_records if row[2] == lang] for lang in languages]
    trees = [build_merkle_tree([leaf_hash(row) for row in group]) for group in groups]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in trees])
    return [
        (row, subroot, root, path + subroot_path)
        for group, (subroot, paths), subroot_path in zip(groups, trees, subroot_paths)
        for row, path in zip(group, paths)
    ]


def sibling_hashes(path: list[tuple]) -> list[str]:
    return [sibling for left, right in path for sibling in left + right]


def assert_is_manifest_of(manifest, records: list[tuple]) -> None:
    proof_columns = sibling_digests(F.col("proof")), compute_root_from_proof(
        F.col("leaf"), F.col("proof")
    )
    actual_df = manifest.select("doc_id", "leaf", "subroot", "root", *proof_columns)
    assert rows(actual_df) == sort_rows(
        (row[0], leaf_hash(row), subroot, root, sibling_hashes(path), root)
        for row, subroot, root, path in reference_manifest(records)
    )


def test_manifest_matches_reference_across_tree_sizes_blocks_and_salted_joins(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(merkle, "_UNSALTED_DISTANCE", 1)
    sizes = {f"l{size}": size for size in (*range(1, 19), 31, 32, 33, 257, 600)}
    records = [
        (size * 1000 - n * 7, "web", lang, n, f"text {n}")
        for lang, size in sizes.items()
        for n in range(size)
    ]
    assert_is_manifest_of(
        build_manifest(documents(spark, records, COLUMNS), block_levels=3), records
    )


def test_manifest_handles_nulls_duplicates_and_long_texts(spark):
    languages = [None, "", "+", "top", "～", "😀", "a"]
    records = [
        (doc_id, None, languages[len(text or "") % 7], doc_id, text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    records += [(None, None, None, None, None)] * 40
    assert_is_manifest_of(build_manifest(documents(spark, records, COLUMNS)), records)


def test_single_leaf_is_the_root_and_empty_input_returns_no_rows(spark):
    row = (1, "web", "en", 2, "hi")
    assert rows(build_manifest(documents(spark, [row], COLUMNS))) == [
        (1, *[digest("1:13:web2:en1:22:hi")] * 3, b"")
    ]
    empty_df = documents(spark, [], COLUMNS)
    assert rows(verify_documents(empty_df, build_manifest(empty_df))) == []


def test_reports_only_changed_missing_and_unlisted_documents(spark, tmp_path):
    def write_corpus(name: str, texts: list[tuple]) -> str:
        records = [(doc_id, "web", "en", 0, text) for doc_id, text in texts]
        documents(spark, records, COLUMNS).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        return f"{tmp_path}/{name}"

    original_dir = write_corpus(
        "before",
        [
            (1, "a"),
            (2, "b"),
            (3, "c"),
            (4, "d"),
            (4, "e"),
            (5, None),
            (None, "f"),
            (None, "g"),
        ],
    )
    unchanged = [(1, "a"), (1, "a"), (4, "d"), (None, "f")]
    tampered_dir = write_corpus(
        "after", [*unchanged, (2, "B"), (4, "E"), (5, ""), (None, "G"), (6, "h")]
    )
    jobs.corpus_manifest(spark, original_dir).write.parquet(f"{tmp_path}/manifest")
    assert (
        rows(jobs.manifest_violations(spark, original_dir, f"{tmp_path}/manifest"))
        == []
    )
    violations = jobs.manifest_violations(spark, tampered_dir, f"{tmp_path}/manifest")
    assert rows(violations.selectExpr("doc_id", "status", "folded_root != root")) == [
        (None, "missing", None),
        (None, "unlisted", None),
        (2, "changed", True),
        (3, "missing", None),
        (4, "changed", True),
        (5, "changed", True),
        (6, "unlisted", None),
    ]


def test_manifest_rebuilt_after_tampering_fails_against_trusted_root(spark, tmp_path):
    def write_corpus_and_manifest(name: str, last_text: str) -> tuple[str, str]:
        source_dir = str(tmp_path / name)
        manifest_dir = str(tmp_path / f"{name}-manifest")
        docs = [
            (doc_id, text, "en", "web", len(text))
            for doc_id, text in enumerate(["one", "two", last_text])
        ]
        spark.createDataFrame(docs, jobs.DOCUMENTS.ddl).write.parquet(
            f"{source_dir}/documents.parquet"
        )
        jobs.corpus_manifest(spark, source_dir).write.parquet(manifest_dir)
        return source_dir, manifest_dir

    original = write_corpus_and_manifest("honest", "three")
    tampered = write_corpus_and_manifest("forged", "seven")
    trusted_root = spark.read.parquet(original[1]).first().root
    assert jobs.manifest_violations(spark, *original, trusted_root.upper()).count() == 0
    assert jobs.manifest_violations(spark, *tampered).count() == 0
    assert jobs.manifest_violations(spark, *tampered, trusted_root).count() == 3
