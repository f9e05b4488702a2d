"""Test exact and near-duplicate detection against brute-force reference implementations."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_column
from tests.support import assert_matches_sql, sort_rows, rows
from tierhouse.llm import jobs, sql
from tierhouse.llm.exact_dedup import (
    build_digest_index,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tierhouse.llm.near_dedup import (
    find_similar_pairs,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tierhouse.llm.perfect_hash import as_digests, build_perfect_hash
from tierhouse.runtime import create_local_df


@given(st.integers(0, 3000))
@settings(deadline=None, max_examples=30)
def test_perfect_hash_is_minimal_and_compact(count):
    # The digests differ only in their last 64-bit word, so a hash that ignored it would always collide.
    digests = as_digests(b"".join(bytes(24) + i.to_bytes(8) for i in range(count)))
    perfect_hash = build_perfect_hash(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(count))
    assert len(perfect_hash.bits) <= 16 + count / 2
    assert np.all(perfect_hash.slots(as_digests(random.randbytes(3200))) < count)


class TestExactCopies:
    @pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
    def test_job_matches_reference_sql(self, spark, request, tables):
        folder = request.getfixturevalue(tables)
        assert_matches_sql(
            jobs.exact_copies(spark, folder), folder, sql.EXACT_DUPLICATE_GROUPS
        )

    def test_deduplicates_edge_case_rows_and_preserves_columns(self, odd_docs):
        groups = {}
        for row in sorted(
            EDGE_CASE_ROWS,
            key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0),
        ):
            groups.setdefault(re.sub("[ \t-\r]", "", row[1] or ""), []).append(row)
        expected = [
            (row[0], group[0][0], len(group), row == group[0])
            for group in groups.values()
            for row in group
        ]
        assert rows(
            mark_exact_duplicates(odd_docs).drop("digest", "locator")
        ) == sort_rows(expected)
        deduplicated_df = drop_exact_duplicates(odd_docs)
        assert deduplicated_df.dtypes == odd_docs.dtypes
        assert rows(deduplicated_df.select("doc_id", "text", "kept")) == sort_rows(
            (*group[0], "extra") for group in groups.values()
        )

    def test_incremental_dedup_verifies_index_matches_against_historical_text(
        self, spark, tmp_path
    ):
        build_digest_index(
            documents(spark, [(1, "old"), (2, "edited"), (3, "removed")])
        ).write.parquet(f"{tmp_path}/i")
        history_df = documents(spark, [(1, "old"), (2, "edited since")])
        batch_df = documents(
            spark,
            [
                (10, "o l d"),
                (11, "new"),
                (12, "n e w"),
                (13, "edited"),
                (14, "removed"),
            ],
        )
        marked_df = mark_exact_duplicates(
            batch_df, history_df, spark.read.parquet(f"{tmp_path}/i")
        )
        assert rows(marked_df.select("doc_id", "keep_id", "kept")) == [
            (10, 1, False),
            (11, 12, False),
            (12, 12, True),
            (13, 13, True),
            (14, 14, True),
        ]


def fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int) -> list[int]:
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(labels)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return labels


class TestNearCopies:
    def test_job_matches_all_pairs_comparison(self, spark, small_dir):
        ids, texts = zip(*read_column(small_dir, "documents", "text").items())
        fingerprints = list(map(fingerprint, texts))
        labels = reference_components(fingerprints, 2)
        expected = [
            (doc_id, f"{simhash:016x}", ids[labels.index(label)])
            for doc_id, simhash, label in zip(ids, fingerprints, labels)
        ]
        assert (
            rows(
                jobs.near_copies(spark, small_dir).select(
                    "doc_id", "fingerprint", "component_id"
                )
            )
            == expected
        )

    def test_keeps_one_edge_case_row_per_component_and_preserves_columns(
        self, odd_docs
    ):
        sorted_rows = sorted(
            EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0] or 0)
        )
        labels = reference_components([fingerprint(text) for _, text in sorted_rows], 2)
        expected = [
            (row[0], sorted_rows[labels.index(label)][0], labels.count(label))
            for row, label in zip(sorted_rows, labels)
        ]
        assert rows(
            cluster_near_duplicates(odd_docs).select(
                "doc_id", "component_id", "component_size"
            )
        ) == sort_rows(expected)
        deduplicated_df = drop_near_duplicates(odd_docs)
        assert deduplicated_df.dtypes == odd_docs.dtypes
        assert rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
            sorted_rows[labels.index(label)] for label in set(labels)
        )

    def test_clusters_near_duplicates_transitively(self, spark):
        texts = [" ".join(map(str, range(shift, shift + 300))) for shift in range(120)]
        fingerprints = list(map(fingerprint, texts))
        assert (
            len(set(reference_components(fingerprints, 6))) == 1
            and (fingerprints[0] ^ fingerprints[-1]).bit_count() > 6
        )
        clustered_df = cluster_near_duplicates(
            documents(spark, list(enumerate(texts))), max_distance=6
        )
        assert rows(
            clustered_df.select("component_id", "component_size").distinct()
        ) == [(0, 120)]

    @pytest.mark.parametrize(
        ("distance", "max_bucket"), [(2, 1000), (2, 8), (3, 40), (0, 1000)]
    )
    def test_finds_each_similar_pair_once_regardless_of_bucket_splits(
        self, spark, distance, max_bucket
    ):
        rng = random.Random(1)
        varying_bits = [0, 20, 21, 41, 42, 62, 63, *rng.sample(range(64), 5)]
        values = {
            sum(1 << bit for bit in set(rng.sample(varying_bits, rng.randrange(6))))
            for _ in range(400)
        }
        signed_values = sorted(value - (value >> 63 << 64) for value in values)
        expected = [
            (a, b)
            for a, b in combinations(signed_values, 2)
            if ((a ^ b) % 2**64).bit_count() <= distance
        ]
        fingerprints_df = create_local_df(
            spark, [(value,) for value in signed_values], "fingerprint bigint"
        )
        assert (
            rows(find_similar_pairs(fingerprints_df, distance, max_bucket)) == expected
        )

    def test_empty_input_returns_no_rows(self, no_docs):
        assert rows(drop_near_duplicates(no_docs)) == []
