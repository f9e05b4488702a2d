"""Test MinHash clusters against exact pairwise Jaccard similarity of shingle sets. All texts are synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_column
from tests.support import sort_rows, rows
from tierhouse.llm import jobs, minhash_dedup
from tierhouse.llm.minhash import MinHash
from tierhouse.llm.minhash_dedup import (
    drop_minhash_duplicates,
    cluster_minhash_duplicates,
)

MINHASH_CONFIG = MinHash(shingle_words=3, min_percent=85)


def shingle_set(text: str | None) -> set[tuple]:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))}


def reference_groups(records: list[tuple]) -> list[tuple]:
    """Return ``(row, n_shingles, first row of its component)`` for each row. The input must be sorted by rank."""
    shingle_sets, roots = [shingle_set(text) for _, text in records], list(
        range(len(records))
    )
    for a, b in combinations(range(len(records)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b]) if roots[a] != roots[b] else 0
        if overlap and 100 * overlap >= 85 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [
        (row, len(shingles), records[root])
        for row, shingles, root in zip(records, shingle_sets, roots)
    ]


def assert_groups_match_reference(clustered_df, records: list[tuple]) -> None:
    expected = [
        (row[0], size, canonical[0], row == canonical)
        for row, size, canonical in reference_groups(records)
    ]
    assert rows(
        clustered_df.select("doc_id", "n_shingles", "component_id", "kept")
    ) == sort_rows(expected)


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", f"new{rng.random()}"])
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 3, 8, 16])
def test_b_bit_similarity_estimate_corrects_for_random_collisions(bits):
    minhash = MinHash(1, 100 - bits * 2, bits, max_miss_rate=1e-60)
    shingle_sets = [
        minhash.shingles(" ".join(map(str, range(shift, shift + 1200))).encode())
        for shift in (0, 100, 400, 1200)
    ]
    signatures = np.stack([minhash.signature(shingles) for shingles in shingle_sets])
    assert minhash.estimate(signatures[0], signatures) == pytest.approx(
        [1, 11 / 13, 0.5, 0], abs=0.03
    )


def test_pairs_at_threshold_share_a_band_and_meet_min_estimate():
    minhash, shared_band_counts = MinHash(1, 85), []
    for start in range(0, 100_000, 50):
        texts = (
            " ".join(map(str, range(start, start + size))).encode() for size in (17, 20)
        )
        signature_a, signature_b = (
            minhash.signature(minhash.shingles(text)) for text in texts
        )
        assert minhash.estimate(signature_a, signature_b) >= minhash.min_estimate
        shared_band_counts.append((signature_a == signature_b).sum())
    assert min(shared_band_counts) > 0
    assert np.mean(shared_band_counts) == pytest.approx(
        minhash.bands * 0.85**8, rel=0.03
    )


def test_job_matches_pairwise_reference(spark, medium_dir):
    records = list(read_column(medium_dir, "documents", "text").items())
    assert_groups_match_reference(jobs.similar_sets(spark, medium_dir), records)


def test_finds_duplicates_across_small_blocks(spark, without_broadcasts):
    rng = random.Random(0)
    base = generate_text(1, 120)
    boilerplate = generate_text(2, 80)
    texts = [apply_random_edits(base, rng, rng.randrange(9)) for _ in range(150)]
    texts += [apply_random_edits(text, rng, 1) for text in texts[:80]]
    texts += [
        f"{boilerplate} {generate_text(seed, rng.randrange(30))}" for seed in range(100)
    ]
    texts += [
        " ".join(map(str, range(shift, shift + 102))) for shift in range(0, 400, 8)
    ]
    texts += [" ".join(f"w{n}" for n in range(size)) for size in (19, 22)]
    texts += [" ".join(f"v{n}" for n in range(size)) for size in (86, 101)]
    records = list(enumerate(rng.sample(texts, len(texts))))
    assert_groups_match_reference(
        cluster_minhash_duplicates(
            documents(spark, records), MINHASH_CONFIG, block_hosts=4
        ),
        records,
    )


def test_probe_count_is_bounded_for_large_cluster_and_shared_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(1)
    base = generate_text(1, 150)
    boilerplate = generate_text(2, 100)
    probe_counts = []
    near_duplicates = [base, *(apply_random_edits(base, rng, 3) for _ in range(5000))]
    boilerplate_texts = [
        f"{boilerplate} {' '.join(f'{seed}x{n}' for n in range(20))}"
        for seed in range(5000)
    ]
    original_fn = minhash_dedup._guests
    monkeypatch.setattr(
        minhash_dedup,
        "_guests",
        lambda *args: probe_counts.append(args[1].count()) or original_fn(*args),
    )
    clustered_df = cluster_minhash_duplicates(
        documents(
            spark,
            list(enumerate([*near_duplicates, *[base] * 5000, *boilerplate_texts])),
        ),
        MINHASH_CONFIG,
    )
    assert rows(clustered_df.groupBy("component_size").count()) == [
        (1, 5000),
        (10_001, 10_001),
    ]
    assert sum(probe_counts) < 2 * (len(near_duplicates) + len(boilerplate_texts))


def test_edge_case_rows_deduplicate_to_one_per_component_and_preserve_schema(odd_docs):
    ranked = sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0] or 0))
    assert_groups_match_reference(
        cluster_minhash_duplicates(odd_docs, MINHASH_CONFIG), ranked
    )
    deduplicated_df = drop_minhash_duplicates(odd_docs, MINHASH_CONFIG)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        {canonical for _, _, canonical in reference_groups(ranked)}
    )


def test_empty_input_returns_no_rows(no_docs):
    assert rows(cluster_minhash_duplicates(no_docs)) == []
