"""Test benchmark decontamination against a brute-force scan of all passages. Items and documents are synthetic."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_column
from tests.support import sort_rows, rows
from tierhouse.llm import jobs
from tierhouse.llm.bit_majority import with_bit_majority
from tierhouse.llm.decontamination import (
    ContaminationConfig,
    match_similar_windows,
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from tierhouse.runtime import create_local_df

ITEM_SCHEMA = "item_id bigint, text string"


def random_long(rng: random.Random) -> int:
    return rng.getrandbits(64) - 2**63


@pytest.mark.parametrize("longest", [1, 2, 16, 70])
def test_bit_majority_matches_per_bit_counts(spark, longest):
    rng = random.Random(longest)
    hash_lists = [
        [random_long(rng) for _ in range(length)] for length in range(1, longest + 1)
    ] + [[-1] * longest]
    hashes_df = create_local_df(
        spark, list(enumerate(hash_lists)), "number int, hashes array<bigint>"
    )
    actual = [
        bits % 2**64
        for _, bits in rows(with_bit_majority(hashes_df, "hashes", longest, "bits"))
    ]
    assert actual == [
        sum(
            1 << b
            for b in range(64)
            if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
        )
        for hashes in hash_lists
    ]


@pytest.mark.parametrize(
    ("radius", "room"), [(3, 2**25), (7, 2**25), (9, 2**25), (7, 100), (7, 0)]
)
def test_block_index_finds_each_fingerprint_within_hamming_radius_once(
    spark, radius, room
):
    rng = random.Random(radius)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(12)))
        for _ in range(2000)
    ]
    values = {12345 ^ (mask - (mask >> 63 << 64)) for mask in flip_masks}
    windows_df = create_local_df(
        spark,
        [(size, value) for value in values for size in (5, 6)],
        "size int, fingerprint bigint",
    )
    index_df = create_local_df(spark, [(5, 12345)], "size int, item_fingerprint bigint")
    config = ContaminationConfig(radius=radius, max_broadcast_bytes=room)
    matches_df = match_similar_windows(windows_df, index_df, config).select(
        "size", "fingerprint"
    )
    assert rows(matches_df) == sorted(
        (5, value)
        for value in values
        if ((value ^ 12345) % 2**64).bit_count() <= radius
    )


def shingles(words: list[str]) -> Counter:
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def similarity(passage: list[str], item: str, item_frequencies: Counter) -> float:
    passage_shingles = shingles(passage)
    item_shingles = shingles(item.split())

    def sum_weights(counts: Counter) -> float:
        return sum(
            count / item_frequencies[shingle] if shingle in item_shingles else count
            for shingle, count in counts.items()
        )

    return (
        2
        * sum_weights(passage_shingles & item_shingles)
        / sum_weights(passage_shingles + item_shingles)
    )


def best_similarity(text: str, item: str, item_frequencies: Counter) -> float:
    words, length = text.split(), len(item.split())
    return max(
        similarity(words[max(start, 0) : start + length], item, item_frequencies)
        for start in range(1 - length, len(words))
    )


@pytest.mark.parametrize(
    "search",
    [ContaminationConfig(), ContaminationConfig(max_window=24, max_broadcast_bytes=0)],
)
def test_finds_all_verbatim_and_most_edited_items_with_exact_similarity(spark, search):
    rng = random.Random(0)
    template = "answer the following question in one word"
    items = [
        f"{template} {generate_text(length, length)}"
        for length in (*range(3, 90, 3), 300)
    ]
    texts = []
    for item in items:
        words = item.split()
        edited_words = [*words]
        edited_words[rng.randrange(len(words))] = "changed"
        for variant in (words, edited_words, words[:-2], words[: len(words) // 2]):
            texts.append(
                f"{generate_text(rng.random(), rng.randrange(9))} {' '.join(variant)} {generate_text(rng.random(), rng.randrange(9))}"
            )

    item_frequencies = Counter(
        shingle for item in items for shingle in shingles(item.split())
    )
    scores = {
        (doc_id, doc_id // 4): best_similarity(
            text, items[doc_id // 4], item_frequencies
        )
        for doc_id, text in enumerate(texts)
    }
    expected = {pair: score for pair, score in scores.items() if round(score, 9) >= 0.8}
    matches_df = find_contamination(
        documents(spark, list(enumerate(texts))),
        documents(spark, list(enumerate(items)), ITEM_SCHEMA),
        search,
    )
    actual = {(row.locator.doc_id, row.item_id): row for row in matches_df.collect()}
    assert actual.keys() <= expected.keys() and len(actual) >= 0.95 * len(
        expected
    ) > 2 * len(items)
    assert all(
        actual[4 * item_id, item_id].similarity == 1 for item_id in range(len(items))
    )
    for (doc_id, item_id), match in actual.items():
        passage = match.passage.lower().split()
        assert texts[doc_id].split()[match.start_word :][: len(passage)] == passage
        assert match.similarity == pytest.approx(
            similarity(passage, items[item_id], item_frequencies)
        )


def test_detects_single_word_edits_in_two_scans_regardless_of_index_size(spark):
    items = [generate_text(seed, 30) for seed in range(200)]
    scan_count = spark.sparkContext.accumulator(0)
    results = []
    edited_items = [
        " ".join([*item.split()[:15], "changed", *item.split()[16:]]) for item in items
    ]
    texts = [
        f"{generate_text(-n, n % 9)} {text}"
        for n, text in enumerate(
            edited_items + [generate_text(n, 300) for n in range(300, 500)]
        )
    ]
    docs = create_local_df(
        spark,
        list(enumerate([*texts, f"{items[0]} {items[0]}"])),
        "doc_id bigint, text string",
    )
    docs = docs.coalesce(1).mapInArrow(
        lambda batches: scan_count.add(1) or batches, docs.schema
    )
    for max_broadcast_bytes in (2**25, 100_000):
        benchmark_df = documents(spark, list(enumerate(items)), ITEM_SCHEMA)
        matches_df = find_contamination(
            docs,
            benchmark_df,
            ContaminationConfig(max_broadcast_bytes=max_broadcast_bytes),
        )
        results.append(
            rows(matches_df.select("locator.doc_id", "item_id", "start_word"))
        )
    *edited_matches, repeated_item_match = results[0]
    assert (
        results[0] == results[1]
        and scan_count.value == 4
        and repeated_item_match == (400, 0, 0)
    )
    assert len(edited_matches) > 0.85 * len(items) and all(
        doc_id == item_id for doc_id, item_id, _ in edited_matches
    )


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    items = [
        (1, None),
        (2, "?!"),
        (3, "TWO three, FOUR"),
        (3, "two three four"),
        (None, "GRÖSSE"),
        (4, "仓库分层"),
    ]
    benchmark_df = documents(
        spark,
        [*items, (5, " ".join(generate_text(9, 40_000).split()[-20:]))],
        ITEM_SCHEMA,
    )
    report = (
        contamination_report(odd_docs, benchmark_df)
        .select("doc_id", "contaminated", "n_items", "item_id")
        .collect()
    )
    assert len(report) == len(EDGE_CASE_ROWS)
    assert sort_rows(row for row in report if row.contaminated) == [
        (-8, True, 2, None),
        (5, True, 1, 3),
        (5, True, 1, 3),
        (6, True, 1, 3),
        (9, True, 1, 5),
    ]
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.dtypes == odd_docs.dtypes
    assert rows(clean_df.select("doc_id")) == sort_rows(
        (row.doc_id,) for row in report if not row.contaminated
    )


def test_long_item_with_repeated_shingles_is_verified_in_full(spark):
    item = " ".join(
        [
            generate_text(1, 2500),
            *["the same five words again"] * 20,
            generate_text(2, 2500),
        ]
    )
    texts = [
        f"{generate_text(3, 7)} {item} {generate_text(4, 7)}",
        item.replace("same five", "five same", 10),
        generate_text(1, 2500),
    ]
    matches_df = find_contamination(
        documents(spark, list(enumerate(texts))),
        documents(spark, [(1, item)], ITEM_SCHEMA),
    )
    edited_similarity = pytest.approx(
        similarity(texts[1].split(), item, Counter(set(shingles(item.split()))))
    )
    assert rows(matches_df.select("locator.doc_id", "start_word", "similarity")) == [
        (0, 7, 1),
        (1, 0, edited_similarity),
    ]


def test_empty_tables(spark, odd_docs, no_docs):
    assert drop_contaminated(
        odd_docs, documents(spark, [], ITEM_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        rows(
            contamination_report(
                no_docs, documents(spark, [(1, "an item")], ITEM_SCHEMA)
            )
        )
        == []
    )


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        item.upper() for item in read_column(medium_dir, "benchmark", "text").values()
    ]
    texts = {
        doc_id: text.upper()
        for doc_id, text in read_column(medium_dir, "documents", "text").items()
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert (
        rows(
            jobs.benchmark_contamination(spark, medium_dir).select(
                "doc_id", "contaminated"
            )
        )
        == expected
    )
