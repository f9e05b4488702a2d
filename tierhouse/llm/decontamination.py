"""Benchmark contamination detection using only DataFrame functions.

1. Benchmark items are bucketed by length. For each bucket, a window of nearly that length slides over
   every document with a short stride, and the SimHash of its words is computed. Items are fingerprinted
   at every offset, so a copy aligns with at least one window regardless of where it starts.
2. Fingerprints are split into four blocks. Two fingerprints within Hamming distance ``radius`` differ by
   at most ``radius // 4`` bits in some block, so probing each block with all such bit flips finds every pair.
3. Each match identifies a candidate passage as long as the full item, which is verified by computing its
   exact weighted shingle similarity to the item.

The corpus is fingerprinted once, regardless of benchmark size, and scanned once more to extract passages.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.general import (
    map_code_to_label,
    evaluate_once,
    prevent_inlining,
)
from tierhouse.llm.bit_majority import with_bit_majority
from tierhouse.llm.corpus import json_literal, drop_by_locator, locator, normalized_text
from tierhouse.operators.joins import null_salted_join, skew_aware_join
from tierhouse.operators.membership import apply_bloom_filter
from tierhouse.runtime import get_stage_metric, materialize, temporary_stages

BLOCKS, BLOCK_BITS = 4, 16
# Kana and Chinese characters are written without spaces, so each one counts as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
WORD_PATTERN = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"
# Similarity accumulator: the current item shingle, its unmatched count and weight, and the min and max count sums.
_ACCUMULATOR_FIELDS = {
    "shingle": "string",
    "unused": "bigint",
    "weight": "double",
    "smaller": "double",
    "larger": "double",
}


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching thresholds and size limits for contamination detection.

    Items longer than ``max_window`` words are covered by multiple windows but still verified in full.
    An index of up to ``max_broadcast_bytes`` (about 32 bytes per benchmark word) is broadcast; a larger
    one is shuffle-joined with the document fingerprints. The join strategy does not affect the results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    max_window: int = 128
    max_broadcast_bytes: int = 32 * 2**20

    def strides(self) -> dict[int, int]:
        """Map each window size to its stride. An item uses the largest size that fits in it, allowing for the stride."""
        strides, length = {}, 1
        while (window_size := length - max(1, length // 5) + 1) <= self.max_window:
            strides[window_size], length = length - window_size + 1, length + max(
                1, length // 4
            )
        return strides

    def flips(self) -> list[int]:
        """Return every block bitmask with at most ``radius // BLOCKS`` bits set."""
        bit_combinations = (
            combinations(range(BLOCK_BITS), n) for n in range(self.radius // BLOCKS + 1)
        )
        return [
            sum(1 << bit for bit in bits)
            for group in bit_combinations
            for bits in group
        ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``(locator, item_id, similarity, start_word, passage)`` for each benchmark item found in a document.

    ``benchmark`` must have ``item_id`` and ``text``. Words are case-insensitive runs of letters and digits.
    Similarity is the weighted Dice coefficient over multisets of word shingles; the defaults tolerate one
    changed word in thirty. A shingle shared by *n* distinct items, such as one from a prompt template, has
    weight 1/n, and a shingle absent from the item has weight 1. A text shorter than a shingle counts as one
    shingle. Exact copies are always found; edited copies are found if at least one window is within the radius.

    The best candidate passage is returned in upper case, with ties broken by earliest position. Documents
    and items with null text or no words never match. Duplicate documents and items count once, null ids
    are preserved, and other columns are ignored. Documents and items are never truncated. The result is
    empty if either input is empty.
    """
    with temporary_stages() as retain_stage:
        return retain_stage(materialize(_find_best_passages(docs, benchmark, config)))


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, similarity, item_id, start_word)`` for every row of ``docs``.

    The last three columns describe the most similar item, with ties broken by lowest id. Clean documents
    have similarity 0 and a null item. Edge cases are handled as in ``find_contamination``.
    """
    best_match = F.min(
        F.struct(-F.col("similarity"), "item_id", "start_word", "similarity")
    ).alias("closest")
    matches = (
        find_contamination(docs, benchmark, config)
        .groupBy("locator")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    report = docs.select(locator().alias("locator")).join(matches, "locator", "left")
    return report.selectExpr(
        "locator.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(closest.similarity, 0) AS similarity",
        "closest.item_id",
        "closest.start_word",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    with temporary_stages() as retain_stage:
        return drop_by_locator(
            docs,
            retain_stage(
                materialize(
                    _find_best_passages(docs, benchmark, config).select("locator")
                )
            ),
        )


def match_similar_windows(
    windows: DataFrame, item_windows: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Join ``(size, fingerprint)`` rows to each distinct ``item_fingerprint`` of the same ``size`` within the radius.

    Each fingerprint is indexed by its four blocks, and each pair is emitted once, from its first matching
    block. Bit flips are applied to the index to save lookups, unless that would turn a broadcast join
    into a shuffle join, in which case they are applied to the document windows instead.
    """

    def explode_blocks(df: DataFrame, fingerprint_col: str) -> DataFrame:
        block_value_sql = f"(shiftrightunsigned({fingerprint_col}, {{}}) & {2**BLOCK_BITS - 1})".format
        block_keys = (
            f"shiftleft(bigint(size * {BLOCKS} + {n}), {BLOCK_BITS}) | {block_value_sql(n * BLOCK_BITS)}"
            for n in range(BLOCKS)
        )
        return df.withColumn("block", F.explode(F.array(*map(F.expr, block_keys))))

    def explode_bit_flips(df: DataFrame) -> DataFrame:
        with_masks = df.withColumn(
            "flip", F.explode(json_literal(config.flips(), "array<bigint>"))
        )
        return with_masks.withColumn("block", F.expr("block ^ flip")).drop("flip")

    item_fingerprints = F.collect_set("item_fingerprint").alias("listed")
    index = materialize(
        explode_blocks(item_windows, "item_fingerprint")
        .groupBy("block")
        .agg(item_fingerprints)
    )
    if (
        get_stage_metric(index, "bytes") * len(config.flips())
        <= config.max_broadcast_bytes
    ):
        block_matches = explode_blocks(windows, "fingerprint").join(
            F.broadcast(explode_bit_flips(index)), "block"
        )
    elif get_stage_metric(index, "bytes") <= config.max_broadcast_bytes:
        block_matches = explode_bit_flips(explode_blocks(windows, "fingerprint")).join(
            F.broadcast(index), "block"
        )
    else:
        window_blocks = explode_blocks(materialize(windows), "fingerprint")
        block_matches = null_salted_join(
            window_blocks, explode_bit_flips(index).hint("merge"), "block", "inner"
        )

    block_distance_sql = f"bit_count(shiftrightunsigned(fingerprint ^ item_fingerprint, {{}}) & {2**BLOCK_BITS - 1})".format
    when_clauses = (
        f"WHEN {block_distance_sql(n * BLOCK_BITS)} <= {config.radius // BLOCKS} THEN {n}"
        for n in range(BLOCKS)
    )
    is_first_match = f"shiftright(block, {BLOCK_BITS}) % {BLOCKS} = CASE {' '.join(when_clauses)} END"
    is_within_radius = f"bit_count(fingerprint ^ item_fingerprint) <= {config.radius}"
    pairs = block_matches.withColumn("item_fingerprint", F.explode("listed"))
    return pairs.filter(f"{is_within_radius} AND {is_first_match}").drop(
        "block", "listed"
    )


def _find_best_passages(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    items = benchmark.select("item_id", _words().alias("words")).filter(
        "size(words) > 0"
    )
    items = materialize(items.withColumn("item", F.xxhash64("words")))
    distinct_items = materialize(items.select("item", "words").distinct())
    spans = _find_candidate_spans(docs, distinct_items, config)

    profiles = materialize(_shingle_weights(distinct_items, config.shingle_words))
    similarity = _similarity(
        F.col("profile"), _shingles(F.split("passage", " "), config.shingle_words)
    )
    verified = (
        skew_aware_join(
            _extract_passages(docs, spans),
            profiles,
            "item",
            keys_from=spans.select(F.inline("places")),
        )
        .select(
            "locator",
            "item",
            "start_word",
            "passage",
            prevent_inlining(similarity).alias("similarity"),
        )
        .filter(F.col("similarity") >= config.min_similarity)
    )
    with_item_ids = skew_aware_join(
        materialize(verified),
        items.select("item", "item_id").distinct(),
        "item",
        part_of=items,
    )
    best_passage = F.min(
        F.struct(-F.col("similarity"), "start_word", "passage", "similarity")
    ).alias("best")
    matches = with_item_ids.groupBy("locator", "item_id").agg(best_passage)
    return matches.select(
        "locator", "item_id", "best.similarity", "best.start_word", "best.passage"
    )


def _words() -> Column:
    # Uppercasing normalizes more spelling variants than lowercasing, such as sharp s (U+00DF) and "ss".
    return F.regexp_extract_all(F.upper(normalized_text()), F.lit(WORD_PATTERN), 0)


def _find_candidate_spans(
    docs: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Materialize ``(locator, places)``: each document's candidate ``(item, start, length)`` spans from window matches."""
    strides = config.strides()
    window_size = F.greatest(
        F.lit(1),
        *(
            F.when(F.size("words") >= n + stride - 1, n)
            for n, stride in strides.items()
        ),
    )
    bucketed_items = (
        _with_word_hashes(items)
        .withColumns({"size": window_size, "length": F.size("words")})
        .drop("words")
    )
    window_sizes = sorted(bucketed_items.agg(F.collect_set("size")).first()[0]) or [1]
    item_offsets = bucketed_items.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.expr("length - size")))
    )
    item_windows = _with_simhash(item_offsets, window_sizes[-1])
    item_windows = materialize(
        item_windows.withColumnsRenamed(
            {"start": "offset", "fingerprint": "item_fingerprint"}
        )
    )

    hashed_docs = _with_word_hashes(
        docs.select(locator().alias("locator"), _words().alias("words"))
    ).drop("words")
    last_start = F.size("hashes") - F.col("size")
    stride = map_code_to_label(F.col("size"), {n: strides[n] for n in window_sizes}, 1)
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start, stride))
    windows = hashed_docs.withColumn("size", F.explode(F.lit(window_sizes))).withColumn(
        "start", F.explode(starts)
    )
    matches = materialize(
        match_similar_windows(
            _with_simhash(windows, window_sizes[-1]), item_windows, config
        ).drop("fingerprint")
    )
    spans = F.expr(
        "collect_set(struct(item, start - offset AS start, length)) AS places"
    )
    return materialize(
        skew_aware_join(matches, item_windows, ["size", "item_fingerprint"])
        .groupBy("locator")
        .agg(spans)
    )


def _extract_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``(locator, item, start_word, passage)`` for each candidate span, clipped to the document bounds."""
    texts = apply_bloom_filter(
        docs.select(locator().alias("locator"), "text"), spans, ["locator"]
    )
    candidates = skew_aware_join(
        texts.dropDuplicates(["locator"]), spans, "locator", "inner", row_key="locator"
    )
    exploded_spans = candidates.select(
        "locator", "places", prevent_inlining(_words()).alias("words")
    ).select("*", F.inline("places"))
    return exploded_spans.selectExpr(
        "locator",
        "item",
        "greatest(start, 0) AS start_word",
        "array_join(slice(words, start_word + 1, start + length - start_word), ' ') AS passage",
    )


def _with_word_hashes(df: DataFrame) -> DataFrame:
    return df.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))


def _with_simhash(windows: DataFrame, max_window_size: int) -> DataFrame:
    """Replace ``hashes`` with the SimHash of the ``size`` words beginning at ``start``."""
    sliced = windows.withColumn("hashes", F.expr("slice(hashes, start + 1, size)"))
    return with_bit_majority(sliced, "hashes", max_window_size, "fingerprint")


def _shingles(words: Column, shingle_words: int) -> Column:
    def build_shingles(word_array: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(word_array) - shingle_words, F.lit(0))
        )
        # Inside a higher-order function, slice would copy the entire array for every shingle.
        return F.transform(
            starts,
            lambda start: F.concat_ws(
                " ", *(F.get(word_array, start + n) for n in range(shingle_words))
            ),
        )

    return evaluate_once(words, build_shingles)


def _shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``(item, profile)``, where ``profile`` lists the item's distinct shingles with their counts and weights."""
    shingles = items.select(
        "item", F.explode(_shingles(F.col("words"), shingle_words)).alias("shingle")
    )
    counts = materialize(shingles.groupBy("item", "shingle").count())
    weights = counts.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    profile = F.array_sort(F.collect_list(F.struct("shingle", "count", "weight")))
    return (
        skew_aware_join(counts, weights, "shingle", "inner")
        .groupBy("item")
        .agg(profile.alias("profile"))
    )


def _similarity(profile: Column, passage_shingles: Column) -> Column:
    """Compute the weighted Dice coefficient of two shingle multisets: ``2 * intersection / (intersection + union)``.

    Sorting places each item shingle directly before its occurrences in the passage, each of which
    decrements its unmatched count. A single fold is therefore enough, regardless of item length.
    """

    def accumulate(acc: Column, entry: Column) -> Column:
        shingle, remaining, weight, intersection, union = (
            acc[name] for name in _ACCUMULATOR_FIELDS
        )
        new_shingle_state = (
            entry["shingle"],
            entry["count"],
            entry["weight"],
            intersection,
            union + entry["count"] * entry["weight"],
        )
        return (
            F.when(entry["count"] > 0, _accumulator_struct(*new_shingle_state))
            .when(
                entry["shingle"] != shingle,
                _accumulator_struct(
                    shingle, remaining, weight, intersection, union + entry["weight"]
                ),
            )
            .when(
                remaining > 0,
                _accumulator_struct(
                    shingle, remaining - 1, weight, intersection + weight, union
                ),
            )
            .otherwise(
                _accumulator_struct(
                    shingle, remaining, weight, intersection, union + weight
                )
            )
        )

    def to_passage_entry(shingle: Column) -> Column:
        return F.struct(
            shingle.alias("shingle"),
            F.lit(0).cast("bigint").alias("count"),
            F.lit(1.0).alias("weight"),
        )

    entries = F.sort_array(
        F.concat(profile, F.transform(passage_shingles, to_passage_entry)), asc=False
    )
    initial_state = _accumulator_struct(*map(F.lit, ("", 0, 0, 0, 0)))
    return F.aggregate(
        entries,
        initial_state,
        accumulate,
        lambda acc: F.round(2 * acc.smaller / (acc.smaller + acc.larger), 9),
    )


def _accumulator_struct(*values: Column) -> Column:
    return F.struct(
        *(
            value.cast(data_type).alias(name)
            for value, (name, data_type) in zip(values, _ACCUMULATOR_FIELDS.items())
        )
    )
