"""Exact deduplication by digest lookup in a minimal perfect hash index of the historical corpus.

Texts are duplicates if they are identical after removing ASCII whitespace. The index is a table with
one row per shard of the history's distinct SHA-256 digests. Each row holds the shard's perfect hash and,
per slot, the full digest and the locator of its canonical document. Persist it like any other DataFrame
to check later batches against it without rehashing or regrouping the history.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.batches import flatten_text_bytes
from tierhouse.llm.corpus import (
    LOCATOR_TYPE,
    filter_by_keep_flag,
    locator,
    normalized_text,
)
from tierhouse.llm.perfect_hash import PerfectHash, as_digests, build_perfect_hash
from tierhouse.operators.joins import null_salted_join, skew_aware_join
from tierhouse.operators.membership import apply_bloom_filter
from tierhouse.runtime import materialize, row_count, temporary_stages

INDEX_SCHEMA = f"shard bigint, level_sizes array<bigint>, bits binary, digests binary, winners array<{LOCATOR_TYPE}>"
DIGESTS_PER_SHARD = 16_384
MIN_SHARDS = 256


def build_digest_index(history: DataFrame) -> DataFrame:
    """Build the digest index of ``history``, choosing canonical documents as in ``mark_exact_duplicates``."""
    return _build_index(_compute_digests(history))


def mark_exact_duplicates(
    docs: DataFrame, history: DataFrame | None = None, index: DataFrame | None = None
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest, locator)`` for every row of ``docs``.

    The canonical document of a duplicate group has the most code points, then the smallest ``doc_id``
    (nulls last). A text already in ``history`` maps to its canonical document there. Without ``history``,
    ``docs`` is deduplicated against itself. ``index`` is an optional prebuilt index of the history.
    ``group_size`` counts rows of ``docs`` only.

    A row matches the index only if its digest equals the one in its slot and its normalized text equals
    the canonical text byte for byte, so no row is dropped in favor of a document that has since been
    modified or deleted. Unmatched rows are deduplicated among themselves. Null, empty and blank texts are
    treated as equal. Rows with the same id and text get the same result. Texts are never truncated, empty
    input gives empty output, and other columns are ignored.
    """
    with temporary_stages() as retain_stage:
        doc_digests = _compute_digests(docs)
        if index is None:
            index = (
                _build_index(doc_digests)
                if history is None
                else build_digest_index(history)
            )
        # Count duplicates before the lookup so that each distinct digest is probed only once.
        probes = doc_digests.groupBy("digest").agg(F.count("*").alias("group_size"))
        marked = candidates = retain_stage(
            materialize(
                null_salted_join(doc_digests, look_up_digests(probes, index), "digest")
            )
        )

        texts = (
            _select_locator_and_text(docs)
            if history is None
            else _select_locator_and_text(docs).union(_select_locator_and_text(history))
        )
        checked = skew_aware_join(
            candidates, retain_stage(_find_false_matches(candidates, texts)), "locator"
        )
        is_match = F.col("winner").isNotNull() & F.col("refuted").isNull()
        if row_count(
            unmatched := materialize(checked.filter(~is_match).drop("winner"))
        ):
            marked = checked.filter(is_match).unionByName(
                skew_aware_join(
                    retain_stage(unmatched), _select_canonical_docs(unmatched), "digest"
                )
            )
    return marked.selectExpr(
        "locator.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "locator = winner AS kept",
        "digest",
        "locator",
    )


def drop_exact_duplicates(
    docs: DataFrame, history: DataFrame | None = None, index: DataFrame | None = None
) -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, one per canonical document, preserving all columns."""
    return filter_by_keep_flag(
        docs, lambda: mark_exact_duplicates(docs, history, index)
    )


def look_up_digests(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Add a ``winner`` column with the canonical locator for each ``digest``, or null if it is not in the index."""
    index_metadata = index.select("shards").first()
    shard_id = _shard_id(index_metadata.shards if index_metadata else MIN_SHARDS)

    def probe_shard(shard_probes: pa.Table, shard_index: pa.Table) -> pa.Table:
        digests = _extract_digests(shard_probes)
        canonical_locators = shard_index["winners"].combine_chunks().flatten()
        slots = np.full(len(shard_probes), -1)
        if len(shard_index):
            slots = PerfectHash(
                shard_index["level_sizes"][0].as_py(), shard_index["bits"][0].as_py()
            ).slots(digests)
            slots[
                (as_digests(shard_index["digests"][0].as_py())[slots] != digests).any(
                    axis=1
                )
            ] = -1
        return shard_probes.drop_columns("shard").append_column(
            "winner", canonical_locators.take(pa.array(slots, mask=slots < 0))
        )

    schema = probes.withColumn("winner", F.lit(None).cast(LOCATOR_TYPE)).schema
    return (
        probes.withColumn("shard", shard_id)
        .groupBy("shard")
        .cogroup(index.groupBy("shard"))
        .applyInArrow(probe_shard, schema)
    )


def _normalise_text(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def _compute_digests(docs: DataFrame) -> DataFrame:
    text = normalized_text()
    digest = F.unhex(F.sha2(_normalise_text(text), 256))
    return materialize(
        docs.select(
            locator().alias("locator"),
            digest.alias("digest"),
            F.length(text).alias("length"),
        )
    )


def _select_canonical_docs(doc_digests: DataFrame) -> DataFrame:
    sort_key = F.struct(-F.col("length"), F.col("locator.doc_id").isNull(), "locator")
    return doc_digests.groupBy("digest").agg(F.min(sort_key)["locator"].alias("winner"))


def _shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(num_shards))


def _extract_digests(table: pa.Table) -> np.ndarray:
    return as_digests(
        flatten_text_bytes(table["digest"].combine_chunks())[0] if len(table) else b""
    )


def _build_index(doc_digests: DataFrame) -> DataFrame:
    def build_shard(entries: pa.Table) -> pa.Table:
        digests = _extract_digests(entries)
        perfect_hash = build_perfect_hash(digests)
        slot_order = np.argsort(perfect_hash.slots(digests))
        return pa.table(
            {
                "shard": entries["shard"][:1],
                "level_sizes": [perfect_hash.level_sizes],
                "bits": [perfect_hash.bits],
                "digests": [digests[slot_order].tobytes()],
                "winners": pa.ListArray.from_arrays(
                    [0, len(entries)],
                    entries["winner"].take(slot_order).combine_chunks(),
                ),
            }
        )

    num_shards = max(MIN_SHARDS, math.ceil(row_count(doc_digests) / DIGESTS_PER_SHARD))
    index = (
        _select_canonical_docs(doc_digests)
        .withColumn("shard", _shard_id(num_shards))
        .groupBy("shard")
        .applyInArrow(build_shard, INDEX_SCHEMA)
    )
    return materialize(index.withColumn("shards", F.lit(num_shards)))


def _select_locator_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(locator().alias("locator"), normalized_text().alias("text"))


def _find_false_matches(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(locator, refuted)`` for candidate duplicates whose canonical document is missing or has different text."""
    duplicates = materialize(
        candidates.filter("locator != winner").select("locator", "winner").distinct()
    )
    required_locators = materialize(
        duplicates.selectExpr("explode(array(locator, winner)) AS locator").distinct()
    )
    required_texts = apply_bloom_filter(texts, required_locators, ["locator"]).join(
        required_locators, "locator", "left_semi"
    )
    required_texts = materialize(
        required_texts.withColumn("text", _normalise_text(F.col("text")))
    )
    duplicate_texts = skew_aware_join(
        required_texts, duplicates, "locator", "inner", row_key="locator"
    )
    pairs = skew_aware_join(
        duplicate_texts,
        required_texts.distinct().toDF("winner", "winning_text"),
        "winner",
        "left",
        "locator",
        duplicates,
    )
    mismatches = pairs.filter("text IS DISTINCT FROM winning_text").selectExpr(
        "locator", "true AS refuted"
    )
    return materialize(mismatches.distinct())
