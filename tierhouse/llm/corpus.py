"""Corpus source tables, row locators, and filters that preserve the input schema."""

import json
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.membership import apply_bloom_filter, with_bloom_match
from tierhouse.runtime import (
    get_stage_metric,
    fits_broadcast,
    materialize,
    temporary_stages,
)
from tierhouse.sources.declared import MEGABYTE, SourceTable

DOCUMENTS = SourceTable(
    "documents",
    "The texts of the corpus",
    [
        ("doc_id", "bigint", "Document id"),
        ("text", "string", "Whole text"),
        ("lang", "string", "Language, where known"),
        ("source", "string", "Where the text was collected"),
        ("n_chars", "bigint", "Length in code points"),
    ],
    key="doc_id",
    split_bytes=4 * MEGABYTE,
)
LABELS = SourceTable(
    "labels",
    "Judgements of some documents",
    [("doc_id", "bigint", "Document id"), ("toxic", "bigint", "1 if toxic, else 0")],
    key="doc_id",
)
BENCHMARK = SourceTable(
    "benchmark",
    "Evaluation items that must stay out of training data",
    [("item_id", "bigint", "Item id"), ("text", "string", "Whole text")],
    key="item_id",
)
CONVERSATIONS = SourceTable(
    "conversations",
    "The turns of chats",
    [
        ("conv_id", "bigint", "Conversation id"),
        ("turn", "bigint", "Number of the turn"),
        ("role", "string", "Who speaks: system, user or assistant"),
        ("text", "string", "Whole text"),
    ],
    key="conv_id",
)

LOCATOR_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def normalized_text() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def locator() -> Column:
    """Return a composite row key of document id and text hash, which disambiguates null and reused ids."""
    return F.struct("doc_id", F.xxhash64("text")).cast(LOCATOR_TYPE)


def json_literal(value: object, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which Spark parses once during planning."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


def drop_by_locator(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose locator appears in the ``locator`` column of the materialized stage ``excluded``.

    If ``excluded`` is too large to broadcast, only the rows that match its Bloom filter are shuffled.
    """
    if fits_broadcast(excluded):
        return (
            _nest_with_locator(docs)
            .join(F.broadcast(excluded), "locator", "left_anti")
            .select("row.*")
        )
    flagged = with_bloom_match(
        _nest_with_locator(docs), excluded, ["locator"], "is_suspect"
    )
    false_positives = flagged.filter("is_suspect").join(
        excluded.hint("merge"), "locator", "left_anti"
    )
    return (
        flagged.filter("NOT is_suspect")
        .select("row.*")
        .union(false_positives.select("row.*"))
    )


def filter_by_keep_flag(
    docs: DataFrame, compute_flags: Callable[[], DataFrame]
) -> DataFrame:
    """Return the documents flagged as kept, deduplicated by locator.

    ``compute_flags`` returns one ``(locator, kept)`` row per input row. Its intermediate stages are cleaned
    up; only the list of dropped or duplicated locators remains in the shared directory.
    """
    with temporary_stages() as retain_stage:
        flags = (
            compute_flags()
            .groupBy("locator")
            .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        )
        dropped_or_duplicated = retain_stage(
            materialize(
                flags.filter("NOT kept OR rows > 1").drop("rows"),
                repeated="count_if(kept)",
            )
        )
    unique_docs = drop_by_locator(docs, dropped_or_duplicated)
    if not get_stage_metric(dropped_or_duplicated, "repeated"):
        return unique_docs
    candidates = apply_bloom_filter(
        _nest_with_locator(docs), dropped_or_duplicated, ["locator"]
    ).dropDuplicates(["locator"])
    deduplicated = candidates.join(
        dropped_or_duplicated.filter("kept"), "locator", "left_semi"
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _nest_with_locator(docs: DataFrame) -> DataFrame:
    return docs.select(locator().alias("locator"), F.struct("*").alias("row"))
