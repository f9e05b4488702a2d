"""Bloom filters for dropping rows that cannot match before a join shuffles them.

A filter is a table of 64-bit words, and each key sets a few bits in one word. It is built by an aggregation
and probed with a broadcast join, so the probe side is not shuffled. Its size is capped at
``MAX_WORDS`` rows: more keys raise the false positive rate, but there are never false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.runtime import row_count

MAX_WORDS = 2**20
# These settings give a false positive rate of about 1%.
KEYS_PER_WORD, BITS_PER_KEY = 5, 5
# At this many keys nearly all bits are set, and the filter isn't worth building.
_BLOOM_SATURATION_KEYS = 48 * MAX_WORDS


def with_bloom_match(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` that is false only if the row has no match in ``keys_df`` on the ``on`` columns.

    Matching is null-safe, and equal keys get equal flags. ``keys_df`` is counted, so it should be materialized.
    """
    key_count = row_count(keys_df)
    if not 0 < key_count < _BLOOM_SATURATION_KEYS:
        return df.withColumn(name, F.lit(key_count > 0))
    key_hash = F.xxhash64(
        *(
            F.col(column).cast(df.schema[column].dataType.simpleString())
            for column in on
        )
    )
    word_index, mask = _bloom_word_and_mask(
        key_hash, words=min(MAX_WORDS, key_count // KEYS_PER_WORD + 1)
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed_df = df.withColumns({"_word": word_index, name: mask}).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    all_bits_set = F.col("_bits").bitwiseAND(F.col(name)).eqNullSafe(F.col(name))
    return probed_df.withColumn(name, all_bits_set).drop("_word", "_bits")


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return all rows that match ``keys_df`` on the ``on`` columns, plus any false positives."""
    return (
        with_bloom_match(df, keys_df, on, "_may_match")
        .filter("_may_match")
        .drop("_may_match")
    )


def _bloom_word_and_mask(key_hash: Column, words: int) -> tuple[Column, Column]:
    """Derive the word index from the hash's high bits and the bit mask from its low bits."""
    mask = F.lit(0)
    for i in range(BITS_PER_KEY):
        bit_position = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
        )
    return F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % words, mask
