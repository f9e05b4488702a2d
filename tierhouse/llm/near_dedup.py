"""Near-duplicate detection with SimHash: documents match if their fingerprints are close in Hamming distance.

When split into ``k + 1`` blocks, two fingerprints within distance ``k`` match on at least one block, so
only fingerprints that share a block are compared. Oversized buckets, caused by a large corpus or a cluster
of near-duplicates, are split again in the same way on the bits in which their members may still differ.
No match is missed, and each fingerprint is compared with at most one bucket of others at a time.
"""

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tierhouse.llm.batches import map_text_batches
from tierhouse.llm.copy_groups import (
    aggregate_nodes,
    find_duplicate_groups,
    with_groups,
)
from tierhouse.llm.corpus import filter_by_keep_flag, locator, normalized_text
from tierhouse.operators.joins import skew_aware_join
from tierhouse.runtime import get_stage_metric, materialize, temporary_stages

HASH_SEED = 42
_HASHES_PER_BATCH = 2**15


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long, with the bits that are set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has the fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, fingerprint, component_id, component_size, kept, locator)`` per row.

    Each connected component is identified by its smallest ``doc_id``, and that document is marked ``kept``.
    Null ids sort last, and ties on id are broken by text hash. Null texts and texts with no words have the
    fingerprint 0 and are matched like any other. Rows with the same id and text get the same result.
    Texts of any length are hashed in full, empty input returns no rows, and other columns are ignored.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
        return {
            "bits": np.array(
                [
                    simhash(text, shingle_words)
                    for text in texts.cast(pa.binary()).to_pylist()
                ]
            )
        }

    fingerprint = map_text_batches(
        normalized_text(), lambda: compute_fingerprints, "bits bigint"
    )["bits"]
    with temporary_stages() as keep:
        rows = keep(
            materialize(
                docs.select(
                    locator().alias("locator"), fingerprint.alias("fingerprint")
                )
            )
        )
        # Collapse rows with the same fingerprint into a single node.
        nodes = materialize(aggregate_nodes(rows, "fingerprint")).withColumn(
            "node", F.col("fingerprint")
        )
        edges = find_similar_pairs(
            nodes.select("fingerprint"), max_distance, max_bucket_size
        )
        groups = keep(find_duplicate_groups(nodes, edges, "fingerprint"))
    columns = (
        "doc_id",
        "fingerprint",
        "component_id",
        "component_size",
        "kept",
        "locator",
    )
    return with_groups(rows, groups, "fingerprint").select(*columns)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``cluster_near_duplicates``."""
    return filter_by_keep_flag(
        docs, lambda: cluster_near_duplicates(docs, shingle_words, max_distance)
    )


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 256
) -> DataFrame:
    """Return one ``(src, dst)`` row per pair of distinct ``fingerprint`` values within Hamming distance ``max_distance``."""
    if not 0 <= max_distance < 32:
        raise ValueError("the distance must be from 0 to 31 bits")
    num_blocks = max(2, max_distance + 1)
    free_bits = 64
    final_buckets = []
    oversized = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS free", "0L AS bucket", "array() AS earlier"
    )
    while True:
        width = free_bits // num_blocks
        entries = _split_buckets_by_block(oversized, num_blocks, width)
        free_bits = free_bits - width
        shared_buckets = materialize(
            entries.groupBy("bucket").count().filter("count > 1"),
            largest="coalesce(max(count), 0)",
        )
        with_counts = materialize(
            skew_aware_join(
                entries, shared_buckets, "bucket", "inner", row_key="fingerprint"
            )
        )
        # With fewer free bits than blocks, all members of a bucket are close and it cannot be split further.
        is_final = (F.col("count") <= max_bucket_size) | F.lit(free_bits < num_blocks)
        final_buckets.append(
            with_counts.filter(is_final).select("bucket", "fingerprint", "earlier")
        )
        oversized = with_counts.filter(~is_final)
        if (
            get_stage_metric(shared_buckets, "largest") <= max_bucket_size
            or free_bits < num_blocks
        ):
            break

    members = reduce(DataFrame.union, final_buckets)
    pairs = members.toDF("bucket", "src", "src_earlier").join(
        members.toDF("bucket", "dst", "dst_earlier"), "bucket"
    )
    is_close = f"src < dst AND bit_count(src ^ dst) <= {max_distance}"
    return pairs.filter(
        f"{is_close} AND NOT arrays_overlap(src_earlier, dst_earlier)"
    ).select("src", "dst")


def _split_buckets_by_block(
    members: DataFrame, num_blocks: int, width: int
) -> DataFrame:
    """Explode each member into one new bucket per block of its ``free`` bits, removing that block from ``free``.

    ``earlier`` accumulates the buckets of preceding blocks. It is used to deduplicate pairs, since a pair
    that shares one of those buckets is already found there.
    """
    buckets = (
        f"xxhash64(bucket, {n}, shiftrightunsigned(free, {n * width}) & {2**width - 1}L)"
        for n in range(num_blocks)
    )
    with_buckets = members.withColumn("buckets", F.array(*map(F.expr, buckets))).drop(
        "bucket"
    )
    low_bits = f"free & ~shiftleft(-1L, block * {width})"
    high_bits = f"shiftrightunsigned(free, {width})"
    return with_buckets.selectExpr(
        "*", "posexplode(buckets) AS (block, bucket)"
    ).selectExpr(
        "fingerprint",
        f"({low_bits}) | ({high_bits} & shiftleft(-1L, block * {width})) AS free",
        "bucket",
        "concat(earlier, slice(buckets, 1, block)) AS earlier",
    )
