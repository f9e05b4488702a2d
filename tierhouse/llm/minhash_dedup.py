"""Near-duplicate detection with b-bit MinHash: documents match if their shingle sets are nearly identical.

Identical sets collapse into one node, and nodes that match on a band share an LSH bucket. Candidate pairs
are never enumerated. Instead, each node is assigned to one size-bounded block of its largest bucket and
compared with the other nodes in it. These nodes are the block's build side (``hosts``). A bucket that
spans several blocks is then resolved by sending probe rows (``is_guest``) to those blocks:

1. The bucket's pivot, its most central member, probes its blocks, and each build-side node is labelled with
   the most central node it is known to be connected to. This resolves a cluster of any size in linear time.
2. Members whose label differs from the pivot's probe the blocks that could still contain a match. Shingles
   unique to one member cannot match, so texts that only share boilerplate are pruned before probing.

As a result, any two members of a bucket are compared, already connected, or provably below the threshold.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tierhouse.llm.batches import to_list_array, map_partition_rows, map_text_batches
from tierhouse.llm.copy_groups import (
    aggregate_nodes,
    find_duplicate_groups,
    with_groups,
)
from tierhouse.llm.corpus import filter_by_keep_flag, locator, normalized_text
from tierhouse.llm.minhash import ComparisonBlock, MinHash
from tierhouse.operators.joins import skew_aware_join
from tierhouse.operators.membership import apply_bloom_filter
from tierhouse.runtime import materialize, row_count, temporary_stages

MAX_BLOCK_SETS = 256
# Approximate limit on shingles per block. Blocks of long texts hold fewer sets to stay within it.
MAX_BLOCK_SHINGLES = 2**19

_SOLE_LABEL = "if(min(label) = max(label), min(label), NULL) AS sole_label"


class _BlockEntry(NamedTuple):
    """A shingle set in a block. ``likeness`` is its centrality score: the total size of its buckets."""

    block: int
    is_guest: bool
    likeness: int
    node: int
    signature: np.ndarray
    shingles: np.ndarray


def cluster_minhash_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_hosts: int = MAX_BLOCK_SETS
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, component_size, kept, locator)`` per row.

    Every match is verified on the full sets of 64-bit shingle hashes, regardless of text length. Each
    connected component is identified by its smallest ``doc_id``, and that document is marked ``kept``.
    Null ids sort last, and ties on id are broken by text hash. Null texts and texts with no words have
    no shingles and match nothing. Rows with the same id and text get the same result, empty input
    returns no rows, and other columns are ignored. The block size, ``block_hosts``, does not affect the result.
    """

    def compute_sketches(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        sets = _build_shingle_sets(texts, minhash)
        return {
            "n_shingles": np.array([len(shingles) for shingles in sets]),
            "digest": pa.array(
                [
                    xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in sets
                ],
                pa.binary(),
            ),
            "signature": to_list_array(
                [minhash.signature(shingles) for shingles in sets]
            ),
        }

    sketch = map_text_batches(
        normalized_text(),
        lambda: compute_sketches,
        "n_shingles bigint, digest binary, signature array<bigint>",
    )
    with temporary_stages() as keep:
        rows = docs.select(locator().alias("locator"), sketch.alias("sketch"))
        rows = materialize(rows.select("locator", "sketch.*"))
        sketch_aggs = (
            F.first(name).alias(name) for name in ("n_shingles", "signature")
        )
        nodes = aggregate_nodes(rows.filter("n_shingles > 0"), "digest", *sketch_aggs)
        nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
        members = _bucket_members(nodes, block_hosts)
        edges = _find_spanning_edges(
            members, _with_shingle_sets(docs, members, minhash), minhash, block_hosts
        )
        clustered = with_groups(
            rows.drop("signature"),
            find_duplicate_groups(nodes, edges, "digest"),
            "digest",
        )
        columns = (
            "doc_id",
            "n_shingles",
            "component_id",
            "component_size",
            "kept",
            "locator",
        )
        return keep(materialize(clustered.select(*columns)))


def drop_minhash_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``cluster_minhash_duplicates``."""
    return filter_by_keep_flag(docs, lambda: cluster_minhash_duplicates(docs, minhash))


def _build_shingle_sets(texts: pa.Array, minhash: MinHash) -> list[np.ndarray]:
    return [minhash.shingles(text) for text in texts.cast(pa.binary()).to_pylist()]


def _bucket_members(nodes: DataFrame, block_hosts: int) -> DataFrame:
    """Return the nodes that share a band with another node, with their shared ``buckets`` and assigned ``block``."""
    bands = nodes.select(
        "node", "first.locator", "n_shingles", F.posexplode("signature")
    )
    entries = bands.withColumn("bucket", F.xxhash64("pos", "col")).drop("pos", "col")
    shared_buckets = materialize(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = (
        skew_aware_join(
            apply_bloom_filter(entries, shared_buckets, ["bucket"]),
            shared_buckets,
            "bucket",
            "inner",
            row_key="node",
        )
        .groupBy("node", "locator", "n_shingles")
        .agg(
            F.collect_list(F.struct("size", "bucket")).alias("buckets"),
            F.sum("size").alias("likeness"),
        )
    )
    largest_bucket = F.array_max("buckets")
    # Round down to a power of two so that near-duplicates usually split their bucket into the same blocks.
    capacity = F.pow(
        2,
        F.floor(
            F.log2(
                MAX_BLOCK_SHINGLES / F.least("n_shingles", F.lit(MAX_BLOCK_SHINGLES))
            )
        ),
    )
    num_blocks = F.ceil(largest_bucket["size"] / F.least(capacity, F.lit(block_hosts)))
    block = F.xxhash64(
        largest_bucket["bucket"], num_blocks, F.pmod(F.xxhash64("node"), num_blocks)
    )
    return materialize(members.withColumn("block", block))


def _with_shingle_sets(
    docs: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Add each member's full shingle set. A Bloom filter drops almost all other texts during the scan."""

    def compute_signatures_and_shingles(texts: pa.Array) -> dict[str, pa.Array]:
        sets = _build_shingle_sets(texts, minhash)
        return {
            "signature": to_list_array(
                [minhash.signature(shingles) for shingles in sets]
            ),
            "shingles": to_list_array(sets),
        }

    texts = docs.select(locator().alias("locator"), normalized_text().alias("text"))
    texts = apply_bloom_filter(texts, members, ["locator"]).dropDuplicates(["locator"])
    set_column = map_text_batches(
        F.col("text"),
        lambda: compute_signatures_and_shingles,
        "signature array<bigint>, shingles array<bigint>",
    )
    hosts = skew_aware_join(
        texts, members, "locator", "inner", row_key="locator"
    ).withColumn("set", set_column)
    return materialize(
        hosts.select("block", "likeness", "node", "set.*"), as_parquet=True
    )


def _find_spanning_edges(
    members: DataFrame, hosts: DataFrame, minhash: MinHash, block_hosts: int
) -> DataFrame:
    """Return enough ``(src, dst)`` edges to produce the same connected components as all matches within buckets."""
    is_split = F.expr("min(block) != max(block) AS is_split")
    centrality = F.struct("likeness", "node")
    entries = members.select(
        "*", F.array_max("buckets")["bucket"].alias("home"), F.inline("buckets")
    )
    pivots = entries.groupBy("bucket").agg(
        F.max_by("node", centrality).alias("node"), is_split
    )
    # A small bucket's pivot only probes the blocks split from that bucket, as it resolves little elsewhere.
    target_blocks = entries.filter(f"size > {block_hosts} OR bucket = home").select(
        "bucket", "block"
    )
    pivot_probes = skew_aware_join(
        target_blocks,
        materialize(pivots.filter("is_split")),
        "bucket",
        "inner",
        row_key="block",
    )
    edges = _probe_blocks(
        hosts,
        _guests(hosts, materialize(pivot_probes.select("block", "node").distinct())),
        minhash,
    )

    labelled = materialize(
        members.join(
            edges.filter("NOT is_guest").selectExpr("src AS node", "dst AS label"),
            "node",
        )
    )
    entries = labelled.select(
        "node", "likeness", "block", "n_shingles", "label", F.inline("buckets")
    )
    pivot_label = F.max_by("label", centrality).alias("leader")
    buckets = entries.groupBy("bucket").agg(pivot_label, is_split, F.expr(_SOLE_LABEL))
    unresolved = materialize(
        buckets.filter("is_split AND sole_label IS NULL").select("bucket", "leader")
    )
    if row_count(unresolved):
        entries = materialize(
            skew_aware_join(entries, unresolved, "bucket", "inner", row_key="node")
        )
        probes = _find_cross_block_probes(entries, hosts, minhash.min_percent)
        edges = edges.union(
            _probe_blocks(
                apply_bloom_filter(hosts, probes, ["block"]),
                _guests(hosts, probes),
                minhash,
            )
        )
    return edges.select("src", "dst")


def _find_cross_block_probes(
    entries: DataFrame, hosts: DataFrame, min_percent: int
) -> DataFrame:
    """Materialize ``(block, node)`` for each other block that could hold a match for a member without its pivot's label."""

    def could_match(candidate_size: Column) -> Column:
        union_size = F.col("n_shingles") + F.greatest(
            candidate_size - F.col("sharable"), F.lit(0)
        )
        return 100 * F.col("sharable") >= min_percent * union_size

    shingles = apply_bloom_filter(hosts, entries, ["node"]).select(
        "node", F.explode("shingles").alias("shingle")
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unshared_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    unresolved = (
        entries.filter("label != leader")
        .withColumnRenamed("block", "own_block")
        .join(unshared_counts, "node", "left")
    )
    unresolved = unresolved.withColumn(
        "sharable", F.expr("n_shingles - coalesce(unshared, 0)")
    )
    candidates = materialize(unresolved.filter(could_match(F.lit(0))))
    block_stats = entries.groupBy("bucket", "block").agg(
        F.min("n_shingles").alias("smallest"), F.expr(_SOLE_LABEL)
    )
    probes = skew_aware_join(
        candidates, block_stats, "bucket", "inner", "node", part_of=entries
    )
    probes = probes.filter("block != own_block AND label IS DISTINCT FROM sole_label")
    return materialize(
        probes.filter(could_match(F.col("smallest"))).select("block", "node").distinct()
    )


def _guests(hosts: DataFrame, visits: DataFrame) -> DataFrame:
    probe_sets = apply_bloom_filter(hosts.drop("block"), visits, ["node"])
    return skew_aware_join(visits, probe_sets, "node", row_key="block", part_of=hosts)


def _probe_blocks(hosts: DataFrame, probes: DataFrame, minhash: MinHash) -> DataFrame:
    """Materialize ``(src, dst, is_guest)`` edges from each build-side node to its label and each probe to one match."""
    entries = hosts.withColumn("is_guest", F.lit(False)).unionByName(
        probes.withColumn("is_guest", F.lit(True))
    )
    sorted_entries = (
        entries.repartition("block")
        .sortWithinPartitions("block", "is_guest")
        .select(*_BlockEntry._fields)
    )
    return materialize(
        map_partition_rows(
            sorted_entries,
            partial(_compare_within_blocks, minhash),
            "src bigint, dst bigint, is_guest boolean",
        )
    )


def _compare_within_blocks(minhash: MinHash, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Process one block at a time, holding its build side in memory and streaming the probe rows against it."""
    for _, entries in groupby(map(_BlockEntry._make, rows), attrgetter("block")):
        sides = groupby(entries, attrgetter("is_guest"))
        build_rows = list(next(sides)[1])
        block = ComparisonBlock(
            minhash,
            [row.signature for row in build_rows],
            [row.shingles for row in build_rows],
        )
        most_central = [(row.likeness, row.node) for row in build_rows]
        for probe in (probe for _, side in sides for probe in side):
            if (match_index := block.link(probe.signature, probe.shingles)) is not None:
                most_central[match_index] = max(
                    most_central[match_index], (probe.likeness, probe.node)
                )
                yield probe.node, build_rows[match_index].node, True
        labels = {
            group: node
            for (_, node), group in sorted(zip(most_central, block.groups.tolist()))
        }
        yield from (
            (row.node, labels[group], False)
            for row, group in zip(build_rows, block.groups.tolist())
        )
