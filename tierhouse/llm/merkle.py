"""Merkle manifest with a single root hash for the corpus and an inclusion proof for each document.

Each group has a binary tree whose leaves are its documents. The roots of those trees (subroots) are the
leaves of a top-level tree. A node's digest is the SHA-256 of the hex digests of its one or two children.

Proofs are built by pointer jumping. Every node starts with a one-step proof segment, its sibling, that
leads to its parent. Each self-join appends the segment of the ancestor reached so far, which doubles
the distance covered, so six joins take any leaf to its root. A node is dropped once it has been used as
an ancestor, since the proofs of the leaves below it already include its segment.
"""

import hashlib
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.corpus import document_id
from tierhouse.operators.joins import PARTS_PER_PARTITION, skew_aware_join
from tierhouse.operators.reports import with_position
from tierhouse.runtime import (
    get_stage_metric,
    materialize,
    release_stages,
    temporary_stages,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A proof has one step per level: a marker byte for the sibling's side, followed by the sibling's digest.
ON_THE_LEFT = b"<"
ON_THE_RIGHT = b">"
ABSENT = b"."
STEP_BYTES = 33

_NODE_SCHEMA = """tree string, level int, position bigint, width bigint, digest binary,
    owner struct<doc_id: bigint, tree: string>, segment binary"""
# Key of the top-level tree. A group's tree key is its value prefixed with "+", or empty for null.
_TOP_TREE = "top"
# Ancestors within this distance have few enough descendants for one task. Longer jumps use a salted join.
_UNSALTED_DISTANCE = 8


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_by: str = "lang",
    block_levels: int = 10,
) -> DataFrame:
    """Return ``(doc_id, leaf, subroot, root, proof)`` for every row. Store the result to verify the corpus later.

    Groups are sorted by the bytes of their string value and leaves by ``doc_id``, both with nulls first.
    Ties on id are broken by leaf digest. Duplicate rows get separate leaves. A group's only leaf is also
    its subroot, and empty input returns no rows. Values of any length are hashed in full (see
    ``leaf_digest``), and other columns are ignored. Each task hashes ``block_levels`` levels over
    ``2 ** block_levels`` nodes at a time; this setting does not affect the digests.
    """
    tree = F.coalesce(F.concat(F.lit("+"), _as_text(group_by)), F.lit(""))
    with temporary_stages() as keep:
        leaves = _build_leaves(
            docs, tree, F.struct(document_id(), F.lit("")), F.unhex(leaf_digest(fields))
        )
        group_nodes, group_height = _build_trees(leaves, block_levels)
        subroots = _build_leaves(
            group_nodes.filter("width = 1"),
            F.lit(_TOP_TREE),
            F.struct(F.lit(0), "tree"),
            F.col("digest"),
        )
        top_nodes, top_height = _build_trees(subroots, block_levels)
        ((root,),) = (
            top_nodes.filter("width = 1").select(_hex(F.max("digest"))).collect()
        )
        proofs = keep(
            _extend_proofs_to_roots(
                group_nodes.union(top_nodes), max(group_height, top_height)
            )
        ).filter("level = 0")
        is_subroot = F.col("tree") == _TOP_TREE
        group_columns = (
            "owner.tree",
            _hex(F.col("digest")).alias("subroot"),
            F.col("segment").alias("onward"),
        )
        groups = keep(materialize(proofs.filter(is_subroot).select(*group_columns)))
    return skew_aware_join(
        proofs.filter(~is_subroot), groups, "tree", row_key="position"
    ).select(
        "owner.doc_id",
        _hex(F.col("digest")).alias("leaf"),
        "subroot",
        F.lit(root).cast("string").alias("root"),
        F.concat("segment", "onward").alias("proof"),
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Check documents against a manifest and return its rows with ``status``, ``folded_root`` and ``verified``.

    A document is ``intact`` if its leaf is in the manifest. An unmatched entry is ``changed`` if an
    unmatched document has the same id, and the root is recomputed from that document and the entry's
    proof. If several documents qualify, the one with the smallest leaf is used. Remaining entries are
    ``missing``. Remaining documents, including any modified document with a null id, are added as
    ``unlisted``. Duplicate documents count once. Callers should compare ``root`` with a trusted copy.
    """
    doc_leaves = docs.select(
        document_id(),
        leaf_digest(fields).alias("leaf"),
        F.lit(False).alias("is_listed"),
    )
    grouped = doc_leaves.union(manifest.select("doc_id", "leaf", F.lit(True))).groupBy(
        "doc_id", "leaf"
    )
    with temporary_stages() as keep:
        compared = grouped.agg(
            F.min("is_listed").alias("is_lost"), F.max("is_listed").alias("is_listed")
        )
        unmatched = materialize(compared.filter("is_lost OR NOT is_listed"))
        unmatched_docs = unmatched.filter("NOT is_listed").select("doc_id", "leaf")
        replacements = unmatched_docs.groupBy("doc_id").agg(
            F.min("leaf").alias("shown")
        )
        stale_entries = skew_aware_join(
            unmatched.filter("is_lost"),
            replacements,
            "doc_id",
            row_key="leaf",
            part_of=unmatched,
        )
        stale_entries = materialize(
            stale_entries.selectExpr(
                "leaf", "shown", "if(shown IS NULL, 'missing', 'changed') AS status"
            )
        )
        unlisted = skew_aware_join(
            unmatched_docs,
            stale_entries.dropna(),
            {"leaf": "shown"},
            "left_anti",
            "leaf",
            part_of=stale_entries,
        )
        stale_entries, unlisted = keep(stale_entries), keep(
            materialize(unlisted.selectExpr("*", "'unlisted' AS status"))
        )
    actual_leaf = F.when(F.col("status").isNull(), F.col("leaf")).otherwise(
        F.col("shown")
    )
    recomputed = skew_aware_join(
        manifest, stale_entries, "leaf", row_key="proof"
    ).select(
        *("doc_id", "leaf", "subroot", "root", "proof"),
        F.coalesce("status", F.lit("intact")).alias("status"),
        compute_root_from_proof(actual_leaf, F.col("proof")).alias("folded_root"),
    )
    is_verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    return recomputed.unionByName(unlisted, allowMissingColumns=True).withColumn(
        "verified", is_verified
    )


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    encoded = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in map(_as_text, fields)
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its proof. Return null if either is null."""

    def hash_parent(digest: Column, step: Column) -> Column:
        side, sibling = _side(step), _sibling(step)
        with_left = F.concat(sibling, digest)
        with_right = F.concat(digest, sibling)
        children = (
            F.when(side == ON_THE_LEFT, with_left)
            .when(side == ON_THE_RIGHT, with_right)
            .otherwise(digest)
        )
        return F.sha2(children, 256)

    return F.aggregate(_proof_steps(proof), leaf, hash_parent)


def sibling_digests(proof: Column) -> Column:
    """Return a proof's sibling digests in hex, ordered from leaf to root."""
    return F.transform(
        F.filter(_proof_steps(proof), lambda step: _side(step) != ABSENT), _sibling
    )


def _proof_steps(proof: Column) -> Column:
    placeholders = F.array_repeat(F.lit(0), (F.length(proof) / STEP_BYTES).cast("int"))
    return F.transform(
        placeholders,
        lambda _, index: F.substring(proof, index * STEP_BYTES + 1, STEP_BYTES),
    )


def _side(step: Column) -> Column:
    return F.substring(step, 1, 1)


def _sibling(step: Column) -> Column:
    return _hex(F.substring(step, 2, STEP_BYTES - 1))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _as_text(name: str) -> Column:
    return F.col(f"`{name}`").cast("string")


def _build_leaves(
    rows: DataFrame, tree: Column, owner: Column, digest: Column
) -> DataFrame:
    """Build the level-0 nodes, with each one's ``position`` in its tree (sorted by owner) and the level's ``width``."""
    key_columns = tree.alias("tree"), owner.cast(
        "struct<doc_id: bigint, tree: string>"
    ).alias("owner")
    staged = materialize(
        rows.select(
            *key_columns,
            digest.alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    indexed = with_position(staged, ["tree", "owner", "digest", "row"])
    tree_ranges = materialize(
        indexed.groupBy("tree").agg(
            F.min("position").alias("first"), F.count("*").alias("width")
        )
    )
    return skew_aware_join(indexed, tree_ranges, "tree", row_key="position").selectExpr(
        "tree", "0 AS level", "position - first AS position", "width", "digest", "owner"
    )


def _build_trees(nodes: DataFrame, block_levels: int) -> tuple[DataFrame, int]:
    """Build trees from their leaves. Return all nodes, each with its one-step ``segment``, and the maximum height."""

    def hash_block(block: pa.Table) -> pa.Table:
        return _build_subtree(block, block_levels)

    finished = []
    while True:
        subtrees = nodes.groupBy(
            "tree", F.shiftright("position", block_levels)
        ).applyInArrow(hash_block, _NODE_SCHEMA)
        subtrees = materialize(
            subtrees,
            unfinished="count_if(segment IS NULL)",
            height="coalesce(max(level), 0)",
        )
        finished.append(subtrees.filter("segment IS NOT NULL"))
        if not get_stage_metric(subtrees, "unfinished"):
            return reduce(DataFrame.union, finished), get_stage_metric(
                subtrees, "height"
            )
        nodes = subtrees.filter("segment IS NULL")


def _build_subtree(block: pa.Table, levels: int) -> pa.Table:
    """Return an aligned block's nodes and their ancestors. The top node's segment is null, or empty if it is a root."""
    block = block.sort_by("position")
    tree, level, offset, width = (
        block[name][0].as_py() for name in ("tree", "level", "position", "width")
    )
    digests, top_level, nodes = block["digest"].to_pylist(), level + levels, []
    while width > 1 and level < top_level:
        nodes += [
            (level, offset + i, width, digest, _encode_proof_step(digests, i))
            for i, digest in enumerate(digests)
        ]
        pairs = (b"".join(digests[i : i + 2]) for i in range(0, len(digests), 2))
        digests = [hashlib.sha256(pair.hex().encode()).digest() for pair in pairs]
        level, offset, width = level + 1, offset // 2, (width + 1) // 2
    nodes.append((level, offset, width, digests[0], b"" if width == 1 else None))

    node_levels, positions, widths, digests, segments = zip(*nodes)
    owners = block["owner"].combine_chunks()
    return pa.table(
        {
            "tree": [tree] * len(nodes),
            "level": pa.array(node_levels, pa.int32()),
            "position": positions,
            "width": widths,
            "digest": digests,
            "owner": pa.concat_arrays(
                [owners, pa.nulls(len(nodes) - len(owners), owners.type)]
            ),
            "segment": pa.array(segments, pa.binary()),
        }
    )


def _encode_proof_step(digests: Sequence[bytes], index: int) -> bytes:
    if index % 2:
        return ON_THE_LEFT + digests[index - 1]
    return (
        ON_THE_RIGHT + digests[index + 1]
        if index + 1 < len(digests)
        else ABSENT.ljust(STEP_BYTES, b"\0")
    )


def _extend_proofs_to_roots(nodes: DataFrame, height: int) -> DataFrame:
    """Extend each leaf's proof segment to the root of its tree and return the materialized result."""
    max_salts = PARTS_PER_PARTITION * int(
        nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distance = 1
    while distance < max(height, 2):
        num_salts = min(2 ** max(0, distance - _UNSALTED_DISTANCE), max_salts)
        descendants = nodes.filter(f"level % {2 * distance} = 0").withColumns(
            {
                "ancestor": F.shiftright("position", distance),
                "part": F.col("position") % num_salts,
            }
        )
        ancestors = nodes.filter(f"level % {2 * distance} = {distance}").selectExpr(
            "tree",
            f"level - {distance} AS level",
            "position AS ancestor",
            f"explode(sequence(0L, {num_salts - 1}L)) AS part",
            "segment AS onward",
        )
        extended = descendants.join(
            ancestors, ["tree", "level", "ancestor", "part"], "left"
        ).selectExpr(
            "tree",
            "level",
            "position",
            "digest",
            "owner",
            "concat(segment, coalesce(onward, X'')) AS segment",
        )
        previous = nodes
        nodes = materialize(extended)
        distance = 2 * distance
        release_stages(previous)
    return nodes
