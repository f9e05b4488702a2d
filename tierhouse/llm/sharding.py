"""Partition documents into size-balanced shards clustered by metadata, using the leaves of a k-d tree.

Each distinct text is a point, with its metadata as coordinates and its byte size as weight. All nodes in a
tree level are split together, each along its widest dimension at the exact weighted median. Medians are
found by iteratively refining histograms over all points, collecting one row per node per pass to the
driver. A heavy point, such as a group of duplicates, moves across the median if its own side lacks
capacity, and the nearest light points restore the balance. Only DataFrame functions are used.
"""

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tierhouse.functions.general import prevent_inlining
from tierhouse.llm.corpus import json_literal
from tierhouse.operators.joins import skew_aware_join
from tierhouse.runtime import (
    get_stage_metric,
    create_local_df,
    materialize,
    temporary_stages,
)

# Per-row overhead in bytes, in addition to the text.
ROW_BYTES = 8
DEFAULT_DIMENSIONS = ("lang", "source", "n_chars")
HISTOGRAM_BINS = 1024
# A point is heavy if it exceeds this fraction of a shard, so there are fewer than 50 heavy points per shard.
HEAVY_SHARE = 0.02
# A sort key is a coordinate followed by a hash tiebreaker, so a median can split points with identical metadata.
COORDINATE_BITS, TIE_BITS = 28, 34


class _NodeSplit(NamedTuple):
    """A split that routes light points whose key in ``dimension`` exceeds ``cut`` to node ``upper``."""

    dimension: int
    cut: int
    upper: int


_LevelSplits = dict[int, _NodeSplit]


class _MedianSearch(NamedTuple):
    """Search state for a weighted median located ``wanted`` bytes into the key range ``[low, high]``."""

    dimension: int
    low: int
    high: int
    wanted: int


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[str] = DEFAULT_DIMENSIONS,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``(*carry, size, shard, slot)`` per row, given a shard count (``shards``) or size (``target_bytes``).

    ``size`` is the text's UTF-8 byte length plus 8, and ``slot`` is the row's zero-based position within its
    shard in a deterministic shuffled order. ``carry`` columns with any of these three names are replaced.
    Numeric and temporal dimensions keep their order, with nulls as the lowest value. Other dimensions are
    hashed, with null as a distinct value.

    Identical texts, including null and empty ones, form one point and always share a shard. A text or
    duplicate group larger than a shard gets its own oversized shard, and the remaining data is balanced
    across the others. Metadata ties are broken by hash. Each split is within 1% of a shard of its median,
    unless there are too few light points. With fewer points than shards, some shards are empty. Empty
    input returns no rows.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give at least one dimension, and a positive number of either shards or target bytes"
        )
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    passthrough_cols = [
        docs[f"`{name}`"]
        for name in carry
        if name.lower() not in ("size", "shard", "slot")
    ]
    hashed_df = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        (F.octet_length(text).cast("bigint") + ROW_BYTES).alias("size"),
        F.xxhash64(text).alias("text_hash"),
        F.xxhash64(text, "doc_id").alias("row_hash"),
        F.array(*(_as_number(docs, name) for name in dimensions)).alias("place"),
    )
    ranges_sql = ", ".join(
        f"array(min(place[{axis}]), max(place[{axis}]))"
        for axis in range(len(dimensions))
    )
    with temporary_stages() as retain:
        narrow_df = materialize(
            hashed_df.drop("carried"),
            total="coalesce(sum(size), 0)",
            ranges=f"array({ranges_sql})",
        )
        total_bytes = get_stage_metric(narrow_df, "total")
        keys = _sort_keys(get_stage_metric(narrow_df, "ranges"))
        shards = shards or max(1, math.ceil(total_bytes / target_bytes))
        aggregates = (
            F.count("*").alias("rows"),
            F.sum("size").alias("size"),
            F.min("place").alias("place"),
        )
        points = materialize(
            narrow_df.groupBy("text_hash").agg(*aggregates).withColumn("keys", keys)
        )
        levels, heavy_points = _build_kd_tree(
            points,
            shards,
            _target_shard_bytes(points, total_bytes, shards),
            len(dimensions),
        )

        # Only duplicates and heavy points need an explicit shard assignment; other rows are routed by the tree.
        heavy_assignments = heavy_points.selectExpr("text_hash", "shard AS given")
        overrides = skew_aware_join(
            _route_to_shards(points, levels),
            heavy_assignments,
            "text_hash",
            row_key="text_hash",
        )
        overrides = overrides.filter("rows > 1 OR given IS NOT NULL").selectExpr(
            "text_hash", "nvl(given, shard) AS given"
        )
        overrides = retain(materialize(overrides))

        def add_shard_column(df: DataFrame) -> DataFrame:
            joined_df = skew_aware_join(
                df, overrides, "text_hash", row_key="row_hash", keys_from=narrow_df
            )
            return _route_to_shards(
                joined_df.withColumn("keys", keys), levels
            ).withColumn("shard", F.coalesce("given", "shard"))

        slot_offsets = retain(
            _compute_slot_offsets(add_shard_column(narrow_df), shards)
        )
        sharded_df = add_shard_column(hashed_df).withColumn(
            "hash_range", _hash_range(hashed_df, shards)
        )
    rank_in_range = F.row_number().over(
        Window.partitionBy("shard", "hash_range").orderBy("row_hash")
    )
    slot = (F.col("first_slot") + rank_in_range - 1).alias("slot")
    return sharded_df.join(slot_offsets, ["shard", "hash_range"], "left").select(
        "carried.*", "size", "shard", slot
    )


def write_shards(docs: DataFrame, location: str, **options) -> None:
    """Write full documents to a new Parquet dataset partitioned by ``shard``. Options go to ``assign_shards``."""
    sharded_df = assign_shards(docs, carry=docs.columns, **options)
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(location)


def _as_number(docs: DataFrame, name: str) -> Column:
    value = docs[f"`{name}`"]
    data_type = docs.schema[name].dataType
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return F.xxhash64(value).cast("double")


def _sort_keys(ranges: Sequence[Sequence[float | None]]) -> Column:
    """Build an array column holding a point's sort key for each dimension."""
    tiebreaker = F.shiftrightunsigned("text_hash", 64 - TIE_BITS)
    keys = []
    for axis, (low, high) in enumerate(ranges):
        scaled = F.try_divide(
            F.col("place")[axis] - (low or 0.0), F.lit((high or 0.0) - (low or 0.0))
        )
        coordinate = (F.coalesce(scaled, F.lit(0.0)) * (2**COORDINATE_BITS - 1)).cast(
            "bigint"
        )
        keys.append(F.shiftleft(coordinate, TIE_BITS) + tiebreaker)
    return F.array(*keys)


def _to_node_list(entries: dict[int, NamedTuple]) -> list[dict | None]:
    return [
        entries[node]._asdict() if node in entries else None
        for node in range(max(entries) + 1)
    ]


def _route_to_shards(points: DataFrame, levels: Sequence[_LevelSplits]) -> DataFrame:
    """Add ``shard``, the node each point reaches by traversing ``levels``. A node's id is that of its first leaf."""

    def descend(node: Column, level: Column) -> Column:
        split = F.get(level, node)
        return F.when(
            F.col("keys")[split["dimension"]] > split["cut"], split["upper"]
        ).otherwise(node)

    split_type = "struct<dimension: int, cut: bigint, upper: int>"
    tree = json_literal(list(map(_to_node_list, levels)), f"array<array<{split_type}>>")
    return points.withColumn(
        "shard", prevent_inlining(F.aggregate(tree, F.lit(0), descend))
    )


def _target_shard_bytes(points: DataFrame, total_bytes: int, shards: int) -> int:
    """Compute the target shard size in bytes after reserving a dedicated shard for each oversized point."""
    for (size,) in points.select("size").orderBy(F.desc("size")).take(shards - 1):
        if size * shards <= total_bytes:
            break
        total_bytes = total_bytes - size
        shards = shards - 1
    return max(1, math.ceil(total_bytes / shards))


def _build_kd_tree(
    points: DataFrame, shards: int, shard_bytes: int, num_dimensions: int
) -> tuple[list[_LevelSplits], DataFrame]:
    """Return the splits for each tree level and the heavy points with their assigned ``shard``.

    A node with an odd number of leaves is split in proportion to its children's leaf counts. Point
    weights are capped at ``shard_bytes``.
    """

    def create_heavy_points_df() -> DataFrame:
        rows = [
            (*point, node)
            for node, node_points in heavy_by_node.items()
            for point in node_points
        ]
        return create_local_df(
            points.sparkSession,
            rows,
            "text_hash bigint, size bigint, keys array<bigint>, shard int",
        )

    points = points.selectExpr(
        "text_hash", f"least(size, {shard_bytes}L) AS size", "keys"
    )
    is_heavy = F.col("size") > HEAVY_SHARE * shard_bytes
    levels = []
    leaf_counts = {0: shards}
    heavy_by_node = {0: points.filter(is_heavy).collect()}
    root_stats = None
    stats_sql = "struct(min(keys[{0}]) AS low, max(keys[{0}]) AS high, stddev_pop(shiftright(keys[{0}], {1})) AS spread)"
    stats_col = F.array(
        *(F.expr(stats_sql.format(axis, TIE_BITS)) for axis in range(num_dimensions))
    )
    for _ in range((shards - 1).bit_length()):
        light_points, searches, capacities = (
            _route_to_shards(points.filter(~is_heavy), levels),
            {},
            {},
        )
        all_points = light_points.union(create_heavy_points_df())
        for node, size, node_stats in (
            all_points.groupBy("shard").agg(F.sum("size"), stats_col).collect()
        ):
            root_stats = root_stats or node_stats
            if leaf_counts[node] > 1:
                axis, lower_bytes = (
                    _select_split_dimension(node_stats, root_stats),
                    size * (leaf_counts[node] // 2) // leaf_counts[node],
                )
                searches[node] = _MedianSearch(
                    axis, node_stats[axis].low, node_stats[axis].high, lower_bytes
                )
                capacities[node] = size / leaf_counts[node]
        if not searches:
            break

        split_keys, upper_nodes, rebalance_searches = (
            _find_weighted_medians(all_points, searches),
            {},
            {},
        )
        for node, search in searches.items():
            upper = upper_nodes[node] = node + leaf_counts[node] // 2
            leaf_counts[node], leaf_counts[upper] = child_leaf_counts = (
                upper - node,
                node + leaf_counts[node] - upper,
            )
            if heavy_by_node.get(node):
                heavy_by_node[node], heavy_by_node[upper] = _split_heavy_points(
                    heavy_by_node[node],
                    search.dimension,
                    split_keys[node],
                    child_leaf_counts,
                    capacities[node],
                )
                rebalance_searches[node] = search._replace(
                    wanted=max(
                        0,
                        search.wanted
                        - sum(point.size for point in heavy_by_node[node]),
                    )
                )
        split_keys |= _find_weighted_medians(light_points, rebalance_searches)
        levels.append(
            {
                node: _NodeSplit(search.dimension, split_keys[node], upper_nodes[node])
                for node, search in searches.items()
            }
        )
    return levels, create_heavy_points_df()


def _select_split_dimension(
    node_stats: Sequence[Row], root_stats: Sequence[Row]
) -> int:
    """Return the dimension with the largest spread relative to the full corpus, taking the first on ties."""
    relative_spreads = [
        round(node.spread / root.spread, 6) if root.spread else 0
        for node, root in zip(node_stats, root_stats)
    ]
    return relative_spreads.index(max(relative_spreads))


def _split_heavy_points(
    points: Sequence[Row],
    dimension: int,
    split_key: int,
    leaf_counts: tuple[int, int],
    leaf_capacity: float,
) -> tuple[list[Row], list[Row]]:
    """Bin-pack heavy points into a node's two children, largest first. Each stays on its side if it fits a leaf."""
    child_points = ([], [])
    loads = [[0] * count for count in leaf_counts]
    for point in sorted(points, key=lambda p: (-p.size, p.text_hash)):
        side = point.keys[dimension] > split_key
        if (
            loads[side][0] + point.size > leaf_capacity
            and loads[not side][0] < loads[side][0]
        ):
            side = not side
        heapq.heapreplace(loads[side], loads[side][0] + point.size)
        child_points[side].append(point)
    return child_points


def _find_weighted_medians(
    routed_points: DataFrame, searches: dict[int, _MedianSearch]
) -> dict[int, int]:
    """Return, for each node, the key at which the cumulative point size is closest to the target byte count."""
    split_keys = {node: search.high for node, search in searches.items()}
    while searches:
        searches_col = json_literal(
            _to_node_list(searches),
            "array<struct<dimension: int, low: long, high: long, wanted: long>>",
        )
        points_in_range = (
            routed_points.withColumn("search", F.get(searches_col, "shard"))
            .selectExpr("shard", "size", "search.*", "keys[search.dimension] AS key")
            .filter("key BETWEEN low AND high")
            .withColumn(
                "bin",
                F.expr(f"(key - low) DIV ((high - low) DIV {HISTOGRAM_BINS} + 1)"),
            )
        )
        bins = points_in_range.groupBy("shard", "dimension", "wanted", "bin").agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("size"),
        )
        preceding_bytes = F.sum("size").over(
            Window.partitionBy("shard").orderBy("bin")
        ) - F.col("size")
        median_bins = bins.withColumn(
            "wanted", F.col("wanted") - preceding_bytes
        ).filter("wanted >= 0 AND wanted < size")
        searches = {}
        for row in median_bins.collect():
            if row.low == row.high:
                split_keys[row.shard] = row.low - (2 * row.wanted < row.size)
            else:
                searches[row.shard] = _MedianSearch(
                    row.dimension, row.low, row.high, row.wanted
                )
    return split_keys


def _hash_range(df: DataFrame, shards: int) -> Column:
    """Bucket rows by hash range. Each range is numbered separately so that no task sorts an entire shard."""
    num_ranges = math.ceil(
        8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) / shards
    )
    return F.shiftright("row_hash", 64 - num_ranges.bit_length())


def _compute_slot_offsets(sharded_df: DataFrame, shards: int) -> DataFrame:
    counts = sharded_df.groupBy(
        "shard", _hash_range(sharded_df, shards).alias("hash_range")
    ).count()
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("hash_range")
    ) - F.col("count")
    return materialize(
        counts.select("shard", "hash_range", preceding_rows.alias("first_slot"))
    )
