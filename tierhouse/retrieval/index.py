"""An inverted file (IVF) index that stores each vector, uncompressed, in the list of its nearest centroid."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tierhouse.functions.vectors import (
    as_matrix,
    as_vectors,
    in_slices,
    nearest,
    seed_centres,
    squared_distances,
)
from tierhouse.runtime import estimate_size_bytes, limit_python_batches
from tierhouse.sources.model import Model
from tierhouse.sources.warehouse import Warehouse

LIST_COUNT = 128
SAMPLES_PER_CENTROID = 4
# Above this table size, a fixed number of tasks merge the samples before they are collected to the driver.
MAX_DIRECT_DRAW_BYTES = 32 * 2**20
DRAW_MERGERS = 32

_COMMENTS = {
    "id": "向量ID",
    "embedding": "向量",
    "list_id": "倒排列表编号",
    "centre": "列表中心",
    "centre_distance": "到列表中心的距离",
}


@dataclass(frozen=True)
class IvfIndex:
    """The centroids (one row per inverted list) and the vectors with their ``list_id`` and ``centre_distance``."""

    centres: np.ndarray
    vectors: DataFrame


def build_ivf_index(
    vectors: DataFrame, nlist: int = LIST_COUNT, centroids: np.ndarray | None = None
) -> IvfIndex:
    """Assign each vector to its nearest centroid (lowest list ID on ties), training centroids if none are given."""
    centroid_matrix = (
        train_centroids(vectors, nlist)
        if centroids is None
        else np.asarray(centroids, dtype=np.float64)
    )
    assigned_df = with_nearest_lists(vectors, centroid_matrix, 1)
    nearest_cols = {
        "list_id": F.get("list_ids", 0),
        "centre_distance": F.get("list_distances", 0),
    }
    return IvfIndex(
        centroid_matrix,
        assigned_df.withColumns(nearest_cols).drop("list_ids", "list_distances"),
    )


def with_nearest_lists(df: DataFrame, centroids: np.ndarray, count: int) -> DataFrame:
    """Add ``list_ids`` and ``list_distances`` for the ``count`` centroids nearest to each row's ``embedding``."""
    limit_python_batches(df.sparkSession)
    centroids_bc = df.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("list_ids array<int>, list_distances array<double>")
    def rank_centroids(embeddings: pa.Array) -> pa.Array:
        if len(centroids_bc.value) and len(embeddings):
            list_ids, distances = nearest(
                as_matrix(embeddings),
                centroids_bc.value,
                np.arange(len(centroids_bc.value)),
                count,
            )
        else:
            list_ids = distances = np.empty((len(embeddings), 0))
        columns = [as_vectors(list_ids.astype(np.int32)), as_vectors(distances)]
        return pa.StructArray.from_arrays(columns, ["list_ids", "list_distances"])

    return df.withColumn("_ranked", rank_centroids("embedding")).select(
        *df.columns, "_ranked.*"
    )


def train_centroids(
    vectors: DataFrame,
    k: int,
    init_steps: int = 2,
    max_iterations: int = 8,
    min_gain: float = 0.03,
) -> np.ndarray:
    """Train ``k`` centroids with k-means, or return all distinct vectors if there are fewer than ``k``.

    As in k-means|| (Bahmani et al., 2012), each initialization step samples candidates from all vectors,
    favouring those far from earlier candidates. A well-separated subset becomes the initial centroids.
    Each iteration then moves the centroids to their cluster means and reseeds empty clusters, stopping
    early once the relative cost reduction falls below ``min_gain``.
    """
    limit_python_batches(vectors.sparkSession)
    candidates = []
    for step in range(init_steps):
        candidates.extend(
            _sample_centroid_candidates(
                vectors, np.array(candidates), SAMPLES_PER_CENTROID * k, step
            )
        )
    if len(candidates) <= k:
        return np.array(candidates) if candidates else np.empty((0, 0))
    centroids = seed_centres(np.unique(candidates, axis=0), k)
    for step in range(max_iterations):
        centroids, gain = _update_centroids(vectors, centroids)
        if num_empty := k - len(centroids):
            centroids = np.array(
                [
                    *centroids,
                    *_sample_centroid_candidates(
                        vectors, centroids, num_empty, init_steps + step
                    ),
                ]
            )
        elif gain < min_gain:
            break
    return centroids


def _sample_centroid_candidates(
    vectors: DataFrame, centroids: np.ndarray, count: int, seed: int
) -> list[np.ndarray]:
    """Sample up to ``count`` distinct vectors, weighted by squared distance from the existing ``centroids``.

    Uses weighted reservoir sampling: each vector gets an exponentially distributed key (``wait``) that
    shrinks with distance, and the smallest keys are kept. Keys derive from the vector's hash, so
    duplicates count once and task retries produce the same sample.
    """
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def take_smallest_keys(table: pa.Table) -> pa.Table:
        return table.take(
            np.unique(table["wait"].to_numpy(), return_index=True)[1][:count]
        )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reservoir = []
        for batch in in_slices(batches):
            reservoir = take_smallest_keys(
                pa.Table.from_batches([*reservoir, batch])
            ).to_batches()
        yield from reservoir

    def with_sampling_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights = squared_distances(
            as_matrix(batch["embedding"]).astype(np.float64), centroids_bc.value
        )
        sampling_keys = (
            -np.log(batch["luck"].to_numpy()[weights > 0]) / weights[weights > 0]
        )
        return pa.record_batch(
            {"embedding": batch["embedding"].filter(weights > 0), "wait": sampling_keys}
        )

    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "embedding"), 12) + 0.5
    ) / 2**52
    schema = vectors.select("embedding", F.lit(0.0).alias("wait")).schema
    sampled_df = vectors.select("embedding", uniform_hash.alias("luck")).mapInArrow(
        lambda batches: sample_partition(map(with_sampling_keys, in_slices(batches))),
        schema,
    )
    if estimate_size_bytes(vectors) > MAX_DIRECT_DRAW_BYTES:
        sampled_df = sampled_df.repartition(DRAW_MERGERS, "wait").mapInArrow(
            sample_partition, schema
        )
    candidates = take_smallest_keys(sampled_df.toArrow())
    centroids_bc.destroy()
    return (
        list(as_matrix(candidates["embedding"]).astype(np.float64))
        if candidates.num_rows
        else []
    )


def _update_centroids(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one k-means iteration and return the non-empty cluster means and the relative drop in squared error.

    Each task emits one partial sum per centroid. These are merged by centroid on the executors, so only
    the totals are collected to the driver.
    """
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    shape = (len(centroids), centroids.shape[1] + 2)

    def to_record_batch(totals: np.ndarray) -> pa.RecordBatch:
        non_empty = np.flatnonzero(totals[:, -1])
        return pa.RecordBatch.from_arrays(
            [pa.array(non_empty), as_vectors(totals[non_empty])], ["list_id", "total"]
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in in_slices(batches):
            points = as_matrix(batch["embedding"]).astype(np.float64)
            scores = (centroids_bc.value**2).sum(axis=1) - 2 * (
                points @ centroids_bc.value.T
            )
            squared_errors = scores.min(axis=1) + np.einsum("ij,ij->i", points, points)
            membership = scores.argmin(axis=1) == np.arange(shape[0])[:, None]
            totals += membership @ np.column_stack(
                [points, squared_errors, np.ones(len(points))]
            )
        yield to_record_batch(totals)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            np.add.at(totals, batch["list_id"].to_numpy(), as_matrix(batch["total"]))
        yield to_record_batch(totals)

    schema = "list_id bigint, total array<double>"
    partial_sums = vectors.select("embedding").mapInArrow(compute_partial_sums, schema)
    result = (
        partial_sums.repartition("list_id")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    centroids_bc.destroy()
    list_ids = result["list_id"].to_numpy()
    totals = as_matrix(result["total"])
    new_centroids = centroids.copy()
    sums = totals[:, :-2]
    cost = totals[:, -2].sum()
    counts = totals[:, -1]
    new_centroids[list_ids] = sums / counts[:, None]
    cost_reduction = counts @ ((new_centroids - centroids)[list_ids] ** 2).sum(axis=1)
    return new_centroids[np.sort(list_ids)], cost_reduction / cost if cost > 0 else 0.0


def _build_index_models(name: str) -> tuple[Model, Model]:
    vectors_model = Model(
        f"{name}_vectors",
        "按倒排列表存放的向量",
        _COMMENTS,
        partition_by="list_id",
        order_by=["id"],
    )
    return vectors_model, Model(
        f"{name}_centres", "倒排列表的中心", _COMMENTS, partition_by=None, order_by=()
    )


def save_index(warehouse: Warehouse, name: str, index: IvfIndex) -> IvfIndex:
    """Overwrite the stored index, partitioned by ``list_id``, and return the saved version."""
    vectors_model, centroids_model = _build_index_models(name)
    columns = {
        "list_id": np.arange(len(index.centres), dtype=np.int32),
        "centre": as_vectors(index.centres),
    }
    schema = (
        StructType().add("list_id", "integer").add("centre", ArrayType(DoubleType()))
    )
    warehouse.replace(
        centroids_model,
        warehouse.spark.createDataFrame(pa.table(columns), schema).coalesce(1),
    )
    warehouse.replace(vectors_model, index.vectors.hint("rebalance", "list_id"))
    return IvfIndex(index.centres, warehouse.read(vectors_model.name))


def load_index(warehouse: Warehouse, name: str) -> IvfIndex:
    """Load a stored index.

    Raises ``LookupError`` if it is missing or an interrupted rebuild left its vectors older than its centroids.
    """
    vectors_model, centroids_model = _build_index_models(name)
    vectors_ts = warehouse.loaded_at(vectors_model.name)
    centroids_ts = warehouse.loaded_at(centroids_model.name)
    if vectors_ts is None or centroids_ts is None or vectors_ts < centroids_ts:
        raise LookupError(
            f"the index {name} is absent or its last rebuild didn't finish"
        )
    centroids = warehouse.read(centroids_model.name).toArrow().sort_by("list_id")
    return IvfIndex(
        as_matrix(centroids["centre"]) if centroids.num_rows else np.empty((0, 0)),
        warehouse.read(vectors_model.name),
    )
