"""Deterministic, size-limited sampling of full texts for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.llm.corpus import document_id, normalized_text
from tierhouse.runtime import materialize, release_stages


class SampleLimits(NamedTuple):
    """Maximum row count and total text bytes of a training sample."""

    rows: int = 4000
    text_bytes: int = 8 * 2**20


class Sample(NamedTuple):
    """Distinct texts with their labels and sample weights (the number of distinct texts each represents)."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def select_sampling_keys(docs: DataFrame, *columns: Column) -> DataFrame:
    """Return ``(doc_id, draw, size, *columns)``, a narrow projection of text hash and byte size used for sampling."""
    text = normalized_text()
    return docs.select(
        document_id(),
        F.xxhash64(text).alias("draw"),
        F.octet_length(text).alias("size"),
        *columns
    )


def sample_texts(
    docs: DataFrame, labelled_keys: DataFrame, limits: SampleLimits
) -> Sample:
    """Draw a stratified sample within ``limits``, roughly balanced across non-null labels in ``labelled_keys``.

    Texts are sampled by hash, so the result doesn't depend on partitioning. Texts larger than a
    quarter of the byte limit are excluded.
    """
    eligible_keys = labelled_keys.filter(
        F.col("label").isNotNull() & (F.col("size") <= limits.text_bytes // 4)
    )
    distinct_keys = materialize(
        eligible_keys.select("draw", "size", "label").distinct()
    )
    # A sample cannot contain more labels than rows.
    label_counts = (
        distinct_keys.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(limits.rows)
    )
    keys_with_counts = distinct_keys.join(F.broadcast(label_counts), "label")
    # Estimate each text's rank within its label from its uniform hash to avoid a per-label sort.
    rank_order = [(F.col("draw") / 2.0**64 + 0.5) * F.col("count"), "draw", "label"]
    sampled_keys = (
        keys_with_counts.filter(rank_order[0] <= 2 * limits.rows)
        .orderBy(*rank_order)
        .limit(limits.rows)
        .withColumn("bytes_so_far", F.sum("size").over(Window.orderBy(*rank_order)))
        .filter(F.col("bytes_so_far") <= limits.text_bytes)
        .groupBy("draw")
        .agg(F.max(F.struct("label", "count")).alias("stratum"))
    )
    texts = docs.select(normalized_text().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    sampled_texts = (
        texts.join(F.broadcast(sampled_keys), "draw")
        .select("draw", "text", "stratum.*")
        .distinct()
    )
    table = sampled_texts.toArrow().sort_by("draw")
    release_stages(distinct_keys)
    labels = table["label"].to_numpy()
    _, stratum_indices, sample_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    return Sample(
        table["text"].combine_chunks(),
        labels,
        table["count"].to_numpy() / sample_counts[stratum_indices],
    )
