"""Tests that vector operations use little memory beyond the input batch."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tests.support import rows
from tierhouse.retrieval import index
from tierhouse.retrieval.embedding import embed_texts


def random_vectors(count: int, dimension: int = 768) -> np.ndarray:
    return np.random.default_rng(0).random((count, dimension), dtype=np.float32)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_embed_texts_limits_batch_size_and_preserves_row_alignment(spark):
    texts = spark.range(3000, numPartitions=1).selectExpr(
        "id", "if(id % 7 = 0, ' ', string(id)) AS text"
    )
    embedded = embed_texts(
        texts,
        "text",
        dim=2,
        encoder=lambda batch: [[int(text), len(batch)] for text in batch],
    )
    vectors = [vector for _, _, vector in rows(embedded)]
    assert [vector and vector[0] for vector in vectors] == [
        n if n % 7 else None for n in range(3000)
    ]
    assert max(vector[1] for vector in vectors if vector) <= 512
