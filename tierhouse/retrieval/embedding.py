"""Text embedding with a pluggable encoder."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.text import is_blank
from tierhouse.functions.word_hashing import hash_words
from tierhouse.runtime import limit_python_batches

DIMENSION = 768
# Maximum texts per encoder call, so encoder memory usage does not grow with Spark's batch size.
ENCODER_BATCH_SIZE = 512

# Maps a batch of non-blank texts to one vector each. It runs on the executors.
Encoder = Callable[[list[str]], Sequence[Sequence[float]]]


def embed_texts(
    df: DataFrame, text_col: str, dim: int = DIMENSION, encoder: Encoder | None = None
) -> DataFrame:
    """Add an ``embedding`` column that encodes the full text of ``text_col``, or null for blank text.

    The job fails if a vector's length is not ``dim``. The default encoder works offline and captures
    lexical rather than semantic similarity.
    """
    limit_python_batches(df.sparkSession)
    encode = encoder or partial(hash_words, dimension=dim)

    @F.arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        non_null_texts = texts.drop_null()
        matrix = np.empty((len(non_null_texts), dim), np.float32)
        for start in range(0, len(non_null_texts), ENCODER_BATCH_SIZE):
            batch = non_null_texts.slice(start, ENCODER_BATCH_SIZE).to_pylist()
            vectors = encode(batch)
            if len(vectors) != len(batch) or any(
                len(vector) != dim for vector in vectors
            ):
                raise ValueError(
                    f"the encoder must return one vector of length {dim} for each text"
                )
            matrix[start : start + len(batch)] = vectors
        offsets = (
            dim * np.append(0, texts.is_valid().to_numpy(zero_copy_only=False)).cumsum()
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), matrix.ravel(), mask=texts.is_null()
        )

    text = F.col(text_col)
    return df.withColumn("embedding", embed(F.when(~is_blank(text), text)))
