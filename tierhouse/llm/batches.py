"""Helpers for applying Python and NumPy code to texts and rows in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 4 * 2**20
ROWS_PER_BATCH = 4096
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TextBatchFunction = Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray]]


def map_text_batches(
    text: Column, init_task: Callable[[], TextBatchFunction], schema: str
) -> Column:
    """Apply a batch function to non-null texts and return a struct column with the given ``schema``.

    ``init_task`` runs once per task and returns the batch function. That function receives a few
    megabytes of texts at a time, or a single longer text, and returns one array per field.
    """

    @F.arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = init_task()
        for batch in batches:
            for text_slice in iter_text_slices(batch):
                result = batch_fn(batch[text_slice])
                yield pa.StructArray.from_arrays(list(result.values()), list(result))

    return process_batches(text)


def map_partition_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply a generator to each partition's rows in order, passing list values as NumPy arrays."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_python_values(column: pa.Array) -> Sequence:
        return (
            column.to_numpy(zero_copy_only=False)
            if pa.types.is_list(column.type)
            else column.to_pylist()
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = transform(
            row
            for batch in batches
            for row in zip(*map(to_python_values, batch.columns))
        )
        while rows := list(islice(output_rows, ROWS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(*args) for args in zip(zip(*rows), arrow_schema.types)],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, spark_schema)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to ``SLICE_BYTES``. This saves memory without affecting results."""
    spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply ``use_small_batches`` to jobs started in this context, then restore the previous setting."""
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING)
    use_small_batches(spark)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_limit)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``max_bytes`` of text, releasing unused Arrow memory after each."""
    sizes = pc.binary_length(texts).to_numpy()
    byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    slice_starts = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1))
    for bounds in pairwise([*slice_starts.tolist(), len(texts)]):
        yield slice(*bounds)
        pa.default_memory_pool().release_unused()


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays to an Arrow list array."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(arr) for arr in arrays]).astype(np.int32),
        np.concatenate(arrays),
    )
