"""Store token ids as length-delimited binary records, with a separate offset index for shuffled reads.

A dataset is a folder of ``records/part-NNNNN.rec`` files in ascending ``doc_id`` order and a Parquet
table ``index``. All numbers are little-endian. The record layout is::

    uint64 payload length | uint32 masked CRC-32 of that length | payload | uint32 masked CRC-32 of the payload

The payload layout is ``int64 doc_id | bool has a doc_id | uint8 bytes per id | token ids``.

Tasks access files through ``pyarrow.fs``. Each file is written to a temporary path and renamed when
complete, task retries are idempotent, and the dataset exists only once Spark has committed the index.
"""

import math
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierhouse.llm.batches import (
    SLICE_BYTES,
    flatten_text_bytes,
    lengths_to_offsets,
    iter_text_slices,
    small_batches,
)
from tierhouse.llm.corpus import document_id, normalized_text
from tierhouse.runtime import materialize
from tierhouse.sources.declared import MEGABYTE
from tierhouse.sources.folder import Folder
from tierhouse.sources.task_files import resolve_file_system

LENGTH_BYTES = 8
CHECKSUM_BYTES = 4
PAYLOAD_HEAD = "<q?B"
# Masking a CRC (rotating it and adding this constant) keeps it reliable for data with embedded CRCs.
MASK_DELTA = 0xA282EAD8

INDEX_SCHEMA = "doc_id long, position long, start long, n_tokens long, part long, offset long, length long"

MAX_CACHED_WORDS = 1_500_000
WORDS_PER_CALL = 256


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


def masked_checksum(data: bytes | memoryview) -> bytes:
    """Return the CRC-32 of the data, rotated right by 15 bits and offset by a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        CHECKSUM_BYTES, "little"
    )


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize a document id and its token ids as one record."""
    payload = (
        struct.pack(PAYLOAD_HEAD, doc_id or 0, doc_id is not None, ids.itemsize)
        + ids.tobytes()
    )
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def unframe(record: bytes | memoryview) -> tuple[int | None, np.ndarray]:
    """Validate a record's length and checksums, then return its document id and token ids."""
    header_size = LENGTH_BYTES + CHECKSUM_BYTES
    length = record[:LENGTH_BYTES]
    payload = record[header_size:-CHECKSUM_BYTES]
    if record[LENGTH_BYTES:header_size] != masked_checksum(length) or int.from_bytes(
        length, "little"
    ) != len(payload):
        raise CorruptRecordError("the length of a record is damaged")
    if record[-CHECKSUM_BYTES:] != masked_checksum(payload):
        raise CorruptRecordError("the payload of a record is damaged")
    doc_id, has_id, bytes_per_id = struct.unpack_from(PAYLOAD_HEAD, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(PAYLOAD_HEAD)
    )


def write_token_records(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    by_words: bool = False,
    text_bytes_per_file: int = 256 * MEGABYTE,
) -> DataFrame:
    """Tokenize every text, append ``end_id``, write a new dataset and return its index.

    The index contains ``doc_id``, ``position`` (global record index), ``start`` (global token offset),
    ``n_tokens``, and the ``part``, ``offset`` and ``length`` of each record. Null and empty texts
    encode to just ``end_id``, and each text is one record regardless of length. Null ids sort first,
    duplicate ids are ordered by text hash, and duplicate rows are preserved. Other columns are ignored.
    Empty input produces an empty index.

    ``by_words`` encodes each distinct word once per task. This is several times faster, but only
    correct for tokenizers that ignore case and whitespace; others raise ``ValueError``.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    if folder.exists("index/_SUCCESS"):
        raise FileExistsError(f"{location} already holds a dataset")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_words and not _Encoder(definition, end_id).encodes_words_apart():
        raise ValueError(
            "this tokenizer keeps case or white space, so texts cannot be encoded word by word"
        )

    texts_df = docs.select(document_id(), normalized_text().alias("text"))
    sort_keys = "doc_id", F.xxhash64("text")
    num_files = _task_count(texts_df, "octet_length(text)", text_bytes_per_file)
    write_partition = partial(
        _write_part,
        location=folder.location,
        definition=definition,
        end_id=end_id,
        by_words=by_words,
    )
    sorted_df = texts_df.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with small_batches(spark):
        entries = materialize(sorted_df.mapInArrow(write_partition, INDEX_SCHEMA))

    # Task positions are file-relative. Make them global with running totals, which need only one row per file.
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_totals = entries.groupBy("part").agg(
        F.count("*").alias("records"), F.sum("n_tokens").alias("ids")
    )
    part_offsets = part_totals.select(
        "part",
        *(
            F.zeroifnull(F.sum(name).over(preceding_parts)).alias(name)
            for name in ("records", "ids")
        ),
    )
    index = entries.join(materialize(part_offsets), "part").selectExpr(
        "doc_id",
        "position + records AS position",
        "start + ids AS start",
        "n_tokens",
        "part",
        "offset",
        "length",
    )
    index.write.parquet(folder.uri("index"))
    return spark.read.parquet(folder.uri("index"))


def read_token_records(
    spark: SparkSession, location: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read a dataset as ``(doc_id, position, start, ids)``, with token ids packed as little-endian uint32.

    Records are returned in write order, or in a random order determined by ``shuffle_seed``. Only the
    index is shuffled; tasks then seek to their records. A corrupt record fails the job.
    """
    folder = Folder(spark, location)
    index = spark.read.parquet(folder.uri("index"))
    sort_key = (
        F.col("position")
        if shuffle_seed is None
        else F.xxhash64("position", F.lit(shuffle_seed))
    )
    sorted_index = index.repartitionByRange(
        _task_count(index, "length", 64 * MEGABYTE), sort_key
    ).sortWithinPartitions(sort_key)
    read_partition = partial(_read_entries, location=folder.location)
    return sorted_index.mapInArrow(
        read_partition, "doc_id long, position long, start long, ids binary"
    )


def _task_count(df: DataFrame, size_expr: str, bytes_per_task: int) -> int:
    """Return a task count that respects ``bytes_per_task`` and uses all cores unless the input is small."""
    total_bytes = df.selectExpr(f"sum({size_expr})").first()[0] or 1
    return max(
        math.ceil(total_bytes / bytes_per_task),
        min(total_bytes // MEGABYTE, df.sparkSession.sparkContext.defaultParallelism),
    )


def _prenormalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and insert a space between an ASCII letter and a following period or comma.

    An uppercase letter before a non-ASCII character is left unchanged, because a combining accent may
    compose differently with it.
    """
    data, offsets = flatten_text_bytes(texts)
    data = data.copy()
    data[:-1][(data[:-1] - ord("A") < 26) & (data[1:] < 0x80)] += ord("a") - ord("A")
    insert_positions = 1 + np.flatnonzero(
        (data[:-1] - ord("a") < 26) & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    )
    buffers = offsets + np.searchsorted(insert_positions, offsets), np.insert(
        data, insert_positions, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


class _Encoder:
    """Encodes texts as a flat array of token ids plus per-text offsets."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.dtype(
            "<u2"
            if max(self._tokenizer.get_vocab_size() - 1, end_id) < 2**16
            else "<u4"
        )
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._words = pa.chunked_array([], pa.large_string())
        self._word_ids = pa.chunked_array([self._encode_words([])])

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), self._id_type
        ), lengths_to_offsets([len(ids) for ids in ids_per_text])

    def by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(self._respelled(texts))
        dict_encoded = words.flatten().dictionary_encode()
        # Keep the hash table small: build it on the batch's distinct words and probe it with the larger cache.
        match_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_hits = match_indices[match_indices >= 0]
        cache_misses = np.delete(np.arange(len(dict_encoded.dictionary)), cache_hits)
        new_words = dict_encoded.dictionary.take(cache_misses)
        new_ids = self._encode_words(new_words.to_pylist())
        word_ids = pa.concat_arrays(
            [*self._word_ids.filter(match_indices >= 0).chunks, new_ids]
        )
        if len(self._words) < MAX_CACHED_WORDS:
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._word_ids = pa.chunked_array([*self._word_ids.chunks, new_ids])
        ids = word_ids.take(
            np.argsort(np.concatenate([cache_hits, cache_misses]))[
                dict_encoded.indices.to_numpy()
            ]
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def encodes_words_apart(self) -> bool:
        """Return whether ``by_words`` matches ``whole`` on a probe text that exercises every preprocessing step."""
        probe = pa.array([" One  TWO,\tit's three.\n\n4 x., Élan! "])
        return np.array_equal(self.by_words(probe)[0], self.whole(probe)[0])

    def _respelled(self, texts: pa.Array) -> pa.Array:
        """Pre-normalize texts, except those containing a special token (ignoring case), as these need exact matches."""
        normalized = _prenormalise_texts(texts)
        token_pattern = "|".join(map(re.escape, self._added_tokens))
        if (
            token_pattern
            and (
                has_special_token := pc.match_substring_regex(
                    texts, token_pattern, ignore_case=True
                )
            ).true_count
        ):
            return pc.if_else(
                has_special_token,
                pa.concat_arrays([texts]).cast(normalized.type),
                normalized,
            )
        return normalized

    def _encode_words(self, words: list[str]) -> pa.LargeListArray:
        ids, word_indices = [], [np.empty(0, np.int64)]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            word_indices.append(np.array(encoding.word_ids, np.int64) + start)
        lengths = np.bincount(np.concatenate(word_indices), minlength=len(words))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(ids, self._id_type)
        )


def _record_file(location: str, part: int) -> tuple[FileSystem, str]:
    return resolve_file_system(f"{location}/records/part-{part:05d}.rec")


def _write_part(
    batches: Iterator[pa.RecordBatch],
    location: str,
    definition: str,
    end_id: int,
    by_words: bool,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to its part file and yield index entries with file-relative positions."""
    part = TaskContext.get().partitionId()
    encoder = _Encoder(definition, end_id)
    encode = encoder.by_words if by_words else encoder.whole
    fs, path = _record_file(location, part)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    fs.create_dir(folder)
    record_count = token_count = 0
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            ids, token_offsets = encode(rows["text"])
            ids, token_offsets = np.insert(
                ids, token_offsets[1:], end_id
            ), token_offsets + np.arange(len(token_offsets))
            records = list(
                map(
                    frame,
                    rows["doc_id"].to_pylist(),
                    np.split(ids, token_offsets[1:-1]),
                )
            )
            byte_offsets = stream.tell() + lengths_to_offsets(
                [len(record) for record in records]
            )
            stream.write(b"".join(records))
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "position": record_count + np.arange(len(rows)),
                    "start": token_count + token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                    "part": np.full(len(rows), part),
                    "offset": byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                }
            )
            record_count, token_count = record_count + len(rows), token_count + len(ids)
    fs.move(temp_path, path)


def _read_entries(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    """Read the records referenced by index entries in chunks of a few megabytes."""
    for batch in batches:
        preceding_bytes = lengths_to_offsets(batch["length"].to_numpy())[:-1]
        chunk_starts = np.flatnonzero(
            np.diff(preceding_bytes // SLICE_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*chunk_starts, len(batch)]):
            entries = batch[start:stop]
            doc_ids, ids = zip(*map(unframe, _fetch_record_bytes(entries, location)))
            packed_ids = pa.array(
                [token_ids.astype("<u4").tobytes() for token_ids in ids], pa.binary()
            )
            columns = [
                pa.array(doc_ids, pa.int64()),
                entries["position"],
                entries["start"],
                packed_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "position", "start", "ids"])


def _fetch_record_bytes(entries: pa.RecordBatch, location: str) -> Iterator[memoryview]:
    """Yield each entry's record bytes, coalescing contiguous records in a file into a single read."""
    parts, offsets, lengths = (
        entries[name].to_numpy() for name in ("part", "offset", "length")
    )
    ends = offsets + lengths
    read_boundaries = (
        np.flatnonzero((parts[1:] != parts[:-1]) | (offsets[1:] != ends[:-1])) + 1
    )
    for start, stop in pairwise([0, *read_boundaries, len(entries)]):
        fs, path = _record_file(location, parts[start])
        with fs.open_input_file(path) as file:
            data = memoryview(
                file.read_at(ends[stop - 1] - offsets[start], offsets[start])
            )
        for record_start, record_end in zip(
            offsets[start:stop] - offsets[start], ends[start:stop] - offsets[start]
        ):
            yield data[record_start:record_end]
