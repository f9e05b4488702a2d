"""Byte-level BPE encoding and decoding as Spark higher-order functions.

Python only handles pre-tokenization. It emits one row per block of documents, containing the block's
distinct words as byte arrays and each text as indices into those words. Spark applies the ranked merges
to every distinct word, looking up pairs in a literal rank map, and concatenates the results.
Words common to most blocks are encoded once up front into a size-bounded dictionary that tasks read
from the shared directory. Each block includes its own words, so no text is shuffled or materialized.
"""

import base64
import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.batches import SLICE_BYTES, flatten_text_bytes, iter_text_slices
from tierhouse.llm.corpus import json_literal, document_id, normalized_text
from tierhouse.runtime import estimate_size_bytes, materialize
from tierhouse.sources.task_files import resolve_file_system

# Standard byte-level BPE pre-tokenization pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Words up to this many bytes use one merge per step, which is fast but quadratic in word length.
SHORT_WORD_BYTES = 64

# During merging, a word is an array of bit-packed cells. The low bits of a cell hold a token id. If that token
# can merge with the next, the high bits hold the pair's rank, offset to be negative, so the minimum cell merges next.
_ID_BITS = 24
_ID_MASK = 2**_ID_BITS - 1
_BUCKET_FACTOR = 40_503

# Approximate bytes of compressed text per additional distinct word.
_STORED_BYTES_PER_NEW_WORD = 64
_WORDS_PER_ROW = 2**15
_BLOCK_COLUMNS = """known_ids array<array<int>>, words array<array<smallint>>,
    documents array<struct<doc_id: bigint, words: array<int>>>"""

PairCellLookup = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class ByteVocabulary:
    """A BPE vocabulary of token bytes ordered by rank. A token's rank is also its id."""

    pieces: Sequence[bytes]

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """Merge ranks by token pair. A piece's pair is the two tokens left after applying lower-ranked merges to it."""
        ranks = {piece: rank for rank, piece in enumerate(self.pieces)}
        merges = {}
        for piece, rank in ranks.items():
            parts = [piece[i : i + 1] for i in range(len(piece))]
            while len(parts) > 2:
                min_rank, i = min(
                    (ranks.get(a + b, math.inf), i)
                    for i, (a, b) in enumerate(pairwise(parts))
                )
                if min_rank > rank:
                    raise ValueError(
                        f"no merges of lower rank lead to the token {piece!r}"
                    )
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if len(parts) == 2:
                merges[ranks[parts[0]], ranks[parts[1]]] = rank
        return merges

    def independent_parts(self, word: bytes) -> Iterator[bytes]:
        """Split a word at boundaries no token can span, so the parts encode to the same ids as the whole word."""
        start = max_end = 0
        for i in range(len(word)):
            end = i + 1
            while (
                end <= len(word)
                and (is_token := self._beginnings.get(word[i:end])) is not None
            ):
                max_end = max(max_end, end) if is_token else max_end
                end = end + 1
            if max_end <= i + 1:
                yield word[start : i + 1]
                start = i + 1

    @cached_property
    def _beginnings(self) -> dict[bytes, bool]:
        prefixes = {
            piece[:end]: False for piece in self.pieces for end in range(1, len(piece))
        }
        return prefixes | dict.fromkeys(self.pieces, True)


def read_ranks(path: str) -> ByteVocabulary:
    """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    pieces = {int(rank): base64.b64decode(piece) for piece, rank in lines}
    if (
        set(pieces) != set(range(len(pieces)))
        or sum(len(piece) == 1 for piece in set(pieces.values())) != 256
    ):
        raise ValueError(
            f"{path} must rank its tokens from 0 without gaps and hold all 256 bytes"
        )
    return ByteVocabulary([pieces[rank] for rank in range(len(pieces))])


def encode_documents(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    block_bytes: int = SLICE_BYTES,
    shared_words: int = 1_000_000,
) -> DataFrame:
    """Return ``(doc_id, ids)``, encoding each ``SPLIT_PATTERN`` match independently and without special tokens.

    The lowest-ranked pair merges first, with ties going to the leftmost. Null and empty texts produce
    no ids; texts and words may have any length. Duplicate rows and null ids get their own output rows,
    and extra columns are ignored. Empty input returns no rows. ``block_bytes`` and ``shared_words`` (the
    shared dictionary size) trade memory for speed and do not affect the token ids.
    """
    texts = docs.select(document_id(), normalized_text().alias("text"))
    dictionary_files = (
        _encode_common_words(texts, vocabulary, shared_words) if shared_words else []
    )
    to_blocks = partial(
        _word_blocks,
        vocabulary=vocabulary,
        block_bytes=block_bytes,
        dictionary_files=dictionary_files,
    )
    blocks = texts.mapInArrow(to_blocks, _BLOCK_COLUMNS)

    def assemble_docs(ids_by_word: Column) -> Column:
        def assemble_doc(document: Column) -> Column:
            ids = F.flatten(
                F.transform(
                    document["words"], lambda word_index: ids_by_word[word_index]
                )
            )
            return F.struct(document["doc_id"].alias("doc_id"), ids.alias("ids"))

        return F.transform("documents", assemble_doc)

    return blocks.select(
        F.inline(
            _let(
                F.concat("known_ids", encode_words(F.col("words"), vocabulary)),
                assemble_docs,
            )
        )
    )


def encode_words(words: Column, vocabulary: ByteVocabulary) -> Column:
    """Encode each non-empty byte array in ``words``. Batch many words per row, as every row unpacks the rank map."""
    byte_ranks = {
        piece[0]: rank
        for rank, piece in enumerate(vocabulary.pieces)
        if len(piece) == 1
    }
    byte_ids = json_literal([byte_ranks[byte] for byte in range(256)], "array<bigint>")
    # Pad with a sentinel id that never merges, so the first and last tokens have neighbours.
    sentinel = F.lit(len(vocabulary.pieces)).cast("bigint")

    # Spark map lookups are linear scans, so split the rank map into hash buckets. There are more
    # buckets than ids, so the left id uniquely identifies a pair within its bucket.
    mask = 2 ** len(vocabulary.pieces).bit_length() - 1

    def encode_all(ranks: Column) -> Column:
        def lookup_cell(left: Column, right: Column) -> Column:
            return F.coalesce(
                ranks[(left * _BUCKET_FACTOR).bitwiseXOR(right).bitwiseAND(mask)][left],
                left,
            )

        def encode(word: Column) -> Column:
            cells = _build_pair_cells(
                F.concat(
                    F.array(sentinel),
                    F.transform(word, lambda byte: byte_ids[byte]),
                    F.array(sentinel),
                ),
                lookup_cell,
            )
            short_ids, long_ids = (
                _fold_merges(cells, word, lookup_cell, merge)
                for merge in (_merge_first, _merge_all)
            )
            return F.when(F.size(word) <= SHORT_WORD_BYTES, short_ids).otherwise(
                long_ids
            )

        return F.transform(words, encode)

    return _let(_rank_map(vocabulary, mask), encode_all)


def decode(ids: Column, vocabulary: ByteVocabulary) -> Column:
    """Decode token ids to bytes. Out-of-vocabulary ids are skipped, and a null array returns null."""
    return concatenate_pieces(ids, vocabulary.pieces)


def concatenate_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    """Look up each id in ``pieces`` and concatenate the bytes."""
    lookup = json_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    # Only strings can be joined in one linear pass; casting to string and back preserves every byte.
    return F.array_join(
        F.transform(
            ids, lambda token_id: F.get(lookup.cast("array<string>"), token_id)
        ),
        "",
    ).cast("binary")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once by aggregating over an empty array."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def _rank_map(vocabulary: ByteVocabulary, mask: int) -> Column:
    """Build one map per hash bucket, from the left id of a pair to its packed cell.

    The literal holds two arrays of small integers that are unpacked at the point of use. A prebuilt
    map literal would be copied, object by object, into every task and every rendering of the query plan.
    """
    left_ids = [0] * len(vocabulary.pieces)
    buckets = [[] for _ in range(mask + 1)]
    for (left, right), rank in vocabulary.merges.items():
        left_ids[rank] = left
        buckets[(left * _BUCKET_FACTOR ^ right) & mask].append(rank)

    def unpack(parsed: Column) -> Column:
        def build_entry(rank: Column) -> Column:
            left = parsed["lefts"][rank]
            return F.struct(
                left,
                F.shiftleft(rank.cast("bigint") - (_ID_MASK + 1), _ID_BITS).bitwiseOR(
                    left
                ),
            )

        return F.transform(
            parsed["buckets"],
            lambda ranks: F.map_from_entries(F.transform(ranks, build_entry)),
        )

    packed = F.lit(
        json.dumps({"lefts": left_ids, "buckets": buckets}, separators=(",", ":"))
    )
    schema = "lefts array<bigint>, buckets array<array<int>>"
    return _let(packed, lambda text: _let(F.from_json(text, schema), unpack))


def _build_pair_cells(ids: Column, cell_of: PairCellLookup) -> Column:
    return _let(
        ids,
        lambda token_ids: F.transform(
            token_ids, lambda left, i: cell_of(left, F.get(token_ids, i + 1))
        ),
    )


def _token_id(cell: Column) -> Column:
    return cell.bitwiseAND(_ID_MASK)


def _merged_id(cell: Column) -> Column:
    return _token_id(F.shiftright(cell, _ID_BITS))


def _fold_merges(
    cells: Column, steps: Column, cell_of: PairCellLookup, merge: Callable[..., Column]
) -> Column:
    """Merge until no ranked pair remains, at most once per element of ``steps``; return the ids without sentinels."""

    def merge_step(state: Column, _: Column) -> Column:
        return _let(
            F.array_min(state),
            lambda best: F.when(best >= 0, state).otherwise(
                merge(state, best, cell_of)
            ),
        )

    def extract_ids(state: Column) -> Column:
        return F.transform(
            F.slice(state, 2, F.size(state) - 2), lambda cell: cell.cast("int")
        )

    return F.aggregate(steps, cells, merge_step, extract_ids)


def _merge_first(cells: Column, best: Column, cell_of: PairCellLookup) -> Column:
    """Merge the leftmost occurrence of the best pair and recompute ranks for only the two affected pairs."""

    def merge_at(pos: Column) -> Column:
        updated = cell_of(_token_id(cells[pos - 2]), _merged_id(best)), cell_of(
            _merged_id(best), _token_id(cells[pos + 1])
        )
        return F.concat(
            F.slice(cells, 1, pos - 2),
            F.array(*updated),
            F.slice(cells, pos + 2, SHORT_WORD_BYTES),
        )

    return _let(F.array_position(cells, best).cast("int"), merge_at)


def _merge_all(cells: Column, best: Column, cell_of: PairCellLookup) -> Column:
    """Merge all occurrences of the best pair at once. This matches sequential merging, as new pairs always rank higher."""
    match_mask = F.array_join(
        F.transform(cells, lambda cell: F.when(cell == best, "+").otherwise(".")), ""
    )
    # Resolve overlapping pairs from left to right: each merge consumes the following token.
    actions = F.split(F.regexp_replace(match_mask, r"\+.", "+-"), "")

    def apply_action(cell: Column, action: Column) -> Column:
        return F.when(action == ".", _token_id(cell)).when(
            action == "+", _merged_id(cell)
        )

    return _build_pair_cells(
        F.array_compact(F.zip_with(cells, actions, apply_action)), cell_of
    )


def _encode_common_words(
    texts: DataFrame, vocabulary: ByteVocabulary, max_words: int
) -> list[str]:
    """Write ``(word, ids)`` for a sample of the texts to the shared directory and return the file paths."""
    fraction = min(
        1 / 8,
        _STORED_BYTES_PER_NEW_WORD * max_words / max(1, estimate_size_bytes(texts)),
    )
    blocks = texts.sample(fraction, seed=0).mapInArrow(
        partial(_word_blocks, vocabulary=vocabulary), _BLOCK_COLUMNS
    )
    words = blocks.selectExpr("explode(words) AS word").distinct().limit(max_words)
    num_buckets = math.ceil(max_words / _WORDS_PER_ROW)
    bucketed = words.withColumn(
        "list", F.pmod(F.xxhash64("word"), F.lit(num_buckets))
    ).repartition(num_buckets, "list")
    grouped = bucketed.groupBy("list").agg(F.collect_list("word").alias("word"))
    encoded = grouped.select(
        F.inline(
            F.arrays_zip("word", encode_words(F.col("word"), vocabulary).alias("ids"))
        )
    )
    return materialize(encoded.toDF("word", "ids"), as_parquet=True).inputFiles()


def _read_dictionary(files: Sequence[str]) -> tuple[pa.ChunkedArray, pa.ChunkedArray]:
    words, ids = [], []
    for filesystem, path in (resolve_file_system(unquote(file)) for file in files):
        for batch in pq.ParquetFile(path, filesystem=filesystem).iter_batches(
            use_threads=False
        ):
            buffers = batch["word"].offsets.to_numpy().copy(), batch[
                "word"
            ].values.to_numpy().astype(np.uint8)
            words.append(
                pa.Array.from_buffers(
                    pa.binary(), len(batch), [None, *map(pa.py_buffer, buffers)]
                )
            )
            ids.append(batch["ids"].cast(pa.list_(pa.int32())))
    return pa.chunked_array(words, pa.binary()), pa.chunked_array(
        ids, pa.list_(pa.int32())
    )


def _as_byte_arrays(words: pa.Array) -> pa.ListArray:
    data, offsets = flatten_text_bytes(words)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), data.astype(np.int16))


def _word_blocks(
    batches: Iterator[pa.RecordBatch],
    vocabulary: ByteVocabulary,
    block_bytes: int = SLICE_BYTES,
    dictionary_files: Sequence[str] = (),
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block. Word indices cover dictionary hits first, then the words that still need encoding."""
    cached_words, cached_ids = _read_dictionary(dictionary_files)
    for block in (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"], block_bytes)
    ):
        words, word_indices, offsets = _pretokenize(block["text"], vocabulary)
        match_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        hits = match_indices[match_indices >= 0]
        misses = np.delete(np.arange(len(words)), hits)
        texts = pa.ListArray.from_arrays(
            offsets,
            np.argsort(np.concatenate([hits, misses])).astype(np.int32)[word_indices],
        )
        columns = {
            "known_ids": cached_ids.filter(match_indices >= 0).combine_chunks(),
            "words": _as_byte_arrays(words.take(misses)),
            "documents": pa.StructArray.from_arrays(
                [block["doc_id"], texts], ["doc_id", "words"]
            ),
        }
        list_arrays = [
            pa.ListArray.from_arrays([0, len(items)], items)
            for items in columns.values()
        ]
        yield pa.record_batch(list_arrays, list(columns))


def _pretokenize(
    texts: pa.Array, vocabulary: ByteVocabulary
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the word index of each occurrence, and the offsets that delimit each text's indices.

    A space next to a visible ASCII character always starts a match of the pattern. The texts are
    split at those spaces first, so the regex only runs on the distinct segments between them.
    """
    data, offsets = flatten_text_bytes(texts)
    is_visible = data - 0x21 < 0x5E
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    ).dictionary_encode()
    words, indices_by_segment = _split_segments(segments.dictionary, vocabulary)
    word_indices = indices_by_segment.take(segments.indices)
    return (
        words,
        word_indices.values.to_numpy(),
        word_indices.offsets.to_numpy()[np.searchsorted(bounds, offsets)],
    )


def _split_segments(
    segments: pa.Array, vocabulary: ByteVocabulary
) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words and each segment's word indices. Most segments are one word and need no splitting."""
    is_word = pc.match_substring_regex(segments, r"^ ?\p{L}+$").to_numpy(
        zero_copy_only=False
    )
    is_word &= pc.binary_length(segments).to_numpy() <= SHORT_WORD_BYTES
    find_words = regex.compile(SPLIT_PATTERN).findall
    split_words = []
    ends = []
    for segment in segments.filter(~is_word).to_numpy(zero_copy_only=False):
        if len(segment) <= SHORT_WORD_BYTES:
            split_words += find_words(segment)
        else:
            split_words += [
                part
                for word in find_words(segment)
                for part in vocabulary.independent_parts(word.encode())
            ]
        ends.append(len(split_words))
    single_words = segments.filter(is_word).cast(pa.binary())
    encoded = pa.concat_arrays(
        [single_words, pa.array(split_words, pa.binary())]
    ).dictionary_encode()
    offsets = np.concatenate(
        [np.arange(len(single_words) + 1), len(single_words) + np.array(ends, int)]
    ).astype(np.int32)
    positions = (
        np.where(is_word, np.cumsum(is_word), len(single_words) + np.cumsum(~is_word))
        - 1
    )
    return encoded.dictionary, pa.ListArray.from_arrays(offsets, encoded.indices).take(
        positions
    )
