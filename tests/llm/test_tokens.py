"""Test token counts, byte-level BPE and token records against their reference libraries."""

import hashlib
import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_column
from tests.support import sort_rows, get_query_plan, rows
from tierhouse.llm import jobs
from tierhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteVocabulary,
    decode,
    encode_documents,
    read_ranks,
)
from tierhouse.llm.corpus import tokenizer_file
from tierhouse.llm.token_counts import (
    WORD_START,
    PrefixTrie,
    UnigramVocabulary,
    count_tokens,
    read_sentencepiece,
)
from tierhouse.llm.token_records import (
    CorruptRecordError,
    frame,
    read_token_records,
    unframe,
    write_token_records,
)


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


class TestTokenCounts:
    @pytest.fixture(scope="class")
    @classmethod
    def vocabulary(cls):
        return read_sentencepiece(tokenizer_file(jobs.SENTENCEPIECE_MODEL_FILE))

    @pytest.fixture(scope="class")
    @classmethod
    def counted(cls, vocabulary):
        fallback = [(f"<0x{byte:02X}>", -15.0) for byte in range(256)]
        model = models.Unigram(
            [("<unk>", 0.0), *fallback, *vocabulary.scores.items()],
            unk_id=0,
            byte_fallback=True,
        )
        return lambda text: (
            sum(len(model.tokenize(WORD_START + word)) for word in text.split(" "))
            if text
            else 0
        )

    @pytest.mark.parametrize("max_nodes", [1, 10**6])
    def test_edge_case_counts_match_unigram_tokenizer(
        self, odd_docs, vocabulary, counted, max_nodes
    ):
        actual_df = count_tokens(odd_docs, vocabulary, max_nodes).select(
            "doc_id", "n_tokens"
        )
        assert rows(actual_df) == sort_rows(
            (doc_id, counted(text)) for doc_id, text in EDGE_CASE_ROWS
        )

    def test_job_counts_tokens_for_every_document(self, spark, small_dir, counted):
        expected = [
            (doc_id, counted(text))
            for doc_id, text in read_column(small_dir, "documents", "text").items()
        ]
        assert (
            rows(jobs.token_counts(spark, small_dir).select("doc_id", "n_tokens"))
            == expected
        )

    @given(st.lists(st.text("abc", min_size=1, max_size=7), max_size=8))
    @settings(deadline=None)
    def test_trie_stores_best_segmentation_and_scores_each_prefix_once(self, words):
        scores = {
            "a": -2.0,
            "b": -2.0,
            "c": -3.0,
            "ab": -4.0,
            "bc": -2.5,
            "abc": -6.0,
            "aaa": -1.0,
        }

        def list_segmentations(word):
            segmentations = (
                [piece, *rest]
                for piece in scores
                if word.startswith(piece)
                for rest in list_segmentations(word[len(piece) :])
            )
            return list(segmentations) if word else [[]]

        trie = PrefixTrie(UnigramVocabulary(scores), max_nodes=100)
        for word in words:
            node = trie.insert(word)
            best = max(
                (sum(map(scores.get, pieces)), -len(pieces))
                for pieces in list_segmentations(word)
            )
            assert (trie.scores[node], -trie.counts[node]) == best
        assert len(trie.scores) == 1 + len(
            {word[: end + 1] for word in words for end in range(len(word))}
        )

    def test_counts_tokens_in_sliced_arrow_array(self, vocabulary, counted):
        texts = ["größer als", "", "façade élan", "last"]
        actual = PrefixTrie(vocabulary, max_nodes=100).count(pa.array(texts)[1:3])
        assert actual["n_tokens"].tolist() == [0, counted(texts[2])]

    def test_empty_input_returns_no_rows(self, no_docs, vocabulary):
        assert rows(count_tokens(no_docs, vocabulary)) == []


class TestBytePairs:
    @pytest.fixture(scope="class")
    @classmethod
    def vocabulary(cls):
        return read_ranks(tokenizer_file(jobs.TIKTOKEN_RANKS_FILE))

    @pytest.fixture(scope="class")
    @classmethod
    def encoded(cls, vocabulary):
        ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
        return tiktoken.Encoding(
            "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def test_edge_case_encoding_matches_tiktoken_and_round_trips(
        self, spark, vocabulary, encoded
    ):
        repeated_chars = " ".join(
            char * length
            for char in ("a", "!", "é", "0", "\n")
            for length in (2, 3, 31, 62, 63, 64, 65, 66)
        )
        rng = random.Random(0)
        random_texts = [
            "".join(
                rng.choices("    \n\t\xa0\u3000\x1c\x7fas'é1!", k=rng.randrange(12))
            )
            for _ in range(300)
        ]
        texts = [*EDGE_CASE_ROWS, (20, repeated_chars), *enumerate(random_texts, 100)]
        actual_df = encode_documents(
            documents(spark, texts), vocabulary, block_bytes=100, shared_words=5
        )
        expected = [
            (doc_id, encoded(text or ""), (text or "").encode())
            for doc_id, text in texts
        ]
        assert rows(
            actual_df.withColumn("decoded", decode(F.col("ids"), vocabulary))
        ) == sort_rows(expected)

    def test_job_hashes_ids_and_bytes_without_a_shuffle(
        self, spark, small_dir, encoded
    ):
        def summarize(text):
            return len(encoded(text)), *(
                hashlib.sha256(data).hexdigest()
                for data in (pack_token_ids(encoded(text)), text.encode())
            )

        actual_df = jobs.byte_bpe_round_trip(spark, small_dir)
        assert rows(actual_df) == [
            (doc_id, *summarize(text))
            for doc_id, text in read_column(small_dir, "documents", "text").items()
        ]
        assert "Exchange" not in get_query_plan(actual_df).partition("\n\n")[0]

    def test_decode_preserves_partial_utf8_and_skips_unknown_ids(
        self, spark, vocabulary
    ):
        ids_df = spark.sql(
            f"VALUES (array({vocabulary.pieces.index(bytes([0xE6]))}, -1, 99999)), (NULL) AS t(ids)"
        )
        assert rows(ids_df.select(decode(F.col("ids"), vocabulary))) == [
            (None,),
            (b"\xe6",),
        ]

    def test_rejects_token_unreachable_by_merges(self):
        with pytest.raises(ValueError, match="abc"):
            dict(ByteVocabulary([b"a", b"b", b"c", b"abc"]).merges)

    def test_empty_input_returns_no_rows(self, no_docs, vocabulary):
        assert rows(encode_documents(no_docs, vocabulary)) == []


class TestTokenRecords:
    @pytest.mark.parametrize(
        ("name", "by_words", "end_id"),
        [(jobs.WORD_TOKENIZER_FILE, True, 2), ("byte_bpe_50k.json", False, 70_000)],
    )
    def test_edge_case_rows_round_trip_in_id_order_across_files(
        self, spark, odd_docs, tmp_path, name, by_words, end_id
    ):
        tokenizer_path = tokenizer_file(name)
        output_dir = str(tmp_path / "with space")
        write_token_records(
            odd_docs,
            output_dir,
            tokenizer_path,
            end_id,
            by_words,
            text_bytes_per_file=100_000,
        )
        actual = read_token_records(spark, output_dir).collect()
        tokenizer = Tokenizer.from_file(tokenizer_path)
        expected = [
            (
                i,
                pack_token_ids(
                    [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id]
                ),
            )
            for i, t in EDGE_CASE_ROWS
        ]
        assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
        assert [row.doc_id for row in actual] == [
            doc_id for doc_id, _ in sort_rows(expected)
        ]
        offsets = accumulate((len(row.ids) // 4 for row in actual[:-1]), initial=0)
        assert [(row.position, row.start) for row in actual] == list(enumerate(offsets))
        assert len(list(tmp_path.glob("*/records/*.rec"))) > 1

    def test_per_word_encoding_neither_creates_nor_splits_special_tokens(
        self, spark, tmp_path
    ):
        rng = random.Random(0)
        tokenizer_path = tokenizer_file(jobs.WORD_TOKENIZER_FILE)
        fragments = [
            "<|endoftext|>",
            "<|ENDOFTEXT|>",
            "<|StartOfText|>",
            "'s",
            "'S",
            *"aB., \néΣİ\u03011<|>\x0b\xa0\x1c",
        ]
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(2000)
        ]
        write_token_records(
            documents(spark, list(enumerate(texts))),
            str(tmp_path),
            tokenizer_path,
            2,
            by_words=True,
        )
        expected = Tokenizer.from_file(tokenizer_path).encode_batch(
            texts, add_special_tokens=False
        )
        actual = read_token_records(spark, str(tmp_path)).collect()
        assert [row.ids for row in actual] == [
            pack_token_ids([*encoding.ids, 2]) for encoding in expected
        ]

    def test_job_reports_record_offsets_lengths_and_checksums(self, spark, small_dir):
        tokenizer = Tokenizer.from_file(tokenizer_file(jobs.WORD_TOKENIZER_FILE))
        expected = []
        offset = 0
        for doc_id, text in read_column(small_dir, "documents", "text").items():
            ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
            expected.append((doc_id, offset, len(ids), zlib.crc32(pack_token_ids(ids))))
            offset += len(ids)
        assert rows(jobs.token_record_export(spark, small_dir)) == expected

    def test_shuffled_read_returns_all_records_and_corruption_is_detected(
        self, spark, tmp_path
    ):
        docs = documents(spark, [(n, generate_text(n, 9)) for n in range(50)])
        tokenizer_path = tokenizer_file(jobs.WORD_TOKENIZER_FILE)
        write_token_records(docs, str(tmp_path), tokenizer_path, 2)
        ordered, shuffled = (
            read_token_records(spark, str(tmp_path), seed).collect()
            for seed in (None, 7)
        )
        assert shuffled != ordered == sorted(shuffled)
        with pytest.raises(FileExistsError):
            write_token_records(docs, str(tmp_path), tokenizer_path, 2)

        (record_file,) = tmp_path.glob("records/*.rec")
        # Truncate the file to simulate corruption.
        record_file.write_bytes(record_file.read_bytes()[:-3])
        with pytest.raises(PythonException, match="damaged"):
            read_token_records(spark, str(tmp_path)).collect()

    def test_record_is_length_prefixed_and_any_corrupt_byte_is_detected(self):
        record = frame(7, np.array([1, 515], "<u2"))
        assert record[:8] == struct.pack("<Q", 14) and record[12:-4] == struct.pack(
            "<q?BHH", 7, True, 2, 1, 515
        )
        assert record[-4:] != struct.pack("<I", zlib.crc32(record[12:-4]))
        for offset in range(len(record)):
            with pytest.raises(CorruptRecordError):
                unframe(
                    record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
                )

    def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(
        self, odd_docs, tmp_path
    ):
        with pytest.raises(ValueError, match="word by word"):
            write_token_records(
                odd_docs,
                str(tmp_path),
                tokenizer_file("byte_bpe_50k.json"),
                2,
                by_words=True,
            )

    def test_empty_input_writes_empty_dataset(self, spark, no_docs, tmp_path):
        assert (
            rows(
                write_token_records(
                    no_docs, str(tmp_path), tokenizer_file(jobs.WORD_TOKENIZER_FILE), 2
                )
            )
            == []
        )
        assert rows(read_token_records(spark, str(tmp_path))) == []
