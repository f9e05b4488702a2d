"""Prebuilt jobs that each run one operator over a corpus directory and return one row per document.

The directory contains ``documents.parquet`` and, for the jobs that need them, ``labels.parquet``,
``benchmark.parquet`` or ``conversations.parquet``. Large outputs such as token ids are reported as
digests so that runs can be compared; the underlying operators return the actual texts, spans and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.byte_bpe import (
    concatenate_pieces,
    decode,
    encode_documents,
    read_ranks,
)
from tierhouse.llm.conversation_repair import repair_conversations
from tierhouse.llm.corpus import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    LABELS,
    tokenizer_file,
)
from tierhouse.llm.decontamination import contamination_report
from tierhouse.llm.exact_dedup import mark_exact_duplicates
from tierhouse.llm.language_id import identify_languages, train_language_model
from tierhouse.llm.merkle import build_manifest, verify_documents
from tierhouse.llm.minhash import MinHash
from tierhouse.llm.minhash_dedup import cluster_minhash_duplicates
from tierhouse.llm.near_dedup import cluster_near_duplicates
from tierhouse.llm.personal_data.detector import find_personal_data, train_detector
from tierhouse.llm.sharding import assign_shards
from tierhouse.llm.token_counts import count_tokens, read_sentencepiece
from tierhouse.llm.token_records import read_token_records, write_token_records
from tierhouse.llm.toxicity.classifier import score_toxicity, train_toxicity_model
from tierhouse.runtime import new_scratch_path

__all__ = [
    "token_counts",
    "personal_data_spans",
    "benchmark_contamination",
    "token_record_export",
    "language_predictions",
    "exact_copies",
    "byte_bpe_round_trip",
    "shard_assignment",
    "toxicity_scores",
    "near_copies",
    "similar_sets",
    "corpus_manifest",
    "manifest_violations",
    "repaired_conversations",
]

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
TIKTOKEN_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram vocabulary."""
    vocabulary = read_sentencepiece(
        tokenizer_file(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return count_tokens(DOCUMENTS.read_spread(spark, source), vocabulary)


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of those flagged ``is_certain``."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span["is_certain"])
    return find_personal_data(
        DOCUMENTS.read_spread(spark, source), train_detector()
    ).select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item matches best."""
    return contamination_report(
        DOCUMENTS.read_spread(spark, source), BENCHMARK.read(spark, source)
    )


def token_record_export(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary token records, read them back, and return each record's offset and checksum."""
    location = location or new_scratch_path(spark, "token-records")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir)
    write_token_records(
        DOCUMENTS.read(spark, source), location, tokenizer_path, end_id, by_words=True
    )
    return read_token_records(spark, location).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Train on the 75% training split, then predict the language of every document."""
    model = train_language_model(DOCUMENTS.read(spark, source).filter(~_is_held_out()))
    predictions = identify_languages(DOCUMENTS.read_spread(spark, source), model)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(DOCUMENTS.read_spread(spark, source)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def byte_bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    vocabulary = read_ranks(tokenizer_file(TIKTOKEN_RANKS_FILE, tokenizer_dir))
    token_id_bytes = [
        token_id.to_bytes(4, "little") for token_id in range(len(vocabulary.pieces))
    ]
    return encode_documents(DOCUMENTS.read_spread(spark, source), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(concatenate_pieces(F.col("ids"), token_id_bytes), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def shard_assignment(spark: SparkSession, source: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot so that shards have near-equal byte sizes and similar documents."""
    docs = DOCUMENTS.read(spark, source).withColumn(
        "text_crc32", F.expr("crc32(binary(coalesce(text, '')))")
    )
    return assign_shards(docs, shards, carry=("doc_id", "text_crc32")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(
    spark: SparkSession, source: str, threshold: float = 0.3
) -> DataFrame:
    """Train on the 75% training split, then score every document for toxicity."""
    docs = DOCUMENTS.read_spread(spark, source)
    is_train = ~_is_held_out()
    model = train_toxicity_model(
        docs.filter(is_train), LABELS.read(spark, source).filter(is_train)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def near_copies(
    spark: SparkSession, source: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    return cluster_near_duplicates(
        DOCUMENTS.read_spread(spark, source), shingle_words, max_distance
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "component_size",
        "kept",
    )


def similar_sets(
    spark: SparkSession, source: str, shingle_words: int = 3, min_percent: int = 85
) -> DataFrame:
    """Cluster documents by shingle set similarity and label each with the smallest id in its connected component."""
    clusters = cluster_minhash_duplicates(
        DOCUMENTS.read_spread(spark, source), MinHash(shingle_words, min_percent)
    )
    return clusters.select(
        "doc_id", "n_shingles", "component_id", "kept", "component_size"
    )


def corpus_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's Merkle leaf and its inclusion proof for the corpus root."""
    return build_manifest(DOCUMENTS.read(spark, source))


def manifest_violations(
    spark: SparkSession, source: str, manifest: str, trusted_root: str | None = None
) -> DataFrame:
    """List the documents that have been modified, removed or added since a stored manifest was built.

    Anyone who can modify the documents may also have regenerated the manifest. To detect this, store the
    Merkle root separately and pass it as ``trusted_root``; every proof is then verified against it.
    """
    entries = spark.read.parquet(manifest)
    if trusted_root is not None:
        entries = entries.withColumn("root", F.lit(trusted_root.lower()))
    results = verify_documents(DOCUMENTS.read(spark, source), entries)
    return results.filter("NOT verified").select(
        "doc_id", "status", "leaf", "root", "folded_root"
    )


def repaired_conversations(
    spark: SparkSession, source: str, report: str | None = None
) -> DataFrame:
    """Return all turns of the repaired conversations, optionally writing their defects to the new directory ``report``."""
    result = repair_conversations(CONVERSATIONS.read(spark, source))
    if report:
        result.report.write.parquet(report)
    return result.turns


def _is_held_out() -> Column:
    """Flag a deterministic 25% of ids as held out from training for evaluation. Null ids are never held out."""
    return F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")
