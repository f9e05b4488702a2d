"""Corpus preparation pipeline: language filtering, exact and near deduplication, decontamination and tokenization.

::

    spark-submit corpus_pipeline.py /data/corpus /data/prepared

Each stage's output is checkpointed to Parquet and read back as the input of the next stage.
All stages except the last preserve their input columns, regardless of column names. Every stage processes
texts without truncation, passes null IDs through, and returns an empty result for empty input.
Processes are reused across stages and hold on to allocated memory, so each stage first reclaims the memory
used by the previous stage and configures the session to use small Arrow batches.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.batches import use_small_batches
from tierhouse.llm.byte_bpe import decode, encode_documents, read_ranks
from tierhouse.llm.corpus import BENCHMARK, DOCUMENTS, tokenizer_file
from tierhouse.llm.decontamination import drop_contaminated
from tierhouse.llm.exact_dedup import drop_exact_duplicates
from tierhouse.llm.jobs import TIKTOKEN_RANKS_FILE
from tierhouse.llm.language_id import keep_identified, train_language_model
from tierhouse.llm.near_dedup import drop_near_duplicates
from tierhouse.runtime import (
    build_session,
    reclaim_memory,
    new_scratch_path,
    temporary_stages,
)
from tierhouse.sources.folder import Folder


def filter_by_language(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep documents whose language is identified by a neural classifier trained on rows with a ``lang`` label.

    Texts that are null, empty or contain no letters are dropped. If no row has a ``lang`` label, all other
    texts are kept. Duplicate rows are either all kept or all dropped.
    """
    _configure_small_batches(spark)
    return keep_identified(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and treating null text as empty.

    Keeps the longest text in each group, breaking ties by lowest ID.
    """
    _configure_small_batches(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the row with the lowest ID in each cluster.

    Texts with no words are treated as duplicates of each other.
    """
    _configure_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``source``. Null and empty texts are kept."""
    _configure_small_batches(spark)
    return drop_contaminated(docs, BENCHMARK.read(spark, source))


def encode_tokens(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Tokenize each document and return ``(doc_id, ids, n_tokens, decoded_sha256)``.

    Null and empty texts produce no token IDs. ``decoded_sha256`` is the hash of the decoded tokens,
    so it matches the hash of the original text if the round trip is lossless.
    """
    _configure_small_batches(spark)
    vocabulary = read_ranks(tokenizer_file(TIKTOKEN_RANKS_FILE))
    return encode_documents(docs, vocabulary).withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "decoded_sha256": F.sha2(decode(F.col("ids"), vocabulary), 256),
        }
    )


def _configure_small_batches(spark: SparkSession) -> None:
    reclaim_memory(spark)
    use_small_batches(spark)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Stage outputs are written under ``location``, which defaults to a new path in the shared scratch directory.
    No other files are left behind. Rerunning with the same location resumes after the last completed stage.
    """
    output_folder = Folder(spark, location or new_scratch_path(spark, "corpus"))
    docs = DOCUMENTS.read_spread(spark, sf_dir)
    for name, stage in STAGES:
        attempt = 0
        # Skip partial output from interrupted attempts without deleting it.
        while output_folder.exists(f"{name}/{attempt}") and not output_folder.exists(
            f"{name}/{attempt}/_SUCCESS"
        ):
            attempt += 1
        if not output_folder.exists(f"{name}/{attempt}"):
            with temporary_stages():
                stage(spark, docs, sf_dir).write.parquet(
                    output_folder.uri(f"{name}/{attempt}")
                )
        docs = spark.read.parquet(output_folder.uri(f"{name}/{attempt}"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("location", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.location).agg(
        F.count("*"), F.sum("n_tokens")
    ).show()
