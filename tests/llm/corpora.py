"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.runtime import create_local_df

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "row locator kept digest fingerprint words hashes ids size shard slot found label draw score count a.b".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko ri tu sen mal ing or the"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "one  Two\nTHREE four, it's 42. "),
    (5, "one  Two\nTHREE four, it's 42. "),
    (5, "the same id with another text"),
    (6, "one two three four, it's 42."),
    (None, "a text without an id"),
    (None, "a text without an id"),
    (7, "a text  without an id"),
    (None, None),
    (
        -8,
        "Größe İstanbul ΟΔΟΣ. J̌ é 数据仓库，分层。 👩‍👩‍👧 \x00\x1c\x85\xa0   <|endoftext|> ▁x",
    ),
    (9, generate_text(9, 40_000)),
    (
        10,
        "a" * 30_001
        + " "
        + "ab" * 500
        + " " * 300
        + "数据" * 400
        + generate_text(10, 150).replace(" ", ""),
    ),
    (11, ", starts with a comma and ends with a Capital"),
]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a two-partition DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return (
        create_local_df(spark, rows, schema)
        .repartition(2)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def read_column(folder: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(Path(folder, f"{table}.parquet"))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
