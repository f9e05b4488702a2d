"""Reduce shuffle volume by filtering out rows that cannot be duplicates on a column set.

Two rows can match on a column set only if they match on its highest-cardinality column, the *anchor*. A
Bloom filter of each anchor's duplicate values therefore prunes most rows for all sets sharing that anchor.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.discovery.columns import ColumnProfile, Tables, comparable
from tierhouse.operators.membership import apply_bloom_filter
from tierhouse.runtime import create_local_df, materialize

HAS_CONFLICT_EXPR = "min(row_hash) != max(row_hash) AS has_clash"
# Grouping key: the candidate's ID plus two hashes of the row's values in that candidate's columns.
CANDIDATE_GROUP_COLUMNS = ["number", "value1", "value2"]


class ColumnSet(NamedTuple):
    """A subset of a table's columns, identified by ordinal position."""

    table: str
    positions: tuple[int, ...]
    anchor: int

    @classmethod
    def of(
        cls, profiles: Sequence[ColumnProfile], positions: tuple[int, ...]
    ) -> "ColumnSet":
        """Build a set from one or more column positions, anchored on the highest-cardinality column."""
        return cls(
            profiles[0].table,
            positions,
            max(positions, key=lambda position: profiles[position].distinct),
        )

    def lies_within(self, other: "ColumnSet") -> bool:
        """Return whether this column set is a subset of ``other``."""
        return self.table == other.table and set(self.positions) <= set(other.positions)


def rows_with_repeated_anchors(
    tables: Tables, column_sets: Collection[ColumnSet]
) -> tuple[DataFrame, DataFrame]:
    """Return hashed rows, once per possibly duplicated ``anchor``, and the stage of duplicate anchor values."""

    def hash_and_explode(table: str) -> DataFrame:
        inputs = [
            f"{comparable(field)} IS NULL, {comparable(field)}"
            for field in tables[table].schema
        ]
        hashes = (
            f"array({', '.join(f'xxhash64({seed}, {arg})' for arg in inputs)}) AS lane{seed}"
            for seed in (1, 2)
        )
        anchors = sorted(
            {
                column_set.anchor
                for column_set in column_sets
                if column_set.table == table
            }
        )
        df = (
            tables[table]
            .selectExpr(*hashes)
            .withColumns({"table": F.lit(table), "row_hash": F.xxhash64("lane1")})
        )
        return df.withColumn("anchor", F.explode(F.lit(anchors).cast("array<int>")))

    hashed_df = reduce(DataFrame.union, map(hash_and_explode, tables))
    hashed_df = hashed_df.withColumn(
        "anchor_value", F.expr("xxhash64(`table`, anchor, lane1[anchor])")
    )
    duplicates_df = materialize(
        hashed_df.groupBy("anchor_value")
        .agg(F.expr(HAS_CONFLICT_EXPR))
        .filter("has_clash")
        .drop("has_clash")
    )
    return apply_bloom_filter(hashed_df, duplicates_df, ["anchor_value"]), duplicates_df


def with_candidate_values(
    hashed_df: DataFrame, column_sets: Sequence[ColumnSet]
) -> DataFrame:
    """Join each row to the column sets that share its anchor and add ``CANDIDATE_GROUP_COLUMNS``.

    All sets must be the same size. They are broadcast because their number scales with columns, not rows.
    """
    records = [(set_id, *column_set) for set_id, column_set in enumerate(column_sets)]
    sets_df = create_local_df(
        hashed_df.sparkSession,
        records,
        "number int, `table` string, positions array<int>, anchor int",
    )
    indices = range(len(column_sets[0].positions))
    column_hashes = {
        seed: [F.expr(f"lane{seed}[positions[{i}]]") for i in indices]
        for seed in (1, 2)
    }
    candidate_hashes = {
        f"value{seed}": F.xxhash64(*hashes) for seed, hashes in column_hashes.items()
    }
    return hashed_df.join(F.broadcast(sets_df), ["table", "anchor"]).withColumns(
        candidate_hashes
    )
