"""Discover the minimal column sets that uniquely identify a table's rows.

A table with two dozen columns has thousands of candidates. Most are pruned without a shuffle by finding
a uniqueness violation within a batch. The rest are verified against all rows level by level, single
columns first, so supersets of a key are skipped. Only rows with a duplicate anchor value are shuffled.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.discovery.anchors import (
    CANDIDATE_GROUP_COLUMNS,
    HAS_CONFLICT_EXPR,
    ColumnSet,
    rows_with_repeated_anchors,
    with_candidate_values,
)
from tierhouse.discovery.columns import (
    ColumnProfile,
    Tables,
    comparable,
    profile_columns,
)
from tierhouse.discovery.witnesses import refuted_candidates
from tierhouse.runtime import create_local_df, release_stages, run_concurrently

MAX_KEY_COLUMNS = 3


def find_keys(tables: Tables, max_columns: int = MAX_KEY_COLUMNS) -> DataFrame:
    """Return ``(table_name, columns, has_nulls, chosen)`` for each minimal key of up to ``max_columns`` columns.

    Uniqueness checks are null-safe, and exact duplicate rows count once. ``chosen`` marks each table's
    null-free key with the fewest columns, with ties broken by earliest column position.
    An empty table has no keys. Across batches, values are compared by a 128-bit hash.
    """
    if max_columns < 1:
        raise ValueError("a key needs at least one column")
    profiles = profile_columns(tables)
    spark = next(iter(tables.values())).sparkSession
    columns = {
        name: [profile for profile in profiles if profile.table == name]
        for name in tables
    }
    jobs = [
        partial(_prune_candidates, tables[name], cols, max_columns)
        for name, cols in columns.items()
        if cols[0].rows
    ]
    candidates = [
        candidate for result in run_concurrently(spark, jobs) for candidate in result
    ]

    hashed_df, duplicates_df = rows_with_repeated_anchors(tables, candidates)
    keys = []
    for size in range(1, max_columns + 1):
        level = [c for c in candidates if len(c.positions) == size]
        keys += _verify_unique_keys(
            hashed_df, [c for c in level if not any(key.lies_within(c) for key in keys)]
        )
    release_stages(duplicates_df)

    def to_row(key: ColumnSet) -> tuple:
        key_cols = [columns[key.table][pos] for pos in key.positions]
        return (
            key.table,
            [col.field.name for col in key_cols],
            any(col.has_nulls for col in key_cols),
            key.positions,
        )

    schema = "table_name string, columns array<string>, has_nulls boolean, positions array<int>"
    rank_window = Window.partitionBy("table_name").orderBy(
        "has_nulls", F.size("positions"), "positions"
    )
    is_chosen = ~F.col("has_nulls") & (F.row_number().over(rank_window) == 1)
    return (
        create_local_df(spark, list(map(to_row, keys)), schema)
        .withColumn("chosen", is_chosen)
        .drop("positions")
    )


def _prune_candidates(
    rows: DataFrame, columns: Sequence[ColumnProfile], max_columns: int
) -> list[ColumnSet]:
    """Return a table's candidate keys that have no uniqueness violation within any single batch."""
    column_sets = [
        combo
        for size in range(1, max_columns + 1)
        for combo in combinations(range(len(columns)), size)
    ]
    masks = np.array(
        [[pos in combo for pos in range(len(columns))] for combo in column_sets]
    )
    values_df = rows.selectExpr(
        *(f"{comparable(column.field)} AS c{column.number}" for column in columns)
    )
    refuted_df = values_df.mapInArrow(
        partial(refuted_candidates, masks), "number bigint"
    ).distinct()
    remaining_ids = np.setdiff1d(
        np.arange(len(column_sets)), refuted_df.toArrow()["number"].to_numpy()
    )
    return [ColumnSet.of(columns, column_sets[set_id]) for set_id in remaining_ids]


def _verify_unique_keys(
    hashed_df: DataFrame, candidates: Sequence[ColumnSet]
) -> list[ColumnSet]:
    """Return the candidates that are unique across all distinct rows."""
    if not candidates:
        return []
    violations_df = (
        with_candidate_values(hashed_df, candidates)
        .groupBy(CANDIDATE_GROUP_COLUMNS)
        .agg(F.expr(HAS_CONFLICT_EXPR))
        .filter("has_clash")
    )
    non_unique_ids = {
        row.number for row in violations_df.select("number").distinct().collect()
    }
    return [
        candidate
        for set_id, candidate in enumerate(candidates)
        if set_id not in non_unique_ids
    ]
