"""Discover functional dependencies: columns whose value is determined by one or a few other columns.

Dependencies reveal coarser grains within a table. For example, an order amount repeated on every order
line depends on the order ID, so summing it over the lines would overcount it.

Most candidates are pruned without a shuffle by finding two violating rows in the same batch. The rest
are verified against all rows level by level, single columns first. All dependents of a determinant are
shuffled as one hash, and only groups where that hash varies are reread to identify the violating columns.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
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
from tierhouse.discovery.witnesses import refuted_dependencies
from tierhouse.operators.membership import apply_bloom_filter
from tierhouse.runtime import (
    create_local_df,
    materialize,
    run_concurrently,
    temporary_stages,
)

MAX_DETERMINANT_COLUMNS = 2

# Maps each determinant to the positions of its candidate dependent columns.
_Candidates = Mapping[ColumnSet, frozenset[int]]


class _VerifiedDependency(NamedTuple):
    """A determinant, its verified dependents, and the number of its values shared by multiple distinct rows."""

    determinant: ColumnSet
    dependents: frozenset[int]
    shared_values: int


def find_dependencies(
    tables: Tables, max_columns: int = MAX_DETERMINANT_COLUMNS
) -> DataFrame:
    """Return ``(table_name, determinant, dependent, shared_values)`` for each minimal non-key dependency.

    Rows that match on the ``determinant`` (up to ``max_columns`` columns) also match on the ``dependent``,
    and no proper subset of it is sufficient. Constant columns have an empty determinant. ``shared_values``
    counts the determinant values shared by distinct rows; a low count means the dependency may be spurious.
    Keys have no shared values and determine every column, so they are reported by ``find_keys`` instead.

    Comparisons are null-safe and exact duplicate rows count once. A table with fewer than two distinct
    rows has no dependencies. Across batches, values are compared by hash.
    """
    if max_columns < 1:
        raise ValueError("a determinant needs room for at least one column")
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
    constants, *results = run_concurrently(
        spark, [partial(_constant_columns, tables), *jobs]
    )
    candidates = {
        lhs: rhs - constants[lhs.table]
        for result in results
        for lhs, rhs in result.items()
    }

    verified: list[_VerifiedDependency] = []
    with temporary_stages():
        hashed_df, _ = rows_with_repeated_anchors(
            tables, [lhs for lhs, rhs in candidates.items() if rhs]
        )
        for size in range(1, max_columns + 1):
            verified += _verify_dependencies(
                hashed_df, _remaining_candidates(candidates, size, verified)
            )

    column_names = {
        table: [profile.field.name for profile in cols]
        for table, cols in columns.items()
    }
    records = [
        (
            table,
            [column_names[table][pos] for pos in positions],
            column_names[table][dependent],
            shared_values,
        )
        for (table, positions, _), dependents, shared_values in verified
        if shared_values
        for dependent in dependents
    ]
    records += [
        (table, [], column_names[table][pos], 1)
        for table, positions in constants.items()
        if len(positions) < len(column_names[table])
        for pos in positions
    ]
    schema = "table_name string, determinant array<string>, dependent string, shared_values bigint"
    return create_local_df(spark, records, schema)


def _constant_columns(tables: Tables) -> dict[str, frozenset[int]]:
    """Return the positions of each table's constant columns, including all-null columns."""

    def flag_constants(table: str) -> DataFrame:
        exprs = map(comparable, tables[table].schema)
        checks = (
            f"count({expr}) IN (0, count(*)) AND min({expr}) <=> max({expr})"
            for expr in exprs
        )
        return (
            tables[table]
            .agg(F.array(*map(F.expr, checks)).alias("flags"))
            .select(F.lit(table), "flags")
        )

    table_flags = reduce(DataFrame.union, map(flag_constants, tables)).collect()
    return {
        table: frozenset(np.flatnonzero(is_constant).tolist())
        for table, is_constant in table_flags
    }


def _prune_candidates(
    rows: DataFrame, columns: Sequence[ColumnProfile], max_columns: int
) -> _Candidates:
    """Return a table's candidate dependencies that are not violated within any single batch."""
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
        partial(refuted_dependencies, masks), "number bigint, dependent bigint"
    ).distinct()
    is_candidate = ~masks
    is_candidate[
        tuple(column.to_numpy() for column in refuted_df.toArrow().columns)
    ] = False
    return {
        ColumnSet.of(columns, combo): frozenset(np.flatnonzero(dependents).tolist())
        for combo, dependents in zip(column_sets, is_candidate)
    }


def _remaining_candidates(
    candidates: _Candidates, size: int, verified: Sequence[_VerifiedDependency]
) -> _Candidates:
    """Return candidates of the given size, excluding dependents already implied by a subset of the determinant."""
    minimal_candidates = {
        lhs: rhs.difference(
            *(dep.dependents for dep in verified if dep.determinant.lies_within(lhs))
        )
        for lhs, rhs in candidates.items()
        if rhs and len(lhs.positions) == size
    }
    return {lhs: rhs for lhs, rhs in minimal_candidates.items() if rhs}


def _verify_dependencies(
    hashed_df: DataFrame, candidates: _Candidates
) -> list[_VerifiedDependency]:
    """Verify same-size determinants against all rows. Partial aggregation reduces a hot key to one row per task."""
    if not candidates:
        return []
    positions = sorted(frozenset().union(*candidates.values()))
    masks = [
        (set_id, [pos in rhs for pos in positions])
        for set_id, rhs in enumerate(candidates.values())
    ]
    masks_df = create_local_df(
        hashed_df.sparkSession, masks, "number int, is_asked array<boolean>"
    )
    df = with_candidate_values(hashed_df, list(candidates)).join(
        F.broadcast(masks_df), "number"
    )
    hashes = {
        pos: F.expr(f"if(is_asked[{i}], get(lane1, {pos}), 0)")
        for i, pos in enumerate(positions)
    }

    is_violated = _has_multiple_values(F.xxhash64(*hashes.values())).alias("varies")
    shared_df = materialize(
        df.groupBy(CANDIDATE_GROUP_COLUMNS)
        .agg(F.expr(HAS_CONFLICT_EXPR), is_violated)
        .filter("has_clash")
    )
    shared_values = dict(shared_df.groupBy("number").count().collect())
    violating_cols = F.array_compact(
        F.array(
            *(F.when(_has_multiple_values(col), pos) for pos, col in hashes.items())
        )
    )
    violations_df = (
        apply_bloom_filter(df, shared_df.filter("varies"), CANDIDATE_GROUP_COLUMNS)
        .groupBy(CANDIDATE_GROUP_COLUMNS)
        .agg(violating_cols.alias("all"))
    )
    refuted = dict(
        violations_df.select("number", F.explode("all"))
        .groupBy("number")
        .agg(F.collect_set("col"))
        .collect()
    )
    return [
        _VerifiedDependency(
            determinant,
            dependents.difference(refuted.get(set_id, ())),
            shared_values.get(set_id, 0),
        )
        for set_id, (determinant, dependents) in enumerate(candidates.items())
    ]


def _has_multiple_values(value: Column) -> Column:
    return F.min(value) != F.max(value)
