"""Tests for key and lookup discovery. Keys are checked against a brute-force search of column combinations."""

import random
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import sort_rows, rows, to_tuples
from tierhouse.catalog.audits import audit_relations
from tierhouse.catalog.records import list_columns, read_catalog
from tierhouse.discovery import lookups
from tierhouse.discovery.keys import find_keys
from tierhouse.plans.quality.discovery import (
    discover_lookups,
    discover_table_keys,
)
from tierhouse.runtime import create_local_df


def reference_keys(
    table: str, columns: list[str], records: list[tuple], max_key_size: int = 3
) -> list[tuple]:
    distinct_rows = {
        tuple("NaN" if value != value else value for value in row) for row in records
    }
    keys = []
    for size in range(1, max_key_size + 1 if distinct_rows else 0):
        for indices in combinations(range(len(columns)), size):
            is_minimal = not any(set(key) <= set(indices) for key in keys)
            if is_minimal and len(
                {tuple(row[i] for i in indices) for row in distinct_rows}
            ) == len(distinct_rows):
                keys.append(indices)
    non_null_keys = [
        key
        for key in keys
        if all(row[i] is not None for row in distinct_rows for i in key)
    ]
    return [
        (
            table,
            [columns[i] for i in key],
            key not in non_null_keys,
            [key] == non_null_keys[:1],
        )
        for key in keys
    ]


def test_find_keys_detects_duplicates_across_batches(spark):
    rng = random.Random(0)
    cardinalities = (4000, 60_000, 300, 300, 40, 7, 7, 1)
    spread_rows = [
        (
            n % 20,
            n // 20 % 5,
            n // 100 % 2,
            n // 200,
            *map(rng.randrange, cardinalities),
        )
        for n in range(400)
    ]
    edge_cases = [
        (0.0, "a", (1,), 1),
        (-0.0, "A", (1, None), 1),
        (float("nan"), "a ", (), 1),
        (float("nan"), "", None, 2),
    ]
    edge_cases += [(None, None, (2,), 3), (None, None, (2,), 3)]
    columns = [f"c{n}" for n in range(12)]
    tables = {
        "spread": create_local_df(
            spark, spread_rows * 2, ", ".join(f"{name} int" for name in columns)
        ).repartition(40),
        "odd": create_local_df(
            spark,
            edge_cases,
            "`a.b` double, `table` string, lane1 array<int>, number int",
        ).repartition(6),
        "lone": create_local_df(spark, [(None, 1)], "x int, y int"),
    }
    expected = reference_keys("spread", columns, spread_rows, 4) + reference_keys(
        "odd", tables["odd"].columns, edge_cases, 4
    )
    assert ("spread", columns[:4], False, False) in expected
    expected += [("lone", ["x"], True, False), ("lone", ["y"], False, True)]
    assert rows(find_keys(tables, 4)) == sort_rows(expected)


def test_containment_is_exact_at_threshold_and_sketches_prune_unrelated_columns(
    spark, without_broadcasts, monkeypatch
):
    parents = spark.range(20_000).selectExpr(
        "id",
        "concat('k', id) AS code",
        "if(id = 7, 8, id) AS repeats_once",
        "nullif(id, 7) AS lacks_one",
    )
    children = spark.range(30_000).selectExpr(
        "id % 10000 + 11000 AS just_enough",
        "id % 10000 + 11001 AS one_short",
        "if(id < 15000, 3, NULL) + 0L AS mostly_null",
        "if(id < 3, concat('k', id), NULL) AS codes",
        "concat('K', id % 9) AS other_case",
        "int(id % 9) AS other_type",
        "id DIV 2 * 10 AS mostly_elsewhere",
    )
    counted_columns = []
    value_counts = lookups._value_counts
    monkeypatch.setattr(
        lookups,
        "_value_counts",
        lambda *args: counted_columns.append(args[1]) or value_counts(*args),
    )
    actual = lookups.find_lookups({"p": parents, "c": children}).filter(
        "child_table = 'c'"
    )
    assert rows(actual.drop("child_table", "parent_table")) == [
        ("codes", "code", 3, 3, 1.0, 0, "1:1"),
        ("just_enough", "id", 10_000, 9000, 0.9, 3000, "n:1"),
        ("mostly_null", "id", 1, 1, 1.0, 0, "n:1"),
    ]
    assert {column.field.name for column in counted_columns[-1]}.isdisjoint(
        {"other_case", "other_type", "mostly_elsewhere"}
    )
