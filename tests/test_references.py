"""Tests comparing foreign key discovery with a pure Python implementation, and lookups with handwritten joins."""

from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, rows
from tierhouse.catalog.audits import audit_relations
from tierhouse.catalog.records import read_catalog
from tierhouse.discovery.references import QUANTILES, join_referenced_columns
from tierhouse.plans.quality.discovery import (
    discover_references,
    resolve_discovered_names,
)
from tierhouse.runtime import create_local_df
from tierhouse.sources.declared import Relation


def read_distinct_values(data_dir: str, table: str, column: str) -> set:
    return set(
        pq.read_table(Path(data_dir, f"{table}.parquet"), columns=[column])[
            0
        ].to_pylist()
    ) - {None}


def assert_metrics_match_reference(data_dir: str, candidates: list) -> None:
    for fk in candidates:
        child = read_distinct_values(data_dir, fk.child_table, fk.child_column)
        parent = read_distinct_values(data_dir, fk.parent_table, fk.parent_column)
        quantiles = {
            key: rank * QUANTILES // len(parent)
            for rank, key in enumerate(sorted(parent))
        }
        cdfs = [
            [
                Fraction(sum(quantiles[key] <= bucket for key in keys), len(keys))
                for bucket in range(QUANTILES)
            ]
            for keys in (child & parent, parent)
        ]
        assert fk.unevenness == float(
            sum(abs(observed - expected) for observed, expected in zip(*cdfs))
            / QUANTILES
        )
        assert fk.overlap == len(child & parent) / len(child | parent)
    for child in {fk[:2] for fk in candidates}:
        plausible = sorted(
            (-fk.overlap, *fk[2:4])
            for fk in candidates
            if fk[:2] == child and fk.plausible
        )
        assert [fk[2:4] for fk in candidates if fk[:2] == child and fk.chosen] == [
            entry[1:] for entry in plausible[:1]
        ]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_metrics_match_reference_on_edge_case_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    candidates = discover_references(spark, data_dir).collect()
    assert bool(candidates) == (tables == "awkward_dir")
    assert_metrics_match_reference(data_dir, candidates)


def test_names_are_resolved_across_three_undeclared_foreign_keys(spark, medium_dir):
    expected_sql = """
        SELECT shipped.*, o.code AS order_item_order_code, c.name AS order_item_order_creator_name,
               m.name AS order_item_order_modifier_name, p.product_name AS order_item_product_product_name,
               s.code AS shipments_code
        FROM shipments_item shipped LEFT JOIN shipments s ON s.id = shipments_id
        LEFT JOIN po_order_item l ON l.id = order_item_id LEFT JOIN mall_product p ON p.id = l.product_id
        LEFT JOIN po_order o ON o.id = l.order_id
        LEFT JOIN platform_user c ON c.id = o.creator LEFT JOIN platform_user m ON m.id = o.modifier"""
    assert_matches_sql(
        resolve_discovered_names(spark, medium_dir), medium_dir, expected_sql
    )


def test_unreachable_field_is_logged_and_omitted(spark, empty_dir, caplog):
    enriched_df = resolve_discovered_names(
        spark, empty_dir, "po_order", ["platform_user.name"], tables=[]
    )
    assert "creator_name" not in enriched_df.columns and enriched_df.count() == 0
    assert "no reference leads from po_order to platform_user.name" in caplog.text


def test_lookups_use_only_shortest_join_paths_and_preserve_all_rows(
    spark, without_broadcasts
):
    tables = {
        "line": create_local_df(
            spark,
            [(1, 5), (1, 5), (2, None), (None, 6), (9, 9)],
            "order_id int, packer int",
        ),
        "order": create_local_df(
            spark, [(1, 6, 3), (2, 5, None)], "id int, creator int, shop_id int"
        ),
        "user": create_local_df(
            spark, [(5, "five", 6), (6, None, 5)], "id int, name string, boss int"
        ),
        "shop": create_local_df(
            spark, [(3, "three", 1)], "id int, name string, first_order int"
        ),
    }
    foreign_keys = [
        ("line", "order_id", "order"),
        ("line", "packer", "user"),
        ("order", "creator", "user"),
    ]
    foreign_keys += [
        ("order", "shop_id", "shop"),
        ("shop", "first_order", "order"),
        ("user", "boss", "user"),
    ]
    references = [
        Relation(table, column, "n:1", target, "id")
        for table, column, target in foreign_keys
    ]
    enriched_df = join_referenced_columns(
        tables, references, "line", ["user.name", "shop.name", "user.name"]
    )
    assert enriched_df.columns == [
        "order_id",
        "packer",
        "order_shop_name",
        "packer_name",
    ]
    null_name_rows = [(None, 6, None, None), (2, None, None, None), (9, 9, None, None)]
    assert rows(enriched_df) == [
        null_name_rows[0],
        *[(1, 5, "three", "five")] * 2,
        *null_name_rows[1:],
    ]
    with pytest.raises(ValueError, match="no reference leads from user to line"):
        join_referenced_columns(tables, references, "user", ["line.packer"])
