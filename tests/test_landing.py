"""Tests for syncing tables from files and databases and for ingesting text exports."""

import uuid
from decimal import Decimal

import pytest

from tests.support import (
    assert_files_sorted,
    assert_same_rows,
    data_files,
    get_table_dir,
    reopen_warehouse,
    rows,
)
from tierhouse.plans.landing.sync import (
    land_shipment_export,
    ods_copy_orders,
    sync_tables,
)
from tierhouse.sources.declared import SourceTable
from tierhouse.sources.purchasing import ORDERS
from tierhouse.sources.warehouse import LOAD_MARKER

USERS = "ods_trade_platform_user"
NOTES = SourceTable(
    "notes",
    "便笺",
    [
        ("id", "bigint", "编号"),
        ("note", "string", "内容"),
        ("rate", "decimal(4,2)", "比率"),
        ("seen", "timestamp_ntz", "时间"),
    ],
)


def test_sync_skips_existing_tables_and_tables_without_schema(
    warehouse, small_dir, caplog
):
    assert sync_tables(warehouse, small_dir, ["platform_user"]) == {
        "platform_user": "NEW"
    }
    files = data_files(warehouse, USERS)
    statuses = sync_tables(
        reopen_warehouse(warehouse), small_dir, ["mystery", "platform_user", "po_order"]
    )
    assert statuses == {
        "mystery": "NO_SCHEMA",
        "platform_user": "EXISTING",
        "po_order": "NEW",
    }
    assert data_files(warehouse, USERS) == files
    assert "mystery" in caplog.text
    assert_files_sorted(warehouse, "ods_trade_po_order", "id")


def test_sync_reloads_partially_written_table(warehouse, small_dir):
    sync_tables(warehouse, small_dir, ["platform_user"])
    expected = rows(warehouse.read(USERS))
    (get_table_dir(warehouse, USERS) / LOAD_MARKER).unlink()
    data_files(warehouse, USERS)[0].write_text("cut off on purpose")
    assert sync_tables(warehouse, small_dir, ["platform_user"]) == {
        "platform_user": "NEW"
    }
    assert rows(warehouse.read(USERS)) == expected


def test_copy_result_is_independent_of_channel_count(spark, awkward_dir):
    assert_same_rows(
        ods_copy_orders(spark, awkward_dir, channels=1),
        ods_copy_orders(spark, awkward_dir, channels=7),
    )


def test_rejected_shipment_line_preserves_valid_fields(spark, tmp_path):
    (tmp_path / "lines.tsv").write_text("1\t2\t3.5\t 13% \tnote\t\\N\n")
    landed_df = land_shipment_export(spark, str(tmp_path / "lines.tsv"))
    assert rows(landed_df) == [
        (1, 2, Decimal("3.5"), None, "note", None, "rejected", " 13% ")
    ]
