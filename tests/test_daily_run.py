"""Tests for the daily run and report changes, including failures, restarts and reruns."""

import pytest

from tests.support import assert_matches_sql, data_files, rows
from tierhouse.catalog import audits
from tierhouse.catalog.records import read_catalog
from tierhouse.plans.models import order_reports, sql
from tierhouse.plans.models.daily_run import warehouse_daily_run

DAY = "2024-06-30"


def fail(*_):
    raise RuntimeError("made-up failure")


def test_new_report_catalog_records_pass_audits(spark, warehouse, small_dir):
    order_reports.new_order_detail_report(spark, small_dir, warehouse.location)
    catalog = read_catalog(warehouse.record_files())
    assert rows(
        catalog.filter("layer != 'ODS'").selectExpr(
            "table_name", "reads", "size(columns)"
        )
    ) == [
        ("dwd_po_order_df", ["ods_trade_po_order_item", "ods_trade_po_order"], 43),
        ("dws_po_order_detail_df", ["dwd_po_order_df"], 43),
    ]
    assert rows(audits.audit_layering(catalog)) == []
    assert rows(audits.audit_groups(catalog)) == []
    assert rows(audits.audit_comments(catalog)) == []
    assert rows(audits.audit_column_refs(audits.column_refs(catalog), catalog)) == []


def test_adding_column_is_idempotent_and_preserves_older_partition(
    spark, warehouse, small_dir
):
    def list_older_partition_files():
        return [path for path in data_files(warehouse, "") if "2024-06-29" in str(path)]

    order_reports.add_creator_name(spark, small_dir, warehouse.location)
    files_before = list_older_partition_files()
    rerun_result = order_reports.add_creator_name(spark, small_dir, warehouse.location)
    assert_matches_sql(rerun_result, small_dir, sql.CREATOR_REPORT)
    assert files_before and list_older_partition_files() == files_before

    wide_record, report_record = (
        warehouse.record(model.name)
        for model in (order_reports.CREATOR_WIDE, order_reports.CREATOR_REPORT)
    )
    assert [join["table"] for join in wide_record["joins"]] == [
        "ods_trade_po_order",
        "ods_trade_platform_user",
    ]
    assert (report_record["base_table"], report_record["joins"]) == (
        order_reports.CREATOR_WIDE.name,
        [],
    )
    assert (
        wide_record["columns"][-1]["comment"]
        == report_record["columns"][-1]["comment"]
        == "创建人姓名"
    )


def test_published_report_reflects_reingested_sources(
    spark, warehouse, small_dir, awkward_dir
):
    order_reports.new_order_detail_report(
        spark, small_dir, warehouse.location, "2024-06-29"
    )
    report = order_reports.new_order_detail_report(
        spark, awkward_dir, warehouse.location, land_again=True
    )
    assert_matches_sql(report, awkward_dir, sql.ORDER_DETAIL)
