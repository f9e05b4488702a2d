"""Tests that an incremental summary of order headers and lines matches a full recompute after each daily load."""

import random
import re
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import data_files, sort_rows, get_query_plan, reopen_warehouse, rows
from tests.test_changes import MONDAY, TUESDAY, fail
from tierhouse.operators import incremental
from tierhouse.operators.keyed_table import KeyedTable
from tierhouse.plans.models.live_sales import build_live_sales_summary
from tierhouse.runtime import create_local_df

HEADERS = "order_id bigint, version int, pt int, order_status_desc string"
LINES = "order_id bigint, pur_id string, item_total_amount bigint, is_deleted int"


def recompute_summary(statuses: dict, lines: dict) -> list[tuple]:
    groups = defaultdict(list)
    for order_id, tenant, amount, is_deleted in lines.values():
        if is_deleted == 0 and order_id in statuses:
            groups[tenant, statuses[order_id]].append((order_id, amount or 0))
    return sort_rows(
        (*key, len(items), len(dict(items)), sum(amount for _, amount in items))
        for key, items in groups.items()
    )


def test_summary_matches_full_recompute_after_changes_failures_and_empty_batches(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        incremental, "KeyedTable", lambda *args: KeyedTable(*args, max_generations=2)
    )
    rng, statuses, lines, summary = (
        random.Random(2),
        {},
        {},
        build_live_sales_summary(warehouse),
    )
    for day, (header_count, line_count) in enumerate(
        [(6, 30), (7, 14), (0, 0), (0, 9), (8, 12)], start=1
    ):
        load_date = date(2024, 7, day)
        status_updates = {
            order: rng.choice(["new", "done", None])
            for order in rng.sample(range(12), header_count)
        }
        line_updates = {
            line_id: (
                line_id % 12,
                *map(
                    rng.choice, (["7", "8", None], [None, -3, 0, 5], [0, 0, 0, 1, None])
                ),
            )
            for line_id in rng.sample(range(36), line_count)
        }
        statuses, lines = statuses | status_updates, lines | line_updates
        headers = create_local_df(
            spark,
            [(order, day, 0, status) for order, status in status_updates.items()],
            HEADERS,
        )
        affected_orders = {line[0] for line in line_updates.values()}
        affected_lines = create_local_df(
            spark,
            [line for line in lines.values() if line[0] in affected_orders],
            LINES,
        )
        if day == 5:
            with monkeypatch.context() as patch, pytest.raises(
                RuntimeError, match="made-up"
            ):
                patch.setattr(incremental, "publish_table", fail)
                summary.apply(headers, affected_lines, load_date)
            summary = build_live_sales_summary(reopen_warehouse(warehouse))
        summary.apply(headers, affected_lines, load_date, buckets=2)
        published = summary.warehouse.scan_partition(summary.summary.name, load_date)
        assert rows(published.drop("_pt")) == recompute_summary(statuses, lines)

    files_before = data_files(warehouse, "")
    summary.apply(headers, affected_lines, load_date)
    assert data_files(warehouse, "") == files_before


def test_status_change_with_all_lines_deleted_writes_few_rows_and_prunes_buckets(
    spark, warehouse, without_broadcasts
):
    orders = spark.range(15_000).selectExpr(
        "id AS order_id", "1 AS version", "0 AS pt", "'new' AS order_status_desc"
    )
    line_exprs = (
        "if(id < 10000, 5, id DIV 2) AS order_id",
        "'7' AS pur_id",
        "2 AS item_total_amount",
    )
    summary = build_live_sales_summary(warehouse)
    summary.apply(
        orders, spark.range(30_000).selectExpr(*line_exprs, "0 AS is_deleted"), MONDAY
    )
    before = set(data_files(warehouse, ""))
    deleted = spark.range(10_000).selectExpr(*line_exprs, "1 AS is_deleted")
    summary.apply(
        create_local_df(spark, [(5, 2, 0, "done")], HEADERS), deleted, TUESDAY
    )
    changed = warehouse.scan_partition(summary.history.name, TUESDAY)
    assert rows(changed.drop("_pt")) == [("7", "new", 20_000, 10_000, 40_000)]
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(data_files(warehouse, "")) ^ before
        )
        == 4
    )
    plan = get_query_plan(summary.differences())
    assert "Exchange" not in plan and set(
        re.findall(r"SelectedBucketsCount: (\d+) out of 8", plan)
    ) == {"1"}
