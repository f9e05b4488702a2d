"""Tests for incremental loads: ranges, control totals, bucketing, and summary maintenance and rollups."""

import random
import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_files_sorted,
    assert_matches_sql,
    assert_same_rows,
    data_files,
    get_query_plan,
    reopen_warehouse,
    rows,
    get_scan_metrics,
)
from tierhouse import Model
from tierhouse.operators import incremental
from tierhouse.operators.aggregation import Metric, aggregate_metrics
from tierhouse.operators.keyed_table import KeyedTable
from tierhouse.operators.loading import validate_model, load_snapshot
from tierhouse.operators.rollup import (
    count_turnover,
    roll_up,
    compute_partial_aggregates,
)
from tierhouse.operators.skipping import prune_by_keys
from tierhouse.plans.models import periods, sql, status_sales
from tierhouse.runtime import create_local_df

COLUMNS = "id bigint, note string, memo string, price decimal(8,2)"
COMMENTS = {
    "id": "编号",
    "note": "备注",
    "memo": "附言",
    "price": "价格",
    "order_id": "订单ID",
}
LANDING_MODEL = Model(
    "ods_shop_item", "商品", COMMENTS, partition_by=None, order_by=["id"]
)
ITEMS = {
    key: (key, "a", None, Decimal(1))
    for key in (-(2**63), -11, -10, -1, 0, 9, 10, 25, 10**6, 2**63 - 1)
}
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 7, day) for day in (1, 2, 3))


def fail(*_):
    raise RuntimeError("made-up stop")


def test_report_reading_disallowed_layer_requires_also_reads():
    report = Model("ads_shop_df", "报表", base_table="src_shop_item")
    with pytest.raises(ValueError, match="may read only"):
        validate_model(report, ["_pt", "pur_id"])
    validate_model(report.reading({}, also_reads=["SRC"]), ["_pt", "pur_id"])


class TestBuckets:
    def test_bucketed_tables_join_without_shuffle(
        self, spark, warehouse, without_broadcasts
    ):
        lines = spark.range(3000).selectExpr(
            "'7' AS pur_id", "id DIV 3 AS order_id", "1 AS price"
        )
        headers = spark.range(1000).selectExpr("'7' AS pur_id", "id", "'a' AS note")
        load_snapshot(
            warehouse,
            Model("dwd_line_df", "订单行", COMMENTS).bucketed("order_id", 4),
            lines,
            MONDAY,
        )
        load_snapshot(
            warehouse,
            Model("dwd_head_df", "订单头", COMMENTS).bucketed("id", 4),
            headers,
            MONDAY,
        )
        assert len(data_files(warehouse, "dwd_line_df")) == 4
        assert_files_sorted(warehouse, "dwd_line_df", "order_id")
        lines, headers = (
            reopen_warehouse(warehouse).scan_partition(name, MONDAY)
            for name in ("dwd_line_df", "dwd_head_df")
        )
        joined = lines.join(headers, lines.order_id == headers.id)
        assert "Exchange" not in get_query_plan(joined) and joined.count() == 3000

    def test_point_lookup_prunes_buckets_and_skips_nonmatching_files(
        self, spark, warehouse
    ):
        table = KeyedTable(warehouse, LANDING_MODEL.bucketed("id", 8), ["id"])
        for remainder in range(4):
            table.upsert(
                spark.range(remainder, 32_000, 4).withColumn(
                    "note", F.lit(f"batch {remainder}")
                )
            )
        lookup_keys = spark.sql("SELECT 16001 AS id")
        assert rows(table.read(among=lookup_keys)) == [(16_001, "batch 1")]
        files_read, rows_read = get_scan_metrics(
            prune_by_keys(warehouse.read(LANDING_MODEL.name), lookup_keys, "id")
        )
        # The key is in the min/max range of all four files in the bucket, so only Bloom filters can skip three of them.
        assert (len(data_files(warehouse, LANDING_MODEL.name)), files_read) == (
            32,
            4,
        ) and 0 < rows_read < 1200


class TestMaintainedSummary:
    def test_refresh_matches_full_rebuild_after_failure_and_is_idempotent(
        self, spark, warehouse, awkward_dir, monkeypatch
    ):
        def apply_delivery(day: str):
            return status_sales.apply_order_delivery(
                spark, awkward_dir, warehouse.location, day
            )

        monkeypatch.setattr(
            incremental,
            "KeyedTable",
            lambda *args: KeyedTable(*args, max_generations=2),
        )
        apply_delivery("2024-06-30")
        apply_delivery("2024-07-01")
        with monkeypatch.context() as patched, pytest.raises(
            RuntimeError, match="made-up"
        ):
            patched.setattr(incremental, "publish_table", fail)
            apply_delivery("2024-07-02")
        with pytest.raises(ValueError, match="2024-07-02 must be finished"):
            apply_delivery("2024-07-03")
        history = status_sales.summary_incremental_refresh(
            spark, awkward_dir, warehouse.location, last="2024-07-03"
        )
        history_sql = (
            f"FROM ({sql.STATUS_SALES_CHANGES}) WHERE _pt <= DATE '2024-07-03'"
        )
        assert_matches_sql(history, awkward_dir, history_sql)
        latest_sql = f"{history_sql} QUALIFY _pt = max(_pt) OVER (PARTITION BY pur_id, order_status_desc) AND line_count > 0"
        summary = warehouse.scan_partition(
            status_sales.STATUS_SALES.name, "2024-07-03"
        ).drop("_pt")
        assert_matches_sql(summary, awkward_dir, f"SELECT * EXCLUDE (_pt) {latest_sql}")

        files = data_files(warehouse, "")
        assert rows(apply_delivery("2024-07-03")) == rows(
            history.filter("_pt = '2024-07-03'")
        )
        assert data_files(warehouse, "") == files

    def test_single_order_update_writes_only_affected_rows(
        self, spark, warehouse, without_broadcasts
    ):
        def make_orders(ids, version: int, status: str):
            versions = ids.selectExpr(
                "id AS order_id",
                f"{version} AS version",
                "0 AS pt",
                f"{status} AS status",
            )
            return versions.withColumnRenamed("status", "order_status_desc")

        summary = status_sales.build_status_sales_summary(warehouse)
        lines = spark.range(30_000).selectExpr(
            "if(id < 10000, 5, id DIV 2) AS order_id", "'7' AS pur_id"
        )
        summary.store_lines(lines.withColumn("item_total_amount", F.lit(2)))
        summary.apply(
            make_orders(spark.range(15_000), 1, "if(id = 5, 'odd', 'new')"), MONDAY
        )
        files_before = set(data_files(warehouse, ""))
        delivery = make_orders(spark.range(5, 6), 2, "'new'")
        summary.apply(delivery, TUESDAY)
        assert rows(
            warehouse.scan_partition(summary.history.name, TUESDAY).drop("_pt")
        ) == [
            ("7", "new", 30_000, 10_001, 60_000),
            ("7", "odd", 0, 0, 0),
        ]
        changed_files = set(data_files(warehouse, "")) ^ files_before
        assert sum(pq.read_metadata(path).num_rows for path in changed_files) == 4
        plan = get_query_plan(summary.differences(delivery))
        assert (
            "Exchange" not in plan
            and re.findall(r"SelectedBucketsCount: (\d+) out of 8", plan) == ["1"] * 3
        )
        assert "Exchange" not in get_query_plan(
            summary.differences(make_orders(spark.range(15_000), 2, "'new'"))
        )

    def test_empty_delivery_does_not_block_next_run(self, spark, warehouse):
        def make_order(version: int, status: str):
            return spark.sql(
                f"SELECT 1L AS order_id, {version} AS version, 0 AS pt, '{status}' AS order_status_desc"
            )

        summary = status_sales.build_status_sales_summary(warehouse)
        summary.store_lines(
            spark.sql("SELECT 1L AS order_id, '7' AS pur_id, 2 AS item_total_amount")
        )
        summary.apply(make_order(1, "new"), MONDAY)
        summary.apply(make_order(1, "new").limit(0), TUESDAY)
        summary.apply(make_order(2, "done"), WEDNESDAY)
        assert rows(
            warehouse.scan_partition(summary.summary.name, WEDNESDAY).drop("_pt")
        ) == [("7", "done", 1, 1, 2)]
        assert warehouse.partitions(summary.history.name) == reopen_warehouse(
            warehouse
        ).partitions(summary.history.name)


class TestRollup:
    def test_rollup_matches_direct_aggregation_for_boundary_ids(self, spark):
        rng = random.Random(0)
        ids = [
            None,
            -(2**63),
            -(2**63) + 63,
            -65,
            -64,
            -1,
            0,
            1,
            63,
            64,
            2**32,
            2**63 - 1,
        ]
        records = [
            tuple(map(rng.choice, (range(9), [None, 1], ids, range(-99, 99))))
            for _ in range(300)
        ]
        lines = create_local_df(
            spark,
            [*records, (9, 2, None, None)],
            "day int, shop int, buyer bigint, item tinyint",
        )
        metrics = {
            "buyers": Metric.distinct("buyer"),
            "items": Metric.distinct("item"),
            "lines": Metric.rows(),
        }
        metrics |= {"total": Metric.total("item"), "least": Metric.least("buyer")}
        daily_partials = compute_partial_aggregates(lines, ["day", "shop"], metrics)
        for dims in (["day", "shop"], ["shop"], []):
            assert_same_rows(
                roll_up(daily_partials, dims, metrics),
                aggregate_metrics(lines, dims, metrics),
            )

    def test_turnover_matches_python_set_operations(self, spark):
        rng = random.Random(1)
        ids = [None, -(2**63), -65, -1, 0, 1, 63, 64, 127, 2**63 - 1]
        weeks = [None, -1, 0, 1, 2, 5, 6, 8, 9]
        records = [
            (rng.choice([None, 1, 2]), rng.choice(weeks), n % 3, rng.choice(ids))
            for n in range(150)
        ]
        lines = create_local_df(
            spark, records, "shop int, week int, day int, buyer bigint"
        )
        daily_partials = compute_partial_aggregates(
            lines, ["shop", "week", "day"], {"buyers": Metric.distinct("buyer")}
        )

        def get_buyers(shop, selected_weeks) -> set[int]:
            return {
                row[3] for row in records if row[0] == shop and row[1] in selected_weeks
            } - {None}

        def compute_turnover(shop, week) -> tuple:
            current = get_buyers(shop, [week])
            previous = get_buyers(shop, [week - 1])
            seen = get_buyers(shop, range(-1, week))
            return tuple(
                map(
                    len,
                    (
                        current,
                        current - seen,
                        current & previous,
                        current & seen - previous,
                        previous - current,
                    ),
                )
            )

        expected = [
            (shop, "buyers", week, *compute_turnover(shop, week))
            for shop in (None, 1, 2)
            for week in range(-1, 9)
        ]
        assert rows(
            count_turnover(daily_partials, ["shop"], "week", ["buyers"], 8)
        ) == [row for row in expected if any(row[3:])]

    def test_turnover_uses_stored_daily_aggregates_without_reading_source(
        self, spark, warehouse, awkward_dir, tmp_path
    ):
        periods.summary_rollup_from_days(spark, awkward_dir, warehouse.location)
        published = periods.summary_turnover_from_days(
            spark, str(tmp_path / "absent"), warehouse.location
        )
        assert_matches_sql(published, awkward_dir, sql.WEEKLY_TURNOVER)
