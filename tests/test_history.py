"""Tests that daily incremental loads produce the same result as a full load."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.support import (
    assert_matches_sql,
    data_files,
    get_table_dir,
    reopen_warehouse,
    rows,
)
from tierhouse.operators import loading
from tierhouse.plans.history import orders, sql
from tierhouse.sources.purchasing import ORDER_EXTRACTS, ORDERS
from tierhouse.sources.warehouse import LOAD_MARKER

DELIVERY_DATES = ["2024-07-01", "2024-07-02", "2024-07-05", "2024-07-06"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = awkward.make_tables(seed=2)
    tables[ORDER_EXTRACTS.name] = [
        row for row in tables[ORDER_EXTRACTS.name] if str(row["pt"]) in DELIVERY_DATES
    ]
    return awkward.write_tables(tmp_path_factory.mktemp("deliveries"), tables)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (orders.order_increment_load, sql.ORDER_INCREMENTS),
        (orders.order_merge_by_key, sql.MERGED_ORDERS),
        (orders.order_audit_columns, sql.AUDITED_ORDERS),
    ],
    ids=["increment", "merge", "audit"],
)
def test_incremental_loads_match_full_load_and_are_idempotent(
    spark, warehouse, folder, job, statement
):
    for delivery in [*DELIVERY_DATES, DELIVERY_DATES[-1]]:
        stored = job(spark, folder, warehouse.location, delivery=delivery)
    assert_matches_sql(stored, folder, statement)
    assert_matches_sql(job(spark, folder, warehouse.location), folder, statement)


@pytest.mark.parametrize(
    "model", [orders.MERGED_ORDERS, orders.AUDITED_ORDERS], ids=["merge", "audit"]
)
def test_single_row_delivery_writes_one_row(spark, warehouse, folder, model):
    apply_extracts = (
        orders.merge_extracts
        if model is orders.MERGED_ORDERS
        else partial(orders.audit_order_runs, copied_on="2024-06-30")
    )
    snapshot = ORDERS.read(spark, folder)
    extracts = ORDER_EXTRACTS.read(spark, folder)
    apply_extracts(
        warehouse, snapshot, extracts.filter(extracts.pt < DELIVERY_DATES[-1])
    )
    files_before = set(data_files(warehouse, model.name))
    apply_extracts(
        warehouse, snapshot, extracts.filter(extracts.pt == DELIVERY_DATES[-1]).limit(1)
    )
    files_after = set(data_files(warehouse, model.name))
    assert (
        files_before < files_after
        and sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        == 1
    )


def test_late_arriving_rows_rewrite_only_their_partition(spark, warehouse, folder):
    extracts = ORDER_EXTRACTS.read(spark, folder)
    day, *other_days = orders.load_order_changes(warehouse, extracts)
    files_before = set(data_files(warehouse, orders.ORDER_CHANGES.name))
    assert other_days
    assert orders.load_order_changes(
        warehouse, extracts.filter(f"to_date(modify_time) = '{day}'")
    ) == [day]
    replaced_files = files_before - set(
        data_files(warehouse, orders.ORDER_CHANGES.name)
    )
    assert {path.parent.name for path in replaced_files} == {f"_pt={day}"}


def test_retry_after_failed_partition_swap_preserves_earlier_deliveries(
    spark, warehouse, folder, monkeypatch
):
    def drop_partitions_and_fail(warehouse, model, df, dates):
        warehouse.drop_partitions(model.name, dates)
        raise RuntimeError("made-up stop")

    extracts = ORDER_EXTRACTS.read(spark, folder)
    is_last_delivery = extracts.pt == DELIVERY_DATES[-1]
    orders.load_order_changes(warehouse, extracts.filter(~is_last_delivery))
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="made-up"):
        patched.setattr(loading, "publish_dates", drop_partitions_and_fail)
        orders.load_order_changes(warehouse, extracts.filter(is_last_delivery))
    restarted = reopen_warehouse(warehouse)
    orders.load_order_changes(restarted, extracts.filter(is_last_delivery))
    assert_matches_sql(
        restarted.read(orders.ORDER_CHANGES.name), folder, sql.ORDER_INCREMENTS
    )


def test_snapshot_dates_can_be_loaded_in_any_order(spark, warehouse, awkward_dir):
    for day in ("2024-07-14", "2024-07-12", "2024-07-13", "2024-07-12"):
        orders.order_snapshot_load(spark, awkward_dir, warehouse.location, day, day)
    assert_matches_sql(
        warehouse.read(orders.ORDER_STATES.name), awkward_dir, sql.ORDER_SNAPSHOTS
    )


def test_backfill_loads_only_missing_and_incomplete_partitions(
    spark, warehouse, awkward_dir
):
    table_dir = get_table_dir(warehouse, orders.STATUS_SUMMARY.name)
    orders.summary_backfill(
        spark, awkward_dir, warehouse.location, "2024-07-03", "2024-07-06"
    )
    (table_dir / "_pt=2024-07-05" / LOAD_MARKER).unlink()
    next((table_dir / "_pt=2024-07-05").glob("part-*")).write_text("cut off on purpose")
    completed_files = sorted((table_dir / "_pt=2024-07-04").iterdir())

    resumed = orders.summary_backfill(
        spark, awkward_dir, warehouse.location, dates_per_pass=4
    )
    assert_matches_sql(resumed, awkward_dir, sql.DAILY_STATUS_SUMMARY)
    assert sorted((table_dir / "_pt=2024-07-04").iterdir()) == completed_files


def test_merge_rejects_mismatched_column_types(spark, warehouse, folder):
    extracts = ORDER_EXTRACTS.read(spark, folder)
    mismatched_extracts = extracts.withColumn(
        "is_deleted", extracts.is_deleted.cast("bigint")
    )
    with pytest.raises(TypeError, match="is_deleted"):
        orders.merge_extracts(
            warehouse, ORDERS.read(spark, folder), mismatched_extracts
        )
