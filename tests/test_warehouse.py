"""Tests for warehouse tables: publishing, reruns, failure handling, retention and reopening."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_files_sorted,
    data_files,
    get_table_dir,
    get_query_plan,
    reopen_warehouse,
    rows,
)
from tierhouse import Join, Model
from tierhouse.catalog.records import read_catalog
from tierhouse.operators.keyed_table import KeyedTable
from tierhouse.operators.loading import expire_partitions, load_snapshot, publish_table
from tierhouse.operators.projection import with_standard_columns

MODEL = Model(
    "dwd_shop_sales_df",
    "it's a \\ ${table}",
    {"id": "编号 'x'"},
    base_table="ods_shop_sales",
)
MONDAY = date(2024, 7, 1)
TUESDAY = date(2024, 7, 2)


@pytest.fixture
def publish(spark, warehouse):
    def publish_ids(load_date, row_count, model=MODEL):
        return load_snapshot(
            warehouse,
            model,
            spark.range(row_count).selectExpr("id", "string(id * 7 % 10) AS pur_id"),
            load_date,
        )

    return publish_ids


def counts(warehouse):
    return dict(rows(warehouse.read(MODEL.name).groupBy("_pt").count()))


def test_published_table_is_commented_partitioned_and_sorted(spark, warehouse, publish):
    assert publish(MONDAY, 200).columns == ["_pt", "pur_id", "id"]
    name = warehouse.sql_name(MODEL.name)
    assert spark.catalog.getTable(name).description == MODEL.comment
    columns = {
        column.name: (column.description, column.isPartition)
        for column in spark.catalog.listColumns(name)
    }
    assert columns == {
        "_pt": ("业务日期", True),
        "pur_id": ("租户标识", False),
        "id": ("编号 'x'", False),
    }
    assert_files_sorted(warehouse, MODEL.name, "pur_id")


def test_published_table_has_a_catalog_record(warehouse, publish):
    publish(MONDAY, 1)
    catalog = read_catalog(warehouse.record_files()).select(
        "table_name", "layer", "reads", "columns.type"
    )
    assert rows(catalog) == [
        (MODEL.name, "DWD", ["ods_shop_sales"], ["Date", "String", "Int64"])
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"comments": {}},
        {"comment": " "},
        {"name": "dwd_shop_sales"},
        {"name": "sales_df"},
        {"name": "../dwd_sales_df"},
        {"base_table": "dwd_other_df"},
        {"name": "ads_sales_df"},
        {"joins": [Join("dws_other_df", "")]},
    ],
)
def test_publish_rejects_invalid_model(publish, change):
    with pytest.raises(ValueError):
        publish(MONDAY, 1, replace(MODEL, **change))


def test_rerun_overwrites_only_the_target_partition(warehouse, publish):
    publish(MONDAY, 3)
    monday_files = data_files(warehouse, MODEL.name)
    publish(TUESDAY, 4)
    publish(TUESDAY, 2)
    assert counts(warehouse) == {MONDAY: 3, TUESDAY: 2}
    publish(TUESDAY, 0)
    assert counts(warehouse) == {MONDAY: 3}
    assert data_files(warehouse, MODEL.name) == monday_files
    assert warehouse.is_loaded(MODEL.name, TUESDAY)


def test_failed_rerun_preserves_the_existing_partition(warehouse, publish):
    failing_df = publish(MONDAY, 50).withColumn(
        "id", F.expr("if(id = 49, raise_error('made-up failure'), id)")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        publish_table(warehouse, MODEL, failing_df, MONDAY)
    assert counts(warehouse) == {MONDAY: 50}


def test_retried_tasks_write_each_row_once(spark, warehouse):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up failure")

    df = spark.range(200_000, numPartitions=4).selectExpr("id", "'a' AS pur_id")
    load_snapshot(
        warehouse,
        replace(MODEL, order_by=()),
        df.mapInArrow(fail_at_end_of_first_attempt, df.schema),
        MONDAY,
    )
    assert counts(warehouse) == {MONDAY: 200_000}


def test_append_ignores_task_output_from_an_aborted_job(warehouse, publish):
    append_df = publish(MONDAY, 3).limit(1)
    orphaned_dir = (
        get_table_dir(warehouse, MODEL.name)
        / "_temporary/0/task_1_0001_m_000000"
        / f"_pt={MONDAY}"
    )
    orphaned_dir.mkdir(parents=True)
    (orphaned_dir / "part-abandoned.parquet").write_bytes(
        data_files(warehouse, MODEL.name)[0].read_bytes()
    )
    warehouse.append(MODEL, append_df.withColumn("_pt", F.lit(TUESDAY)))
    assert counts(warehouse) == {MONDAY: 3, TUESDAY: 1}


def test_publish_rejects_rows_outside_the_target_partition(warehouse, publish):
    monday_df = publish(MONDAY, 3).limit(1)
    with pytest.raises(PySparkException, match="outside the partitions"):
        publish_table(warehouse, MODEL, monday_df, TUESDAY)
    assert counts(warehouse) == {MONDAY: 3}
    assert not warehouse.is_loaded(MODEL.name, TUESDAY)


def test_scan_requires_a_date_and_prunes_other_partitions(warehouse, publish):
    publish(MONDAY, 3)
    for path in data_files(warehouse, MODEL.name):
        path.write_text("damaged on purpose, so that reading it would fail")
    publish(TUESDAY, 2)
    scan = warehouse.scan_partition(MODEL.name, TUESDAY)
    assert len(scan.collect()) == 2
    assert "PartitionFilters" in get_query_plan(scan)
    assert warehouse.scan_partition(MODEL.name, "2030-01-01").collect() == []
    with pytest.raises(ValueError, match="date"):
        warehouse.scan_partition(MODEL.name, None)


def test_retention_drops_expired_partitions_without_rewriting_others(
    warehouse, publish
):
    publish("2024-07-08", 2)
    retained_files = data_files(warehouse, MODEL.name)
    publish("2024-07-07", 2)
    publish("2024-07-06", 0)
    assert expire_partitions(reopen_warehouse(warehouse), MODEL.name, "2024-07-14") == [
        date(2024, 7, 6),
        date(2024, 7, 7),
    ]
    assert data_files(warehouse, MODEL.name) == retained_files
    assert [
        path.name for path in get_table_dir(warehouse, MODEL.name).glob("_pt=*")
    ] == ["_pt=2024-07-08"]
    assert (
        expire_partitions(reopen_warehouse(warehouse), MODEL.name, "2024-07-14") == []
    )


def test_schema_evolution_is_explicit_and_additive_only(spark, warehouse, publish):
    publish(MONDAY, 1)
    evolved_model = replace(MODEL, comments={**MODEL.comments, "note": "备注"})
    new_rows = with_standard_columns(
        spark.sql("SELECT 'a' AS pur_id, 'x' AS note, 5L AS id"), TUESDAY
    )
    with pytest.raises(ValueError, match="don't fit"):
        publish_table(warehouse, evolved_model, new_rows, TUESDAY)
    warehouse.add_columns(evolved_model, new_rows.schema)
    publish_table(warehouse, evolved_model, new_rows, TUESDAY)
    assert rows(reopen_warehouse(warehouse).read(MODEL.name)) == [
        (MONDAY, "0", None, 0),
        (TUESDAY, "a", "x", 5),
    ]
    with pytest.raises(ValueError, match="not dropped"):
        warehouse.add_columns(evolved_model, new_rows.drop("id").schema)


def test_publish_does_not_overwrite_a_non_warehouse_directory(warehouse, publish):
    unrelated_file = get_table_dir(warehouse, MODEL.name) / "precious.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("someone else's")
    with pytest.raises(FileExistsError):
        publish(MONDAY, 1)
    assert unrelated_file.exists()


class TestKeyedTable:
    MODEL = Model(
        "dim_thing_df", "事物", {"id": "编号", "version": "版本"}, order_by=["id"]
    )

    @pytest.fixture
    def table(self, warehouse):
        return KeyedTable(warehouse, self.MODEL, ["id"], ["version"], max_generations=2)

    def test_keeps_latest_version_across_out_of_order_upserts_and_compaction(
        self, spark, warehouse, table
    ):
        for batch in (
            [(1, 2), (2, 1), (2, 3)],
            [(1, 1)],
            [],
            [(3, 1), (2, 4)],
            [(3, 1)],
            [(1, 0), (None, 1)],
        ):
            table.upsert(spark.createDataFrame(batch, "id int, version int"))
            assert len(warehouse.partitions(self.MODEL.name)) <= 2
        assert rows(table.read()) == [(None, 1), (1, 2), (2, 4), (3, 1)]

    def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
        self, spark, warehouse, table, monkeypatch
    ):
        table.upsert(spark.createDataFrame([(1, 1), (2, 1)], "id int, version int"))
        monkeypatch.setattr(warehouse, "drop_partitions", lambda *_: None)
        table.rewrite(table.read())
        assert rows(
            KeyedTable(
                reopen_warehouse(warehouse), self.MODEL, ["id"], ["version"]
            ).read()
        ) == [(1, 1), (2, 1)]
