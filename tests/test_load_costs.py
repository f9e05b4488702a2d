"""Tests for shuffle cost and task sizing during loads, using synthetic tables."""

import threading
import time

import pyarrow.parquet as pq
import pytest

from tests.support import assert_files_sorted, assert_same_rows, data_files, rows
from tierhouse import Model, runtime

NUMBERS = Model(
    "ods_shop_number", "数字", {"id": "编号"}, partition_by=None, order_by=["id"]
)


@pytest.fixture
def numbers(spark, tmp_path, monkeypatch):
    """Return a Parquet table, with partition size limits lowered so that it is treated as large."""
    monkeypatch.setattr(runtime, "FILE_BYTES_PER_PARTITION", 4096)
    monkeypatch.setitem(
        runtime.TASK_SIZE_SETTINGS, "spark.sql.files.maxPartitionBytes", 4096
    )
    spark.range(20_000).coalesce(1).write.option("parquet.block.size", 4096).parquet(
        str(tmp_path / "numbers")
    )
    return spark.read.parquet(str(tmp_path / "numbers"))


def test_large_load_is_sorted_and_written_in_parallel(warehouse, numbers):
    warehouse.replace(NUMBERS, numbers)
    files = [
        pq.ParquetFile(path).metadata for path in data_files(warehouse, NUMBERS.name)
    ]
    assert max(file.num_rows for file in files) < 2000
    assert {
        file.row_group(0).column(0).compression for file in files if file.num_rows
    } == {"ZSTD"}
    assert_files_sorted(warehouse, NUMBERS.name, "id")
    assert_same_rows(warehouse.read(NUMBERS.name), numbers)


def test_session_conf_is_restored_after_overlapping_and_failed_loads(spark, numbers):
    original_conf = spark.conf.getAll
    first_context = runtime.bounded_tasks(numbers)
    first_context.__enter__()
    with pytest.raises(RuntimeError, match="made-up"), runtime.bounded_tasks(numbers):
        first_context.__exit__(None, None, None)
        assert (
            int(
                spark.conf.get(
                    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
                )
            )
            > 15
        )
        raise RuntimeError("made-up stop")
    assert spark.conf.getAll == original_conf


def test_overwrite_writes_markers_concurrently_and_clears_partitions_without_input(
    spark, warehouse, monkeypatch
):
    model = Model(
        "ods_shop_part",
        "分区",
        {"id": "编号", "part": "分区"},
        partition_by="part",
        order_by=["id"],
    )
    df = spark.range(40).selectExpr("id", "id AS part")
    thread_ids = set()
    original_touch = warehouse._folder.touch
    warehouse.overwrite_partitions(model, df.filter("id < 2"), [0, 1])

    def slow_touch(path: str) -> None:
        thread_ids.add(threading.get_ident())
        time.sleep(0.02)
        original_touch(path)

    monkeypatch.setattr(warehouse._folder, "touch", slow_touch)
    warehouse.overwrite_partitions(model, df.filter("id > 0"), list(range(41)))
    assert_same_rows(warehouse.read(model.name), df.filter("id > 0"))
    assert sorted(map(int, warehouse.loaded_partitions(model.name))) == list(range(41))
    assert len(thread_ids) > 1
