"""Tests for streaming jobs with out-of-order batches, restarts and micro-batch replays."""

import random

import pytest

from tests import awkward
from tests.support import assert_matches_sql, get_table_dir
from tierhouse.sources.purchasing import ORDER_EXTRACTS, ORDER_LINES, ORDERS, PRODUCTS
from tierhouse.sources.workspace import FILES
from tierhouse.streaming import catalog, orders, sales, sql

STREAMS = [
    (orders.stream_increment_landing, ORDER_EXTRACTS, sql.LANDED_EXTRACTS),
    (orders.stream_order_state, ORDER_EXTRACTS, sql.CURRENT_ORDERS),
    (sales.stream_sales_summary, ORDER_LINES, sql.DAILY_SALES),
    (catalog.stream_catalog_refresh, FILES, sql.LIVE_CATALOG),
]


def delete_last_commit(warehouse) -> None:
    """Force a replay of the last batch by simulating a crash between its write and its checkpoint commit."""
    (commits_dir,) = get_table_dir(warehouse).glob("_streams/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "streamed", "statement"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_result_is_independent_of_order_batching_and_replays(
    spark, warehouse, tmp_path, job, streamed, statement
):
    tables = awkward.make_tables(seed=3)
    source_dir = tmp_path / "source"
    for table in (ORDERS, PRODUCTS):
        awkward.write_rows(
            source_dir / f"{table.name}.parquet", table, tables[table.name]
        )
    input_rows = tables[streamed.name]
    random.Random(0).shuffle(input_rows)

    for batch_id, batch in enumerate(
        [input_rows[0::3], [], input_rows[1::3], input_rows[2::3]]
    ):
        awkward.write_rows(
            source_dir / f"{streamed.name}.parquet" / f"{batch_id}.parquet",
            streamed,
            batch,
        )
        job(spark, str(source_dir), warehouse.location)
        if batch_id != 2:
            delete_last_commit(warehouse)
    assert_matches_sql(
        job(spark, str(source_dir), warehouse.location), str(source_dir), statement
    )


def test_malformed_files_are_logged_without_stopping_the_stream(
    spark, awkward_dir, caplog
):
    assert catalog.stream_catalog_refresh(spark, awkward_dir).count() > 0
    assert "metadata/tmp/damaged0.json" in caplog.text


def test_malformed_files_are_recorded_exactly_once_after_replay(
    spark, warehouse, tmp_path
):
    source_dir = tmp_path / "source"
    for batch_id in range(2):
        files = [
            {"path": f"metadata/{file_id}.json", "content": "{"}
            for file_id in range(batch_id, 500, 2)
        ]
        awkward.write_rows(
            source_dir / f"{FILES.name}.parquet" / f"{batch_id}.parquet", FILES, files
        )
        catalog.stream_catalog_refresh(spark, str(source_dir), warehouse.location)
        delete_last_commit(warehouse)
    paths = [
        row.path for row in catalog.get_skipped_files_table(warehouse).read().collect()
    ]
    assert len(paths) == len(set(paths)) == 500
