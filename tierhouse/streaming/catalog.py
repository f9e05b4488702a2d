"""Streaming refresh of the stored catalog from incoming metadata files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierhouse.catalog.records import (
    find_invalid_files,
    file_records,
    log_problems,
    with_record_fields,
)
from tierhouse.catalog.store import problem_model
from tierhouse.functions.general import size_or_zero
from tierhouse.operators.keyed_table import KeyedTable
from tierhouse.runtime import materialize, release_stages, run_concurrently
from tierhouse.sources.model import Model
from tierhouse.sources.warehouse import Warehouse
from tierhouse.sources.workspace import FILES
from tierhouse.streaming.runner import run_stream

__all__ = ["stream_catalog_refresh"]

LIVE_CATALOG = Model(
    "meta_live_catalog",
    "随文件到达而更新的元数据目录",
    {"table_name": "表名", "record": "完整的元数据记录"},
    order_by=["table_name"],
)


def get_skipped_files_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table that tracks files the stream could not load."""
    return KeyedTable(
        warehouse,
        problem_model(f"{LIVE_CATALOG.name}_skipped"),
        ["path"],
        order_by=["modified_at"],
    )


def stream_catalog_refresh(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each table's most recently modified catalog record, replacing the previous record in full.

    Each invalid file is skipped, logged, and recorded once with its latest error; see ``get_skipped_files_table``.
    """
    warehouse = Warehouse(spark, location)
    files_df = FILES.read_stream(spark, source_dir)
    catalog_table = KeyedTable(
        warehouse, LIVE_CATALOG, ["table_name"], order_by=["modified_at", "path"]
    )
    skipped_table = get_skipped_files_table(warehouse)
    catalog_table.create(file_records(files_df))
    skipped_table.create(find_invalid_files(files_df, "modified_at"))

    def report_invalid_files(batch_df: DataFrame) -> None:
        invalid_df = materialize(find_invalid_files(batch_df, "modified_at"))
        if not invalid_df.isEmpty():
            skipped_table.upsert(invalid_df)
            log_problems(invalid_df)
        release_stages(invalid_df)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            spark,
            [
                partial(catalog_table.upsert, file_records(batch_df)),
                partial(report_invalid_files, batch_df),
            ],
        )

    run_stream(warehouse, LIVE_CATALOG.name, files_df, process_batch, every)
    catalog_df = with_record_fields(catalog_table.read())
    return catalog_df.select(
        "table_name",
        "path",
        "modified_at",
        "layer",
        size_or_zero("columns").alias("column_count"),
    )
