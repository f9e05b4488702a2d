"""Jobs that ingest the purchasing platform's tables and exports into the warehouse."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.conventions import landed_name
from tierhouse.operators.landing import NO_SCHEMA, land_export, ods_sync
from tierhouse.operators.projection import conform_types
from tierhouse.operators.range_sync import RANGE
from tierhouse.operators.scalars import cast_columns
from tierhouse.operators.unions import union_by_name
from tierhouse.runtime import estimate_size_bytes
from tierhouse.sources.declared import MEGABYTE, SourceTable
from tierhouse.sources.endpoints import (
    FileSource,
    Source,
    Target,
    WarehouseTarget,
    read_source,
    write_target,
)
from tierhouse.sources.model import Model
from tierhouse.sources.purchasing import (
    DATABASE,
    ORDERS,
    PRODUCTS,
    SHIPPING_GROUP,
    TABLES,
    USERS,
)
from tierhouse.sources.warehouse import Warehouse

__all__ = [
    "land_shipment_export",
    "ods_copy_orders",
    "ods_sync_tables",
    "product_standard_types",
]

log = logging.getLogger(__name__)

# Target maximum on-disk size of each id range in a table copy.
RANGE_BYTES = 128 * MEGABYTE

# Source-to-target column mapping for the order copy, applied by position.
ORDER_COPY_COLUMNS = {
    "id": "order_id",
    "code": "order_code",
    "purchaser_id": "tenant_id",
    "status": "order_status",
    "tax_included_amount": "order_amount",
    "remark": "remark",
    "order_time": "order_time",
    "version": "row_version",
    "is_deleted": "is_deleted",
}

ORDER_COPY = Model(
    "ods_trade_order_copy",
    "采购订单头的主要字段",
    {target: ORDERS.comments[source] for source, target in ORDER_COPY_COLUMNS.items()},
    group=ORDERS.group,
    partition_by=None,
    order_by=["order_id"],
)

SHIPMENT_EXPORT = SourceTable(
    "shipments_item_export",
    "发货单行的文本导出",
    [
        ("id", "bigint", "发货行ID"),
        ("order_item_id", "bigint", "订单行ID"),
        ("send_count", "decimal(30,10)", "发货数量"),
        ("tax_rate", "decimal(30,10)", "税率"),
        ("remark", "string", "发货行备注"),
        ("create_time", "timestamp_ntz", "发货行创建时间"),
    ],
    group=SHIPPING_GROUP,
    formats={"tax_rate": r"[0-9]{1,20}(\.[0-9]{1,10})?"},
)


def sync_tables(
    warehouse: Warehouse, source_dir: str, tables: Sequence[str], force: bool = False
) -> dict[str, str]:
    """Sync the listed platform tables to the landing layer, skipping existing ones unless ``force`` is set."""
    return ods_sync(
        warehouse,
        FileSource(source_dir),
        DATABASE,
        tables,
        TABLES,
        skip_existing=not force,
    )


def read_landed(warehouse: Warehouse, table: SourceTable) -> DataFrame:
    """Read the raw copy of a platform table from the landing layer."""
    return warehouse.read(landed_name(DATABASE, table.name)).drop(RANGE)


def ods_sync_tables(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Sync the user table, then all platform tables, and profile every stored column.

    The reported status comes from the second sync, which skips the existing user table.
    """
    warehouse = Warehouse(spark, location)
    sync_tables(warehouse, source_dir, [USERS.name])
    profiles = [
        _profile_table(warehouse, landed_name(DATABASE, table), status)
        for table, status in sync_tables(warehouse, source_dir, list(TABLES)).items()
        if status != NO_SCHEMA
    ]
    return union_by_name(profiles)


def _profile_table(warehouse: Warehouse, table: str, status: str) -> DataFrame:
    profile_structs = ", ".join(
        f"""struct('{table}' AS table_name, '{column["name"]}' AS column_name, {position} AS position,
            '{column["type"]}' AS warehouse_type, '{status}' AS status,
            count(*) AS row_count, count(*) - count(`{column["name"]}`) AS null_count)"""
        for position, column in enumerate(warehouse.record(table)["columns"], start=1)
    )
    return (
        warehouse.read(table)
        .selectExpr(f"array({profile_structs}) AS profile")
        .selectExpr("inline(profile)")
    )


def copy_orders(
    spark: SparkSession,
    source: Source,
    target: Target,
    channels: int | None = None,
    clear_first: bool = True,
) -> None:
    """Copy the main order columns between files or databases by id range, casting to standard types."""
    extract = read_source(spark, source, ORDERS, list(ORDER_COPY_COLUMNS), channels)
    if totals := write_target(
        conform_types(extract), target, list(ORDER_COPY_COLUMNS.values()), clear_first
    ):
        log.info("copied %s orders with the checksum %s", *totals)


def ods_copy_orders(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    channels: int | None = None,
) -> DataFrame:
    """Truncate and reload the order copy table; by default, input size determines the number of id ranges."""
    warehouse = Warehouse(spark, location)
    size_bytes = estimate_size_bytes(ORDERS.read(spark, source_dir))
    parallelism = min(1 + size_bytes // MEGABYTE, spark.sparkContext.defaultParallelism)
    channels = channels or max(1 + size_bytes // RANGE_BYTES, parallelism)
    copy_orders(
        spark, FileSource(source_dir), WarehouseTarget(warehouse, ORDER_COPY), channels
    )
    return warehouse.read(ORDER_COPY.name)


def land_shipment_export(
    spark: SparkSession,
    export_dir: str,
    location: str | None = None,
    expected_rows: int | None = None,
) -> DataFrame:
    """Ingest a text export of shipment lines and return every row marked ``landed`` or ``rejected``.

    Tax rates are entered manually, so some are not plain decimals. Those rows are quarantined with
    the raw value preserved.
    """
    warehouse = Warehouse(spark, location)
    landed, rejected = land_export(
        warehouse, export_dir, DATABASE, SHIPMENT_EXPORT, expected_rows
    )
    quarantined = rejected.withColumns(
        {"rejected_text": F.col("tax_rate"), "tax_rate": F.lit(None)}
    )
    quarantined = cast_columns(quarantined, dict(landed.dtypes), lenient=True)
    return landed.selectExpr(
        "*", "'landed' AS outcome", "CAST(NULL AS STRING) AS rejected_text"
    ).union(quarantined.selectExpr(*landed.columns, "'rejected'", "rejected_text"))


def product_standard_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products cast to standard warehouse types, leaving the business key unchanged."""
    return conform_types(PRODUCTS.read(spark, source_dir), keep=[PRODUCTS.key])
