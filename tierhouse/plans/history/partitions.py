"""Partition lifecycle jobs for the date-partitioned order delivery log: scan, overwrite and expire."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.conventions import LEADING_COLUMNS, PARTITION_COLUMN, RETENTION_DAYS, Day
from tierhouse.operators.loading import expire_partitions
from tierhouse.operators.projection import (
    conform_types,
    drop_deleted,
    with_standard_columns,
)
from tierhouse.runtime import materialize
from tierhouse.sources.model import Model
from tierhouse.sources.purchasing import LAST_EXTRACT_DATE, ORDER_EXTRACTS, ORDER_GROUP
from tierhouse.sources.warehouse import Warehouse

__all__ = [
    "expire_table",
    "partition_rerun_overwrite",
    "partition_retention",
    "partition_scan_day",
]

DELIVERY_LOG = Model(
    "ods_trade_order_delivery", "按送达日期存放的订单变更", group=ORDER_GROUP
)

_LOG_COLUMNS = ("version", "status", "tax_included_amount", "modify_time", "is_deleted")


def store_delivery_log(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> Warehouse:
    """Write all extract rows, including duplicates and soft deletes, partitioned by delivery date."""
    extracts = with_standard_columns(
        ORDER_EXTRACTS.read(spark, source_dir), F.col("pt")
    )
    log_rows = extracts.selectExpr(
        *LEADING_COLUMNS, "id AS order_id", *_LOG_COLUMNS
    ).hint("rebalance", PARTITION_COLUMN)
    warehouse = Warehouse(spark, location)
    warehouse.replace(DELIVERY_LOG, conform_types(log_rows))
    return warehouse


def partition_scan_day(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    bizdate: Day = date(2024, 7, 8),
) -> DataFrame:
    """Write the delivery log and read the partition for one business date."""
    return store_delivery_log(spark, source_dir, location).scan_partition(
        DELIVERY_LOG.name, bizdate
    )


def deduplicate_delivery(warehouse: Warehouse, bizdate: Day) -> None:
    """Rewrite one log partition in place, removing duplicates and soft-deleted rows."""
    deduplicated = drop_deleted(
        warehouse.scan_partition(DELIVERY_LOG.name, bizdate)
    ).distinct()
    warehouse.overwrite_partition(DELIVERY_LOG, deduplicated, bizdate)


def truncate_delivery(warehouse: Warehouse, bizdate: Day) -> None:
    """Truncate one log partition by overwriting it with an empty DataFrame."""
    warehouse.overwrite_partition(
        DELIVERY_LOG, warehouse.read(DELIVERY_LOG.name).filter(F.lit(False)), bizdate
    )


def partition_rerun_overwrite(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cleaned: Day = date(2024, 7, 5),
    withdrawn: Day = date(2024, 7, 6),
) -> DataFrame:
    """Write the delivery log, deduplicate one partition twice, truncate another, and return the full log."""
    warehouse = store_delivery_log(spark, source_dir, location)
    deduplicate_delivery(warehouse, cleaned)
    deduplicate_delivery(warehouse, cleaned)
    truncate_delivery(warehouse, withdrawn)
    return warehouse.read(DELIVERY_LOG.name).drop("modify_time")


def expire_table(
    spark: SparkSession,
    location: str,
    table: str,
    as_of: Day,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Drop a warehouse table's expired date partitions and return per-partition row counts before and after."""
    warehouse = Warehouse(spark, location)

    def count_rows_by_partition(alias: str) -> DataFrame:
        return (
            warehouse.read(table)
            .groupBy(PARTITION_COLUMN)
            .agg(F.count("*").alias(alias))
        )

    counts_before = materialize(count_rows_by_partition("rows_before"))
    is_expired = F.col(PARTITION_COLUMN).isin(
        expire_partitions(warehouse, table, as_of, days)
    )
    counts = counts_before.join(
        count_rows_by_partition("rows_after"), PARTITION_COLUMN, "left"
    ).fillna(0)
    return counts.select(
        PARTITION_COLUMN, is_expired.alias("expired"), "rows_before", "rows_after"
    )


def partition_retention(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    as_of: Day = LAST_EXTRACT_DATE,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write the delivery log and apply the retention policy to it."""
    warehouse = store_delivery_log(spark, source_dir, location)
    return expire_table(spark, warehouse.location, DELIVERY_LOG.name, as_of, days)
