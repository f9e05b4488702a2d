"""Streaming ingestion of order extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.conventions import LEADING_COLUMNS, PARTITION_COLUMN, TENANT_COLUMN
from tierhouse.operators.keyed_table import KeyedTable
from tierhouse.operators.projection import (
    conform_types,
    drop_deleted,
    with_standard_columns,
    with_tenant,
)
from tierhouse.plans.history.orders import order_model
from tierhouse.sources.model import Model
from tierhouse.sources.purchasing import ORDER_EXTRACTS, ORDER_GROUP, ORDERS
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.runner import run_stream

__all__ = ["stream_increment_landing", "stream_order_state"]

LANDED_EXTRACTS = Model(
    "ods_trade_order_version",
    "持续落地的订单变更",
    {"delay_days": "送达延迟天数"},
    group=ORDER_GROUP,
)
CURRENT_ORDERS = order_model(
    "dwd_po_order_current_df", "每个订单的最新状态", pt="送达日期"
)

_DEDUP_KEYS = [PARTITION_COLUMN, "order_id", "version"]
_STATE_COLUMNS = ("version", "status", "tax_included_amount", "remark", "modify_time")


def land_extracts(warehouse: Warehouse, extracts_df: DataFrame) -> None:
    """Deduplicate extracts and append the rows not already in the table, scanning only the affected partitions."""
    new_df = _to_landed_rows(extracts_df).dropDuplicates(_DEDUP_KEYS)
    warehouse.create(LANDED_EXTRACTS, new_df.schema)
    if warehouse.partitions(LANDED_EXTRACTS.name):
        dates = [row.pt for row in extracts_df.select("pt").distinct().collect()]
        new_df = new_df.join(
            warehouse.scan_dates(LANDED_EXTRACTS.name, dates), _DEDUP_KEYS, "left_anti"
        )
    warehouse.append(LANDED_EXTRACTS, new_df.hint("rebalance", PARTITION_COLUMN))


def _to_landed_rows(extracts_df: DataFrame) -> DataFrame:
    columns = ("version", "status", "tax_included_amount", "modify_time", "is_deleted")
    delay_expr = "datediff(pt, to_date(modify_time)) AS delay_days"
    standardized_df = with_standard_columns(extracts_df, F.col("pt"))
    return conform_types(
        standardized_df.selectExpr(
            *LEADING_COLUMNS, "id AS order_id", *columns, delay_expr
        )
    )


def stream_increment_landing(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream order extracts into a landing table partitioned by delivery date, writing each row exactly once."""
    warehouse = Warehouse(spark, location)
    extracts_df = ORDER_EXTRACTS.read_stream(spark, source_dir)
    warehouse.create(LANDED_EXTRACTS, _to_landed_rows(extracts_df).schema)
    run_stream(
        warehouse,
        LANDED_EXTRACTS.name,
        extracts_df,
        lambda batch_df, _: land_extracts(warehouse, batch_df),
        every,
    )
    return warehouse.read(LANDED_EXTRACTS.name)


def _to_order_states(versions_df: DataFrame) -> DataFrame:
    return conform_types(
        with_tenant(versions_df).selectExpr(
            TENANT_COLUMN, "id AS order_id", *_STATE_COLUMNS, "is_deleted", "pt"
        )
    )


def stream_order_state(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each order's highest version, starting from the full snapshot, and return the non-deleted orders.

    Deleted orders are kept as tombstones so that a late-arriving older version cannot restore them.
    """
    warehouse = Warehouse(spark, location)
    table = KeyedTable(
        warehouse, CURRENT_ORDERS, ["order_id"], order_by=["version", "pt"]
    )
    if not table.is_loaded():
        table.rewrite(
            _to_order_states(
                ORDERS.read(spark, source_dir).withColumn(
                    "pt", F.lit(None).cast("date")
                )
            )
        )
    extracts_df = ORDER_EXTRACTS.read_stream(spark, source_dir)
    run_stream(
        warehouse,
        CURRENT_ORDERS.name,
        extracts_df,
        lambda batch_df, _: table.upsert(_to_order_states(batch_df)),
        every,
    )
    return drop_deleted(table.read()).select(TENANT_COLUMN, "order_id", *_STATE_COLUMNS)
