"""Sales by tenant and order status, refreshed incrementally each night from changed orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.conventions import TENANT_COLUMN, Day, as_date, date_range, source_name
from tierhouse.operators.aggregation import Metric
from tierhouse.operators.incremental import IncrementalSummary
from tierhouse.operators.projection import drop_deleted, with_tenant
from tierhouse.operators.scalars import decode_enums, line_amount
from tierhouse.operators.unions import union_by_name
from tierhouse.plans.history.orders import order_model
from tierhouse.sources.model import Join, Model
from tierhouse.sources.purchasing import (
    DATABASE,
    FULL_COPY_DATE,
    LAST_EXTRACT_DATE,
    ORDER_EXTRACTS,
    ORDER_GROUP,
    ORDER_LINES,
    ORDER_STATUS,
    ORDERS,
)
from tierhouse.sources.warehouse import Warehouse

__all__ = ["apply_order_delivery", "summary_incremental_refresh"]

STATUS_METRICS = {
    "line_count": Metric.rows(),
    "total_orders": Metric.distinct("order_id"),
    "total_sales_amount": Metric.total("item_total_amount"),
}
_COMMENTS = {
    "order_status_desc": "订单状态",
    "line_count": "订单行数",
    "total_orders": "订单数",
    "total_sales_amount": "销售总额",
}

LINE_TOTALS = Model(
    "dwd_po_order_line_total",
    "有效订单行，按订单和租户合计",
    _COMMENTS | {"order_id": "订单ID"},
    group=ORDER_GROUP,
    base_table=source_name(DATABASE, ORDER_LINES.name),
    partition_by=None,
)
ORDER_STATUSES = order_model(
    "dwd_po_order_status", "每个订单的当前状态", **_COMMENTS, pt="送达日期"
)

_LINEAGE = {
    "group": ORDER_GROUP,
    "base_table": LINE_TOTALS.name,
    "joins": [
        Join(
            ORDER_STATUSES.name,
            f"{LINE_TOTALS.name}.order_id = {ORDER_STATUSES.name}.order_id",
            "INNER",
        )
    ],
}
STATUS_SALES = Model(
    "ads_po_status_sales_df", "按订单状态的销售汇总", _COMMENTS, **_LINEAGE
)
STATUS_SALES_CHANGES = Model(
    "ads_po_status_sales_di",
    "按订单状态的销售汇总中每日变化的行",
    _COMMENTS,
    **_LINEAGE,
)


def build_status_sales_summary(warehouse: Warehouse) -> IncrementalSummary:
    """Return the incremental sales summary backed by tables in the given warehouse."""
    models = LINE_TOTALS, ORDER_STATUSES, STATUS_SALES, STATUS_SALES_CHANGES
    return IncrementalSummary(
        warehouse,
        *models,
        "order_id",
        ["version", "pt"],
        [TENANT_COLUMN],
        ["order_status_desc"],
        STATUS_METRICS,
    )


def apply_order_delivery(
    spark: SparkSession, source_dir: str, location: str, delivery: Day
) -> DataFrame:
    """Apply one date's order extract to the stored summary and return the groups that changed.

    The first call also loads the order lines and the full order snapshot. Any skipped extracts are applied too.
    """
    warehouse = Warehouse(spark, location)
    _apply_status_updates(
        build_status_sales_summary(warehouse), source_dir, as_date(delivery)
    )
    return warehouse.scan_partition(STATUS_SALES_CHANGES.name, delivery)


def summary_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    first: Day = FULL_COPY_DATE,
    last: Day = LAST_EXTRACT_DATE,
) -> DataFrame:
    """Apply each unprocessed daily extract to the summary and return its change history."""
    warehouse = Warehouse(spark, location)
    for extract_date in date_range(first, last):
        _apply_status_updates(
            build_status_sales_summary(warehouse), source_dir, extract_date
        )
    return warehouse.read(STATUS_SALES_CHANGES.name)


def read_status_updates(
    spark: SparkSession, source_dir: str, previous: date | None, night: date
) -> DataFrame:
    """Read statuses of order versions extracted in ``(previous, night]``, plus the full snapshot on initial load."""
    versions = ORDER_EXTRACTS.read(spark, source_dir).filter(F.col("pt") <= night)
    if previous:
        versions = versions.filter(F.col("pt") > previous)
    else:
        versions = union_by_name([ORDERS.read(spark, source_dir), versions])
    decoded = decode_enums(versions, {"status": ORDER_STATUS})
    return decoded.selectExpr(
        "id AS order_id", "version", "pt", "status_desc AS order_status_desc"
    )


def _apply_status_updates(
    summary: IncrementalSummary, source_dir: str, night: date
) -> None:
    spark = summary.warehouse.spark
    last_processed_date = summary.last_date()
    if not last_processed_date:
        lines = with_tenant(drop_deleted(ORDER_LINES.read(spark, source_dir)))
        summary.store_lines(
            line_amount(lines, "price", "quantity", "item_total_amount")
        )
    summary.apply(
        read_status_updates(spark, source_dir, last_processed_date, night), night
    )
