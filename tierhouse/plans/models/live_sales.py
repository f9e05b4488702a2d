"""Sales per tenant and order status, updated incrementally from daily changes to orders and order lines."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.conventions import DELETED_FLAG, TENANT_COLUMN, Day, as_date, date_range
from tierhouse.operators.incremental import LINE_TOTALS, TwoSidedIncrementalSummary
from tierhouse.operators.joins import skew_aware_join
from tierhouse.operators.membership import apply_bloom_filter
from tierhouse.operators.projection import with_tenant
from tierhouse.operators.scalars import line_amount
from tierhouse.plans.models import status_sales
from tierhouse.runtime import materialize, temporary_stages
from tierhouse.sources.purchasing import FIRST_EXTRACT_DATE, ORDER_LINES
from tierhouse.sources.warehouse import Warehouse

__all__ = ["summary_following_lines"]

LIVE_TOTALS = replace(
    status_sales.LINE_TOTALS,
    name="dwd_po_order_live_total",
    comments={"order_id": "订单ID", LINE_TOTALS: "各租户的有效订单行合计"},
)
LIVE_STATUSES = replace(status_sales.ORDER_STATUSES, name="dwd_po_order_live_status")

_INPUTS = {
    status_sales.LINE_TOTALS.name: LIVE_TOTALS.name,
    status_sales.ORDER_STATUSES.name: LIVE_STATUSES.name,
}
LIVE_SALES = replace(
    status_sales.STATUS_SALES.reading(_INPUTS), name="ads_po_live_sales_df"
)
LIVE_SALES_CHANGES = replace(
    status_sales.STATUS_SALES_CHANGES.reading(_INPUTS), name="ads_po_live_sales_di"
)


def build_live_sales_summary(warehouse: Warehouse) -> TwoSidedIncrementalSummary:
    """Return the incremental sales summary backed by tables in the given warehouse."""
    models = LIVE_TOTALS, LIVE_STATUSES, LIVE_SALES, LIVE_SALES_CHANGES
    dims = [TENANT_COLUMN], ["order_status_desc"]
    return TwoSidedIncrementalSummary(
        warehouse,
        *models,
        "order_id",
        ["version", "pt"],
        *dims,
        status_sales.STATUS_METRICS,
    )


def summary_following_lines(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    first: Day = date(2024, 6, 28),
    last: Day = FIRST_EXTRACT_DATE,
) -> DataFrame:
    """Apply daily order changes and line inserts, updates and deletes to the summary, and return its history.

    Dates already processed are skipped. Line changes are detected from creation and modification timestamps,
    and a line's ``order_id`` must not change. A soft-deleted line counts as active until its last modification.
    """
    summary = build_live_sales_summary(Warehouse(spark, location))
    for bizdate in date_range(first, last):
        watermark = summary.last_date()
        if watermark is None or watermark < bizdate:
            with temporary_stages():
                orders = status_sales.read_status_updates(
                    spark, source_dir, watermark, bizdate
                )
                summary.apply(
                    orders,
                    _get_changed_order_lines(
                        ORDER_LINES.read(spark, source_dir), watermark, bizdate
                    ),
                    bizdate,
                )
    return summary.warehouse.read(LIVE_SALES_CHANGES.name)


def _get_changed_order_lines(
    lines: DataFrame, watermark: date | None, bizdate: date
) -> DataFrame:
    """Return all lines, as of ``bizdate``, of orders with a line change after ``watermark``.

    Lines of other orders are filtered out before the shuffle.
    """
    if watermark:
        created, modified = (
            _is_after_day(column, watermark) & ~_is_after_day(column, bizdate)
            for column in ("create_time", "modify_time")
        )
        changed_keys = materialize(
            lines.filter(created | modified).select("order_id").distinct()
        )
        lines = skew_aware_join(
            apply_bloom_filter(lines, changed_keys, ["order_id"]),
            changed_keys,
            "order_id",
            "left_semi",
        )
    existing_lines = lines.filter(
        F.col("create_time").isNull() | ~_is_after_day("create_time", bizdate)
    )
    deleted_flag = F.when(_is_after_day("modify_time", bizdate), 0).otherwise(
        F.col(DELETED_FLAG)
    )
    return line_amount(
        with_tenant(existing_lines.withColumn(DELETED_FLAG, deleted_flag)),
        "price",
        "quantity",
        "item_total_amount",
    )


def _is_after_day(timestamp_column: str, day: date) -> Column:
    return F.expr(f"{timestamp_column} >= TIMESTAMP_NTZ '{day + timedelta(days=1)}'")
