"""Two common warehouse changes: publishing a new report and adding a column to an existing one."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.conventions import Day, as_date, day_before, landed_name
from tierhouse.operators.joins import join_header
from tierhouse.operators.loading import (
    LookupField,
    add_report_field,
    load_snapshot,
    publish_table,
)
from tierhouse.operators.projection import drop_deleted, with_tenant
from tierhouse.operators.reports import detail_report
from tierhouse.operators.scalars import decode_enums
from tierhouse.operators.wide_tables import Lookup, build_wide_table
from tierhouse.plans.landing.sync import read_landed, sync_tables
from tierhouse.plans.models.groups import landed_join
from tierhouse.sources.model import Model
from tierhouse.sources.purchasing import (
    DATABASE,
    FULL_COPY_DATE,
    LINE_TO_ORDER,
    ORDER_GROUP,
    ORDER_LINES,
    ORDER_STATUS,
    ORDERS,
    USERS,
)
from tierhouse.sources.warehouse import Warehouse

__all__ = ["add_creator_name", "new_order_detail_report"]


def _build_order_line_model(name: str, comment: str) -> Model:
    base = landed_name(DATABASE, ORDER_LINES.name)
    return Model(
        name,
        comment,
        group=ORDER_GROUP,
        base_table=base,
        joins=[landed_join(LINE_TO_ORDER, "INNER")],
    )


ORDER_WIDE = _build_order_line_model(
    "dwd_po_order_df", "采购订单宽表：订单头和订单行的全部字段"
)
ORDER_DETAIL = Model(
    "dws_po_order_detail_df",
    "采购订单明细报表",
    group=ORDER_GROUP,
    base_table=ORDER_WIDE.name,
)

CREATOR_WIDE = _build_order_line_model(
    "dwd_po_order_creator_df", "订单行及其订单的创建人"
)
CREATOR_REPORT = Model(
    "dws_po_order_creator_df",
    "订单创建人报表",
    group=ORDER_GROUP,
    base_table=CREATOR_WIDE.name,
)
CREATOR_NAME = LookupField(
    "creator_name", "创建人姓名", via="creator", table=landed_name(DATABASE, USERS.name)
)


def _publish_report(warehouse: Warehouse, report: Model, bizdate: Day) -> DataFrame:
    """Publish a report with every column of its wide table."""
    wide_df = warehouse.read(report.base_table)
    return publish_table(
        warehouse, report, detail_report(wide_df, bizdate, wide_df.columns), bizdate
    )


def new_order_detail_report(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    bizdate: Day = FULL_COPY_DATE,
    land_again: bool = False,
) -> DataFrame:
    """Publish a report of all order header and line columns, with status codes decoded to Chinese labels.

    Sources already in the landing layer are reused; set ``land_again`` to re-ingest them for a later date.
    The wide table and the report each get a catalog record with their columns and lineage.
    """
    warehouse = Warehouse(spark, location)
    publish_order_wide(warehouse, source_dir, bizdate, land_again)
    return _publish_report(warehouse, ORDER_DETAIL, bizdate)


def publish_order_wide(
    warehouse: Warehouse, source_dir: str, bizdate: Day, land_again: bool = False
) -> None:
    """Ingest orders and order lines, then write the non-deleted lines joined with all header columns."""
    sync_tables(warehouse, source_dir, [ORDER_LINES.name, ORDERS.name], land_again)
    lines = decode_enums(
        drop_deleted(read_landed(warehouse, ORDER_LINES)), {"status": ORDER_STATUS}
    )
    orders = decode_enums(read_landed(warehouse, ORDERS), {"status": ORDER_STATUS})
    wide_df = join_header(
        lines.toDF(*(f"line_{name}" for name in lines.columns)),
        orders,
        {"line_order_id": "id"},
        {f"head_{name}": name for name in orders.columns},
        row_key="line_id",
    )
    load_snapshot(
        warehouse, ORDER_WIDE, with_tenant(wide_df, "line_purchaser_id"), bizdate
    )


def _build_creator_lines(
    lines: DataFrame, orders: DataFrame, bizdate: date
) -> DataFrame:
    header = Lookup(orders, {"order_id": "id"}, ["code", "creator"])
    columns = {
        "order_item_id": "id",
        "order_id": "order_id",
        "order_code": "code",
        "creator": "creator",
    }
    return build_wide_table(lines, header, [], bizdate, columns)


def add_creator_name(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    bizdate: Day = FULL_COPY_DATE,
    land_again: bool = False,
) -> DataFrame:
    """Add ``creator_name`` to the creator report from ``bizdate`` onward, and return the full report.

    If the report doesn't exist yet, the previous day's partition is first loaded without the column, from
    lines created before ``bizdate``. That partition is retained and reads as null in the new column.
    """
    warehouse = Warehouse(spark, location)
    day = as_date(bizdate)
    sync_tables(
        warehouse, source_dir, [ORDER_LINES.name, ORDERS.name, USERS.name], land_again
    )
    lines = read_landed(warehouse, ORDER_LINES)
    orders = read_landed(warehouse, ORDERS)

    previous_day = day_before(day)
    has_field = (
        warehouse.exists(CREATOR_WIDE.name)
        and CREATOR_NAME.name in warehouse.read(CREATOR_WIDE.name).columns
    )
    if not has_field and not warehouse.is_loaded(CREATOR_REPORT.name, previous_day):
        earlier_lines = lines.filter(F.to_date("create_time") < day)
        publish_table(
            warehouse,
            CREATOR_WIDE,
            _build_creator_lines(earlier_lines, orders, previous_day),
            previous_day,
        )
        _publish_report(warehouse, CREATOR_REPORT, previous_day)

    add_report_field(
        warehouse,
        CREATOR_WIDE,
        CREATOR_REPORT,
        _build_creator_lines(lines, orders, day),
        CREATOR_NAME,
        day,
    )
    return warehouse.read(CREATOR_REPORT.name)
