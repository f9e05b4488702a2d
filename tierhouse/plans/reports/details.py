"""Reports at the grain of a single order, line or shipment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.conventions import LEADING_COLUMNS, PARTITION_COLUMN, TENANT_COLUMN, Day
from tierhouse.functions.numeric import rate_from_text
from tierhouse.functions.text import split_distinct
from tierhouse.operators.joins import join_header, null_salted_join, resolve_names
from tierhouse.operators.projection import (
    as_mapping,
    conform_types,
    drop_deleted,
    filter_values,
    project,
    with_standard_columns,
    with_tenant,
)
from tierhouse.operators.scalars import (
    LABEL_SUFFIX,
    cast_columns,
    decode_enums,
    fill_defaults,
    line_amount,
    safe_ratio,
)
from tierhouse.operators.unions import latest_per_key, union_by_name
from tierhouse.sources.purchasing import (
    FULL_COPY_DATE,
    ORDER_EXTRACTS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    SHIPMENT_LINES,
    SHIPMENTS,
    USERS,
)

__all__ = [
    "line_amounts_and_ratios",
    "line_movement_ledger",
    "lines_with_day_header",
    "null_heavy_product_join",
    "open_order_list",
    "order_enum_labels",
    "order_sources_union",
    "order_user_names",
    "shipment_tracking_numbers",
]

# An order is open once it is approved and until it is fully shipped.
OPEN_ORDER_FILTER = {
    "status": ["NEW", "CONFIRMED", "PROCESSED"],
    "audit_status": 3,
    "send_status": [0, 1],
}


def open_order_list(
    spark: SparkSession, source_dir: str, bizdate: Day = FULL_COPY_DATE
) -> DataFrame:
    """Return non-deleted, approved orders that are not yet fully shipped."""
    orders = filter_values(
        drop_deleted(ORDERS.read(spark, source_dir)), OPEN_ORDER_FILTER
    )
    aliases = {
        "order_id": "id",
        "order_code": "code",
        "order_status": "status",
        "order_amount": "tax_included_amount",
    }
    columns = (
        as_mapping(LEADING_COLUMNS)
        | aliases
        | as_mapping(["supplier_id", "order_time"])
    )
    return conform_types(project(with_standard_columns(orders, bizdate), columns))


def order_enum_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode each order's four status codes into labels."""
    decoded = decode_enums(ORDERS.read(spark, source_dir), ORDERS.labels)
    return decoded.selectExpr(
        "id AS order_id", *(name + LABEL_SUFFIX for name in ORDERS.labels)
    )


def line_amounts_and_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each non-deleted line's amount with and without tax, integer quantity and cancellation ratio."""
    lines = drop_deleted(ORDER_LINES.read(spark, source_dir))
    return (
        fill_defaults(lines, {"quantity": 0, "cancel_count": 0, "tax_point": 0})
        .withColumn("tax_factor", 1 + F.col("tax_point"))
        .transform(line_amount, "price", "quantity", "line_amount")
        .transform(safe_ratio, "cancel_count", "quantity", "cancel_ratio")
        .transform(safe_ratio, "line_amount", "tax_factor", "tax_excluded_amount")
        .transform(cast_columns, {"quantity": "bigint"})
        .selectExpr(
            "id AS order_item_id",
            "line_amount",
            "quantity AS whole_quantity",
            "cancel_ratio",
            "tax_excluded_amount",
        )
    )


def lines_with_day_header(
    spark: SparkSession, source_dir: str, bizdate: Day = date(2024, 7, 8)
) -> DataFrame:
    """Left join each non-deleted order line to the latest version of its header in the ``bizdate`` extract."""
    lines = with_tenant(drop_deleted(ORDER_LINES.read(spark, source_dir)))
    extracts = ORDER_EXTRACTS.read(spark, source_dir).withColumnRenamed(
        "pt", PARTITION_COLUMN
    )
    headers = latest_per_key(extracts, [PARTITION_COLUMN, "id"], ["version"])
    columns = {"order_version": "version", "order_status": "status"} | as_mapping(
        ["customer_id", "order_time"]
    )
    joined = join_header(
        lines,
        headers,
        {"order_id": "id"},
        {"header_id": "id"} | columns,
        bizdate,
        keep_orphans=True,
    )
    return joined.selectExpr(
        TENANT_COLUMN,
        "id AS order_item_id",
        "order_id",
        "header_id IS NOT NULL AS has_header",
        *columns
    )


def order_user_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the creator and last modifier names for each non-deleted order."""
    orders = with_tenant(drop_deleted(ORDERS.read(spark, source_dir)))
    enriched = resolve_names(
        orders, USERS.read(spark, source_dir), ["creator", "modifier"]
    )
    return enriched.selectExpr(
        TENANT_COLUMN,
        "id AS order_id",
        "creator",
        "creator_name",
        "modifier",
        "modifier_name",
    )


def null_heavy_product_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join order lines to products, with salting because a third of the keys are null and a few are hot."""
    attributes = ("product_name", "category_name", "brand")
    lines = ORDER_LINES.read(spark, source_dir).select("id", "product_id")
    products = PRODUCTS.read(spark, source_dir).selectExpr(
        "id", "id AS found", *attributes
    )
    joined = null_salted_join(lines, products, {"product_id": "id"})
    return joined.selectExpr(
        "id AS order_item_id", "product_id", "found IS NOT NULL AS matched", *attributes
    )


def order_sources_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the full order snapshot with all order extracts, removing exact duplicates.

    Only the extracts contain duplicates, and snapshot rows have no extract date, so they never equal
    an extract row. Deduplicating only the extracts avoids shuffling the larger snapshot.
    """
    columns = [
        "id",
        "version",
        "pt",
        "purchaser_id",
        "status",
        "tax_included_amount",
        "remark",
        "modify_time",
    ]
    extracts = ORDER_EXTRACTS.read(spark, source_dir).select(*columns).distinct()
    return union_by_name([ORDERS.read(spark, source_dir), extracts]).select(*columns)


def line_movement_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union order and shipment lines into one ledger, parsing free-text shipment tax rates as numbers."""
    ordered = with_tenant(drop_deleted(ORDER_LINES.read(spark, source_dir))).selectExpr(
        TENANT_COLUMN,
        "'ordered' AS movement",
        "id AS movement_id",
        "id AS order_item_id",
        "CAST(NULL AS BIGINT) AS shipments_id",
        "quantity",
        "price",
        "tax_point AS tax_rate",
        "create_time",
    )
    shipped = with_tenant(drop_deleted(SHIPMENT_LINES.read(spark, source_dir)))
    shipped = shipped.withColumn(
        "tax_rate", rate_from_text(F.col("tax_rate"))
    ).selectExpr(
        TENANT_COLUMN,
        "'shipped' AS movement",
        "id AS movement_id",
        "order_item_id",
        "shipments_id",
        "send_count AS quantity",
        "tax_included_price AS price",
        "tax_rate",
        "create_time",
    )
    return union_by_name([conform_types(ordered), conform_types(shipped)])


def shipment_tracking_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode each non-deleted shipment's comma-separated tracking numbers into one row per distinct number."""
    shipments = with_tenant(drop_deleted(SHIPMENTS.read(spark, source_dir)))
    return shipments.select(
        "*", F.posexplode(split_distinct("express_nos"))
    ).selectExpr(
        TENANT_COLUMN,
        "id AS shipment_id",
        "col AS express_no",
        "pos + 1 AS position",
        "express_name",
        "send_time",
    )
