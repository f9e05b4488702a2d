"""Aggregate and top-N reports over the order tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.conventions import TENANT_COLUMN, Day
from tierhouse.functions.general import or_default
from tierhouse.functions.json_text import parse_object
from tierhouse.functions.numeric import month_of
from tierhouse.operators.aggregation import (
    Metric,
    aggregate_metrics,
    salted_aggregate,
    summarize_levels,
    to_key_value,
)
from tierhouse.operators.joins import skew_aware_join
from tierhouse.operators.projection import (
    conform_types,
    drop_deleted,
    with_standard_columns,
    with_tenant,
)
from tierhouse.operators.reports import top_n
from tierhouse.operators.scalars import fill_defaults, line_amount
from tierhouse.plans.models.sales import read_sales_lines
from tierhouse.sources.purchasing import FULL_COPY_DATE, ORDER_LINES, ORDERS, PRODUCTS

__all__ = [
    "null_heavy_product_summary",
    "order_amount_reconcile",
    "sales_summary_levels",
    "spend_by_extension_field",
    "tenant_metrics_key_value",
    "tenant_monthly_spend",
    "top_orders_overall",
    "top_products_per_tenant",
]

# Decimal precision for amount * exchange rate: up to 20 integer digits plus 2 decimal places.
_BASE_AMOUNT_DIGITS = 22


def read_priced_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read active (non-deleted) order lines and add the tenant and ``amount`` columns."""
    lines = with_tenant(drop_deleted(ORDER_LINES.read(spark, source_dir)))
    return line_amount(lines, "price", "quantity", "amount")


def _read_active_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_tenant(drop_deleted(ORDERS.read(spark, source_dir)))


def _with_base_amount(orders: DataFrame) -> DataFrame:
    """Add ``base_amount`` and a ``converted`` flag; conversion needs a non-null amount and a positive exchange rate."""
    is_convertible = or_default(
        F.col("tax_included_amount").isNotNull() & (F.col("base_exchange_rate") > 0),
        False,
    )
    with_amount = line_amount(
        orders,
        "tax_included_amount",
        "base_exchange_rate",
        "base_amount",
        _BASE_AMOUNT_DIGITS,
    )
    return with_amount.withColumns(
        {
            "converted": is_convertible,
            "base_amount": F.when(is_convertible, F.col("base_amount")),
        }
    )


def null_heavy_product_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales and line, order and tenant counts per product.

    A third of all lines have a null ``product_id`` and form a single skewed group.
    """
    metrics = {
        "line_count": Metric.rows(),
        "total_amount": Metric.total("amount"),
        "order_count": Metric.distinct("order_id"),
        "tenant_count": Metric.distinct("purchaser_id"),
        "latest_create_time": Metric.greatest("create_time"),
    }
    return conform_types(
        salted_aggregate(read_priced_lines(spark, source_dir), ["product_id"], metrics)
    )


def sales_summary_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales and amount per order by tenant, category and month (``light``) and by tenant (``heavy``)."""
    lines = read_sales_lines(spark, source_dir).withColumn(
        "order_month", month_of("order_time")
    )
    metrics = {
        "line_count": Metric.rows(),
        "total_sales_amount": Metric.total("item_total_amount"),
        "total_orders": Metric.distinct("order_id"),
    }
    derived_metrics = {"amount_per_order": ("total_sales_amount", "total_orders")}
    fine_dims = [TENANT_COLUMN, "category_name", "order_month"]
    summary = summarize_levels(
        lines, fine_dims, [TENANT_COLUMN], metrics, derived_metrics
    )
    return conform_types(summary, keep=derived_metrics)


def tenant_metrics_key_value(
    spark: SparkSession, source_dir: str, bizdate: Day = FULL_COPY_DATE
) -> DataFrame:
    """Compute five order metrics per tenant and currency, unpivoted to key-value rows for serving."""
    dims = [TENANT_COLUMN, "currency"]
    metrics = {
        "order_count": Metric.rows(),
        "supplier_count": Metric.distinct("supplier_id"),
        "total_amount": Metric.total("tax_included_amount"),
        "total_freight": Metric.total("freight_price"),
        "max_amount": Metric.greatest("tax_included_amount"),
    }
    summary = aggregate_metrics(_read_active_orders(spark, source_dir), dims, metrics)
    return with_standard_columns(to_key_value(summary, dims, list(metrics)), bizdate)


def top_products_per_tenant(
    spark: SparkSession, source_dir: str, n: int = 10
) -> DataFrame:
    """Return each tenant's top ``n`` products by sales. Product names are joined only after the top-N filter."""
    lines = read_priced_lines(spark, source_dir).filter("product_id IS NOT NULL")
    sales_lines = skew_aware_join(
        lines, ORDERS.read(spark, source_dir).select("id"), {"order_id": "id"}, "inner"
    )
    metrics = {
        "total_sales_amount": Metric.total("amount"),
        "total_orders": Metric.distinct("order_id"),
    }
    totals = aggregate_metrics(sales_lines, [TENANT_COLUMN, "product_id"], metrics)
    ranked = top_n(
        totals,
        [F.desc("total_sales_amount"), "product_id"],
        n,
        per=[TENANT_COLUMN],
        rank="sales_rank",
    )
    enriched = ranked.join(
        PRODUCTS.read(spark, source_dir).withColumnRenamed("id", "product_id"),
        "product_id",
        "left",
    )
    return conform_types(
        enriched.select(
            TENANT_COLUMN, "sales_rank", "product_id", "product_name", *metrics
        )
    )


def top_orders_overall(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` active orders across all tenants by base-currency amount."""
    columns = (
        TENANT_COLUMN,
        "order_id",
        "supplier_id",
        "currency",
        "tax_included_amount",
        "base_amount",
    )
    orders = _with_base_amount(_read_active_orders(spark, source_dir)).filter(
        "converted"
    )
    orders = orders.withColumnRenamed("id", "order_id").select(*columns)
    ranked = top_n(orders, [F.desc("base_amount"), "order_id"], n, rank="amount_rank")
    return conform_types(ranked.select("amount_rank", *columns))


def tenant_monthly_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate base-currency spend per tenant and month, with a separate count of unconvertible orders."""
    orders = _with_base_amount(
        _read_active_orders(spark, source_dir).filter("order_time IS NOT NULL")
    ).withColumns(
        {
            "order_month": month_of("order_time"),
            "unconverted": (~F.col("converted")).cast("int"),
        }
    )
    metrics = {
        "order_count": Metric.rows(),
        "supplier_count": Metric.distinct("supplier_id"),
        "customer_count": Metric.distinct("customer_id"),
        "creator_count": Metric.distinct("creator"),
        "unconverted_orders": Metric.total("unconverted"),
        "base_amount": Metric.total("base_amount"),
    }
    return conform_types(
        aggregate_metrics(orders, [TENANT_COLUMN, "order_month"], metrics)
    )


def order_amount_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return active orders whose header amount differs from the sum of their active lines."""
    metrics = {"lines_amount": Metric.total("amount"), "line_count": Metric.rows()}
    line_totals = aggregate_metrics(
        read_priced_lines(spark, source_dir), ["order_id"], metrics
    )
    headers = _read_active_orders(spark, source_dir).selectExpr(
        TENANT_COLUMN, "id AS order_id", "tax_included_amount AS header_amount"
    )
    joined = fill_defaults(
        headers.join(line_totals, "order_id", "left"),
        dict.fromkeys(["header_amount", *metrics], 0),
    )
    differences = joined.selectExpr(
        *headers.columns, *metrics, "header_amount - lines_amount AS difference"
    )
    return conform_types(differences.filter("difference != 0"))


def spend_by_extension_field(
    spark: SparkSession, source_dir: str, field: str = "channel"
) -> DataFrame:
    """Aggregate order count and spend by tenant and a JSON extension field; malformed JSON is grouped under null."""
    value = parse_object(F.col("extend_content"), f"`{field}` string")[field]
    metrics = {
        "order_count": Metric.rows(),
        "total_amount": Metric.total("tax_included_amount"),
    }
    orders = _read_active_orders(spark, source_dir).withColumn(field, value)
    return conform_types(aggregate_metrics(orders, [TENANT_COLUMN, field], metrics))
