"""Shipping and order fulfilment reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.conventions import LEADING_COLUMNS, TENANT_COLUMN, Day
from tierhouse.functions.numeric import ratio, seconds_between
from tierhouse.operators.aggregation import Metric, Metrics, aggregate_metrics
from tierhouse.operators.joins import join_domains, join_header
from tierhouse.operators.projection import (
    conform_types,
    drop_deleted,
    with_standard_columns,
    with_tenant,
)
from tierhouse.operators.scalars import fill_defaults, line_amount, safe_ratio
from tierhouse.plans.reports.summaries import read_priced_lines
from tierhouse.sources.purchasing import FULL_COPY_DATE, SHIPMENT_LINES, SHIPMENTS

__all__ = ["delivery_timeliness", "ordered_vs_shipped", "supplier_fulfilment_summary"]

SECONDS_PER_HOUR = 3600


def _read_lines_with_shipment_measures(
    spark: SparkSession, source_dir: str, measures: Metrics
) -> DataFrame:
    """Return one row per order line with same-tenant shipment measures, excluding deleted lines and shipments."""
    shipments = drop_deleted(SHIPMENTS.read(spark, source_dir))
    shipment_lines = with_tenant(drop_deleted(SHIPMENT_LINES.read(spark, source_dir)))
    shipment_lines = join_header(
        shipment_lines, shipments, {"shipments_id": "id"}, ["send_time"]
    )
    shipment_lines = line_amount(
        shipment_lines, "tax_included_price", "send_count", "send_amount"
    )
    order_lines = fill_defaults(read_priced_lines(spark, source_dir), {"quantity": 0})
    return join_domains(order_lines, shipment_lines, {"id": "order_item_id"}, measures)


def ordered_vs_shipped(
    spark: SparkSession, source_dir: str, bizdate: Day = FULL_COPY_DATE
) -> DataFrame:
    """Return the ordered, shipped and open quantities for each non-deleted order line."""
    measures = {
        "shipped_quantity": Metric.total("send_count"),
        "shipment_count": Metric.distinct("shipments_id"),
        "last_send_time": Metric.greatest("send_time"),
    }
    lines = safe_ratio(
        _read_lines_with_shipment_measures(spark, source_dir, measures),
        "shipped_quantity",
        "quantity",
        "fill_rate",
    )
    report = with_standard_columns(lines, bizdate).selectExpr(
        *LEADING_COLUMNS,
        "id AS order_item_id",
        "quantity AS ordered_quantity",
        "shipped_quantity",
        "quantity - shipped_quantity AS open_quantity",
        "shipment_count",
        "last_send_time",
        "fill_rate",
    )
    return conform_types(report, keep=["fill_rate"])


def supplier_fulfilment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare shipped and ordered amounts per tenant and supplier."""
    measures = {
        "shipped_quantity": Metric.total("send_count"),
        "shipped_amount": Metric.total("send_amount"),
    }
    lines = _read_lines_with_shipment_measures(spark, source_dir, measures).withColumn(
        "is_complete",
        F.expr("quantity > 0 AND shipped_quantity >= quantity").cast("int"),
    )
    metrics = {
        "line_count": Metric.rows(),
        "order_count": Metric.distinct("order_id"),
        "ordered_amount": Metric.total("amount"),
        "shipped_amount": Metric.total("shipped_amount"),
        "complete_lines": Metric.total("is_complete"),
    }
    summary = aggregate_metrics(lines, [TENANT_COLUMN, "supplier_id"], metrics)
    return safe_ratio(
        conform_types(summary), "shipped_amount", "ordered_amount", "shipped_ratio"
    )


def delivery_timeliness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute on-time rate and transit time per tenant and carrier. Arrivals before dispatch count as undelivered."""
    sent_at = F.col("send_time")
    arrived_at = F.col("arrive_time")
    eta = F.col("estimated_arrive_time")
    is_delivered = arrived_at >= sent_at
    on_time = F.count_if(is_delivered & (arrived_at <= eta))
    late = F.count_if(is_delivered & (arrived_at > eta))
    transit_seconds = F.sum(F.when(is_delivered, seconds_between(sent_at, arrived_at)))
    shipments = with_tenant(drop_deleted(SHIPMENTS.read(spark, source_dir)))
    return shipments.groupBy(TENANT_COLUMN, "express_name").agg(
        F.count("*").alias("shipment_count"),
        F.count_if(is_delivered).alias("delivered_count"),
        on_time.alias("on_time_count"),
        late.alias("late_count"),
        ratio(on_time, on_time + late).alias("on_time_rate"),
        ratio(transit_seconds, F.count_if(is_delivered) * SECONDS_PER_HOUR).alias(
            "mean_transit_hours"
        ),
    )
