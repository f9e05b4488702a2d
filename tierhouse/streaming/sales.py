"""Streaming aggregation of order lines into daily sales totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.conventions import TENANT_COLUMN
from tierhouse.operators.aggregation import Metric, aggregate_metrics
from tierhouse.operators.keyed_table import KeyedTable
from tierhouse.operators.projection import conform_types
from tierhouse.plans.models.sales import MALL_GROUP, UNLANDED_SALES, sales_lines
from tierhouse.runtime import materialize, release_stages
from tierhouse.sources.model import Model
from tierhouse.sources.purchasing import ORDER_LINES, ORDERS, PRODUCTS
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.runner import run_stream

__all__ = ["stream_sales_summary"]

DAILY_SALES = Model(
    "ads_mall_daily_sales_df",
    "持续更新的每日销售汇总",
    {
        "order_date": "下单日期",
        "category_name": "品类名称",
        "line_count": "订单行数",
        "total_sales_amount": "销售总额",
        "latest_order_time": "最近下单时间",
        "batch_id": "最近计入的批次",
    },
    group=MALL_GROUP,
    base_table=UNLANDED_SALES.base_table,
    joins=UNLANDED_SALES.joins,
)

GROUP_KEYS = [TENANT_COLUMN, "order_date", "category_name"]
_METRICS = {
    "line_count": Metric.rows(),
    "total_sales_amount": Metric.total("item_total_amount"),
    "latest_order_time": Metric.greatest("order_time"),
}


def aggregate_batch(
    lines: DataFrame, orders: DataFrame, products: DataFrame, batch_id: int
) -> DataFrame:
    """Aggregate a micro-batch of order lines into sales totals by tenant, order date and category."""
    sales = sales_lines(lines, orders, products).withColumn(
        "order_date", F.to_date("order_time")
    )
    batch_totals = aggregate_metrics(sales, GROUP_KEYS, _METRICS)
    return conform_types(
        batch_totals.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    )


def merge_batch_totals(
    table: KeyedTable, batch_totals: DataFrame, batch_id: int
) -> None:
    """Merge a micro-batch's totals into the table, re-aggregating and upserting only the affected groups.

    Each row stores the ID of the last batch applied to it, so replaying a batch is idempotent.
    """
    if table.is_loaded():
        batch_totals = materialize(batch_totals)
        existing_totals = table.read(among=batch_totals).withColumn(
            "is_new", F.lit(False)
        )
        unioned_totals = batch_totals.withColumn("is_new", F.lit(True)).unionByName(
            existing_totals
        )
        already_applied = ~F.col("is_new") & (F.col("batch_id") >= batch_id)
        merged_totals = unioned_totals.groupBy(*GROUP_KEYS).agg(
            *(metric.combine(name).alias(name) for name, metric in _METRICS.items()),
            F.max("batch_id").alias("batch_id"),
            (F.bool_or("is_new") & ~F.bool_or(already_applied)).alias("is_due"),
        )
        table.upsert(conform_types(merged_totals.filter("is_due").drop("is_due")))
        release_stages(batch_totals)
    else:
        table.upsert(batch_totals)


def stream_sales_summary(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update sales totals by tenant, order date and category from the order line stream.

    Orders and products are read as static DataFrames.
    """
    warehouse = Warehouse(spark, location)
    lines = ORDER_LINES.read_stream(spark, source_dir)
    static_dfs = ORDERS.read(spark, source_dir), PRODUCTS.read(spark, source_dir)
    table = KeyedTable(warehouse, DAILY_SALES, GROUP_KEYS, order_by=["batch_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_totals(
            table, aggregate_batch(batch_df, *static_dfs, batch_id), batch_id
        )

    run_stream(warehouse, DAILY_SALES.name, lines, process_batch, every)
    if not warehouse.exists(DAILY_SALES.name):
        table.create(aggregate_batch(lines, *static_dfs, 0))
    return table.read().drop("batch_id")
