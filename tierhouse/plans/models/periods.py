"""Daily, weekly, monthly and all-time sales, rolled up from a single table of daily aggregates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.conventions import PARTITION_COLUMN, TENANT_COLUMN, Day, as_date
from tierhouse.operators.aggregation import Metric
from tierhouse.operators.loading import load_snapshot
from tierhouse.operators.projection import conform_types
from tierhouse.operators.rollup import (
    BITMAP_WORD_COLUMN,
    count_turnover,
    roll_up,
    compute_partial_aggregates,
)
from tierhouse.plans.models.sales import MALL_GROUP, SALES_WIDE, load_sales_wide
from tierhouse.sources.model import Model
from tierhouse.sources.purchasing import FULL_COPY_DATE
from tierhouse.sources.warehouse import Warehouse

__all__ = ["summary_rollup_from_days", "summary_turnover_from_days"]

ORDER_DAY = "order_day"
# Partition value for lines with a null order_time.
UNDATED = "undated"
_DAY = f"date(nullif({ORDER_DAY}, '{UNDATED}'))"
# Weeks are numbered from this Monday.
_EPOCH_MONDAY = date(1970, 1, 5)
# Size tasks by row count: a row of a few bytes on disk expands to up to four entries in a task's hash table.
DAY_ROWS_PER_TASK = 100_000

PERIOD_METRICS = {
    "line_count": Metric.rows(),
    "total_sales_amount": Metric.total("item_total_amount"),
    "total_orders": Metric.distinct("order_id"),
    "customer_count": Metric.distinct("customer_id"),
    "product_count": Metric.distinct("product_id"),
    "latest_order_time": Metric.greatest("order_time"),
}
_SHARED_COMMENTS = {
    "line_count": "订单行数",
    "total_sales_amount": "销售总额",
    "latest_order_time": "最近下单时间",
}

SALES_DAYS = Model(
    "dws_mall_sales_day_di",
    "按下单日期的轻度销售汇总，去重指标存为位图",
    _SHARED_COMMENTS
    | {ORDER_DAY: "下单日期", BITMAP_WORD_COLUMN: "位图所覆盖的64个ID"}
    | {
        "total_orders": "订单位图",
        "customer_count": "客户位图",
        "product_count": "产品位图",
    },
    group=MALL_GROUP,
    base_table=SALES_WIDE.name,
    partition_by=ORDER_DAY,
    order_by=(TENANT_COLUMN, BITMAP_WORD_COLUMN),
)
SALES_PERIODS = Model(
    "ads_mall_sales_period_df",
    "按日、周、月及全部的销售汇总报表",
    _SHARED_COMMENTS
    | {"period": "周期类型", "period_start": "周期首日"}
    | {"total_orders": "订单数", "customer_count": "客户数", "product_count": "产品数"},
    group=MALL_GROUP,
    base_table=SALES_DAYS.name,
    also_reads=[SALES_DAYS.layer],
)
SALES_TURNOVER = Model(
    "ads_mall_sales_turnover_df",
    "每周客户与产品的新增、留存、回流和流失",
    {
        "metric": "统计对象",
        "week_start": "周首日",
        "active": "本周活跃数",
        "new": "新增数",
    }
    | {"retained": "留存数", "returned": "回流数", "lost": "流失数"},
    group=MALL_GROUP,
    base_table=SALES_DAYS.name,
    also_reads=[SALES_DAYS.layer],
)


def load_sales_days(
    warehouse: Warehouse, bizdate: Day, days: Sequence[Day] | None = None
) -> None:
    """Aggregate one snapshot of the wide sales table by order day, overwriting all partitions or only ``days``.

    ``days`` may include ``UNDATED``.
    """
    order_day = F.coalesce(F.to_date("order_time").cast("string"), F.lit(UNDATED))
    lines = warehouse.scan_partition(SALES_WIDE.name, bizdate).withColumn(
        ORDER_DAY, order_day
    )
    partial_aggs = conform_types(
        compute_partial_aggregates(lines, [ORDER_DAY, TENANT_COLUMN], PERIOD_METRICS)
    )
    if days is None:
        warehouse.replace(SALES_DAYS, partial_aggs.hint("rebalance", ORDER_DAY))
    elif partition_values := [
        day if day == UNDATED else as_date(day).isoformat() for day in days
    ]:
        selected_aggs = partial_aggs.filter(F.col(ORDER_DAY).isin(partition_values))
        warehouse.overwrite_partitions(
            SALES_DAYS, selected_aggs.hint("rebalance", ORDER_DAY), partition_values
        )


def publish_sales_periods(warehouse: Warehouse, bizdate: Day) -> DataFrame:
    """Publish daily, weekly, monthly and all-time metrics per tenant.

    Reads only the daily aggregates. Weeks start on Monday.
    """
    period_starts = f"'day', {_DAY}, 'week', trunc({_DAY}, 'week'), 'month', trunc({_DAY}, 'month'), 'all', NULL"
    # Repartition by bitmap word before expanding rows per period, so each task merges only a few words.
    daily_aggs = warehouse.read(SALES_DAYS.name)
    repartitioned_df = daily_aggs.repartition(
        daily_aggs.count() // DAY_ROWS_PER_TASK + 1, TENANT_COLUMN, BITMAP_WORD_COLUMN
    )
    partial_aggs = repartitioned_df.selectExpr(
        "*", f"stack(4, {period_starts}) AS (period, period_start)"
    )
    rollup_df = roll_up(
        partial_aggs, [TENANT_COLUMN, "period", "period_start"], PERIOD_METRICS
    )
    return load_snapshot(warehouse, SALES_PERIODS, rollup_df, bizdate)


def publish_sales_turnover(warehouse: Warehouse, bizdate: Day) -> DataFrame:
    """Publish weekly acquisition, retention and churn counts of customers and products per tenant.

    Reads only the daily aggregates. Weeks start on Monday and run through the week containing ``bizdate``.
    Undated lines are excluded.
    """
    epoch = f"DATE '{_EPOCH_MONDAY}'"
    partial_aggs = warehouse.read(SALES_DAYS.name).selectExpr(
        "*", f"int(floor(datediff({_DAY}, {epoch}) / 7)) AS week"
    )
    end_week = (as_date(bizdate) - _EPOCH_MONDAY).days // 7
    weekly_df = count_turnover(
        partial_aggs,
        [TENANT_COLUMN],
        "week",
        ["customer_count", "product_count"],
        end_week,
    )
    report_df = weekly_df.withColumn(
        "week", F.expr(f"date_add({epoch}, 7 * week)")
    ).withColumnRenamed("week", "week_start")
    return load_snapshot(warehouse, SALES_TURNOVER, report_df, bizdate)


def summary_rollup_from_days(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    bizdate: Day = FULL_COPY_DATE,
    day: Day | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Refresh the daily aggregates for all order days or a single ``day``, then publish the period rollups.

    The wide table is loaded first if its ``bizdate`` partition is missing or ``rebuild`` is set.
    """
    warehouse = load_sales_wide(
        Warehouse(spark, location), source_dir, bizdate, rebuild
    )
    load_sales_days(warehouse, bizdate, None if day is None else [day])
    return publish_sales_periods(warehouse, bizdate).drop(PARTITION_COLUMN)


def summary_turnover_from_days(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    bizdate: Day = FULL_COPY_DATE,
    rebuild: bool = False,
) -> DataFrame:
    """Publish weekly counts of new, retained, returned and lost customers and products per tenant.

    Existing daily aggregates are reused. They are loaded first only if none exist or ``rebuild`` is set.
    """
    warehouse = Warehouse(spark, location)
    if rebuild or not (
        warehouse.is_loaded(SALES_DAYS.name)
        or warehouse.loaded_partitions(SALES_DAYS.name)
    ):
        load_sales_days(
            load_sales_wide(warehouse, source_dir, bizdate, rebuild), bizdate
        )
    return publish_sales_turnover(warehouse, bizdate).drop(PARTITION_COLUMN)
