"""Nightly sales mart job: load the landing tables, wide table and reports for one business date."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.conventions import (
    PARTITION_COLUMN,
    TENANT_COLUMN,
    Day,
    as_date,
    layer_of,
)
from tierhouse.operators.aggregation import Metric, aggregate_metrics
from tierhouse.operators.landing import landed_model
from tierhouse.operators.loading import expire_partitions, publish_table
from tierhouse.operators.projection import conform_types
from tierhouse.operators.unions import union_by_name
from tierhouse.plans.models import sales
from tierhouse.runtime import run_concurrently
from tierhouse.sources.endpoints import FileSource, Source
from tierhouse.sources.purchasing import FULL_COPY_DATE
from tierhouse.sources.warehouse import Warehouse

__all__ = ["warehouse_daily_run"]

log = logging.getLogger(__name__)

_AMOUNT_COLUMNS = {
    sales.SALES_WIDE.name: "item_total_amount",
    sales.SALES_DETAIL.name: "item_total_amount",
    sales.SALES_SUMMARY.name: "total_sales_amount",
}


def run_day(
    warehouse: Warehouse, source: Source, bizdate: Day, resume: bool = False
) -> list[str]:
    """Load one date partition of all six tables, layer by layer, and return the loaded table names.

    Each layer reads only the persisted upstream layer and starts only after it has succeeded.
    Every step overwrites only its own partition, so the run is idempotent and safe to interrupt.
    With ``resume``, tables that finished loading after their upstream tables are skipped.
    """
    partition_date = as_date(bizdate)

    def load_landing_table(name: str) -> None:
        table = sales.LANDED_SOURCES[name]
        source_df = source.read(warehouse.spark, table).select(
            F.lit(partition_date).alias(PARTITION_COLUMN), "*"
        )
        warehouse.overwrite_partition(
            landed_model(name, table, PARTITION_COLUMN),
            conform_types(source_df),
            partition_date,
        )

    def load_wide_table() -> None:
        landed_dfs = (
            warehouse.scan_partition(name, partition_date)
            for name in sales.LANDED_SOURCES
        )
        publish_table(
            warehouse,
            sales.SALES_WIDE,
            sales.sales_lines(*landed_dfs, partition_date),
            partition_date,
        )

    layers: list[dict[str, Callable[[], object]]] = [
        {name: partial(load_landing_table, name) for name in sales.LANDED_SOURCES},
        {sales.SALES_WIDE.name: load_wide_table},
        {
            sales.SALES_DETAIL.name: partial(
                sales.publish_sales_detail, warehouse, partition_date
            ),
            sales.SALES_SUMMARY.name: partial(
                sales.publish_sales_summary, warehouse, partition_date
            ),
        },
    ]
    loaded, upstream = [], []
    for steps in layers:
        pending = [
            name
            for name in steps
            if not (
                resume and _is_up_to_date(warehouse, name, upstream, partition_date)
            )
        ]
        log.info("loading %s for %s", ", ".join(pending) or "nothing", partition_date)
        run_concurrently(warehouse.spark, [steps[name] for name in pending])
        loaded, upstream = loaded + pending, list(steps)
    return loaded


def _is_up_to_date(
    warehouse: Warehouse, table: str, upstream: Sequence[str], partition_date: date
) -> bool:
    loaded_at = warehouse.loaded_at(table, partition_date)
    return loaded_at is not None and all(
        warehouse.loaded_at(name, partition_date) < loaded_at for name in upstream
    )


def control_totals(warehouse: Warehouse, bizdate: Day) -> DataFrame:
    """Return row count, tenant count and total amount per table for one date (row count only for landing tables)."""

    def compute_totals(table: str) -> DataFrame:
        metrics = {"row_count": Metric.rows()}
        if table in _AMOUNT_COLUMNS:
            metrics["tenant_count"] = Metric.distinct(TENANT_COLUMN)
            metrics["total_amount"] = Metric.total(_AMOUNT_COLUMNS[table])
        totals_df = aggregate_metrics(
            warehouse.scan_partition(table, bizdate), [], metrics
        )
        return totals_df.select(
            F.lit(table).alias("table_name"), F.lit(layer_of(table)).alias("layer"), "*"
        )

    return conform_types(
        union_by_name(
            [
                compute_totals(table)
                for table in (*sales.LANDED_SOURCES, *_AMOUNT_COLUMNS)
            ]
        )
    )


def warehouse_daily_run(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    bizdate: Day = FULL_COPY_DATE,
    resume: bool = False,
    retention_days: int | None = None,
) -> DataFrame:
    """Build the landing, wide, detail and summary layers for one date, and return their control totals.

    With ``retention_days``, partitions at least that many days old are then dropped from all six tables.
    """
    warehouse = Warehouse(spark, location)
    run_day(warehouse, FileSource(source_dir), bizdate, resume)
    if retention_days is not None:
        for table in (*sales.LANDED_SOURCES, *_AMOUNT_COLUMNS):
            expire_partitions(warehouse, table, bizdate, retention_days)
    return control_totals(warehouse, bizdate)
