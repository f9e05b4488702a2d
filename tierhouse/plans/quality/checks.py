"""Validate the platform's data against its declared relationships and profile join key skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.conventions import TENANT_COLUMN
from tierhouse.functions.numeric import month_of
from tierhouse.operators.integrity import audit_codes, audit_join, audit_foreign_key
from tierhouse.operators.profiling import (
    estimate_distinct,
    estimate_quantiles,
    hot_keys,
)
from tierhouse.operators.projection import drop_deleted
from tierhouse.operators.unions import union_by_name
from tierhouse.plans.reports.summaries import read_priced_lines
from tierhouse.sources import purchasing
from tierhouse.sources.declared import Relation
from tierhouse.sources.purchasing import (
    LINE_DETAILS,
    ORDER_EXTRACTS,
    ORDER_LINES,
    SHIPMENT_LINES,
)

__all__ = [
    "approx_distinct_summary",
    "approx_hot_join_keys",
    "approx_line_amount_quantiles",
    "audit_join_cardinality",
    "audit_tenant_isolation",
    "audit_unlisted_codes",
]

CHECKED_JOINS = {
    "order_lines": purchasing.LINE_TO_ORDER.reversed(),
    "shipment_lines": purchasing.SHIPPED_TO_SHIPMENT.reversed(),
    "line_detail": purchasing.DETAIL_TO_LINE.reversed(),
    "shipped_detail": Relation(
        SHIPMENT_LINES.name, "order_item_id", "n:1", LINE_DETAILS.name, "order_item_id"
    ),
    "line_extract": Relation(
        ORDER_LINES.name, "order_id", "n:1", ORDER_EXTRACTS.name, "id"
    ),
}

# Each relation points from a child table to its parent.
CHECKED_FOREIGN_KEYS = {
    "line_order": purchasing.LINE_TO_ORDER,
    "detail_line": purchasing.DETAIL_TO_LINE,
    "shipped_header": purchasing.SHIPPED_TO_SHIPMENT,
    "shipped_line": purchasing.SHIPPED_TO_LINE,
}

PROFILED_KEYS = ("order_id", "purchaser_id", "supplier_id", "product_id")


def _read_join_inputs(
    spark: SparkSession, source_dir: str, relation: Relation
) -> tuple[DataFrame, DataFrame]:
    tables = purchasing.TABLES | {ORDER_EXTRACTS.name: ORDER_EXTRACTS}
    return tables[relation.table].read(spark, source_dir), tables[relation.target].read(
        spark, source_dir
    )


def audit_join_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return join keys that violate the declared cardinality, with the joined row count for each."""
    violations = [
        audit_join(
            *_read_join_inputs(spark, source_dir, join),
            {join.column: join.target_column},
            join.cardinality,
        )
        .withColumnRenamed(join.column, "key_value")
        .select(F.lit(name).alias("join_name"), "*")
        for name, join in CHECKED_JOINS.items()
    ]
    return union_by_name(violations)


def audit_tenant_isolation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return non-deleted child rows that a join would drop or match to another tenant's data."""
    violations = [
        audit_foreign_key(*_read_join_inputs(spark, source_dir, fk), fk.column).select(
            F.lit(name).alias("link"), "*"
        )
        for name, fk in CHECKED_FOREIGN_KEYS.items()
    ]
    return union_by_name(violations)


def audit_unlisted_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return unmapped status codes in non-deleted rows, which reports would label as unknown."""
    violations = [
        audit_codes(
            drop_deleted(table.read(spark, source_dir)), table.labels
        ).selectExpr(f"'{name}' AS table_name", "*")
        for name, table in purchasing.TABLES.items()
        if table.labels
    ]
    return union_by_name(violations)


def approx_hot_join_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find join key values, including null, that account for at least 1% of order lines and so need salting."""
    return hot_keys(ORDER_LINES.read(spark, source_dir), PROFILED_KEYS)


def approx_distinct_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct order and product counts per tenant, both monthly and overall."""
    lines = read_priced_lines(spark, source_dir).withColumn(
        "create_month", month_of("create_time")
    )
    grouping_sets = {
        "month": [TENANT_COLUMN, "create_month"],
        "tenant": [TENANT_COLUMN],
    }
    estimate_columns = {"order_estimate": "order_id", "product_estimate": "product_id"}
    return estimate_distinct(lines, grouping_sets, estimate_columns).withColumnRenamed(
        "row_count", "line_count"
    )


def approx_line_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 line amounts per tenant, for setting report thresholds."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = estimate_quantiles(
        read_priced_lines(spark, source_dir), [TENANT_COLUMN], "amount", quantiles
    )
    return estimates.withColumnRenamed("row_count", "line_count")
