"""Detail, summary and top-N reports on a wide table."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.conventions import LEADING_COLUMNS, PARTITION_COLUMN, Day, as_date
from tierhouse.operators.aggregation import Metrics, aggregate_metrics, filter_metrics
from tierhouse.operators.projection import (
    Selection,
    as_mapping,
    conform_types,
    filter_values,
    project,
)
from tierhouse.runtime import estimate_size_bytes, materialize

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
# Inputs up to this size are safe to sort in a single task, even if all rows belong to one group.
MAX_SORTED_GROUP_BYTES = 64 * 2**20
# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID above them.
_ROW_OFFSET_BITS = 33


def detail_report(
    dwd: DataFrame,
    bizdate: Day,
    columns: Selection,
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Filter a wide table by business date and allowed values, then select ``columns`` at the original grain."""
    filtered = filter_values(
        dwd, {PARTITION_COLUMN: as_date(bizdate), **(filters or {})}
    )
    return project(filtered, as_mapping(LEADING_COLUMNS) | as_mapping(columns))


def summary_report(
    dwd: DataFrame,
    bizdate: Day,
    dims: Sequence[str],
    metrics: Metrics,
    having: Column | str | None = None,
) -> DataFrame:
    """Aggregate one business date of a wide table by tenant and ``dims``, and cast the result to standard types."""
    filtered = filter_values(dwd, {PARTITION_COLUMN: as_date(bizdate)})
    return conform_types(
        filter_metrics(
            aggregate_metrics(filtered, [*LEADING_COLUMNS, *dims], metrics), having
        )
    )


def top_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    per: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows overall or per group, ranked from 1. ``order_by`` should break all ties.

    Each task keeps only its local top ``n`` per group before the shuffle. Spark does this automatically
    up to a configured threshold; for a larger ``n``, groups are salted and each bucket is limited first.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank, row_number).filter(F.col(rank) <= n)

    if not per:
        return rank_and_limit(df.orderBy(*order_by).limit(n))
    spark = df.sparkSession
    if n > int(spark.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salt = F.pmod(
            F.xxhash64(*df.columns), F.lit(spark.sparkContext.defaultParallelism)
        )
        df = rank_and_limit(df, *per, salt).drop(rank)
    return rank_and_limit(df, *per)


def number_rows(
    df: DataFrame, order_by: Sequence[Column], per: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` should break all ties.

    Large inputs are range-partitioned, and local row numbers are offset by the group's row count in
    preceding partitions. This distributes the sort of a skewed group across many tasks.
    """
    if estimate_size_bytes(df) <= MAX_SORTED_GROUP_BYTES:
        return df.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(*per).orderBy(*order_by))
            .cast("bigint"),
        )
    segment_key = F.struct(
        F.struct(*per).alias("owner"), F.spark_partition_id().alias("range")
    ).alias("_piece")
    partitioned = materialize(
        df.repartitionByRange(*per, *order_by).select("*", segment_key)
    )
    offset_expr = F.sum("count").over(
        Window.partitionBy("_piece.owner").orderBy("_piece.range")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy("_piece")
        .count()
        .select("_piece", offset_expr.alias("_before"))
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_piece").orderBy(*order_by)
    )
    return partitioned.join(offsets, "_piece").select(
        *df.columns, (F.col("_before") + local_row_number).alias(name)
    )


def with_position(
    df: DataFrame, order_by: Sequence[str], then_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a global 0-based row index in ascending order, nulls first.

    The input is range-partitioned by ``order_by`` and materialized; only partition row counts are
    collected. ``then_by`` breaks ties within partitions. Use it for large values, because samples of
    ``order_by`` are collected on the driver to compute range bounds. Remaining ties are ordered arbitrarily.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(
        *order_by, *then_by
    )
    indexed = materialize(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    partition_id_expr = f"int(shiftright(position, {_ROW_OFFSET_BITS}))"
    row_counts = dict(indexed.groupBy(F.expr(partition_id_expr)).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=0,
        )
    )
    offset_expr = f"from_json('{offsets}', 'array<bigint>')[{partition_id_expr}]"
    return indexed.withColumn(
        "position", F.expr(f"{offset_expr} + position % {2**_ROW_OFFSET_BITS}")
    )
