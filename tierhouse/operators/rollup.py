"""Partial aggregates that roll up exactly to any coarser grain, including distinct counts.

Distinct counts are not additive, so a partial aggregate stores the IDs themselves as a sparse bitmap:
one row per non-empty ``word`` of 64 consecutive IDs, with one bit per ID. Bitmaps are merged with bitwise
OR and counted by their set bits. With one row per word, a large group is distributed across all
tasks, while a single ID takes 16 bytes instead of the 4 KB of a built-in Spark bitmap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tierhouse.functions.numeric import or_zero
from tierhouse.operators.aggregation import Metrics
from tierhouse.operators.unions import union_by_name

BITMAP_WORD_COLUMN = "word"

_TURNOVER_EXPRS = {
    "active": "_bits",
    "new": "_bits & ~_ever",
    "retained": "_bits & _before",
    "returned": "_bits & _ever & ~_before",
    "lost": "_before & ~_bits",
}


def compute_partial_aggregates(
    df: DataFrame, dims: Sequence[str], metrics: Metrics
) -> DataFrame:
    """Compute partial aggregates per group as ``(*dims, word, *metrics)``, to be finalized by ``roll_up``.

    Distinct counts require an integer column, with values of any sign and magnitude. Averages cannot be
    merged; store a sum and a count instead.
    """
    if averages := [
        name for name, metric in metrics.items() if metric.kind == "average"
    ]:
        raise ValueError(f"averages cannot be merged: {', '.join(averages)}")
    id_cols = {
        name: metric.column
        for name, metric in metrics.items()
        if metric.kind == "distinct"
    }
    if invalid := [
        column
        for column in id_cols.values()
        if not isinstance(df.schema[column].dataType, IntegralType)
    ]:
        raise TypeError(f"only whole numbers fit a bitmap: {', '.join(invalid)}")

    partials = []
    if scalar_aggs := [
        metric.aggregate().alias(name)
        for name, metric in metrics.items()
        if name not in id_cols
    ]:
        partials.append(
            df.groupBy(*dims, F.lit(None).cast("bigint").alias(BITMAP_WORD_COLUMN)).agg(
                *scalar_aggs
            )
        )
    for name, column in id_cols.items():
        bitmap = F.expr(f"bit_or(shiftleft(1L, int(`{column}` & 63)))").alias(name)
        partials.append(
            df.groupBy(
                *dims,
                F.shiftright(F.col(column).cast("bigint"), 6).alias(BITMAP_WORD_COLUMN),
            ).agg(bitmap)
        )
    return union_by_name(partials).select(*dims, BITMAP_WORD_COLUMN, *metrics)


def roll_up(partials: DataFrame, dims: Sequence[str], metrics: Metrics) -> DataFrame:
    """Merge partial aggregates into final metrics by ``dims``, which must be derivable from their grouping keys."""
    merge_aggs, final_aggs = [], []
    for name, metric in metrics.items():
        is_bitmap = metric.kind == "distinct"
        merge_aggs.append(
            (F.bit_or(name) if is_bitmap else metric.combine(name)).alias(name)
        )
        final_aggs.append(
            (
                or_zero(F.sum(F.bit_count(name))) if is_bitmap else metric.combine(name)
            ).alias(name)
        )
    return (
        partials.groupBy(*dims, BITMAP_WORD_COLUMN)
        .agg(*merge_aggs)
        .groupBy(*dims)
        .agg(*final_aggs)
    )


def count_turnover(
    partials: DataFrame,
    dims: Sequence[str],
    period: str,
    bitmaps: Sequence[str],
    max_period: int,
) -> DataFrame:
    """Compute exact period-over-period retention and churn counts.

    Returns ``(*dims, metric, period, active, new, retained, returned, lost)``. ``bitmaps`` names
    distinct-count columns from ``compute_partial_aggregates``, and ``period`` names a column of
    consecutive period numbers. Periods that are null or after ``max_period`` are excluded.

    An ``active`` ID is ``retained`` if it was active in the previous period, otherwise ``returned`` if it
    was active in any earlier one, otherwise ``new``. ``lost`` IDs were active in the previous period but
    not the current one. Periods with all-zero counts are omitted. Periods are compared per bitmap word,
    so no task has to hold an entire group.
    """
    keys = [*dims, "metric"]
    words = partials.filter(F.col(period) <= max_period).unpivot(
        [*dims, period, BITMAP_WORD_COLUMN], list(bitmaps), "metric", "_bits"
    )
    # Emit an empty word for the next period so that lost IDs are counted even if it has no activity.
    padded = F.expr(
        f"stack(2, `{period}`, _bits, `{period}` + 1, 0L) AS (`{period}`, _bits)"
    )
    words = (
        words.filter("_bits IS NOT NULL")
        .select(*keys, BITMAP_WORD_COLUMN, padded)
        .filter(F.col(period) <= max_period)
    )
    words = words.groupBy(*keys, BITMAP_WORD_COLUMN, period).agg(
        F.bit_or("_bits").alias("_bits")
    )

    window = Window.partitionBy(*keys, BITMAP_WORD_COLUMN).orderBy(period)
    current_bits = F.col("_bits")
    previous_bits = F.lag(current_bits, 1, 0).over(window)
    historical_bits = F.zeroifnull(
        F.bit_or(current_bits).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    with_history = words.withColumns(
        {"_before": previous_bits, "_ever": historical_bits}
    )
    return with_history.groupBy(*keys, period).agg(
        *(
            F.expr(f"sum(bit_count({bitmap_expr})) AS `{name}`")
            for name, bitmap_expr in _TURNOVER_EXPRS.items()
        )
    )
