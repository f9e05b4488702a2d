"""Sketch-based data profiling with bounded memory usage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
_DOUBLE_PRECISION_DIGITS = 15


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> dict[str, list]:
    """Return up to ``1 / min_support`` frequent non-null values per column, possibly with false positives."""
    candidates = df.stat.freqItems(list(columns), support=min_support).first()
    return {
        name: [value for value in values if value is not None]
        for name, values in zip(columns, candidates)
    }


def hot_keys(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return each column's values, including null, with a relative frequency of at least ``min_support``.

    The first pass finds a bounded list of candidates and the second counts only those, so other
    values are never shuffled. The columns must have a common type.
    """
    candidates = frequent_values(df, columns, min_support)

    def build_key(name: str) -> Column:
        is_listed = F.col(name).isNull() | F.col(name).isin(candidates[name])
        return F.struct(
            F.lit(name).alias("key_column"),
            is_listed.alias("listed"),
            F.when(is_listed, F.col(name)).alias("key_value"),
        )

    counts = (
        df.select(F.inline(F.array(*map(build_key, columns))))
        .groupBy("key_column", "listed", "key_value")
        .count()
    )
    return (
        counts.withColumn(
            "total_rows", F.sum("count").over(Window.partitionBy("key_column"))
        )
        .filter(F.col("listed") & (F.col("count") / F.col("total_rows") >= min_support))
        .select(
            "key_column",
            "key_value",
            F.col("count").alias("row_estimate"),
            "total_rows",
        )
    )


def estimate_distinct(
    df: DataFrame, levels: Mapping[str, Sequence[str]], estimates: Mapping[str, str]
) -> DataFrame:
    """Compute exact row counts and approximate distinct counts for named grouping levels in one scan.

    HyperLogLog sketches are built once at the finest grain and merged for coarser levels.
    """
    dims = list(
        dict.fromkeys(dim for level_dims in levels.values() for dim in level_dims)
    )
    sketches = df.groupBy(*dims).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(column, HLL_PRECISION).alias(name)
            for name, column in estimates.items()
        ),
    )
    grouping_keys = [
        F.struct(
            F.lit(level).alias("summary_level"),
            *(F.when(F.lit(dim in level_dims), F.col(dim)).alias(dim) for dim in dims),
        )
        for level, level_dims in levels.items()
    ]
    return (
        sketches.select(F.inline(F.array(*grouping_keys)), "row_count", *estimates)
        .groupBy("summary_level", *dims)
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in estimates
            ),
        )
    )


def estimate_quantiles(
    df: DataFrame, dims: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's exact row count and named approximate quantiles of a decimal column.

    Every quantile is a value that occurs in its group. The sketch stores doubles, which lose precision
    beyond 15 digits, so longer decimals are recovered by joining back to the input.
    """
    decimal_type = df.schema[column].dataType
    values = df.select(
        *dims,
        F.col(column).alias("_exact"),
        F.col(column).cast("double").alias("_value"),
    )
    group_stats = values.groupBy(*dims).agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(
            "_value", list(quantiles.values()), QUANTILE_ACCURACY
        ).alias("_values"),
    )
    estimates = group_stats.select(
        F.struct(*dims).alias("_group"), "row_count", F.posexplode_outer("_values")
    )
    exact_lookup = (
        values.filter(
            F.abs("_exact") >= 10 ** (_DOUBLE_PRECISION_DIGITS - decimal_type.scale)
        )
        .groupBy(F.struct(*dims).alias("_group"), F.col("_value").alias("col"))
        .agg(F.min("_exact").alias("_exact"))
    )
    value = F.coalesce("_exact", F.col("col").try_cast(decimal_type))
    return (
        estimates.join(exact_lookup, ["_group", "col"], "left")
        .groupBy("_group", "row_count")
        .agg(
            *(
                F.max(F.when(F.col("pos") == index, value)).alias(name)
                for index, name in enumerate(quantiles)
            )
        )
        .select("_group.*", "row_count", *quantiles)
    )
