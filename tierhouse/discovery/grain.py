"""Infer the grain of each measure in a wide table and quantify the overcounting in a row-level sum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.discovery.columns import comparable
from tierhouse.discovery.dependencies import find_dependencies
from tierhouse.operators.projection import require_columns
from tierhouse.sources.warehouse import sql_identifier


def measure_grains(
    df: DataFrame, measures: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return ``(measure, grain, row_count, grain_count, row_total, grain_total)`` for each of the ``measures``.

    A measure's ``grain`` is the non-unique column in ``id_cols`` that functionally determines it. If several
    qualify, the lowest cardinality wins, with ties broken by list order. ``grain_total`` counts the measure
    once per distinct grain value, including null. A measure with no grain, such as a constant, is treated as
    row-level, so both totals are equal. Null amounts are ignored, and empty input gives an empty result.
    """
    if not measures or set(measures) & set(id_cols):
        raise ValueError("name at least one measure, and none of them among the ids")
    require_columns(df, [*id_cols, *measures])
    # Add a row hash so rows that differ only in the dropped columns remain distinct.
    exprs = (
        F.expr(f"{comparable(field)} {suffix}")
        for field in df.schema
        for suffix in ("", "IS NULL")
    )
    narrow_df = df.select(
        *map(sql_identifier, dict.fromkeys([*id_cols, *measures])),
        F.xxhash64(*exprs).alias("_row"),
    )
    dependencies = (
        find_dependencies({"rows": narrow_df}, 1)
        .selectExpr("dependent", "get(determinant, 0)")
        .collect()
    )
    pairs = [
        (measure, grain)
        for measure, grain in dependencies
        if measure in measures and grain in id_cols
    ]
    pairs += [(measure, None) for measure in set(measures) - dict(pairs).keys()]

    def build_measure_struct(measure: str, grain: str | None) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.lit(grain).cast("string").alias("grain"),
            F.expr(comparable(df.schema[grain]) if grain else "NULL")
            .cast("string")
            .alias("value"),
            F.col(sql_identifier(measure)).cast("decimal(38,10)").alias("amount"),
        )

    amounts_df = df.select(
        F.inline(F.array(*(build_measure_struct(*pair) for pair in pairs)))
    )
    per_value_df = amounts_df.groupBy("measure", "grain", "value").agg(
        F.count("*").alias("rows"),
        F.sum("amount").alias("total"),
        F.min("amount").alias("once"),
    )
    totals_df = per_value_df.groupBy("measure", "grain").agg(
        F.sum("rows").alias("row_count"),
        F.expr("sum(if(grain IS NULL, rows, 1)) AS grain_count"),
        F.zeroifnull(F.sum("total")).alias("row_total"),
        F.expr("zeroifnull(sum(if(grain IS NULL, total, once))) AS grain_total"),
    )
    id_position = F.array_position(
        F.lit(list(id_cols)).cast("array<string>"), F.col("grain")
    )
    rank_window = Window.partitionBy("measure").orderBy("grain_count", id_position)
    return (
        totals_df.withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1")
        .drop("rank")
    )
