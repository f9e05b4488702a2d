"""Unions, deduplication and upserts by key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def require_same_types(dfs: Sequence[DataFrame]) -> None:
    """Raise ``TypeError`` if columns with the same name have different types, which a union would silently coerce."""
    types: dict[str, str] = {}
    for df in dfs:
        for name, dtype in df.dtypes:
            if types.setdefault(name, dtype) != dtype:
                raise TypeError(
                    f"column {name} is {types[name]} in one input and {dtype} in another"
                )


def union_by_name(dfs: Sequence[DataFrame], distinct: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null. Column types must match."""
    require_same_types(dfs)
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return unioned.distinct() if distinct else unioned


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row according to ``order_by`` (descending, nulls last).

    Spark also applies the rank limit before the shuffle, so each task emits a single row even for
    a key with millions of rows.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(F.desc_nulls_last(name) for name in order_by)
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def merge_by_key(
    dfs: Sequence[DataFrame], keys: Sequence[str], keep_first: Sequence[str] = ()
) -> DataFrame:
    """Upsert DataFrames by key: a record from a later input fully overwrites an earlier one, even with nulls.

    Only the columns in ``keep_first`` retain their value from the earliest input containing the key.
    Keys should be unique within each input.
    """
    unioned = union_by_name(
        [df.withColumn("_input", F.lit(index)) for index, df in enumerate(dfs)]
    )
    columns = [name for name in unioned.columns if name != "_input"]
    update_cols = [name for name in columns if name not in (*keys, *keep_first)]
    merged = unioned.groupBy(*keys).agg(
        F.max_by(F.struct(*update_cols), "_input").alias("_latest"),
        *(F.min_by(name, "_input").alias(name) for name in keep_first),
    )
    return merged.select(*keys, *keep_first, "_latest.*").select(*columns)
