"""Data skipping via predicate pushdown for lookups on a small set of keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tierhouse.sources.warehouse import sql_identifier, sql_string_literal

# Above this many keys, nearly every file would match, so there is little to skip.
MAX_IN_LIST_KEYS = 1000


def prune_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prune ``df`` to the rows whose ``key`` is in ``keys_df``. The result may also include unmatched rows."""
    return df.filter(build_key_filter(keys_df, key))


def build_key_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate that matches at least the rows whose ``key`` is in ``keys_df``, including null.

    A small set of integer or string keys is inlined as an IN list. Spark pushes it down to the scan, which
    prunes buckets and skips row groups using min/max statistics or Bloom filters. With too many keys or
    any other key type, the predicate matches every row.
    """
    if not isinstance(keys_df.schema[key].dataType, IntegralType | StringType):
        return F.lit(True)
    values = [
        value for (value,) in keys_df.select(key).distinct().take(MAX_IN_LIST_KEYS + 1)
    ]
    if len(values) > MAX_IN_LIST_KEYS:
        return F.lit(True)
    in_list = ", ".join(
        sql_string_literal(v) if isinstance(v, str) else str(v)
        for v in values
        if v is not None
    )
    predicate = (
        F.expr(f"{sql_identifier(key)} IN ({in_list})") if in_list else F.lit(False)
    )
    return predicate | F.col(key).isNull() if None in values else predicate
