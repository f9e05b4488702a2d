"""Row-level transformations: enum decoding, null filling, casts, amounts and ratios."""

from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tierhouse.conventions import UNKNOWN_LABEL
from tierhouse.functions.general import map_code_to_label
from tierhouse.functions.numeric import or_zero, ratio, exact_decimal_product
from tierhouse.operators.projection import require_columns

LABEL_SUFFIX = "_desc"
_MAX_PRECISION = 38


def decode_enums(
    df: DataFrame,
    mappings: Mapping[str, Mapping[Hashable, str]],
    default: str = UNKNOWN_LABEL,
) -> DataFrame:
    """Add ``<column>_desc`` with each code's label. Null and unmapped codes get the default."""
    require_columns(df, mappings)
    labels = []
    for name, mapping in mappings.items():
        comment = df.schema[name].metadata.get("comment")
        metadata = {"comment": f"{comment}名称"} if comment else {}
        labels.append(
            map_code_to_label(F.col(name), mapping, default).alias(
                name + LABEL_SUFFIX, metadata=metadata
            )
        )
    return df.select("*", *labels)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with per-column defaults, preserving column types and comments."""
    require_columns(df, defaults)
    filled = {
        name: F.coalesce(name, F.lit(default).cast(df.schema[name].dataType))
        for name, default in defaults.items()
    }
    return _replace(df, filled)


def cast_columns(
    df: DataFrame, types: Mapping[str, str | DataType], lenient: bool = False
) -> DataFrame:
    """Cast columns to ``types``; integer casts truncate toward zero. With ``lenient``, failed casts return null."""
    require_columns(df, types)
    casts = {
        name: F.col(name).try_cast(dtype) if lenient else F.col(name).cast(dtype)
        for name, dtype in types.items()
    }
    return _replace(df, casts)


def safe_ratio(df: DataFrame, numerator: str, denominator: str, name: str) -> DataFrame:
    """Add a ratio column that is null where the denominator is zero or null."""
    return df.withColumn(name, ratio(F.col(numerator), F.col(denominator)))


def line_amount(
    df: DataFrame, price: str, quantity: str, name: str, precision: int = 18
) -> DataFrame:
    """Add the exact product of price and quantity, treating null as 0 and rounding half away from zero to cents.

    Each line is rounded before aggregation so that totals reconcile with the displayed line items.
    """
    total_precision = sum(
        getattr(df.schema[column].dataType, "precision", 20)
        for column in (price, quantity)
    )
    left, right = or_zero(price), or_zero(quantity)
    product = (
        left * right
        if total_precision < _MAX_PRECISION
        else exact_decimal_product(left, right)
    )
    return df.withColumn(name, product.cast(f"decimal({precision},2)"))


def _replace(df: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
    return df.select(
        *(
            (
                replacements[field.name].alias(field.name, metadata=field.metadata)
                if field.name in replacements
                else field.name
            )
            for field in df.schema
        )
    )
