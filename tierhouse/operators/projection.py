"""Row filtering, column projection and conformance to the standard warehouse schema."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tierhouse.conventions import (
    DELETED_FLAG,
    PARTITION_COLUMN,
    STANDARD_DECIMAL,
    STANDARD_TYPES,
    TENANT_COLUMN,
    TENANT_SOURCES,
    Day,
    as_date,
    is_valid_column_name,
    standard_type_name,
)
from tierhouse.functions.numeric import decimal_from_float

# Column names to select, or a mapping of output names to source columns.
Selection = Sequence[str] | Mapping[str, str]


def as_mapping(columns: Selection | str) -> dict[str, str]:
    """Normalize a selection to a mapping of output names to source columns."""
    if isinstance(columns, str):
        return {columns: columns}
    return (
        dict(columns)
        if isinstance(columns, Mapping)
        else {name: name for name in columns}
    )


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` unless every name exactly matches a column of ``df``; ``*`` is not expanded."""
    available = set(df.columns)
    if missing := [name for name in names if name not in available]:
        raise ValueError(f"unknown columns: {', '.join(missing)}")


def project(df: DataFrame, columns: Selection) -> DataFrame:
    """Select and rename explicit columns. Output names must be ASCII snake_case."""
    sources = as_mapping(columns)
    require_columns(df, sources.values())
    if invalid := [name for name in sources if not is_valid_column_name(name)]:
        raise ValueError(f"output names are not ASCII snake_case: {', '.join(invalid)}")
    return df.selectExpr(
        *(
            f"`{source.replace('`', '``')}` AS `{name}`"
            for name, source in sources.items()
        )
    )


def drop_deleted(df: DataFrame, flag_col: str = DELETED_FLAG) -> DataFrame:
    """Keep rows whose soft-delete flag is 0. Rows with a null flag are dropped."""
    return df.filter(F.col(flag_col) == 0)


def filter_values(df: DataFrame, allowed_values: Mapping[str, object]) -> DataFrame:
    """Keep rows where every specified column matches its allowed value or is in its collection of allowed values."""
    require_columns(df, allowed_values)
    for name, values in allowed_values.items():
        df = df.filter(
            F.col(name).isin(
                list(values) if isinstance(values, list | tuple | set) else [values]
            )
        )
    return df


def with_tenant(df: DataFrame, tenant_col: str | None = None) -> DataFrame:
    """Put the tenant ID first as the string column ``pur_id``. Raise ``ValueError`` if no tenant column is found."""
    columns = df.columns
    source_col = tenant_col or next(
        (name for name in (TENANT_COLUMN, *TENANT_SOURCES) if name in columns), None
    )
    if source_col is None:
        raise ValueError(
            f"no tenant column: expected one of {', '.join(TENANT_SOURCES)}"
        )
    other_cols = [f"`{name}`" for name in columns if name != TENANT_COLUMN]
    return df.selectExpr(
        f"CAST(`{source_col}` AS STRING) AS {TENANT_COLUMN}", *other_cols
    )


def with_standard_columns(
    df: DataFrame, bizdate: Day | Column, tenant_col: str | None = None
) -> DataFrame:
    """Put the business date ``_pt`` first and the tenant ID ``pur_id`` second."""
    date_expr = (
        bizdate
        if isinstance(bizdate, Column)
        else F.lit(as_date(bizdate).isoformat()).cast("date")
    )
    standardized = with_tenant(df, tenant_col).withColumn(PARTITION_COLUMN, date_expr)
    other_cols = [
        f"`{name}`" for name in standardized.columns if name != PARTITION_COLUMN
    ]
    return standardized.selectExpr(PARTITION_COLUMN, *other_cols)


def conform_types(
    df: DataFrame, declared: Mapping[str, str] | None = None, keep: Collection[str] = ()
) -> DataFrame:
    """Cast every column to its standard type, preserving names, order and comments.

    ``declared`` maps columns to source types, such as ``DECIMAL(10,2)``, that override the schema.
    Columns in ``keep`` and those with no standard type, such as dates, are unchanged. Out-of-range
    floating-point values become null; any other failed cast raises an error.
    """
    require_columns(df, [*keep, *(declared or {})])
    casts = {}
    for field in df.schema:
        dtype = field.dataType
        target_type = STANDARD_TYPES.get(
            standard_type_name((declared or {}).get(field.name, dtype.simpleString()))
        )
        if field.name in keep or target_type in (None, dtype):
            continue
        value = df[field.name]
        is_float_to_decimal = (
            isinstance(dtype, DoubleType | FloatType)
            and target_type == STANDARD_DECIMAL
        )
        value = (
            decimal_from_float(value)
            if is_float_to_decimal
            else value.cast(target_type.simpleString())
        )
        casts[field.name] = value.alias(field.name, metadata=field.metadata)
    return df.select(*(casts.get(name, name) for name in df.columns)) if casts else df
