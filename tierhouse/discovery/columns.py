"""Single-pass column profiling, with columns numbered consecutively across tables."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from tierhouse.sources.warehouse import sql_identifier

Tables = Mapping[str, DataFrame]


class ColumnProfile(NamedTuple):
    """Column statistics: exact counts of ``rows`` and non-null ``values``, and an approximate ``distinct`` count."""

    number: int
    table: str
    field: StructField
    rows: int
    values: int
    distinct: int

    @property
    def has_nulls(self) -> bool:
        """Whether the column contains nulls."""
        return self.values < self.rows


def profile_columns(tables: Tables) -> list[ColumnProfile]:
    """Profile every column in a single job and return the results in table and column order."""
    if not tables:
        raise ValueError("name at least one table")
    columns = list(
        enumerate((name, field) for name, df in tables.items() for field in df.schema)
    )

    def compute_counts(table: str) -> DataFrame:
        exprs = (
            f"struct({column_id}, count(*), count({comparable(field)}), approx_count_distinct({comparable(field)}))"
            for column_id, (column_table, field) in columns
            if column_table == table
        )
        return (
            tables[table]
            .selectExpr(f"array({', '.join(exprs)}) AS counts")
            .selectExpr("inline(counts)")
        )

    stats = sorted(reduce(DataFrame.union, map(compute_counts, tables)).collect())
    return [
        ColumnProfile(column_id, *column, *counts[1:])
        for (column_id, column), counts in zip(columns, stats)
    ]


def comparable(field: StructField) -> str:
    """Return SQL that normalizes a column to a scalar, so comparing its string or hash matches value equality."""
    name = sql_identifier(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        # Adding zero normalizes -0.0 to 0.0, and the string cast gives all NaNs the same representation.
        return f"string({name} + 0D)"
    if isinstance(field.dataType, TimestampType):
        return f"unix_micros({name})"
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return f"to_json({name})"
    return name
