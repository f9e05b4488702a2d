r"""Read and write tab-separated text in the escaped format used by database dumps.

``\N`` represents null. Tabs, line breaks and backslashes inside a field are escaped as ``\t``, ``\n``,
``\r`` and ``\\``. Each row is therefore a single line, so files of any size are splittable across
tasks, unlike quoted multi-line CSV.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.general import prevent_inlining
from tierhouse.sources.declared import SourceTable

_DELIMITER = "\t"
_NULL_MARKER = r"\N"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of tab-separated text files."""

    def escape_column(name: str) -> Column:
        text = F.col(name).cast("string")
        for character, escape in {"\\": "\\\\", **_ESCAPES}.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
        return F.coalesce(text, F.lit(_NULL_MARKER))

    df.select(F.concat_ws(_DELIMITER, *map(escape_column, df.columns))).write.text(path)


def read_delimited(spark: SparkSession, path: str, table: SourceTable) -> DataFrame:
    """Parse each ``line`` into ``text`` and ``typed`` structs, with its first validation error in ``problem``.

    Strings are preserved exactly. Other fields are trimmed and become null if empty. Non-empty values
    must cast to the declared type and match the column's pattern in ``table.formats``, if any.
    """
    fields = F.transform(F.split("value", _DELIMITER), _unescape)
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), prevent_inlining(fields).alias("fields")
    )
    text_cols, typed_cols = [], []
    errors = [
        F.when(
            F.size("fields") != len(table.columns),
            f"expected {len(table.columns)} fields",
        )
    ]
    for position, (name, dtype, _) in enumerate(table.columns):
        text = F.get("fields", position)
        text_cols.append(text.alias(name))
        if dtype == "string":
            typed_cols.append(text.alias(name))
            continue
        trimmed = F.nullif(F.trim(text), F.lit(""))
        pattern = table.formats.get(name) or _number_pattern(dtype)
        value = (
            F.when(trimmed.rlike(rf"\A(?:{pattern})\z"), trimmed)
            if pattern
            else trimmed
        )
        typed_cols.append(value.try_cast(dtype).alias(name))
        errors.append(
            F.when(
                trimmed.isNotNull() & value.try_cast(dtype).isNull(),
                f"{name} is no valid {dtype}",
            )
        )
    return lines.select(
        "line",
        F.struct(*text_cols).alias("text"),
        F.struct(*typed_cols).alias("typed"),
        F.coalesce(*errors).alias("problem"),
    )


def _number_pattern(dtype: str) -> str | None:
    """Return a regex for plain ASCII numbers within a decimal type's scale, or None for other types.

    A cast alone would round extra decimal places instead of rejecting them.
    """
    decimal_match = re.fullmatch(r"decimal\(\d+,\s*(\d+)\)", dtype)
    return (
        rf"[+-]?[0-9]+(\.[0-9]{{0,{decimal_match.group(1)}}}0*)?"
        if decimal_match
        else None
    )


def _unescape(field: Column) -> Column:
    """Unescape a field, splitting on escaped backslashes first so they cannot start another escape sequence."""

    def unescape_segment(segment: Column) -> Column:
        for character, escape in _ESCAPES.items():
            segment = F.replace(segment, F.lit(escape), F.lit(character))
        return segment

    unescaped = F.array_join(
        F.transform(F.split(field, r"\\\\"), unescape_segment), "\\"
    )
    return F.when(~field.contains("\\"), field).when(field != _NULL_MARKER, unescaped)
