"""Data modelling conventions for all warehouse tables: layers, naming and column types."""

import re
from datetime import date, datetime, timedelta

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

PARTITION_COLUMN = "_pt"
TENANT_COLUMN = "pur_id"
LEADING_COLUMNS = (PARTITION_COLUMN, TENANT_COLUMN)
LEADING_COMMENTS = {PARTITION_COLUMN: "业务日期", TENANT_COLUMN: "租户标识"}
TENANT_SOURCES = ("purchaser_id", "tenant_id")
AUDIT_COLUMNS = ("create_time", "modify_time")
DELETED_FLAG = "is_deleted"
UNKNOWN_LABEL = "未知"
RETENTION_DAYS = 7

SOURCE_LAYER = "SRC"
LANDED_LAYER = "ODS"
WIDE_LAYERS = ("DWD", "DWM")
REPORT_LAYERS = ("DWS", "ADS")
REPORT_INPUT_LAYERS = (*WIDE_LAYERS, "DIM")
MODEL_LAYERS = (*REPORT_INPUT_LAYERS, *REPORT_LAYERS)
UNKNOWN_LAYER = "UNKNOWN"
# How far downstream of the sources each layer is. Dimension and temporary tables have no fixed rank.
LAYER_RANKS = {SOURCE_LAYER: 0, LANDED_LAYER: 1, "DWD": 2, "DWM": 2, "DWS": 3, "ADS": 4}
SOURCE_PREFIXES = ("ods_", "src_")
WIDE_PREFIXES = ("dwd_", "dwm_")
DEFAULT_GROUP_ID = "default"

# Each date partition holds a full snapshot in a _df table, and only that day's changes in a _di table.
SNAPSHOT_SUFFIX = "_df"
INCREMENT_SUFFIX = "_di"
SNAKE_CASE = "[a-z][a-z0-9_]*"

STANDARD_DECIMAL = DecimalType(30, 10)

# The five standard column types and their corresponding Spark types.
STANDARD_TYPES = {
    "Int32": IntegerType(),
    "Int64": LongType(),
    "Decimal(30,10)": STANDARD_DECIMAL,
    "String": StringType(),
    "DateTime": TimestampNTZType(),
}
SQL_TYPES = {
    name: data_type.simpleString().upper() for name, data_type in STANDARD_TYPES.items()
}

# The source types that map to each standard type.
SOURCE_TYPES = {
    "Int32": ("INT", "INT32"),
    "Int64": ("BIGINT", "MEDIUMINT", "SMALLINT", "TINYINT", "INT64"),
    "Decimal(30,10)": ("DECIMAL", "FLOAT", "DOUBLE"),
    "String": ("VARCHAR", "CHAR", "JSON", "TEXT", "MEDIUMTEXT", "LONGTEXT", "STRING"),
    "DateTime": ("DATETIME", "TIMESTAMP"),
}
SOURCE_TO_STANDARD_TYPE = {
    source: name for name, sources in SOURCE_TYPES.items() for source in sources
}
BASE_TYPE_PATTERN = "^[A-Za-z0-9]*"

Day = date | str


def standard_type_name(source_type: str) -> str | None:
    """Map a source type such as ``varchar(64)`` to its standard type, or None if there is no mapping."""
    return SOURCE_TO_STANDARD_TYPE.get(
        re.match(BASE_TYPE_PATTERN, source_type).group().upper()
    )


def layer_of(table_name: str) -> str:
    """Return the warehouse layer from a table name's prefix."""
    return table_name.partition("_")[0].upper()


def landed_name(database: str, table: str) -> str:
    """Return the name of a source table's raw copy in the ODS layer."""
    return f"ods_{database}_{table}"


def source_name(database: str, table: str) -> str:
    """Return the lineage name for a source table that is read without being landed."""
    return f"src_{database}_{table}"


def is_snake_case(name: str) -> bool:
    """Return whether a name is ASCII snake_case: a lowercase letter, then lowercase letters, digits or underscores."""
    return re.fullmatch(SNAKE_CASE, name) is not None


def is_valid_column_name(name: str) -> bool:
    """Return whether ``name`` is a valid warehouse column name."""
    return name == PARTITION_COLUMN or is_snake_case(name)


def as_date(day: Day | None) -> date:
    """Convert a date or ISO string to a business date. Never defaults to the current date."""
    if not day:
        raise ValueError("a business date is required")
    if isinstance(day, datetime):
        return day.date()
    return day if isinstance(day, date) else date.fromisoformat(day)


def day_before(day: Day) -> date:
    """Return the date one calendar day before the given business date."""
    return as_date(day) - timedelta(days=1)


def date_range(start: Day, end: Day) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    start, end = as_date(start), as_date(end)
    if end < start:
        raise ValueError(f"the date range ends ({end}) before it starts ({start})")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
