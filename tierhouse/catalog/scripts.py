"""Analyze load scripts for table lineage and SQL anti-patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.catalog.store import filed_under
from tierhouse.functions import script_text
from tierhouse.operators.unions import latest_per_key
from tierhouse.sources.workspace import SCRIPT_FOLDER

ANTI_PATTERN_CHECKS = {
    "select_star": script_text.selects_all_columns,
    "cartesian_join": script_text.joins_without_condition,
    "no_partition_filter": script_text.lacks_partition_filter,
    "non_ascii_name": script_text.has_non_ascii,
}


def read_scripts(files: DataFrame, escapes: bool = False) -> DataFrame:
    """Return ``(path, code, marked_code)`` per load script, with comments blanked and strings blanked or marked."""
    scripts = files.filter(
        F.col("path").startswith(SCRIPT_FOLDER) & F.col("path").endswith(".sql")
    )
    marked_code = script_text.code_of("content", escapes, mark_strings=True).alias(
        "marked_code"
    )
    return scripts.select(
        "path", script_text.code_of("content", escapes).alias("code"), marked_code
    )


def script_tables(scripts: DataFrame) -> DataFrame:
    """Return ``(path, table_name, reads)`` per script. The target table defaults to the file name without ``.sql``."""
    code = F.col("code")
    file_name = F.regexp_extract("path", r"([^/]*)\.sql\z", 1)
    target = F.coalesce(script_text.written_table(code), file_name)
    return scripts.select(
        "path", target.alias("table_name"), script_text.read_tables(code).alias("reads")
    )


def table_lineage(scripts: DataFrame) -> DataFrame:
    """Return one row per script and input table; ``role`` is ``base`` for the first referenced, otherwise ``join``."""
    input_tables = script_tables(scripts).select(
        "path", "table_name", F.posexplode("reads")
    )
    return input_tables.selectExpr(
        "path",
        "col AS upstream_table",
        "table_name",
        "if(pos = 0, 'base', 'join') AS role",
    )


def script_records(tables: DataFrame, outputs: DataFrame) -> DataFrame:
    """Build ``(table_name, path, record)`` per table in ``script_tables`` from the script whose path sorts last.

    Each record contains the script's lineage and its named ``output_columns``.
    """
    column = F.expr(
        "struct(column_name AS name, warehouse_type AS type, column_comment AS comment)"
    ).alias("column")
    sorted_columns = F.array_sort(F.collect_list(F.struct("position", column)))[
        "column"
    ]
    columns = (
        outputs.filter("column_name IS NOT NULL")
        .groupBy("path")
        .agg(sorted_columns.alias("columns"))
    )
    models = latest_per_key(tables, ["table_name"], ["path"]).join(
        columns, "path", "left"
    )
    prefix = F.substring_index("table_name", "_", 1)
    joined_tables = F.transform(
        F.slice("reads", 2, F.size("reads")), lambda name: F.struct(name.alias("table"))
    )
    record = F.struct(
        F.upper(prefix).alias("layer"),
        F.get("reads", 0).alias("base_table"),
        joined_tables.alias("joins"),
        "columns",
        F.col("path").alias("script"),
    )
    return models.select(
        "table_name",
        filed_under(F.lower(prefix)).alias("path"),
        F.to_json(record).alias("record"),
    )


def audit_scripts(scripts: DataFrame) -> DataFrame:
    """Return one row per script and detected anti-pattern."""
    violations = F.array(
        *(
            F.when(check(F.col("code")), name)
            for name, check in ANTI_PATTERN_CHECKS.items()
        )
    )
    return scripts.select(
        "path", F.explode(F.array_compact(violations)).alias("violation")
    )
