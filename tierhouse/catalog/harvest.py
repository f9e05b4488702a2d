"""Keep the catalog in sync with the source servers' column metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.catalog.records import NOT_AN_OBJECT, json_files, order_key, read_catalog
from tierhouse.catalog.store import filed_under
from tierhouse.functions.general import size_or_zero
from tierhouse.functions.json_text import is_object, parse_object
from tierhouse.functions.text import landed_name_of, remove_empty_strings
from tierhouse.operators.landing import EXISTING, NEW
from tierhouse.runtime import materialize
from tierhouse.sources.workspace import CONFIG_FOLDER, LANDED_FOLDER, SOURCE_FOLDER

CONFIG_SCHEMA = "databases array<struct<name: string, tables: array<string>>>"
_SOURCE_KEY = ["source_db", "source_table"]


def read_selection(files: DataFrame) -> DataFrame:
    """Read the tables to harvest from the config files; a null ``source_table`` selects the whole database."""
    databases = parse_object(F.col("content"), CONFIG_SCHEMA).databases
    entries = json_files(files, CONFIG_FOLDER).select(F.inline(databases))
    return (
        entries.select(
            F.col("name").alias("source_db"),
            "tables",
            F.explode_outer("tables").alias("source_table"),
        )
        .filter(F.col("source_table").isNotNull() | (size_or_zero("tables") == 0))
        .select(*_SOURCE_KEY)
    )


def find_invalid_selections(files: DataFrame, info_columns: DataFrame) -> DataFrame:
    """Return ``(path, problem)`` for each malformed config file and each database missing from ``info_columns``."""
    configs = json_files(files, CONFIG_FOLDER)
    malformed = configs.filter(~is_object(F.col("content"))).select(
        "path", F.lit(NOT_AN_OBJECT).alias("problem")
    )
    configured_dbs = configs.select(
        "path", F.inline(parse_object(F.col("content"), CONFIG_SCHEMA).databases)
    )
    unknown_dbs = configured_dbs.join(
        info_columns.selectExpr("table_schema AS name").distinct(), "name", "left_anti"
    )
    return malformed.union(
        unknown_dbs.select(
            "path", F.format_string("the database %s is unknown", "name")
        )
    )


def _rename_source_columns(info_columns: DataFrame) -> DataFrame:
    return info_columns.withColumnsRenamed(
        {"table_schema": "source_db", "table_name": "source_table"}
    )


def harvest_catalog(
    info_columns: DataFrame, selection: DataFrame, source_type: str = "mysql"
) -> DataFrame:
    """Build ``(table_name, path, record)`` for each selected table from ``information_schema.columns``.

    Unknown databases are skipped, and unknown tables produce records without columns. Records omit
    empty comments, null defaults and false nullable flags. The size of each collected column list
    is bounded by the server's limit on columns per table.
    """
    source_columns = _rename_source_columns(info_columns)
    source_tables = source_columns.select(*_SOURCE_KEY).distinct()
    whole_db_tables = source_tables.join(
        selection.filter("source_table IS NULL"), "source_db", "left_semi"
    )
    explicit_tables = selection.filter("source_table IS NOT NULL").join(
        source_tables.select("source_db").distinct(), "source_db", "left_semi"
    )
    selected_tables = (
        whole_db_tables.unionByName(explicit_tables)
        .groupBy(
            landed_name_of(F.col("source_db"), F.col("source_table")).alias(
                "table_name"
            )
        )
        .agg(F.max(F.struct(*_SOURCE_KEY)).alias("winner"))
        .select("table_name", "winner.*")
    )
    column = F.struct(
        F.col("column_name").alias("name"),
        F.col("data_type").alias("type"),
        (F.col("column_key") == "PRI").alias("is_primary"),
        F.nullif("column_comment", F.lit("")).alias("comment"),
        F.col("column_default").alias("default"),
        F.when(F.col("is_nullable") == "YES", True).alias("nullable"),
    )
    column_with_position = F.when(
        F.col("ordinal_position").isNotNull(),
        F.struct("ordinal_position", column.alias("column")),
    )
    tables = (
        selected_tables.join(source_columns, _SOURCE_KEY, "left")
        .groupBy("table_name", *_SOURCE_KEY)
        .agg(
            F.sort_array(F.collect_list(column_with_position))["column"].alias(
                "columns"
            )
        )
    )
    source = F.struct(
        F.lit(source_type).alias("type"),
        F.col("source_db").alias("db"),
        F.col("source_table").alias("table"),
    )
    record = F.to_json(
        F.struct(source.alias("source"), "columns"), {"ignoreNullFields": "true"}
    )
    return tables.select(
        "table_name",
        filed_under(F.lit("source_db")).alias("path"),
        record.alias("record"),
    )


def schema_drift(catalog: DataFrame, info_columns: DataFrame) -> DataFrame:
    """Detect source schema drift from the catalog: dropped tables, added or dropped columns, and type changes.

    Only databases present in ``info_columns`` are checked. Types are compared by their leading
    letters, so length changes are ignored.
    """
    source_columns = _rename_source_columns(info_columns)
    source_tables = source_columns.select(*_SOURCE_KEY).distinct()
    tables_to_check = materialize(
        catalog.select(
            "table_name",
            *_SOURCE_KEY,
            F.arrays_zip("columns.name", "columns.type").alias("columns")
        )
        .filter("source_table IS NOT NULL")
        .join(source_tables.select("source_db").distinct(), "source_db", "left_semi")
        .join(source_tables.withColumn("on_server", F.lit(True)), _SOURCE_KEY, "left")
    )
    matched_tables = tables_to_check.filter("on_server")
    catalog_columns = matched_tables.select(
        "table_name", F.posexplode("columns")
    ).selectExpr(
        "table_name", "col.name AS column_name", "struct(pos, col.type) AS described"
    )
    server_columns = source_columns.join(
        matched_tables.select("table_name", *_SOURCE_KEY), _SOURCE_KEY
    ).selectExpr(
        "table_name",
        "column_name",
        "struct(ordinal_position AS pos, data_type AS type) AS served",
    )

    def extract_base_type(struct_col: str) -> Column:
        return F.lower(F.regexp_extract(F.col(struct_col).type, "^[A-Za-z]*", 0))

    change = (
        F.when(F.col("described").isNull(), "column_added")
        .when(F.col("served").isNull(), "column_dropped")
        .when(
            extract_base_type("described") != extract_base_type("served"),
            "type_changed",
        )
    )
    column_changes = (
        catalog_columns.unionByName(server_columns, allowMissingColumns=True)
        .filter("column_name != ''")
        .groupBy("table_name", "column_name")
        .agg(F.min("described").alias("described"), F.min("served").alias("served"))
        .withColumn("change", change)
        .filter("change IS NOT NULL")
        .selectExpr(
            "table_name",
            "column_name",
            "change",
            "described.type AS catalog_type",
            "served.type AS server_type",
        )
    )
    dropped_tables = tables_to_check.filter("on_server IS NULL").selectExpr(
        "table_name", "'' AS column_name", "'table_dropped' AS change"
    )
    return column_changes.unionByName(dropped_tables, allowMissingColumns=True)


def landing_plan(files: DataFrame) -> DataFrame:
    """Return the landing status, columns to extract and sort key for each source table in the catalog."""
    landed_tables = read_catalog(files, LANDED_FOLDER).select(
        "table_name", remove_empty_strings("columns.name").alias("landed")
    )
    column_names = remove_empty_strings("columns.name")
    missing_columns = F.filter(
        column_names, lambda name: ~F.array_contains("landed", name)
    )
    is_landed = F.col("landed").isNotNull()
    return (
        read_catalog(files, SOURCE_FOLDER)
        .join(landed_tables, "table_name", "left")
        .select(
            "table_name",
            F.when(is_landed, EXISTING).otherwise(NEW).alias("status"),
            F.col("declared_db").alias("source_db"),
            F.col("declared_table").alias("source_table"),
            F.array_join(column_names, ",").alias("column_list"),
            order_key().alias("order_key"),
            F.when(is_landed, F.array_join(missing_columns, ",")).alias(
                "missing_columns"
            ),
        )
    )
