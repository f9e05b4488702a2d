"""Read metadata files into a catalog with one record per table."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.conventions import (
    DEFAULT_GROUP_ID,
    SOURCE_TO_STANDARD_TYPE,
    BASE_TYPE_PATTERN,
    UNKNOWN_LAYER,
)
from tierhouse.functions.general import (
    deduplicate_by_key,
    size_or_zero,
    look_up,
    evaluate_once,
    or_default,
    prevent_inlining,
)
from tierhouse.functions.json_text import is_object, parse_document
from tierhouse.functions.text import is_blank, remove_empty_strings
from tierhouse.runtime import materialize
from tierhouse.sources.workspace import LANDED_FOLDER, METADATA_FOLDER, SOURCE_FOLDER

log = logging.getLogger(__name__)

# Shared schema for both record formats: descriptive, and harvested (with `source` and `is_primary`).
RECORD_FIELDS = {
    "layer": "string",
    "source_db": "string",
    "source_table": "string",
    "logic_summary": "string",
    "description": "string",
    "group": "string",
    "base_table": "string",
    "source": "struct<type: string, db: string, `table`: string>",
    "columns": """array<struct<
        name: string, type: string, comment: string, `default`: string,
        nullable: boolean, primary_key: boolean, is_primary: boolean>>""",
    "relations": "array<struct<target: string, `on`: string, cardinality: string>>",
    "joins": "array<struct<`table`: string, `on`: string, type: string>>",
}
DEFAULT_COLUMN_TYPE = "String"
DEFAULT_CARDINALITY = "1:n"
CODE_LIST_PATTERN = r"\{([^}]*)\}"
NOT_AN_OBJECT = "the file is not one complete JSON object"


def json_files(files: DataFrame, folder: str) -> DataFrame:
    """Return the ``.json`` files under a workspace folder, including its subfolders."""
    return files.filter(
        F.col("path").startswith(folder) & F.col("path").endswith(".json")
    )


def _parse_entries(content: Column) -> Column:
    """Parse a file into ``(key, value)`` pairs of table name and JSON record string, or null if invalid.

    A valid file is a strict JSON object whose values are all objects.
    """
    # When values are parsed as text, a string starting with a brace looks like an object. Only files
    # that may contain such a string are parsed a second time to distinguish the two.
    is_ambiguous = content.contains('"{') | content.contains('"\\u007')
    passes_type_check = (
        ~is_ambiguous | parse_document(content, "map<string, struct<>>").isNotNull()
    )

    def validate_and_deduplicate(entries: Column) -> Column:
        all_objects = F.forall(entries.value, lambda record: record.startswith("{"))
        entries_if_unique = F.when(
            F.array_distinct(entries.key) == entries.key, entries
        )
        last_per_key = deduplicate_by_key(F.reverse(entries), lambda entry: entry.key)
        return F.when(
            all_objects & passes_type_check, entries_if_unique.otherwise(last_per_key)
        )

    return evaluate_once(
        F.map_entries(parse_document(content, "map<string, string>")),
        validate_and_deduplicate,
    )


def _describe_parse_error(content: Column) -> Column:
    return (
        F.when(is_blank(content), "the file is empty")
        .when(is_object(content), "a table's record is not a JSON object")
        .otherwise(NOT_AN_OBJECT)
    )


def file_records(files: DataFrame, folder: str = METADATA_FOLDER) -> DataFrame:
    """Explode valid files into one row per record, replacing ``content`` with ``table_name`` and ``record``."""
    passthrough_cols = [name for name in files.columns if name != "content"]
    return json_files(files, folder).select(
        *passthrough_cols,
        F.inline(_parse_entries(F.col("content"))).alias("table_name", "record"),
    )


def find_invalid_files(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``(path, problem, *passthrough_cols)`` for each metadata file that cannot be loaded."""
    content = F.col("content")
    invalid_files = json_files(files, METADATA_FOLDER).filter(
        _parse_entries(content).isNull()
    )
    return invalid_files.select(
        "path", _describe_parse_error(content).alias("problem"), *passthrough_cols
    )


def log_problems(problems: DataFrame) -> None:
    """Log a warning with the path of each skipped file. Rows are fetched to the driver one partition at a time."""
    if log.isEnabledFor(logging.WARNING):
        for path, problem in problems.select("path", "problem").toLocalIterator():
            log.warning("skipping %s: %s", path, problem)


def read_catalog(
    files: DataFrame, folder: str = METADATA_FOLDER, with_columns: bool = True
) -> DataFrame:
    """Return one row per table, taking its entire record from the valid file whose path sorts last.

    The result has the fields from ``with_record_fields``, the selected ``path`` and ``record``, and
    three aggregates over all files that define the table: ``file_count``, and whether any describes
    it as a source (``is_source``) or as landed (``is_landed``). Invalid files are skipped.
    """
    return _build_catalog(file_records(files, folder), with_columns)


def read_catalog_and_problems(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the results of ``read_catalog`` and ``find_invalid_files``, parsing each file only once."""
    content = F.col("content")
    parsed = json_files(files, METADATA_FOLDER).select(
        "path", "content", prevent_inlining(_parse_entries(content)).alias("entries")
    )
    problem = F.when(F.col("entries").isNull(), _describe_parse_error(content)).alias(
        "problem"
    )
    parsed = materialize(parsed.select("path", "entries", problem))
    records = parsed.select("path", F.inline("entries").alias("table_name", "record"))
    return _build_catalog(records, with_columns=True), parsed.filter(
        "problem IS NOT NULL"
    ).drop("entries")


def _build_catalog(records: DataFrame, with_columns: bool) -> DataFrame:
    path = F.col("path")
    aggregates = {
        "file_count": F.count("*"),
        "is_source": F.bool_or(path.startswith(SOURCE_FOLDER)),
        "is_landed": F.bool_or(path.startswith(LANDED_FOLDER)),
    }
    last_record = F.max(F.struct("path", "record")).alias("winner")
    tables = records.groupBy("table_name").agg(
        last_record, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return with_record_fields(
        tables.select("table_name", "winner.path", "winner.record", *aggregates),
        with_columns,
    )


def with_record_fields(records: DataFrame, with_columns: bool = True) -> DataFrame:
    """Add the fields of each JSON ``record`` as columns, normalized across both record formats.

    ``layer``, ``source_db`` and ``source_table`` have fallbacks; the ``declared_`` columns hold their
    raw values. ``group_id`` is the part of ``group`` after its last dash, and ``reads`` lists the
    distinct base and joined tables. Column lists make up most of a record, so jobs that don't
    need them can skip most of the parsing with ``with_columns=False``.
    """
    fields = {
        name: data_type
        for name, data_type in RECORD_FIELDS.items()
        if with_columns or name != "columns"
    }
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
    aliases = {
        "layer": "declared_layer",
        "source_db": "declared_db",
        "source_table": "declared_table",
    }
    # Use a generator so each record is parsed once, however many downstream filters reference its fields.
    parsed = records.select("*", F.inline(F.array(F.from_json("record", schema))))
    return parsed.selectExpr(
        *records.columns,
        *(f"`{name}` AS `{aliases.get(name, name)}`" for name in fields),
        f"coalesce(layer, '{UNKNOWN_LAYER}') AS layer",
        "coalesce(source_db, source.db) AS source_db",
        "coalesce(source_table, source.`table`) AS source_table",
        f"coalesce(nullif(substring_index(`group`, '-', -1), ''), '{DEFAULT_GROUP_ID}') AS group_id",
        "array_except(concat(array(base_table), coalesce(joins.`table`, array())), array('', NULL)) AS reads",
    )


def file_report(files: DataFrame) -> DataFrame:
    """Report each metadata file as ``loaded``, ``bad`` or ``ignored``, with its total and retained record counts."""
    content = F.col("content")
    is_json = F.col("path").endswith(".json")
    parsed = files.filter(F.col("path").startswith(METADATA_FOLDER)).withColumn(
        "names", F.when(is_json, _parse_entries(content)["key"])
    )
    status = (
        F.when(~is_json, "ignored")
        .when(F.col("names").isNull(), "bad")
        .otherwise("loaded")
    )
    problem = F.when(status == "bad", _describe_parse_error(content))
    file_statuses = materialize(
        parsed.select("path", "names", status.alias("status"), problem.alias("problem"))
    )
    last_path_per_table = (
        file_statuses.select("path", F.explode("names").alias("name"))
        .groupBy("name")
        .agg(F.max("path").alias("path"))
    )
    return file_statuses.join(
        last_path_per_table.groupBy("path").count(), "path", "left"
    ).select(
        "path",
        "status",
        size_or_zero("names").alias("table_count"),
        or_default("count", 0).cast("int").alias("winning_count"),
        "problem",
    )


def list_columns(catalog: DataFrame) -> DataFrame:
    """Return one row per table column with its standard type, normalized across both record formats."""
    entries = catalog.select("table_name", "source", F.posexplode("columns"))
    source_type = or_default("col.type", DEFAULT_COLUMN_TYPE)
    return entries.select(
        "table_name",
        (F.col("pos") + 1).alias("position"),
        or_default("col.name").alias("column_name"),
        source_type.alias("source_type"),
        warehouse_type(source_type).alias("warehouse_type"),
        or_default("col.comment").alias("column_comment"),
        F.col("col.default").alias("column_default"),
        # Harvested records (those with a source) omit the nullable flag when it is false.
        F.coalesce("col.nullable", F.col("source").isNull()).alias("nullable"),
        F.coalesce("col.primary_key", "col.is_primary", F.lit(False)).alias(
            "primary_key"
        ),
    )


def key_columns() -> Column:
    """Return the names of a record's primary-key columns, for either record format."""
    return remove_empty_strings(
        F.expr("filter(columns, c -> c.primary_key OR c.is_primary).name")
    )


def order_key() -> Column:
    """Return a landed table's sort key: its comma-separated primary-key columns, or ``id`` if it declares none."""
    return or_default(F.nullif(F.array_join(key_columns(), ","), F.lit("")), "id")


def warehouse_type(source_type: Column) -> Column:
    """Map a source type such as ``varchar(64)`` to its standard type, or null if there is no mapping."""
    return look_up(
        F.upper(F.regexp_extract(source_type, BASE_TYPE_PATTERN, 0)),
        SOURCE_TO_STANDARD_TYPE,
    )


def parse_enum_codes(comment: Column) -> Column:
    """Parse ``(code, label)`` pairs from a comment like ``{0:open,1:closed}``, with ASCII or full-width separators."""

    def parse_pair(item: Column) -> Column:
        parts = F.split(item, "[:：]", 2)
        return F.struct(
            F.trim(F.get(parts, 0)).alias("code"),
            F.trim(F.get(parts, 1)).alias("label"),
        )

    items = F.split(F.regexp_extract(comment, CODE_LIST_PATTERN, 1), "[,，]")
    pairs = F.filter(
        F.transform(items, parse_pair),
        lambda entry: (entry.code != "") & (entry.label != ""),
    )
    return F.when(comment.contains("{"), pairs)


def enum_codes(catalog: DataFrame) -> DataFrame:
    """Extract enum codes and labels from column comments, keeping the first label for duplicate codes."""
    return (
        catalog.select("table_name", F.posexplode("columns"))
        .filter("col.name != ''")
        .select(
            "*",
            F.posexplode(parse_enum_codes(F.col("col.comment"))).alias("place", "pair"),
        )
        .groupBy("table_name", F.col("col.name").alias("column_name"), "pair.code")
        .agg(F.min_by("pair.label", F.struct("pos", "place")).alias("label"))
    )
