"""Import tables and relations from the JSON exports of an ER-diagram tool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.catalog.records import DEFAULT_CARDINALITY, NOT_AN_OBJECT, json_files
from tierhouse.catalog.store import filed_under
from tierhouse.conventions import LANDED_LAYER
from tierhouse.functions.general import size_or_zero, or_default, prevent_inlining
from tierhouse.functions.json_text import parse_object
from tierhouse.functions.text import landed_name_of, reversed_cardinality
from tierhouse.operators.unions import latest_per_key
from tierhouse.sources.workspace import EXPORT_FOLDER

EXPORT_SCHEMA = """
    data struct<dbName: string, umlContent: struct<
        tables: array<struct<tableName: string, comment: string, fields: array<struct<
            name: string, type: string, comment: string, nullable: boolean, primaryKey: boolean>>>>,
        edges: array<struct<
            source: struct<port: string>, target: struct<port: string>, label: struct<text: string>>>>>
"""


def read_exports(files: DataFrame) -> DataFrame:
    """Return ``(path, db, tables, edges, problem)`` per export; ``problem`` is null for valid exports."""
    documents = json_files(files, EXPORT_FOLDER).select(
        "path",
        prevent_inlining(parse_object(F.col("content"), EXPORT_SCHEMA)).alias(
            "document"
        ),
    )
    database = F.col("document.data.dbName")
    content = F.col("document.data.umlContent")
    problem = (
        F.when(F.col("document").isNull(), NOT_AN_OBJECT)
        .when(or_default(database) == "", "the export names no database")
        .when(size_or_zero(content.tables) == 0, "the export lists no table")
    )
    return documents.select(
        "path",
        database.alias("db"),
        content.tables.alias("tables"),
        content.edges.alias("edges"),
        problem.alias("problem"),
    )


def find_invalid_exports(exports: DataFrame) -> DataFrame:
    """Return ``(path, problem)`` for each export that cannot be imported."""
    return exports.filter("problem IS NOT NULL").select("path", "problem")


def import_er_relations(exports: DataFrame) -> DataFrame:
    """Convert each edge to join relations for its source (``forward``) and target (``reverse``) tables.

    An endpoint gets a relation only if its table is in the export. Edges with a malformed port are skipped.
    """

    def parse_endpoint(port: Column) -> Column:
        """Parse a ``database-table-field`` port. Only the table name may contain dashes."""
        port_db, table, field = (
            F.regexp_extract(port, r"(?s)\A([^-]+)-(.+)-([^-]+)\z", idx)
            for idx in (1, 2, 3)
        )
        in_export = or_default(F.array_contains("names", table), False)
        # Ports often have a stale database name, so use the export's database for the tables it contains.
        name = landed_name_of(F.when(in_export, F.col("db")).otherwise(port_db), table)
        return F.when(
            table != "",
            F.struct(
                name.alias("name"), field.alias("field"), in_export.alias("listed")
            ),
        )

    def parse_edge(edge: Column) -> Column:
        cardinality = or_default(
            F.replace(edge.label.text, F.lit(" ")), DEFAULT_CARDINALITY
        )
        return F.struct(
            parse_endpoint(edge.source.port).alias("source"),
            parse_endpoint(edge.target.port).alias("target"),
            cardinality.alias("cardinality"),
        )

    def build_relation(
        direction: str, left: Column, right: Column, cardinality: Column
    ) -> Column:
        join_on = F.format_string(
            "%s.%s = %s.%s", left["name"], left.field, right["name"], right.field
        )
        return F.struct(
            left.listed.alias("listed"),
            F.lit(direction).alias("direction"),
            left["name"].alias("table_name"),
            right["name"].alias("target_table"),
            join_on.alias("join_on"),
            cardinality.alias("cardinality"),
        )

    edges = (
        exports.filter("problem IS NULL")
        .withColumn("names", F.col("tables.tableName"))
        .select("path", F.posexplode(F.transform("edges", parse_edge)))
        .filter("col.source IS NOT NULL AND col.target IS NOT NULL")
    )
    source = F.col("col.source")
    target = F.col("col.target")
    cardinality = F.col("col.cardinality")
    relations = F.array(
        build_relation("forward", source, target, cardinality),
        build_relation("reverse", target, source, reversed_cardinality(cardinality)),
    )
    return (
        edges.select("path", (F.col("pos") + 1).alias("edge_no"), F.inline(relations))
        .filter("listed")
        .drop("listed")
    )


def import_er_tables(
    exports: DataFrame, default_group: str, db_groups: DataFrame | None = None
) -> DataFrame:
    """Return ``(table_name, path, record)`` per exported table, including its columns and relations.

    Tables are deduplicated by name without merging, keeping the last entry in the export whose path sorts last.
    Each table gets ``default_group`` unless its database is in ``db_groups``, a ``(db, group_tag)`` lookup table.
    """
    entries = (
        exports.filter("problem IS NULL")
        .select("path", "db", F.posexplode("tables").alias("pos", "entry"))
        .filter("entry.tableName IS NOT NULL")
        .withColumn("table_name", landed_name_of(F.col("db"), F.col("entry.tableName")))
    )
    deduplicated = latest_per_key(entries, ["table_name"], ["path", "pos"])
    tagged = (
        deduplicated.withColumn("group_tag", F.lit(default_group))
        if db_groups is None
        else deduplicated.join(db_groups, "db", "left")
    )

    # A table's relations come from a single export, so the collected list is bounded by that document's size.
    relation = F.struct(
        F.col("target_table").alias("target"),
        F.col("join_on").alias("on"),
        "cardinality",
    )
    sorted_edges = F.array_sort(
        F.collect_list(F.struct("edge_no", "direction", relation.alias("relation")))
    )
    relations = (
        import_er_relations(exports)
        .groupBy("path", "table_name")
        .agg(sorted_edges["relation"].alias("relations"))
    )

    def build_column_metadata(field: Column) -> Column:
        return F.struct(
            field["name"].alias("name"),
            field.type.alias("type"),
            or_default(field.comment).alias("comment"),
            or_default(field.nullable, True).alias("nullable"),
            or_default(field.primaryKey, False).alias("primary_key"),
        )

    record = F.struct(
        F.lit(LANDED_LAYER).alias("layer"),
        F.col("db").alias("source_db"),
        F.col("entry.tableName").alias("source_table"),
        or_default("entry.comment").alias("logic_summary"),
        or_default("entry.comment").alias("description"),
        or_default("group_tag", default_group).alias("group"),
        F.coalesce(F.transform("entry.fields", build_column_metadata), F.array()).alias(
            "columns"
        ),
        F.coalesce("relations", F.array()).alias("relations"),
    )
    return tagged.join(relations, ["path", "table_name"], "left").select(
        "table_name",
        filed_under(F.lit("source_db")).alias("path"),
        F.to_json(record).alias("record"),
    )
