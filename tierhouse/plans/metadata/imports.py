"""Jobs that import catalog records from ER diagrams, column listings and load scripts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.catalog import er_diagrams, harvest, script_columns, scripts
from tierhouse.catalog.records import read_catalog
from tierhouse.catalog.store import store_catalog, store_problems, write_catalog
from tierhouse.functions.text import remove_empty_strings
from tierhouse.runtime import materialize, run_concurrently
from tierhouse.sources.model import Model
from tierhouse.sources.purchasing import ORDER_GROUP
from tierhouse.sources.warehouse import Warehouse
from tierhouse.sources.workspace import COLUMN_LISTING, read_workspace

__all__ = [
    "catalog_write_back",
    "er_import_relations",
    "er_import_tables",
    "harvest_source_catalog",
    "script_output_columns",
]

ER_CATALOG = "meta_er_catalog"
ER_SKIPPED = "meta_er_skipped"
HARVESTED_CATALOG = "meta_harvested_catalog"
HARVEST_SKIPPED = "meta_harvest_skipped"
SCRIPT_CATALOG = "meta_script_catalog"

ER_RELATIONS = Model(
    "meta_er_relation",
    "从ER图导入的表关系",
    {
        "path": "导出文件",
        "edge_no": "连线序号",
        "direction": "方向",
        "table_name": "表名",
        "target_table": "关联表名",
        "join_on": "关联条件",
        "cardinality": "基数",
    },
    partition_by=None,
    order_by=["table_name"],
)


def _explode_columns(catalog: DataFrame) -> DataFrame:
    """Explode to one row per column with a 1-based position; tables without columns get one row at position 0."""
    return catalog.select("*", F.posexplode_outer("columns")).withColumn(
        "position", F.expr("coalesce(pos + 1, 0)")
    )


def er_import_tables(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    group: str = ORDER_GROUP,
) -> DataFrame:
    """Write a catalog record for each table in the ER exports and return the stored columns."""
    warehouse = Warehouse(spark, location)
    exports = er_diagrams.read_exports(read_workspace(spark, source_dir))
    write_records = partial(
        store_catalog,
        warehouse,
        er_diagrams.import_er_tables(exports, group),
        ER_CATALOG,
    )
    write_problems = partial(
        store_problems, warehouse, er_diagrams.find_invalid_exports(exports), ER_SKIPPED
    )
    catalog, _ = run_concurrently(spark, [write_records, write_problems])
    return _explode_columns(catalog).selectExpr(
        "table_name",
        "position",
        "layer",
        "source_db",
        "source_table",
        "logic_summary",
        "`group` AS group_tag",
        "col.name AS column_name",
        "col.type AS column_type",
        "col.comment AS column_comment",
        "col.nullable",
        "col.primary_key",
    )


def er_import_relations(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Write each edge in the ER exports as a join relation in both directions."""
    warehouse = Warehouse(spark, location)
    exports = er_diagrams.read_exports(read_workspace(spark, source_dir))
    write_relations = partial(
        warehouse.replace, ER_RELATIONS, er_diagrams.import_er_relations(exports)
    )
    write_problems = partial(
        store_problems, warehouse, er_diagrams.find_invalid_exports(exports), ER_SKIPPED
    )
    run_concurrently(spark, [write_relations, write_problems])
    return warehouse.read(ER_RELATIONS.name)


def harvest_source_catalog(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Write a catalog record for each configured table in the source column listing and return the stored columns."""
    warehouse = Warehouse(spark, location)
    files = read_workspace(spark, source_dir)
    listing = COLUMN_LISTING.read(spark, source_dir)
    harvested = harvest.harvest_catalog(listing, harvest.read_selection(files))
    write_records = partial(store_catalog, warehouse, harvested, HARVESTED_CATALOG)
    write_problems = partial(
        store_problems,
        warehouse,
        harvest.find_invalid_selections(files, listing),
        HARVEST_SKIPPED,
    )
    catalog, _ = run_concurrently(spark, [write_records, write_problems])
    return _explode_columns(catalog).selectExpr(
        "table_name",
        "position",
        "source_db",
        "source_table",
        "col.name AS column_name",
        "col.type AS column_type",
        "col.`default` AS column_default",
        "col.comment AS column_comment",
        "col.is_primary",
        "if(position > 0, coalesce(col.nullable, false), NULL) AS nullable",
    )


def script_output_columns(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Return each load script's output columns and store them in a catalog record for each target table."""
    files = read_workspace(spark, source_dir)
    load_scripts = scripts.read_scripts(files, escapes=True)
    output_columns = materialize(
        script_columns.output_columns(load_scripts, read_catalog(files))
    )
    records = scripts.script_records(
        scripts.script_tables(load_scripts), output_columns
    )
    store_catalog(Warehouse(spark, location), records, SCRIPT_CATALOG)
    return output_columns


def catalog_write_back(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Merge load script lineage and columns into the catalog, write it, and return each table's merge outcome."""
    files = read_workspace(spark, source_dir)
    output_columns = script_columns.output_columns(
        scripts.read_scripts(files, escapes=True), read_catalog(files)
    )
    tables_with_lineage = scripts.script_tables(scripts.read_scripts(files)).filter(
        "size(reads) > 0"
    )
    updates = scripts.script_records(tables_with_lineage, output_columns)
    return write_catalog(Warehouse(spark, location), files, updates).select(
        "table_name",
        "origin",
        F.col("declared_layer").alias("layer"),
        "base_table",
        F.array_join(
            F.sort_array(F.array_distinct(remove_empty_strings("joins.table"))), ","
        ).alias("joined_tables"),
    )
