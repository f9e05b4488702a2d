"""Infer candidate keys, foreign keys and functional dependencies from table data.

Discovered keys are stored as a catalog, whose directory can serve as the workspace of any metadata or request job.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.catalog.declarations import describe_sources
from tierhouse.catalog.records import file_records, read_catalog
from tierhouse.catalog.store import store_catalog
from tierhouse.conventions import Day, as_date
from tierhouse.discovery.dependencies import MAX_DETERMINANT_COLUMNS, find_dependencies
from tierhouse.discovery.grain import measure_grains
from tierhouse.discovery.keys import MAX_KEY_COLUMNS, find_keys
from tierhouse.discovery.lookups import MIN_CONTAINMENT, find_lookups
from tierhouse.discovery.references import (
    TOLERANCE,
    chosen_references,
    join_referenced_columns,
    get_join_depths,
    rank_lookups,
)
from tierhouse.functions.text import landed_name_of
from tierhouse.operators.joins import skew_aware_join
from tierhouse.plans.models.order_reports import ORDER_WIDE, publish_order_wide
from tierhouse.sources.declared import Relation, SourceTable
from tierhouse.sources.folder import Folder
from tierhouse.sources.purchasing import (
    DATABASE,
    FULL_COPY_DATE,
    ORDER_EXTRACTS,
    SHIPMENT_LINES,
    TABLES,
)
from tierhouse.sources.warehouse import Warehouse
from tierhouse.sources.workspace import PURCHASING_FILES

__all__ = [
    "audit_measure_grain",
    "discover_dependencies",
    "discover_lookups",
    "discover_references",
    "discover_table_keys",
    "resolve_discovered_names",
]

log = logging.getLogger(__name__)

BUSINESS_TABLES = TABLES | {ORDER_EXTRACTS.name: ORDER_EXTRACTS}
KEY_CATALOG = "meta_discovered_keys"
LOOKUP_CATALOG = "meta_discovered_lookups"
REFERENCE_CATALOG = "meta_discovered_references"


def discover_table_keys(
    spark: SparkSession,
    source_dir: str,
    tables: Sequence[str] = tuple(BUSINESS_TABLES),
    location: str | None = None,
    max_columns: int = MAX_KEY_COLUMNS,
    database: str = DATABASE,
) -> DataFrame:
    """Find each table's candidate keys (minimal unique column sets) and select one as the primary key.

    Writes one record per table to the ``meta_discovered_keys`` catalog, with the primary key columns flagged.
    """
    sources = _resolve_source_tables(spark, source_dir, tables)
    keys = find_keys(
        {table.name: table.read(spark, source_dir) for table in sources}, max_columns
    )
    primary_keys = dict.fromkeys(tables, ()) | dict(
        keys.filter("chosen").select("table_name", "columns").collect()
    )
    files = describe_sources(
        spark, database, sources, relations=[], primary_keys=primary_keys
    )
    store_catalog(Warehouse(spark, location), file_records(files), KEY_CATALOG)
    return keys.selectExpr(
        "table_name",
        "array_join(columns, ',') AS key_columns",
        "size(columns) AS column_count",
        "has_nulls",
        "chosen",
    )


def discover_lookups(
    spark: SparkSession,
    source_dir: str,
    tables: Sequence[str] = tuple(BUSINESS_TABLES),
    location: str | None = None,
    min_containment: float = MIN_CONTAINMENT,
    database: str = DATABASE,
) -> DataFrame:
    """Find foreign key candidates and return them with their observed and declared cardinalities.

    Writes one record per table to the ``meta_discovered_lookups`` catalog, listing each relation on both tables.
    """
    sources = _resolve_source_tables(spark, source_dir, tables)
    lookups = find_lookups(
        {table.name: table.read(spark, source_dir) for table in sources},
        min_containment,
    )
    relations = lookups.select(
        "child_table", "child_column", "cardinality", "parent_table", "parent_column"
    )
    files = describe_sources(
        spark,
        database,
        sources,
        [Relation(*row) for row in sorted(relations.collect())],
    )
    store_catalog(Warehouse(spark, location), file_records(files), LOOKUP_CATALOG)

    child, parent = (
        landed_name_of(F.lit(database), F.col(f"{side}_table"))
        for side in ("child", "parent")
    )
    join_condition = F.format_string(
        "%s.%s = %s.%s", child, "child_column", parent, "parent_column"
    )
    discovered = lookups.withColumns({"table_name": child, "on": join_condition})
    has_metadata = Folder(spark, source_dir).exists(f"{PURCHASING_FILES.name}.parquet")
    declared = _get_declared_cardinalities(
        PURCHASING_FILES.read(spark, source_dir) if has_metadata else files.limit(0)
    )
    return skew_aware_join(
        discovered, declared, ["table_name", "on"], row_key="on"
    ).drop("table_name", "on")


def discover_references(
    spark: SparkSession,
    source_dir: str,
    tables: Sequence[str] = tuple(BUSINESS_TABLES),
    location: str | None = None,
    min_containment: float = MIN_CONTAINMENT,
    tolerance: float = TOLERANCE,
    database: str = DATABASE,
) -> DataFrame:
    """Rank the keys that contain each column's values and select the one it most likely references.

    Writes one record per table to the ``meta_discovered_references`` catalog, with only the selected relations.
    """
    sources = _resolve_source_tables(spark, source_dir, tables)
    source_dfs = {table.name: table.read(spark, source_dir) for table in sources}
    ranked = rank_lookups(
        source_dfs, find_lookups(source_dfs, min_containment), tolerance
    )
    files = describe_sources(spark, database, sources, chosen_references(ranked))
    store_catalog(Warehouse(spark, location), file_records(files), REFERENCE_CATALOG)
    return ranked


def resolve_discovered_names(
    spark: SparkSession,
    source_dir: str,
    base: str = SHIPMENT_LINES.name,
    fields: Sequence[str] = (
        "platform_user.name",
        "mall_product.product_name",
        "po_order.code",
        "shipments.code",
    ),
    tables: Sequence[str] = tuple(TABLES),
    min_containment: float = MIN_CONTAINMENT,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Enrich every row of the base table with fields from other tables, joining on inferred foreign keys.

    A join path may pass through any of ``tables``: for example, a shipment line gets its order creator's
    name via the order line and the order. Fields with no join path are logged and skipped.
    """
    table_by_field = {field: field.partition(".")[0] for field in fields}
    sources = _resolve_source_tables(
        spark, source_dir, [base, *tables, *table_by_field.values()]
    )
    source_dfs = {table.name: table.read(spark, source_dir) for table in sources}
    references = chosen_references(
        rank_lookups(source_dfs, find_lookups(source_dfs, min_containment), tolerance)
    )
    join_depths = get_join_depths(references, base)
    if skipped := [
        field for field in fields if table_by_field[field] not in join_depths
    ]:
        log.warning("no reference leads from %s to %s", base, ", ".join(skipped))
    return join_referenced_columns(
        source_dfs,
        references,
        base,
        [field for field in fields if field not in skipped],
    )


def discover_dependencies(
    spark: SparkSession,
    source_dir: str,
    tables: Sequence[str] = tuple(BUSINESS_TABLES),
    max_columns: int = MAX_DETERMINANT_COLUMNS,
) -> DataFrame:
    """Find functional dependencies on non-key columns, such as attributes constant across an order's versions.

    A higher ``shared_values`` count means the dependency is less likely to be coincidental.
    """
    sources = {
        table.name: table.read(spark, source_dir)
        for table in _resolve_source_tables(spark, source_dir, tables)
    }
    return find_dependencies(sources, max_columns).selectExpr(
        "table_name",
        "array_join(determinant, ',') AS determinant_columns",
        "size(determinant) AS column_count",
        "dependent AS dependent_column",
        "shared_values",
    )


def audit_measure_grain(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    table: str = ORDER_WIDE.name,
    bizdate: Day = FULL_COPY_DATE,
) -> DataFrame:
    """Find measures duplicated by join fan-out in a wide table, and how much a naive sum would overstate them.

    Checks one date partition of any stored ``table``; for the order wide table, the partition is built if missing.
    Decimal columns are treated as measures, and other columns named ``id`` or ``..._id`` as candidate grains.
    """
    warehouse = Warehouse(spark, location)
    if table == ORDER_WIDE.name and not warehouse.is_loaded(table, as_date(bizdate)):
        publish_order_wide(warehouse, source_dir, bizdate)
    df = warehouse.scan_partition(table, bizdate)
    measure_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    id_columns = [
        name
        for name in df.columns
        if name.rpartition("_")[2] == "id" and name not in measure_columns
    ]
    return measure_grains(df, measure_columns, id_columns).select(
        F.lit(table).alias("table_name"), "*"
    )


def _resolve_source_tables(
    spark: SparkSession, source_dir: str, names: Sequence[str]
) -> list[SourceTable]:
    return [
        BUSINESS_TABLES.get(name) or SourceTable.inferred(spark, source_dir, name)
        for name in dict.fromkeys(names)
    ]


def _get_declared_cardinalities(files: DataFrame) -> DataFrame:
    relations = read_catalog(files, with_columns=False).select(
        "table_name", F.posexplode("relations")
    )
    first_cardinality = F.min_by("col.cardinality", "pos").alias("declared_cardinality")
    return relations.groupBy("table_name", "col.on").agg(first_cardinality)
