"""Jobs that read and describe a workspace's catalog.

``source_dir`` may contain the workspace as a ``meta_file`` table or a directory tree, or be a stored catalog.
"""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.catalog import harvest, records, rendering, statements
from tierhouse.catalog.store import store_problems
from tierhouse.functions.general import size_or_zero
from tierhouse.sources.warehouse import Warehouse
from tierhouse.sources.workspace import COLUMN_LISTING, read_workspace

__all__ = [
    "catalog_columns",
    "catalog_create_statements",
    "catalog_dictionary",
    "catalog_digest",
    "catalog_enum_codes",
    "catalog_file_report",
    "catalog_read",
    "catalog_schema_drift",
    "catalog_search_text",
    "ods_landing_plan",
]

SKIPPED_FILES = "meta_catalog_skipped"


def load_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a workspace's catalog."""
    return records.read_catalog(read_workspace(spark, source_dir))


def load_outline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a workspace's catalog without column metadata."""
    return records.read_catalog(read_workspace(spark, source_dir), with_columns=False)


def catalog_read(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Return a summary of each table's catalog record.

    Files that cannot be loaded are skipped, logged, and recorded in the ``meta_catalog_skipped`` table.
    """
    catalog, problems = records.read_catalog_and_problems(
        read_workspace(spark, source_dir)
    )
    records.log_problems(
        store_problems(
            Warehouse(spark, location), problems.hint("rebalance"), SKIPPED_FILES
        )
    )
    return catalog.select(
        "table_name",
        "path",
        "layer",
        "source_db",
        "source_table",
        "group_id",
        rendering.summary().alias("logic_summary"),
        "base_table",
        size_or_zero("columns").alias("column_count"),
        size_or_zero("relations").alias("relation_count"),
        size_or_zero("joins").alias("join_count"),
        "file_count",
    )


def catalog_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each metadata file's load status and number of active records."""
    return records.file_report(read_workspace(spark, source_dir))


def catalog_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every column of every table with its standard warehouse type."""
    return records.list_columns(load_catalog(spark, source_dir))


def catalog_enum_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract status codes and their labels from column comments."""
    return records.enum_codes(load_catalog(spark, source_dir))


def catalog_search_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Render the search index text for each table."""
    return rendering.render_search_text(load_catalog(spark, source_dir)).select(
        "table_name", "search_text"
    )


def catalog_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Render each table's data dictionary entry as Markdown."""
    return rendering.render_dictionary(load_catalog(spark, source_dir)).select(
        "table_name", "markdown"
    )


def catalog_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Render one line per table with its group, purpose and first ten columns."""
    return rendering.render_digest(load_catalog(spark, source_dir)).select(
        "table_name", "digest"
    )


def catalog_create_statements(
    spark: SparkSession, source_dir: str, database: str = "dw"
) -> DataFrame:
    """Generate Spark ``CREATE TABLE`` DDL for each catalog table, with standard types and full comments."""
    return statements.render_create_statements(
        load_catalog(spark, source_dir), database
    )


def catalog_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect source schema changes that aren't reflected in the catalog and would break a sync job."""
    return harvest.schema_drift(
        load_catalog(spark, source_dir), COLUMN_LISTING.read(spark, source_dir)
    )


def ods_landing_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which catalogued source tables still need to be ingested, with their columns and sort keys."""
    return harvest.landing_plan(read_workspace(spark, source_dir))
