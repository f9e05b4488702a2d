"""Jobs that validate a workspace against the modelling rules."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.catalog import audits, script_columns, scripts
from tierhouse.plans.metadata.catalog import load_catalog, load_outline
from tierhouse.runtime import materialize
from tierhouse.sources.workspace import read_workspace

__all__ = [
    "broken_column_refs",
    "broken_relations",
    "comment_gaps",
    "convention_violations",
    "group_violations",
    "layering_violations",
    "script_layering_violations",
    "script_smells",
    "unknown_script_columns",
]


def layering_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find dependencies that violate the layering rules or reference a nonexistent table."""
    return audits.audit_layering(load_outline(spark, source_dir))


def group_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find wide tables that mix business groups, and groups with more than one wide table."""
    return audits.audit_groups(load_outline(spark, source_dir))


def convention_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find violations of the naming, leading-column, type and audit-column conventions."""
    return audits.audit_conventions(load_catalog(spark, source_dir))


def comment_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find tables with incomplete comment coverage."""
    return audits.audit_comments(load_catalog(spark, source_dir))


def broken_column_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find tables and columns referenced in join conditions but missing from the catalog."""
    catalog = materialize(
        load_catalog(spark, source_dir).select("table_name", "columns", "joins")
    )
    return audits.audit_column_refs(audits.column_refs(catalog), catalog)


def broken_relations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find relations with a missing target or no matching inverse relation."""
    return audits.audit_relations(load_catalog(spark, source_dir))


def script_layering_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statically detect load scripts that read a nonexistent table or skip a layer."""
    dependencies = scripts.table_lineage(
        scripts.read_scripts(read_workspace(spark, source_dir))
    )
    return audits.audit_script_layering(dependencies, load_outline(spark, source_dir))


def unknown_script_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find columns selected by a load script that don't exist in any of its input tables."""
    load_scripts = scripts.read_scripts(read_workspace(spark, source_dir), escapes=True)
    return script_columns.audit_script_columns(
        load_scripts, load_catalog(spark, source_dir)
    )


def script_smells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find load scripts with ``SELECT *``, a missing join condition or date filter, or non-ASCII identifiers."""
    return scripts.audit_scripts(
        scripts.read_scripts(read_workspace(spark, source_dir))
    )
