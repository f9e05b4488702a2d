"""Jobs that analyse lineage and table relations in a workspace."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.catalog import column_lineage, lineage, scripts
from tierhouse.catalog.records import read_catalog
from tierhouse.plans.metadata.catalog import (
    catalog_schema_drift,
    load_catalog,
    load_outline,
)
from tierhouse.runtime import temporary_stages
from tierhouse.sources.workspace import read_workspace

__all__ = [
    "field_origin_trace",
    "lineage_build_order",
    "lineage_column_impact",
    "lineage_column_sources",
    "lineage_cycle_cuts",
    "lineage_cycles",
    "lineage_drift_impact",
    "lineage_impact",
    "lineage_upstream_closure",
    "model_source_scope",
    "relation_clusters",
    "relation_join_reach",
    "script_lineage",
]


def script_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the target table and input tables of each load script."""
    return scripts.table_lineage(
        scripts.read_scripts(read_workspace(spark, source_dir))
    )


def lineage_upstream_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each table's direct and transitive upstream dependencies."""
    return lineage.upstream_closure(load_outline(spark, source_dir))


def lineage_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the downstream models and reports that a change to each table would affect."""
    return lineage.change_impact(load_outline(spark, source_dir))


def lineage_column_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the direct source columns of each model column."""
    with temporary_stages() as materialize_result:
        return materialize_result(_load_column_lineage(spark, source_dir).sources)


def lineage_column_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the downstream model and report columns that a change to each column would affect."""
    with temporary_stages() as materialize_result:
        return materialize_result(
            column_lineage.column_impact(_load_column_lineage(spark, source_dir))
        )


def lineage_drift_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find model and report columns whose upstream column was dropped or changed type on the source server."""
    with temporary_stages() as materialize_result:
        drift = catalog_schema_drift(spark, source_dir)
        return materialize_result(
            column_lineage.find_drift_affected_columns(
                _load_column_lineage(spark, source_dir), drift
            )
        )


def lineage_build_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the topological levels for rebuilding tables and any cycles that block the build."""
    return lineage.build_order(load_outline(spark, source_dir))


def lineage_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collapse each dependency cycle into a named component and return the build levels of all components."""
    return lineage.cycle_units(load_outline(spark, source_dir))


def lineage_cycle_cuts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find dependencies to remove to break all cycles, preferring joins and reads that violate layer order."""
    return lineage.cycle_cuts(load_outline(spark, source_dir))


def field_origin_trace(
    spark: SparkSession, source_dir: str, field: str = "creator"
) -> DataFrame:
    """Find the nearest table in each report's lineage that contains ``field``."""
    return lineage.trace_field(load_catalog(spark, source_dir), field)


def relation_join_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each table, find the tables in its group that it can join without fan-out."""
    return lineage.join_reach(load_outline(spark, source_dir))


def relation_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the connected components of the declared relation graph as candidate business groups."""
    return lineage.related_clusters(load_outline(spark, source_dir))


def model_source_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the source tables and columns that each wide-table model is allowed to read."""
    return lineage.scope_sources(load_catalog(spark, source_dir))


def _load_column_lineage(
    spark: SparkSession, source_dir: str
) -> column_lineage.ColumnLineage:
    files = read_workspace(spark, source_dir)
    return column_lineage.trace_columns(
        read_catalog(files), scripts.read_scripts(files, escapes=True)
    )
