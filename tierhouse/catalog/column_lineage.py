"""Column-level lineage and downstream impact analysis.

For a table with a load script, each output column derives from the names referenced in its expression.
For any other table, the columns in its catalog record are treated as same-name pass-throughs.
In both cases a name resolves to the first upstream table that has that column. Columns used only in
joins or filters are not traced, and ``*`` is not expanded.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.catalog.script_columns import output_inputs
from tierhouse.catalog.scripts import script_tables
from tierhouse.conventions import REPORT_LAYERS
from tierhouse.functions.text import remove_empty_strings
from tierhouse.operators.graph import nearest_seeds
from tierhouse.operators.joins import skew_aware_join
from tierhouse.operators.reach import count_dependents
from tierhouse.operators.unions import latest_per_key
from tierhouse.runtime import materialize, temporary_stages

_COLUMN_KEY = ["table_name", "column_name"]


class ColumnLineage(NamedTuple):
    """Materialized DataFrames of all ``columns`` and their direct ``sources``.

    Both have ``(table_name, column_name)``. ``columns`` adds ``layer``; ``sources`` adds
    ``(source_table, source_column)``.
    """

    columns: DataFrame
    sources: DataFrame

    def edges(self) -> DataFrame:
        """Return ``(src, dst)`` edges from each column to each of its sources."""
        return self.sources.select(
            _column_node().alias("src"),
            _column_node("source_table", "source_column").alias("dst"),
        )


def trace_columns(catalog: DataFrame, scripts: DataFrame) -> ColumnLineage:
    """Build the lineage of every column in a catalog and its load scripts.

    If several scripts load one table, the one whose path sorts last is used. Scripts with no named output
    columns do not override the catalog record. Self-references are ignored and columns are deduplicated.
    """
    with temporary_stages() as retain:
        inputs = materialize(output_inputs(scripts))
        loads = latest_per_key(
            script_tables(scripts).join(inputs, "path", "left_semi"),
            ["table_name"],
            ["path"],
        )
        loads = materialize(loads)
        column_names = F.array_distinct(remove_empty_strings("columns.name")).alias(
            "names"
        )
        records = materialize(
            catalog.select("table_name", "layer", "reads", column_names)
        )

        layer = F.coalesce(
            "layer", F.upper(F.substring_index("table_name", "_", 1))
        ).alias("layer")
        script_cols = loads.join(
            records.select("table_name", "layer"), "table_name", "left"
        ).join(inputs, "path")
        passthrough_cols = records.join(loads, "table_name", "left_anti").withColumn(
            "column_name", F.explode("names")
        )
        refs = script_cols.select(*_COLUMN_KEY, layer, "reads", "input").union(
            passthrough_cols.select(*_COLUMN_KEY, "layer", "reads", "column_name")
        )
        columns = retain(materialize(refs.select(*_COLUMN_KEY, "layer").distinct()))

        candidates = refs.selectExpr(
            *_COLUMN_KEY,
            "input AS source_column",
            "posexplode(reads) AS (turn, source_table)"
        )
        candidates = candidates.filter(
            "source_column IS NOT NULL AND source_table != table_name"
        )
        join_keys = {"source_table": "table_name", "source_column": "column_name"}
        matched = skew_aware_join(candidates, columns, join_keys, "left_semi")
        sources = matched.groupBy(*_COLUMN_KEY, "source_column").agg(
            F.min_by("source_table", "turn").alias("source_table")
        )
        return ColumnLineage(
            columns, retain(materialize(sources.select(*_COLUMN_KEY, *join_keys)))
        )


def column_impact(lineage: ColumnLineage) -> DataFrame:
    """Count each column's direct and transitive dependents, and how many of them are in report layers.

    Counts are exact even for cycles and columns shared by nearly all models, without enumerating their pairs.
    """
    nodes = lineage.columns.select(
        _column_node().alias("node"),
        F.col("layer").isin(*REPORT_LAYERS).alias("is_marked"),
    )
    with temporary_stages() as retain:
        counts = count_dependents(nodes, lineage.edges())
        impact = counts.select(*_unpack_node("node"), *counts.columns[1:])
        metric_names = "direct_readers", "dependents", "report_dependents", "max_hops"
        return retain(materialize(impact.toDF(*_COLUMN_KEY, *metric_names)))


def find_drift_affected_columns(lineage: ColumnLineage, drift: DataFrame) -> DataFrame:
    """Find columns downstream of source columns that ``schema_drift`` reports as dropped or changed in type.

    Returns one row per column and ``change`` type, with the nearest changed column and its distance in ``hops``.
    Ties are broken by table name, then column name, in ascending order.
    """
    changed = drift.filter("change IN ('column_dropped', 'type_changed')").select(
        "change", _column_node().alias("node")
    )
    dropped = (
        drift.filter("change = 'table_dropped'")
        .select("table_name", "change")
        .join(lineage.columns, "table_name")
    )
    with temporary_stages() as retain:
        seeds = materialize(changed.union(dropped.select("change", _column_node())))
        downstream = nearest_seeds(
            seeds, lineage.edges(), per=["change"], backward=True
        ).filter("hops > 0")
        affected = downstream.select(
            *_unpack_node("node"), "change", *_unpack_node("seed"), "hops"
        )
        affected = affected.toDF(
            *_COLUMN_KEY, "change", "source_table", "source_column", "hops"
        )
        return retain(materialize(lineage.columns.join(affected, _COLUMN_KEY)))


def _column_node(table: str = "table_name", column: str = "column_name") -> Column:
    """Build a column's graph node ID. Uses an array because either name could contain any delimiter."""
    return F.array(table, column).cast("array<string>")


def _unpack_node(node: str) -> tuple[Column, Column]:
    return F.col(node)[0], F.col(node)[1]
