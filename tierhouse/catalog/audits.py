"""Catalog audits for the data modelling rules. Each audit returns one row per violation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse import conventions as rules
from tierhouse.catalog.records import DEFAULT_CARDINALITY
from tierhouse.functions.general import size_or_zero, or_default
from tierhouse.functions.numeric import ratio
from tierhouse.functions.text import (
    is_blank,
    remove_empty_strings,
    reversed_cardinality,
)
from tierhouse.operators.joins import join_dimension, skew_aware_join
from tierhouse.operators.unions import merge_by_key
from tierhouse.runtime import materialize

_QUALIFIED_COLUMN = r"(?<!\w)\w++\.\w++"


def audit_layering(catalog: DataFrame) -> DataFrame:
    """Find unknown upstream tables, non-ODS inputs to wide tables, and report inputs outside DWD and DIM."""
    tables = materialize(catalog.select("table_name", "layer", "reads"))
    dependencies = tables.selectExpr(
        "table_name", "explode(reads) AS upstream_table", "layer"
    )
    return _find_layering_violations(dependencies, tables)


def audit_script_layering(
    script_dependencies: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Apply the ``audit_layering`` rules to load scripts before they run or are added to the catalog.

    A script's layer is inferred from the prefix of its target table. Tables built by other scripts
    count as known even if they are not in the catalog.
    """
    layer = F.upper(F.substring_index("table_name", "_", 1)).alias("layer")
    dependencies = materialize(
        script_dependencies.select("path", "table_name", "upstream_table", layer)
    )
    known_tables = merge_by_key(
        [df.select("table_name", "layer") for df in (catalog, dependencies)],
        ["table_name"],
    )
    return _find_layering_violations(dependencies, known_tables)


def _find_layering_violations(dependencies: DataFrame, tables: DataFrame) -> DataFrame:
    upstream_layer = F.col("upstream_layer")
    is_report = F.col("layer").isin(*rules.REPORT_LAYERS)
    violation = (
        F.when(upstream_layer.isNull(), "missing_upstream")
        .when(
            F.col("layer").isin(*rules.WIDE_LAYERS)
            & (upstream_layer != rules.LANDED_LAYER),
            "wide_not_on_ods",
        )
        .when(is_report & (upstream_layer == rules.LANDED_LAYER), "report_on_ods")
        .when(
            is_report & ~upstream_layer.isin(*rules.REPORT_INPUT_LAYERS),
            "report_not_on_wide",
        )
    )
    joined = join_dimension(
        dependencies,
        tables,
        {"upstream_table": "table_name"},
        {"upstream_layer": "layer"},
    )
    return joined.withColumn("violation", violation).filter("violation IS NOT NULL")


def audit_groups(catalog: DataFrame) -> DataFrame:
    """Find wide tables that read from multiple business groups, and groups with more than one wide table."""
    tables = materialize(catalog.select("table_name", "layer", "group_id", "reads"))
    is_wide = F.col("layer").isin(*rules.WIDE_LAYERS)
    has_group = F.col("group_id") != rules.DEFAULT_GROUP_ID
    ods_tables = tables.filter((F.col("layer") == rules.LANDED_LAYER) & has_group)
    inputs = tables.filter(is_wide).selectExpr(
        "'mixed_groups' AS violation", "table_name AS subject", "explode(reads)"
    )
    input_groups = join_dimension(
        inputs, ods_tables, {"col": "table_name"}, {"member": "group_id"}
    ).drop("col")
    wide_tables = tables.filter(is_wide & has_group).selectExpr(
        "'several_wide_tables' AS violation",
        "group_id AS subject",
        "table_name AS member",
    )
    return (
        input_groups.unionByName(wide_tables)
        .groupBy("violation", "subject")
        .agg(F.sort_array(F.collect_set("member")).alias("names"))
        .filter("size(names) > 1")
        .selectExpr(
            "violation",
            "subject",
            "size(names) AS member_count",
            "array_join(names, ',') AS members",
        )
    )


def audit_conventions(catalog: DataFrame) -> DataFrame:
    """Find convention violations in table names, column names, leading columns, types and audit columns."""
    name = F.col("table_name")
    layer = F.col("declared_layer")
    is_model = F.col("layer").isin(*rules.MODEL_LAYERS)
    has_suffix = name.endswith(rules.SNAPSHOT_SUFFIX) | name.endswith(
        rules.INCREMENT_SUFFIX
    )

    def has_invalid_name(column: Column) -> Column:
        return ~or_default(column["name"]).rlike(
            rf"\A(?:{rules.PARTITION_COLUMN}|{rules.SNAKE_CASE})\z"
        )

    def has_invalid_type(column: Column) -> Column:
        is_exempt = column["name"].eqNullSafe(rules.PARTITION_COLUMN) | or_default(
            column.primary_key, False
        )
        return ~is_exempt & ~F.replace(or_default(column.type), F.lit(" ")).isin(
            *rules.STANDARD_TYPES
        )

    has_leading_columns = F.slice("columns.name", 1, 2).eqNullSafe(
        F.lit(list(rules.LEADING_COLUMNS))
    )
    missing_audit_columns = F.array_except(
        F.lit(list(rules.AUDIT_COLUMNS)), remove_empty_strings("columns.name")
    )
    checks = {
        "prefix": layer.isNull()
        | ~name.startswith(F.concat(F.lower(layer), F.lit("_"))),
        "suffix": (is_model & ~has_suffix)
        | ((F.col("layer") == rules.LANDED_LAYER) & has_suffix),
        "column_name": size_or_zero(F.filter("columns", has_invalid_name)),
        "leading_columns": is_model & ~has_leading_columns,
        "column_type": F.when(
            is_model, size_or_zero(F.filter("columns", has_invalid_type))
        ),
        "audit_columns": is_model & (F.size(missing_audit_columns) > 0),
    }
    violation_counts = [
        F.struct(
            F.lit(violation).alias("violation"), count.cast("int").alias("offences")
        )
        for violation, count in checks.items()
    ]
    return catalog.select("table_name", F.inline(F.array(*violation_counts))).filter(
        "offences > 0"
    )


def audit_comments(catalog: DataFrame) -> DataFrame:
    """Find tables with a missing table or column comment, and report their column comment coverage."""
    coverage = F.struct(
        (~is_blank(F.col("logic_summary")) | ~is_blank(F.col("description"))).alias(
            "table_commented"
        ),
        size_or_zero("columns").alias("column_count"),
        size_or_zero(F.filter("columns.comment", is_blank)).alias(
            "uncommented_columns"
        ),
    )
    total = F.col("column_count")
    uncommented = F.col("uncommented_columns")
    return (
        catalog.select("table_name", "layer", F.inline(F.array(coverage)))
        .filter(~F.col("table_commented") | (uncommented > 0))
        .withColumn("coverage", ratio(total - uncommented, total))
    )


def column_refs(catalog: DataFrame) -> DataFrame:
    """Extract distinct ``(model, ref_table, ref_column)`` rows from join conditions, ignoring literals like 0.5."""
    refs = F.regexp_extract_all(
        F.concat_ws(" ", "joins.on"), F.lit(_QUALIFIED_COLUMN), 0
    )
    return (
        catalog.select(
            F.col("table_name").alias("model"),
            F.explode(F.array_distinct(refs)).alias("mention"),
        )
        .filter(~F.col("mention").rlike("^[0-9]"))
        .selectExpr(
            "model",
            "substring_index(mention, '.', 1) AS ref_table",
            "substring_index(mention, '.', -1) AS ref_column",
        )
    )


def audit_column_refs(refs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find ``(model, ref_table, ref_column)`` references to tables or columns missing from the catalog."""
    tables = catalog.select(
        F.col("table_name").alias("ref_table"),
        remove_empty_strings("columns.name").alias("names"),
    )
    violation = F.when(F.col("names").isNull(), "unknown_table").when(
        ~F.array_contains("names", F.col("ref_column")), "unknown_column"
    )
    checked = skew_aware_join(refs, tables, "ref_table").withColumn(
        "violation", violation
    )
    return checked.filter("violation IS NOT NULL").select(
        "model", "ref_table", "ref_column", "violation"
    )


def audit_relations(catalog: DataFrame) -> DataFrame:
    """Find relations with an unknown target, no reverse relation, or a mismatched reverse cardinality."""
    tables = materialize(catalog.select("table_name", "relations"))
    relations = tables.select("table_name", F.posexplode("relations")).select(
        "table_name",
        (F.col("pos") + 1).alias("position"),
        F.col("col.target").alias("target_table"),
        or_default("col.cardinality", DEFAULT_CARDINALITY).alias("cardinality"),
    )
    reverse_relations = relations.groupBy(
        F.col("table_name").alias("target_table"),
        F.col("target_table").alias("table_name"),
    ).agg(F.collect_set(reversed_cardinality("cardinality")).alias("mirrored"))
    violation = (
        F.when(F.col("known").isNull(), "missing_target")
        .when(F.col("mirrored").isNull(), "no_reverse")
        .when(~F.array_contains("mirrored", F.col("cardinality")), "cardinality_clash")
    )
    return (
        join_dimension(
            relations, tables, {"target_table": "table_name"}, {"known": "table_name"}
        )
        .join(reverse_relations, ["table_name", "target_table"], "left")
        .select(
            "table_name",
            "position",
            "target_table",
            "cardinality",
            violation.alias("violation"),
        )
        .filter("violation IS NOT NULL")
    )
