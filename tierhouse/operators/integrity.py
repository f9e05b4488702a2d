"""Data quality checks for join cardinality, referential integrity and code lists."""

from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.conventions import DELETED_FLAG
from tierhouse.operators.joins import JoinKeys, join_dimension
from tierhouse.operators.projection import as_mapping, drop_deleted


def audit_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, cardinality: str
) -> DataFrame:
    """Return the keys duplicated on a side declared ``1``, with the number of joined rows each would produce.

    The sides are counted, never joined, so a key with a large fan-out adds no extra cost.
    Null keys never match and are excluded.
    """
    keys = as_mapping(on)
    if not keys or not all((*keys, *keys.values())):
        raise ValueError("a join declared without keys is a Cartesian product")
    if cardinality not in ("1:1", "1:n", "n:1"):
        raise ValueError(
            f"cardinality {cardinality!r} promises nothing that could be checked"
        )

    def select_keys_with_counters(
        df: DataFrame, columns: list[str], is_left: bool
    ) -> DataFrame:
        counters = F.lit(int(is_left)).alias("left_rows"), F.lit(
            int(not is_left)
        ).alias("right_rows")
        return df.select(*columns).toDF(*keys).dropna().select("*", *counters)

    counts = (
        select_keys_with_counters(left, list(keys), True)
        .union(select_keys_with_counters(right, list(keys.values()), False))
        .groupBy(*keys)
        .agg(
            F.sum("left_rows").alias("left_rows"),
            F.sum("right_rows").alias("right_rows"),
        )
    )
    unique_sides = [
        side
        for side, count in zip(("left_rows", "right_rows"), cardinality.split(":"))
        if count == "1"
    ]
    violations = counts.filter(" OR ".join(f"{side} > 1" for side in unique_sides))
    return violations.withColumn(
        "joined_rows", F.col("left_rows") * F.col("right_rows")
    )


def audit_foreign_key(
    children: DataFrame,
    parents: DataFrame,
    foreign_key: str,
    primary_key: str = "id",
    tenant_column: str = "purchaser_id",
) -> DataFrame:
    """Return non-deleted child rows that a join to the parent would drop or match to another tenant.

    ``violation`` is the first that applies of ``null_key``, ``orphan``, ``tenant_mismatch`` and
    ``deleted_parent``.
    """
    child_refs = drop_deleted(children).select(
        F.col(primary_key).alias("child_id"),
        F.col(foreign_key).alias("parent_id"),
        F.col(tenant_column).alias("child_tenant"),
    )
    parent_columns = {
        "found": primary_key,
        "parent_tenant": tenant_column,
        "parent_flag": DELETED_FLAG,
    }
    violation = (
        F.when(F.col("parent_id").isNull(), "null_key")
        .when(F.col("found").isNull(), "orphan")
        .when(
            ~F.col("child_tenant").eqNullSafe(F.col("parent_tenant")), "tenant_mismatch"
        )
        .when(~F.col("parent_flag").eqNullSafe(0), "deleted_parent")
    )
    return (
        join_dimension(
            child_refs,
            parents,
            {"parent_id": primary_key},
            parent_columns,
            row_key="child_id",
        )
        .select(
            "child_id",
            violation.alias("violation"),
            "parent_id",
            "child_tenant",
            "parent_tenant",
        )
        .filter(F.col("violation").isNotNull())
    )


def audit_codes(
    df: DataFrame, labels: Mapping[str, Mapping[Hashable, str]]
) -> DataFrame:
    """Count the values of code columns, including null, that have no label and would be decoded as unknown."""

    def build_unmapped_entry(name: str) -> Column:
        is_unmapped = F.col(name).isNull() | ~F.col(name).isin(*labels[name])
        return F.when(
            is_unmapped,
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("code"),
            ),
        )

    unmapped_codes = df.select(
        F.inline(F.array_compact(F.array(*map(build_unmapped_entry, labels))))
    )
    return unmapped_codes.groupBy("column_name", "code").agg(
        F.count("*").alias("row_count")
    )
