"""Discover undeclared lookups (approximate inclusion dependencies): columns mostly contained in a key column.

Comparing every column with every key would shuffle all values of all tables. Instead, each column is
summarized by a sketch of its distinct values with the lowest hashes. Sketches are joined to all key
values, so only column pairs with a value in common become candidates. Pairs whose estimated containment
is far below the threshold are pruned, and the rest are counted exactly over all rows.
"""

import math
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import reduce
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.discovery.columns import (
    ColumnProfile,
    Tables,
    comparable,
    profile_columns,
)
from tierhouse.operators.joins import join_dimension, skew_aware_join
from tierhouse.runtime import (
    get_stage_metric,
    create_local_df,
    materialize,
    temporary_stages,
)
from tierhouse.sources.warehouse import sql_identifier

MIN_CONTAINMENT = 0.9
SKETCH_VALUES = 512
# Upper bound on the probability that sketch-based pruning drops a true lookup.
MAX_MISS_RATE = 1e-15
# A true key falls below this ratio only if its approximate distinct count is off by ten standard errors.
_MIN_KEY_DISTINCT_RATIO = 0.5


def find_lookups(tables: Tables, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Return column pairs where the parent contains at least ``min_containment`` of the child's distinct values.

    A parent is a unique, non-null column, and a child is any other column of the same type. All counts
    are exact and exclude nulls. ``orphan_rows`` counts the child rows that an inner join would drop.
    ``cardinality`` is ``n:1`` if the child has duplicate values and ``1:1`` otherwise.
    """
    if not 0 <= min_containment <= 1:
        raise ValueError("the containment must be a share from 0 to 1")
    columns = profile_columns(tables)
    with temporary_stages() as keep_stage:
        keys_df = _key_values(tables, columns)
        pairs_df = _find_candidate_pairs(tables, columns, keys_df, min_containment)
        children = [
            columns[column_id]
            for column_id in sorted(get_stage_metric(pairs_df, "children"))
        ]
        overlaps_df = _overlaps(
            _value_counts(tables, children),
            keys_df.filter(F.col("parent").isin(get_stage_metric(pairs_df, "parents"))),
        )
        is_contained = F.col("matched_values") >= F.col("distinct_values") * F.lit(
            Decimal(str(min_containment))
        )
        lookups_df = keep_stage(materialize(overlaps_df.filter(is_contained)))

    names = [(column.number, column.table, column.field.name) for column in columns]
    names_df = create_local_df(
        lookups_df.sparkSession,
        names,
        "number int, table_name string, column_name string",
    )
    for side in ("child", "parent"):
        aliases = {f"{side}_table": "table_name", f"{side}_column": "column_name"}
        lookups_df = join_dimension(lookups_df, names_df, {side: "number"}, aliases)
    return lookups_df.selectExpr(
        *(
            "child_table",
            "child_column",
            "parent_table",
            "parent_column",
            "distinct_values",
            "matched_values",
        ),
        "matched_values / distinct_values AS containment",
        "child_rows - matched_rows AS orphan_rows",
        "if(child_rows > distinct_values, 'n:1', '1:1') AS cardinality",
    )


def _value_counts(
    tables: Tables,
    columns: Sequence[ColumnProfile],
    share_of: Callable[[ColumnProfile], float] = lambda _: 1,
) -> DataFrame:
    """Return ``(number, kind, value, rows)`` per distinct value, sampling the lowest-hash ``share_of`` fraction."""

    def build_stack_args(column: ColumnProfile) -> str:
        value = comparable(column.field)
        fraction = share_of(column)
        is_sampled = (
            f"xxhash64({value}) < {int((fraction - 0.5) * 2**64)}"
            if fraction < 1
            else "true"
        )
        return f"{column.number}, typeof({sql_identifier(column.field.name)}), if({is_sampled}, string({value}), NULL)"

    def unpivot(table: str, cols: list[ColumnProfile]) -> DataFrame:
        return tables[table].selectExpr(
            f"stack({len(cols)}, {', '.join(map(build_stack_args, cols))})"
        )

    empty_df = (
        next(iter(tables.values()))
        .selectExpr("0 AS number", "'' AS kind", "'' AS value")
        .limit(0)
    )
    unpivoted_dfs = (
        unpivot(table, list(cols))
        for table, cols in groupby(columns, attrgetter("table"))
    )
    values_df = reduce(DataFrame.union, unpivoted_dfs, empty_df).filter(
        "value IS NOT NULL"
    )
    return values_df.groupBy("number", "kind", "value").agg(F.count("*").alias("rows"))


def _key_values(tables: Tables, columns: Sequence[ColumnProfile]) -> DataFrame:
    """Return ``(parent, kind, value)`` for all unique, non-null columns."""
    candidates = [
        col
        for col in columns
        if not col.has_nulls and col.distinct >= _MIN_KEY_DISTINCT_RATIO * col.rows
    ]
    values_df = materialize(
        _value_counts(tables, candidates),
        repeating="collect_set(if(rows > 1, number, NULL))",
    )
    keys_df = values_df.filter(
        ~F.col("number").isin(get_stage_metric(values_df, "repeating"))
    )
    return keys_df.selectExpr("number AS parent", "kind", "value")


def _find_candidate_pairs(
    tables: Tables, columns: Sequence[ColumnProfile], keys_df: DataFrame, share: float
) -> DataFrame:
    """Materialize the ``(child, parent)`` pairs whose Hoeffding upper bound on containment reaches ``share``."""
    sketches_df = _value_counts(
        tables, columns, lambda column: SKETCH_VALUES / max(1, column.distinct)
    )
    sketches_df = materialize(
        sketches_df.selectExpr("number AS child", "kind", "value")
    )
    sizes_df = sketches_df.groupBy("child").agg(F.count("*").alias("size"))
    matches_df = skew_aware_join(
        keys_df, sketches_df, ["kind", "value"], "inner", row_key="value"
    ).filter("child != parent")
    margin = F.sqrt(-math.log(MAX_MISS_RATE) / (2 * F.col("size")))
    pairs_df = matches_df.groupBy("child", "parent").count().join(sizes_df, "child")
    pairs_df = pairs_df.filter(F.col("count") / F.col("size") + margin >= share)
    return materialize(
        pairs_df, children="collect_set(child)", parents="collect_set(parent)"
    )


def _overlaps(children: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Count the child's total and matched values and rows for each overlapping child-parent pair.

    Values are aggregated by their set of parents first, to avoid fan-out when a value appears in many keys.
    """
    child_df = children.selectExpr(
        "kind", "value", "struct(number AS child, rows) AS child", "int(NULL) AS parent"
    )
    by_parents_df = materialize(
        child_df.union(keys_df.selectExpr("kind", "value", "NULL", "parent"))
        .groupBy("kind", "value")
        .agg(
            F.collect_list("child").alias("children"),
            F.sort_array(F.collect_list("parent")).alias("parents"),
        )
        .select("parents", F.inline("children"))
        .groupBy("child", "parents")
        .agg(F.count("*").alias("values"), F.sum("rows").alias("rows"))
    )
    totals = F.sum("values").alias("distinct_values"), F.sum("rows").alias("child_rows")
    return (
        by_parents_df.withColumn("parent", F.explode("parents"))
        .filter("child != parent")
        .groupBy("child", "parent")
        .agg(
            F.sum("values").alias("matched_values"), F.sum("rows").alias("matched_rows")
        )
        .join(by_parents_df.groupBy("child").agg(*totals), "child")
    )
