"""Distinguish real foreign keys from spurious lookups, and join referenced columns through them.

With auto-increment keys, small integers are contained in every key, and a short key range in every longer
one. Such spurious matches cluster at one end of the key range, whereas real foreign key values are
distributed like a random sample of it (Zhang et al., "On multi-column foreign key discovery", 2010).
This is measured by the earth mover's distance between the two distributions over the key's quantiles.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tierhouse.discovery.columns import Tables, comparable
from tierhouse.operators.joins import join_dimension
from tierhouse.operators.projection import require_columns
from tierhouse.operators.reports import with_position
from tierhouse.runtime import materialize, row_count, run_concurrently, temporary_stages
from tierhouse.sources.declared import Relation
from tierhouse.sources.warehouse import sql_string_literal

QUANTILES = 16
TOLERANCE = 0.1
# A column confined to the first or last quartile of a key is not a foreign key, however few values it has.
MAX_UNEVENNESS = 0.35

_CHILD = ["child_table", "child_column"]
_PARENT = ["parent_table", "parent_column"]


def rank_lookups(
    tables: Tables, links: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add ``unevenness``, ``overlap``, ``plausible`` and ``chosen`` to the result of ``find_lookups``.

    ``unevenness`` is 0 if the child's distinct values are uniformly distributed over the parent's, and
    approaches 0.5 if they cluster at one end. A link is ``plausible`` if that score is within ``tolerance``
    plus a margin for sampling error. ``chosen`` marks each child column's plausible link with the highest
    ``overlap`` (the Jaccard index of the two value sets), with ties broken by parent name.
    """
    links_by_parent = defaultdict(list)
    for link in links.select(*_CHILD, *_PARENT).collect():
        links_by_parent[link.parent_table, link.parent_column].append(link)
    empty_df = links.selectExpr(
        *_CHILD, *_PARENT, "0D AS unevenness", "0L AS parent_rows"
    ).limit(0)
    with temporary_stages() as keep_stage:
        jobs = [
            partial(_compute_unevenness, tables, *parent, group)
            for parent, group in links_by_parent.items()
        ]
        scores_df = keep_stage(
            materialize(
                reduce(
                    DataFrame.union,
                    run_concurrently(links.sparkSession, jobs),
                    empty_df,
                )
            )
        )

    threshold = F.least(
        tolerance + 0.5 / F.sqrt("matched_values"),
        F.lit(max(tolerance, MAX_UNEVENNESS)),
    )
    rank_window = Window.partitionBy(*_CHILD).orderBy(
        F.desc("plausible"), F.desc("overlap"), *_PARENT
    )
    return (
        links.join(scores_df, [*_CHILD, *_PARENT])
        .withColumn(
            "overlap",
            F.expr("matched_values / (distinct_values + parent_rows - matched_values)"),
        )
        .withColumn("plausible", F.col("unevenness") <= threshold)
        .withColumn(
            "chosen", F.col("plausible") & (F.row_number().over(rank_window) == 1)
        )
        .drop("parent_rows")
    )


def chosen_references(ranked_df: DataFrame) -> list[Relation]:
    """Return the links chosen by ``rank_lookups`` as sorted relations, at most one per child column."""
    chosen_df = ranked_df.filter("chosen").select(*_CHILD, "cardinality", *_PARENT)
    return [Relation(*link) for link in sorted(chosen_df.collect())]


def get_join_depths(references: Collection[Relation], base: str) -> dict[str, int]:
    """Return the minimum number of joins from ``base`` to each reachable table, including itself."""
    depths, frontier = {base: 0}, {base}
    while (
        frontier := {link.target for link in references if link.table in frontier}
        - depths.keys()
    ):
        depths |= dict.fromkeys(frontier, max(depths.values()) + 1)
    return depths


def join_referenced_columns(
    tables: Tables, references: Sequence[Relation], base: str, fields: Sequence[str]
) -> DataFrame:
    """Enrich ``base`` with each ``table.column`` in ``fields``, once per shortest join path, keeping all rows.

    New columns are named after the columns on their path without the ``_id`` suffix, e.g. ``order_creator_name``,
    and are null if a join key on the path is null or unmatched. References must target unique keys to avoid
    fan-out. The deepest tables are joined first, so ``base`` is joined only to tables it references directly.
    """
    depths = get_join_depths(references, base)
    requested_cols = defaultdict(list)
    for table, _, column in (field.partition(".") for field in dict.fromkeys(fields)):
        if table not in depths:
            raise ValueError(f"no reference leads from {base} to {table}")
        require_columns(tables[table], [column])
        requested_cols[table].append(column)

    @cache
    def join_parents(table: str) -> tuple[DataFrame, list[str]]:
        """Return the table enriched from its parents, and the columns to propagate to its children."""
        df = tables[table]
        output_cols = list(requested_cols[table])
        for link in references:
            if link.table != table or depths[link.target] != depths[table] + 1:
                continue
            parent_df, parent_cols = join_parents(link.target)
            if aliases := {
                f"{link.column.removesuffix('_id')}_{column}": column
                for column in parent_cols
            }:
                df = join_dimension(
                    df,
                    parent_df,
                    {link.column: link.target_column},
                    aliases,
                    keys_from=tables[table],
                )
                output_cols += aliases
        return df, output_cols

    return join_parents(base)[0]


def _compute_unevenness(
    tables: Tables, table: str, column: str, links: Sequence[Row]
) -> DataFrame:
    """Compute ``unevenness`` for all links to one key, using evenly sized key ranges and distinct child values."""

    def select_values(table_name: str, col_name: str) -> DataFrame:
        labels = (
            f"{sql_string_literal(name)} AS {alias}"
            for name, alias in zip((table_name, col_name), _CHILD)
        )
        return tables[table_name].selectExpr(
            *labels, f"{comparable(tables[table_name].schema[col_name])} AS value"
        )

    keys_df = materialize(select_values(table, column).select("value"))
    key_count = row_count(keys_df)
    bounds = [-(-key_count * i // QUANTILES) for i in range(1, QUANTILES)]
    cdf_diffs = (
        f"abs(count_if(position < {bound}) * {key_count}BD - count(*) * {bound}BD)"
        for bound in bounds
    )
    score_sql = f"double({' + '.join(cdf_diffs)}) / double(count(*) * {key_count * QUANTILES}BD) AS unevenness"
    child_df = reduce(
        DataFrame.union,
        (select_values(link.child_table, link.child_column) for link in links),
    ).distinct()
    scores_df = (
        child_df.join(with_position(keys_df, ["value"]).hint("merge"), "value")
        .groupBy(*_CHILD)
        .agg(F.expr(score_sql))
    )
    return scores_df.select(
        *_CHILD, F.lit(table), F.lit(column), "unevenness", F.lit(key_count)
    )
