"""Equi-joins that handle data skew from null and hot keys.

The right side is broadcast only if its measured size is small. Otherwise a shuffle join is used,
with the left side's null and hot keys salted. Every join requires explicit keys, so none can become
a Cartesian product.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tierhouse.conventions import PARTITION_COLUMN, TENANT_COLUMN, Day, as_date
from tierhouse.functions.general import map_code_to_label
from tierhouse.operators.aggregation import Metrics, aggregate_metrics
from tierhouse.operators.projection import Selection, as_mapping, require_columns
from tierhouse.operators.scalars import fill_defaults
from tierhouse.runtime import fits_broadcast, is_auto_broadcastable

# One or more column names shared by both sides, or a mapping of left columns to right columns.
JoinKeys = str | Selection

# A key is salted when its share of the sampled rows exceeds HOT_KEY_SHARE.
HOT_KEY_SHARE = 0.005
KEY_SAMPLE_FRACTION = 0.01
# Approximate number of salt buckets per shuffle partition, shared across all hot keys.
PARTS_PER_PARTITION = 16

_LEFT_DRIVEN_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "left",
    row_key: str | None = None,
    keys_from: DataFrame | None = None,
    part_of: DataFrame | None = None,
) -> DataFrame:
    """Run a broadcast join if the right side is small, otherwise a salted join. Right key columns are dropped.

    If ``right`` only filters or projects a materialized DataFrame, passing that as ``part_of`` can avoid measuring it.
    """
    keys = _validate_join_keys(left, right, on, how)
    if fits_broadcast(right, part_of):
        return _join(left, F.broadcast(right), keys, how)
    # Without a hint, Spark could auto-broadcast either side of an inner join based on its file size.
    if is_auto_broadcastable(right) or (
        how == "inner" and is_auto_broadcastable(left) and not fits_broadcast(left)
    ):
        right = right.hint("merge")
    return null_salted_join(
        left, right, keys, how, row_key=row_key, keys_from=keys_from
    )


def null_salted_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "left",
    salt_buckets: int | None = None,
    row_key: str | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join with null and hot left keys salted across tasks, returning the same rows as a plain join.

    Rows with a null key never match, so they can go to any partition. Each hot key is split across its
    proportional share of ``salt_buckets``, and only the right rows of hot keys are replicated per bucket.
    The salt is a hash of ``row_key`` (by default ``id``, or else the whole row), so it is deterministic
    across task retries. Hot keys are sampled from ``keys_from`` if given, a cheaper DataFrame with
    the same keys as ``left``. Adaptive query execution can still split any that the sample misses. A
    join on ``row_key`` itself is already evenly distributed and is not salted.
    """
    keys = _validate_join_keys(left, right, on, how)
    if row_key in keys:
        return _join(left, right, keys, how)
    row_key = row_key or ("id" if "id" in left.columns and "id" not in keys else None)
    salt_buckets = salt_buckets or PARTS_PER_PARTITION * int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_key_shares = _find_hot_key_hashes(
        left if keys_from is None else keys_from, list(keys)
    )
    buckets_per_key = {
        key_hash: math.ceil(share * salt_buckets)
        for key_hash, share in hot_key_shares.items()
    }

    row_hash = F.xxhash64(*([row_key] if row_key else left.columns))
    has_null_key = F.greatest(F.lit(False), *(F.col(name).isNull() for name in keys))
    left_salt = F.when(has_null_key, row_hash).otherwise(
        F.pmod(row_hash, map_code_to_label(F.xxhash64(*keys), buckets_per_key, 1))
    )
    right_hash = F.xxhash64(
        *(F.col(name).try_cast(left.schema[key].dataType) for key, name in keys.items())
    )
    right_salt = F.explode(
        F.sequence(
            F.lit(0).cast("bigint"),
            map_code_to_label(right_hash, buckets_per_key, 1) - 1,
        )
    )
    salted_sides = left.withColumn("_salt", left_salt), right.withColumn(
        "_salt", right_salt
    )
    return _join(*salted_sides, keys | {"_salt": "_salt"}, how).drop("_salt")


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the hashes of at most ``1 / HOT_KEY_SHARE`` non-null hot keys to their estimated share of the rows."""
    sample = (
        df.select(*keys)
        .sample(KEY_SAMPLE_FRACTION, seed=0)
        .dropna()
        .select(F.xxhash64(*keys).alias("key"))
    )
    # The rollup adds a grand total row with a null key, which gives the sample size.
    counts = dict(
        sample.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .take(int(1 / HOT_KEY_SHARE) + 1)
    )
    total = counts.pop(None, 0)
    return {
        key: count / total
        for key, count in counts.items()
        if count > max(1, total * HOT_KEY_SHARE)
    }


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: JoinKeys,
    columns: Selection,
    row_key: str | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join attributes from a dimension with unique keys. Unmatched fact rows get nulls."""
    return skew_aware_join(
        fact,
        *_project_right_side(dim, on, columns),
        "left",
        row_key,
        keys_from,
        part_of=dim,
    )


def join_header(
    lines: DataFrame,
    header: DataFrame,
    on: JoinKeys,
    columns: Selection,
    bizdate: Day | None = None,
    keep_orphans: bool = False,
    row_key: str | None = None,
) -> DataFrame:
    """Add header fields to lines. Lines without a header are dropped unless ``keep_orphans`` is set.

    If the header table is partitioned by business date, ``bizdate`` is required and only that partition is read.
    """
    if PARTITION_COLUMN in header.columns:
        header = header.filter(F.col(PARTITION_COLUMN) == as_date(bizdate))
    return skew_aware_join(
        lines,
        *_project_right_side(header, on, columns),
        "left" if keep_orphans else "inner",
        row_key,
    )


def resolve_names(
    df: DataFrame,
    lookup: DataFrame,
    id_columns: Sequence[str],
    key_column: str = "id",
    name_column: str = "name",
) -> DataFrame:
    """Add ``<column>_name`` for each id column; a null or unknown id gives a null name."""
    enriched_df = df
    for column in id_columns:
        enriched_df = join_dimension(
            enriched_df,
            lookup,
            {column: key_column},
            {f"{column}_name": name_column},
            keys_from=df,
        )
    return enriched_df


def join_domains(
    left: DataFrame, right: DataFrame, on: JoinKeys, measures: Metrics
) -> DataFrame:
    """Add measures from another business domain's wide table to each row of ``left``.

    The right side is pre-aggregated by the join key to prevent fan-out, and rows match only within
    the same tenant. Sums and counts default to 0 for unmatched rows.
    """
    keys = {TENANT_COLUMN: TENANT_COLUMN} | _validate_join_keys(left, right, on, "left")
    totals = aggregate_metrics(right, list(keys.values()), measures)
    additive_defaults = {
        name: 0 for name, metric in measures.items() if metric.is_additive
    }
    return fill_defaults(
        skew_aware_join(left, totals, keys, row_key=list(keys)[-1]), additive_defaults
    )


def _validate_join_keys(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str
) -> dict[str, str]:
    keys = as_mapping(on)
    if not keys:
        raise ValueError("a join needs at least one key")
    if how not in _LEFT_DRIVEN_JOIN_TYPES:
        raise ValueError(
            f"the join type must be one of {', '.join(_LEFT_DRIVEN_JOIN_TYPES)}"
        )
    require_columns(left, keys)
    require_columns(right, keys.values())
    for left_key, right_key in keys.items():
        key_types = left.schema[left_key].dataType, right.schema[right_key].dataType
        if key_types[0] != key_types[1] and not all(
            isinstance(key_type, IntegralType) for key_type in key_types
        ):
            raise TypeError(
                f"the join keys {left_key} and {right_key} differ in type; cast one of them"
            )
    return keys


def _project_right_side(
    right: DataFrame, on: JoinKeys, columns: Selection
) -> tuple[DataFrame, dict[str, str]]:
    """Select and alias the right side's keys and requested columns; return the result and its join key mapping."""
    keys = as_mapping(on)
    selected_columns = as_mapping(columns)
    require_columns(right, [*keys.values(), *selected_columns.values()])
    key_aliases = {name: f"_lookup_{name}" for name in keys}
    projection = {
        key_aliases[name]: source for name, source in keys.items()
    } | selected_columns
    return (
        right.selectExpr(
            *(f"`{source}` AS `{name}`" for name, source in projection.items())
        ),
        key_aliases,
    )


def _join(
    left: DataFrame, right: DataFrame, keys: dict[str, str], how: str
) -> DataFrame:
    added_columns = [
        name
        for name in right.columns
        if name not in keys.values() and how in ("inner", "left")
    ]
    if duplicate_columns := sorted(set(added_columns) & set(left.columns)):
        raise ValueError(
            f"both sides of the join have the columns {', '.join(duplicate_columns)}"
        )
    aligned_right = right.selectExpr(
        *(
            f"`{name}` AS `{key}`"
            for key, name in (keys | as_mapping(added_columns)).items()
        )
    )
    return left.join(aligned_right, list(keys), how).selectExpr(
        *(f"`{name}`" for name in (*left.columns, *added_columns))
    )
