"""Aggregate metrics at one or more grouping levels, in wide or key-value format."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.conventions import STANDARD_DECIMAL
from tierhouse.functions.numeric import or_zero, ratio, rounded_mean
from tierhouse.operators.unions import union_by_name


@dataclass(frozen=True)
class Metric:
    """A declarative aggregate definition that supports multi-stage aggregation."""

    kind: Literal["rows", "total", "average", "least", "greatest", "distinct"]
    column: str = "*"

    @classmethod
    def rows(cls) -> "Metric":
        """The number of rows."""
        return cls("rows")

    @classmethod
    def values(cls, column: str) -> "Metric":
        """The number of non-null values."""
        return cls("rows", column)

    @classmethod
    def total(cls, column: str) -> "Metric":
        """The sum, treating null as 0."""
        return cls("total", column)

    @classmethod
    def average(cls, column: str) -> "Metric":
        """The mean, rounded half away from zero to four decimal places; null if all values are null."""
        return cls("average", column)

    @classmethod
    def least(cls, column: str) -> "Metric":
        """The minimum; null if all values are null."""
        return cls("least", column)

    @classmethod
    def greatest(cls, column: str) -> "Metric":
        """The maximum; null if all values are null."""
        return cls("greatest", column)

    @classmethod
    def distinct(cls, column: str) -> "Metric":
        """The exact number of distinct non-null values."""
        return cls("distinct", column)

    @property
    def is_additive(self) -> bool:
        """Whether the metric is a count or a sum, and therefore 0 for empty input."""
        return self.kind in ("rows", "total", "distinct")

    def aggregate(self) -> Column:
        """Return the expression that aggregates a group's rows."""
        if self.kind == "total":
            return or_zero(F.sum(self.column))
        if self.kind == "average":
            return rounded_mean(
                F.sum(F.col(self.column).cast(STANDARD_DECIMAL)), F.count(self.column)
            )
        agg_functions = {
            "rows": F.count,
            "least": F.min,
            "greatest": F.max,
            "distinct": F.count_distinct,
        }
        return agg_functions[self.kind](self.column)

    def combine(self, partial_column: str) -> Column:
        """Return the expression that merges partial aggregates from disjoint subsets of a group."""
        if self.kind == "average":
            raise ValueError(
                "averages cannot be combined; combine a total and a count instead"
            )
        return (
            or_zero(F.sum(partial_column))
            if self.is_additive
            else Metric(self.kind, partial_column).aggregate()
        )


Metrics = Mapping[str, Metric]


def _aggregate_exprs(metrics: Metrics) -> list[Column]:
    return [metric.aggregate().alias(name) for name, metric in metrics.items()]


def aggregate_metrics(
    df: DataFrame, dims: Sequence[str], metrics: Metrics
) -> DataFrame:
    """Group by ``dims`` and compute the named metrics. Null is a valid grouping value."""
    return df.groupBy(*dims).agg(*_aggregate_exprs(metrics))


def distinct_count(df: DataFrame, dims: Sequence[str], column: str) -> DataFrame:
    """Return the exact number of distinct non-null values per group, as ``distinct_<column>``."""
    return aggregate_metrics(df, dims, {f"distinct_{column}": Metric.distinct(column)})


def filter_metrics(df: DataFrame, predicate: Column | str | None) -> DataFrame:
    """Keep the groups whose metrics satisfy ``predicate``, or all groups if it is None."""
    return df if predicate is None else df.filter(predicate)


def salted_aggregate(
    df: DataFrame, dims: Sequence[str], metrics: Metrics, num_buckets: int = 16
) -> DataFrame:
    """Compute the same result as ``aggregate_metrics``, using two-stage salted aggregation to handle skew.

    Distinct counts use the counted value as the salt, so no value is counted in two buckets; each such
    column is aggregated in its own column-pruned pass. Without a distinct count, the salt is a hash of
    the row's values. Salts are deterministic, so a retried task sends its rows to the same partitions.
    """
    non_distinct_metrics = {
        name: metric for name, metric in metrics.items() if metric.kind != "distinct"
    }
    distinct_columns = {
        name: metric.column
        for name, metric in metrics.items()
        if metric.kind == "distinct"
    }
    partial_dfs = []
    for name, column in distinct_columns.items():
        non_null_flag = F.max(F.col(column).isNotNull().cast("long")).alias(name)
        extra_aggs = [] if partial_dfs else _aggregate_exprs(non_distinct_metrics)
        partial_dfs.append(
            df.groupBy(*dims, F.col(column).alias("_salt")).agg(
                non_null_flag, *extra_aggs
            )
        )
    if not partial_dfs:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(num_buckets))
        partial_dfs.append(
            df.groupBy(*dims, salt.alias("_salt")).agg(
                *_aggregate_exprs(non_distinct_metrics)
            )
        )
    unioned_df = union_by_name([partial_df.drop("_salt") for partial_df in partial_dfs])
    return unioned_df.groupBy(*dims).agg(
        *(metric.combine(name).alias(name) for name, metric in metrics.items())
    )


def summarize_levels(
    df: DataFrame,
    fine_dims: Sequence[str],
    coarse_dims: Sequence[str],
    metrics: Metrics,
    derived_metrics: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Compute a ``light`` summary by ``fine_dims`` and a ``heavy`` rollup by ``coarse_dims`` in one scan.

    Both levels aggregate the input rows, since distinct counts can't be summed across groups. Each derived
    metric is a ``(numerator, denominator)`` pair of metric names, divided after aggregation.
    """
    if not set(coarse_dims) < set(fine_dims):
        raise ValueError(
            "the coarse dimensions must be some, but not all, of the fine ones"
        )
    level = (
        F.when(F.grouping_id() == 0, "light").otherwise("heavy").alias("summary_level")
    )
    summary = df.groupingSets([list(fine_dims), list(coarse_dims)], *fine_dims).agg(
        level, *_aggregate_exprs(metrics)
    )
    ratios = [
        ratio(F.col(numerator), F.col(denominator)).alias(name)
        for name, (numerator, denominator) in (derived_metrics or {}).items()
    ]
    return summary.select("summary_level", *fine_dims, *metrics, *ratios)


def to_key_value(
    df: DataFrame, dims: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into ``(dims, metric, metric_value)`` rows, retaining null values."""
    values = df.select(*dims, *(F.col(name).cast(STANDARD_DECIMAL) for name in metrics))
    return values.unpivot(list(dims), list(metrics), "metric", "metric_value")
