"""Control totals: a row count and checksum used to reconcile a load against its source."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierhouse.runtime import get_stage_metric, materialize, observed_figures


class ControlTotals(NamedTuple):
    """A row count and checksum. The checksum sums row hashes, so it is order-independent and additive."""

    row_count: int
    checksum: Decimal


class TotalsMismatch(RuntimeError):
    """Raised when a load's control totals are missing or differ from the expected totals."""


class ControlTotalsObserver:
    """Collects control totals over the given columns during a write, avoiding a second scan."""

    def __init__(self, columns: Sequence[str], expected: ControlTotals | None = None):
        self._columns = columns
        self._expected = expected
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation to ``df``. No shuffle may follow, or a retried task would double-count rows."""
        return df.observe(self._observation, *control_total_columns(self._columns))

    def settle(self) -> ControlTotals:
        """Return the totals of the completed write, validating them against the expected totals if provided."""
        if not (metrics := observed_figures(self._observation)):
            raise TotalsMismatch("Spark reported no totals for the load")
        return _validate_totals(ControlTotals(**metrics), self._expected)


def row_hash_sql(columns: Sequence[str]) -> str:
    """Build SQL for a row hash, cast to decimal for summing. It is sensitive to column order and null positions."""
    quoted_names = (f"`{name.replace('`', '``')}`" for name in columns)
    return f"CAST(xxhash64({', '.join(f'{name} IS NULL, {name}' for name in quoted_names)}) AS DECIMAL(28,0))"


def control_total_columns(columns: Sequence[str]) -> list[Column]:
    """Return the ``row_count`` and ``checksum`` aggregates over the given columns."""
    return [
        F.expr(aggregate).alias(name)
        for name, aggregate in _control_total_exprs(columns).items()
    ]


def compute_control_totals(df: DataFrame) -> ControlTotals:
    """Compute control totals in a separate scan, as a source exporter would report them."""
    return ControlTotals(*df.agg(*control_total_columns(df.columns)).first())


def stage_and_verify(df: DataFrame, expected: ControlTotals | None) -> DataFrame:
    """Materialize and validate ``df`` if ``expected`` is given. Use before writing to a sink that cannot roll back."""
    if expected is None:
        return df
    staged_df = materialize(df, **_control_total_exprs(df.columns))
    _validate_totals(
        ControlTotals(
            *(get_stage_metric(staged_df, name) for name in ControlTotals._fields)
        ),
        expected,
    )
    return staged_df


def _control_total_exprs(columns: Sequence[str]) -> dict[str, str]:
    return {
        "row_count": "count(*)",
        "checksum": f"coalesce(sum({row_hash_sql(columns)}), 0)",
    }


def _validate_totals(
    actual: ControlTotals, expected: ControlTotals | None
) -> ControlTotals:
    if expected not in (None, actual):
        raise TotalsMismatch(f"the load has {actual}, but its source has {expected}")
    return actual
