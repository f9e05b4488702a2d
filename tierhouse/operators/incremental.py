"""Summaries of lines grouped by current header attributes, maintained incrementally from daily changes.

Lines and headers are co-bucketed by the header key, so joining them needs no shuffle. Lines are
pre-aggregated per header, so each header takes only a few rows regardless of its line count. When a
header's grouping columns change, its metrics are subtracted from the old groups and added to the new ones.
Only these deltas are shuffled, and they are applied to the previous day's summary.

``IncrementalSummary`` treats lines as immutable; ``TwoSidedIncrementalSummary`` also tracks line changes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.conventions import DELETED_FLAG, Day, as_date
from tierhouse.operators.aggregation import Metric, Metrics, aggregate_metrics
from tierhouse.operators.keyed_table import KeyedTable
from tierhouse.operators.loading import publish_table
from tierhouse.operators.projection import conform_types, with_standard_columns
from tierhouse.operators.skipping import build_key_filter
from tierhouse.runtime import materialize, run_concurrently, temporary_stages
from tierhouse.sources.model import Model, estimate_bucket_count
from tierhouse.sources.warehouse import Warehouse

LINE_TOTALS = "line_totals"


@dataclass(frozen=True)
class _BaseIncrementalSummary:
    """The aggregation definition and its four backing tables.

    ``summary`` holds all non-empty groups for the last two dates. ``history`` holds, for every date, the
    updated metrics of the groups that changed, with zeros for a group that became empty. A header's
    current state is its latest row by ``newest_by``; ties go to the most recent batch.
    """

    warehouse: Warehouse
    lines: Model
    headers: Model
    summary: Model
    history: Model
    key: str
    newest_by: Sequence[str]
    line_dims: Sequence[str]
    header_dims: Sequence[str]
    metrics: Metrics

    def __post_init__(self):
        other_metrics = {
            metric
            for metric in self.metrics.values()
            if metric.kind not in ("rows", "total")
        }
        if (
            other_metrics - {Metric.distinct(self.key)}
            or Metric.rows() not in self.metrics.values()
        ):
            raise ValueError(
                "one metric must count the lines; others may be counts, totals or the number of headers"
            )

    def last_date(self) -> date | None:
        """Return the latest date whose batch has been fully applied."""
        dates = map(as_date, self.warehouse.loaded_partitions(self.summary.name))
        return max(
            (day for day in dates if self.warehouse.is_loaded(self.history.name, day)),
            default=None,
        )

    def _merge_headers(self, delivery: DataFrame, day: date) -> bool:
        """Upsert a date's header versions and return True, or return False if that date is already complete."""
        previous_date = self.last_date()
        if (
            previous_date
            and day <= previous_date
            and self.warehouse.is_loaded(self.history.name, day)
        ):
            return False
        headers = self._headers()
        if headers.last_batch() not in (
            day.toordinal(),
            previous_date.toordinal() if previous_date else 0,
        ):
            raise ValueError(
                f"the delivery of {date.fromordinal(headers.last_batch())} must be finished first"
            )
        if previous_date and day < previous_date:
            raise ValueError(f"the summary is already past {day}")
        headers.upsert(
            conform_types(
                delivery.select(self.key, *self.newest_by, *self.header_dims)
            ),
            day.toordinal(),
        )
        return True

    def _publish(self, deltas: DataFrame, day: date) -> None:
        dims = [*self.line_dims, *self.header_dims]
        previous_date = self.last_date()
        with temporary_stages():
            totals = materialize(self._added_to(previous_date, deltas))
            has_lines = F.greatest(
                F.lit(False), *(F.col(name) != 0 for name in self.metrics)
            )
            outputs = (self.summary, totals.filter(has_lines)), (
                self.history,
                totals.filter("has_changed"),
            )
            dated_outputs = (
                (model, with_standard_columns(df.select(*dims, *self.metrics), day))
                for model, df in outputs
            )
            run_concurrently(
                self.warehouse.spark,
                [
                    partial(publish_table, self.warehouse, *output, day)
                    for output in dated_outputs
                ],
            )
        stored_dates = map(as_date, self.warehouse.partitions(self.summary.name))
        self.warehouse.drop_partitions(
            self.summary.name,
            [
                stored_date
                for stored_date in stored_dates
                if stored_date < (previous_date or day)
            ],
        )

    def _headers(self) -> KeyedTable:
        bucketed_model = self.headers.bucketed(
            self.key, self.warehouse.record(self.lines.name)["buckets"]
        )
        return KeyedTable(self.warehouse, bucketed_model, [self.key], self.newest_by)

    def _added_to(self, previous_date: date | None, deltas: DataFrame) -> DataFrame:
        combined_df = deltas.withColumn("_is_new", F.lit(True))
        if previous_date:
            previous_summary = self.warehouse.scan_partition(
                self.summary.name, previous_date
            )
            combined_df = combined_df.union(
                previous_summary.select(*deltas.columns, F.lit(False))
            )
        change_flags = (
            F.sum(F.when(F.col("_is_new"), F.col(name))) != 0 for name in self.metrics
        )
        sums = (F.sum(name).alias(name) for name in self.metrics)
        groups = combined_df.groupBy(*self.line_dims, *self.header_dims)
        return groups.agg(
            *sums, F.greatest(F.lit(False), *change_flags).alias("has_changed")
        )


class IncrementalSummary(_BaseIncrementalSummary):
    """An incremental summary over immutable lines and changing headers."""

    def store_lines(self, lines: DataFrame, buckets: int | None = None) -> None:
        """Aggregate and store the lines unless already loaded. ``buckets`` defaults to an estimate from their size."""
        if not self.warehouse.is_loaded(self.lines.name):
            totals = aggregate_metrics(
                lines.dropna(subset=self.key), [self.key, *self.line_dims], self.metrics
            )
            self.warehouse.replace(
                self.lines.bucketed(self.key, buckets or estimate_bucket_count(lines)),
                conform_types(totals),
            )

    def apply(self, delivery: DataFrame, bizdate: Day) -> None:
        """Merge one date's header versions, and publish the summary and its changes.

        The first date must be a full load. A completed date is skipped; an interrupted one is rerun from the start.
        """
        if self._merge_headers(delivery, as_date(bizdate)):
            self._publish(self.differences(delivery), as_date(bizdate))

    def differences(self, delivery: DataFrame) -> DataFrame:
        """Return the metric deltas of the last merged batch: negative for the old groups, positive for the new."""
        key_filter = build_key_filter(delivery, self.key)
        changes = self._headers().last_changes(self.header_dims).filter(key_filter)
        affected_lines = (
            self.warehouse.read(self.lines.name)
            .filter(key_filter)
            .join(changes.hint("shuffle_hash"), self.key)
        )
        signed_df = affected_lines.selectExpr(
            "*", "stack(2, -1, old, 1, new) AS (_sign, _state)"
        ).filter("_state IS NOT NULL")
        delta_exprs = (
            f"if(_sign < 0, -`{name}`, `{name}`) AS `{name}`" for name in self.metrics
        )
        return signed_df.selectExpr(*self.line_dims, "_state.*", *delta_exprs)


class TwoSidedIncrementalSummary(_BaseIncrementalSummary):
    """An incremental summary that handles line inserts, updates and deletes as well as header changes.

    Each header's line totals are stored as a single row with one array entry per combination of
    ``line_dims``, so these should have low cardinality. The row is replaced whenever any of its lines changes.
    The summary delta is the changed totals joined to the old headers, plus the new totals joined to the
    changed headers, which avoids double counting when a header and its lines change on the same date.
    """

    def apply(
        self,
        delivery: DataFrame,
        lines: DataFrame,
        bizdate: Day,
        buckets: int | None = None,
    ) -> None:
        """Merge one date's header versions and lines, and publish the summary and its changes.

        ``lines`` must contain all lines, including deleted ones, of every header with a changed line. A line that
        was reassigned or hard-deleted also needs a tombstone under its old header. The first date must be
        a full load and fixes ``buckets``, which defaults to an estimate from the size of ``lines``. A completed
        date is skipped; an interrupted one is rerun from the start.
        """
        day = as_date(bizdate)
        totals = self._totals_per_header(lines)
        if not self.warehouse.exists(self.lines.name):
            self._line_totals(buckets or estimate_bucket_count(lines)).create(totals)
        if self._merge_headers(delivery, day):
            self._line_totals().upsert(totals, day.toordinal())
            self._publish(self.differences(), day)

    def differences(self) -> DataFrame:
        """Return the metric deltas of the last merged date: negative for the old groups, positive for the new."""
        headers = self._headers()
        totals = self._line_totals()
        line_deltas = self._moved(totals, [LINE_TOTALS], headers.read_before_last())
        return line_deltas.union(self._moved(headers, self.header_dims, totals.read()))

    def _moved(
        self,
        changed_table: KeyedTable,
        tracked_columns: Sequence[str],
        other: DataFrame,
    ) -> DataFrame:
        key_filter = build_key_filter(changed_table.last_written(), self.key)
        changes = changed_table.last_changes(tracked_columns).filter(key_filter)
        joined_df = other.filter(key_filter).join(
            changes.hint("shuffle_hash"), self.key
        )
        signed_df = joined_df.selectExpr(
            "*", "stack(2, -1, old, 1, new) AS (_sign, _state)"
        ).filter("_state IS NOT NULL")
        exploded_df = signed_df.select("*", "_state.*").select(
            "_sign", *self.header_dims, F.inline(LINE_TOTALS)
        )
        delta_exprs = (
            f"if(_sign < 0, -`{name}`, `{name}`) AS `{name}`" for name in self.metrics
        )
        return exploded_df.selectExpr(*self.line_dims, *self.header_dims, *delta_exprs)

    def _totals_per_header(self, lines: DataFrame) -> DataFrame:
        flagged_lines = lines.dropna(subset=self.key).withColumn(
            "_is_live", F.col(DELETED_FLAG) == 0
        )
        totals = conform_types(
            aggregate_metrics(
                flagged_lines, [self.key, "_is_live", *self.line_dims], self.metrics
            )
        )
        active_entry = F.when(
            F.col("_is_live"), F.struct(*self.line_dims, *self.metrics)
        )
        return totals.groupBy(self.key).agg(
            F.sort_array(F.collect_list(active_entry)).alias(LINE_TOTALS)
        )

    def _line_totals(self, buckets: int | None = None) -> KeyedTable:
        buckets = buckets or self.warehouse.record(self.lines.name)["buckets"]
        return KeyedTable(
            self.warehouse, self.lines.bucketed(self.key, buckets), [self.key]
        )
