"""Order history from one full snapshot and daily extracts with late, duplicate and out-of-order records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.conventions import (
    AUDIT_COLUMNS,
    LEADING_COLUMNS,
    PARTITION_COLUMN,
    SOURCE_LAYER,
    TENANT_COLUMN,
    Day,
    as_date,
    date_range,
    source_name,
)
from tierhouse.operators.aggregation import Metric, aggregate_metrics
from tierhouse.operators.history import (
    diff_snapshots,
    on_each_date,
    state_spans,
    with_audit_columns,
)
from tierhouse.operators.keyed_table import KeyedTable
from tierhouse.operators.loading import load_increment, publish_dates
from tierhouse.operators.projection import conform_types, drop_deleted, with_tenant
from tierhouse.operators.unions import latest_per_key, merge_by_key, require_same_types
from tierhouse.runtime import materialize
from tierhouse.sources.model import Join, Model, estimate_bucket_count
from tierhouse.sources.purchasing import (
    DATABASE,
    FIRST_EXTRACT_DATE,
    FULL_COPY_DATE,
    LAST_EXTRACT_DATE,
    ORDER_EXTRACTS,
    ORDER_GROUP,
    ORDERS,
)
from tierhouse.sources.warehouse import Warehouse

__all__ = [
    "order_audit_columns",
    "order_increment_load",
    "order_merge_by_key",
    "order_snapshot_diff",
    "order_snapshot_load",
    "summary_backfill",
]

# Dates per backfill batch. Each batch is computed in one pass, and an interruption loses at most one batch.
BACKFILL_DATES_PER_PASS = 31


def order_model(
    name: str, comment: str, order_by: Sequence[str] = (TENANT_COLUMN,), **comments: str
) -> Model:
    """Build a model sourced from the full order snapshot and the daily extracts."""
    orders = source_name(DATABASE, ORDERS.name)
    extracts = source_name(DATABASE, ORDER_EXTRACTS.name)
    return Model(
        name,
        comment,
        ORDERS.comments | {"order_id": ORDERS.comments["id"]} | comments,
        group=ORDER_GROUP,
        base_table=extracts,
        joins=[Join(orders, f"{extracts}.id = {orders}.id", "FULL")],
        order_by=order_by,
        also_reads=[SOURCE_LAYER],
    )


ORDER_STATES = order_model("dwd_po_order_state_df", "每个业务日期的全部有效订单")
ORDER_CHANGES = order_model(
    "dwd_po_order_change_di", "每个业务日期发生变更的订单", delivered_on="送达日期"
)
MERGED_ORDERS = order_model(
    "ods_trade_order_merged",
    "合并每日变更后的订单",
    order_by=["id"],
    source_pt="来源送达日期",
    action="合并结果",
)
AUDITED_ORDERS = order_model(
    "dwd_po_order_audited_df",
    "带审计时间的订单",
    create_time="首次入仓时间",
    modify_time="最近变更时间",
)
STATUS_SUMMARY = order_model(
    "ads_po_order_status_df",
    "每日按状态的订单汇总",
    order_count="订单数",
    total_amount="含税总额",
)


def _read_order_versions(
    spark: SparkSession, source_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Read the full snapshot and extracts, selecting ``columns`` plus those that determine order state."""
    projection = (TENANT_COLUMN, "id AS order_id", "version", "is_deleted", *columns)
    full_copy, extracts = (
        with_tenant(table.read(spark, source_dir)) for table in (ORDERS, ORDER_EXTRACTS)
    )
    return full_copy.selectExpr(*projection), extracts.selectExpr(*projection, "pt")


def _live_validity_intervals(
    spark: SparkSession, source_dir: str, dates: Sequence[date], *columns: str
) -> DataFrame:
    versions = _read_order_versions(spark, source_dir, *columns)
    return drop_deleted(
        state_spans(*versions, ["order_id"], "version", "pt", dates[0], dates[-1])
    )


def order_snapshot_load(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    first: Day = date(2024, 7, 12),
    last: Day = LAST_EXTRACT_DATE,
) -> DataFrame:
    """Load a full snapshot for each date, containing all non-deleted orders as known on that date."""
    dates = date_range(first, last)
    columns = ("status", "tax_included_amount", "modify_time")
    states = on_each_date(
        _live_validity_intervals(spark, source_dir, dates, *columns), dates
    )
    snapshots = states.select(*LEADING_COLUMNS, "order_id", "version", *columns)
    return publish_dates(Warehouse(spark, location), ORDER_STATES, snapshots, dates)


def order_snapshot_diff(
    spark: SparkSession,
    source_dir: str,
    old: Day = date(2024, 7, 7),
    new: Day = LAST_EXTRACT_DATE,
) -> DataFrame:
    """Return orders added, removed or changed in status or amount between two snapshot dates."""
    compare_columns = ("status", "tax_included_amount")
    dates = as_date(old), as_date(new)
    date_filters = [
        F.lit(day).between(F.col("valid_from"), F.col("valid_to")) for day in dates
    ]
    # Materialize to read the sources only once. States valid on both dates are unchanged, so filter them out.
    intervals = materialize(
        _live_validity_intervals(
            spark, source_dir, sorted(dates), *compare_columns
        ).filter(date_filters[0] != date_filters[1])
    )
    snapshots = (intervals.filter(date_filter) for date_filter in date_filters)
    return conform_types(
        diff_snapshots(*snapshots, ["order_id"], compare_columns).selectExpr(
            "if(new IS NULL, old.pur_id, new.pur_id) AS pur_id",
            "order_id",
            "change",
            "old.status AS old_status",
            "new.status AS new_status",
            "old.tax_included_amount AS old_amount",
            "new.tax_included_amount AS new_amount",
        )
    )


def load_order_changes(
    warehouse: Warehouse,
    extracts: DataFrame,
    first: Day = FIRST_EXTRACT_DATE,
    last: Day = LAST_EXTRACT_DATE,
) -> list[date]:
    """Load one or more extracts into partitions by modification date and return the affected dates."""
    columns = (
        "version",
        "status",
        "tax_included_amount",
        "modify_time",
        "is_deleted",
        "pt AS delivered_on",
    )
    changes = with_tenant(extracts).selectExpr(
        TENANT_COLUMN, "id AS order_id", *columns
    )
    ordering_columns = ["version", "delivered_on"]
    return load_increment(
        warehouse,
        ORDER_CHANGES,
        changes,
        "modify_time",
        ["order_id"],
        ordering_columns,
        first,
        last,
    )


def order_increment_load(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    first: Day = FIRST_EXTRACT_DATE,
    last: Day = LAST_EXTRACT_DATE,
    delivery: Day | None = None,
) -> DataFrame:
    """Incrementally load one ``delivery`` or all; late-arriving rows update their modification date's partition."""
    warehouse = Warehouse(spark, location)
    extracts = ORDER_EXTRACTS.read(spark, source_dir)
    load_order_changes(
        warehouse, _filter_by_delivery_date(extracts, delivery), first, last
    )
    return warehouse.read(ORDER_CHANGES.name)


def _filter_by_delivery_date(extracts: DataFrame, delivery: Day | None) -> DataFrame:
    return (
        extracts
        if delivery is None
        else extracts.filter(F.col("pt") == as_date(delivery))
    )


def merge_extracts(
    warehouse: Warehouse, full_copy: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Upsert extracts into the order table, initialized from the full snapshot, and return the table.

    An order's most recently delivered row replaces the entire record, even if its version is lower.
    After the initial load, only orders in the extracts are read, merged and written.
    """
    require_same_types([full_copy, extracts])
    columns = (
        "id",
        "purchaser_id",
        "version",
        "status",
        "tax_included_amount",
        "remark",
        "modify_time",
        "is_deleted",
    )
    table = KeyedTable(
        warehouse,
        MERGED_ORDERS.bucketed("id", estimate_bucket_count(full_copy)),
        ["id"],
    )
    baseline = conform_types(
        full_copy.selectExpr(
            *columns, "CAST(NULL AS DATE) AS source_pt", "'kept' AS action"
        )
    )
    latest = latest_per_key(extracts, ["id"], ["pt", "version"])
    updates = conform_types(
        latest.selectExpr(*columns, "pt AS source_pt", "'inserted' AS action")
    )
    existing, write = (
        (table.read(among=extracts), table.upsert)
        if table.is_loaded()
        else (baseline, table.rewrite)
    )
    merged = merge_by_key([existing, updates], ["id"], keep_first=["action"])
    action = F.expr("if(action = 'kept' AND source_pt IS NOT NULL, 'replaced', action)")
    write(merged.withColumn("action", action))
    return table.read()


def order_merge_by_key(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    delivery: Day | None = None,
) -> DataFrame:
    """Upsert the extract for one ``delivery`` date, or all extracts, into the order table by key."""
    extracts = _filter_by_delivery_date(
        ORDER_EXTRACTS.read(spark, source_dir), delivery
    )
    return merge_extracts(
        Warehouse(spark, location), ORDERS.read(spark, source_dir), extracts
    )


def audit_order_runs(
    warehouse: Warehouse, full_copy: DataFrame, extracts: DataFrame, copied_on: Day
) -> DataFrame:
    """Apply daily runs to the audited order table and return it; the first run loads the full snapshot.

    Each run is timestamped 23:59:59 on its date, so the result is independent of wall-clock time.
    Subsequent runs merge and write only the orders in their extracts.
    """
    tracked_columns = ("status", "tax_included_amount", "remark", "is_deleted")
    table = KeyedTable(warehouse, AUDITED_ORDERS, ["order_id"])
    first_run_date = as_date(copied_on)
    existing = (
        table.read(among=extracts.selectExpr("id AS order_id"))
        if table.is_loaded()
        else None
    )
    runs = latest_per_key(
        extracts.filter(F.col("pt") > first_run_date), ["id", "pt"], ["version"]
    )
    if existing is None:
        runs = runs.unionByName(full_copy.withColumn("pt", F.lit(first_run_date)))
    updates = conform_types(
        with_tenant(runs).selectExpr(
            TENANT_COLUMN, "id AS order_id", *tracked_columns, "pt"
        )
    )
    run_time = F.expr("make_timestamp_ntz(year(pt), month(pt), day(pt), 23, 59, 59)")
    audited = with_audit_columns(
        updates, run_time, existing, ["order_id"], [TENANT_COLUMN, *tracked_columns]
    )
    write = table.rewrite if existing is None else table.upsert
    write(audited.select(TENANT_COLUMN, "order_id", *tracked_columns, *AUDIT_COLUMNS))
    return table.read()


def order_audit_columns(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    copied_on: Day = FULL_COPY_DATE,
    delivery: Day | None = None,
) -> DataFrame:
    """Maintain each order's first-loaded and last-modified timestamps from one ``delivery`` or all."""
    extracts = _filter_by_delivery_date(
        ORDER_EXTRACTS.read(spark, source_dir), delivery
    )
    return audit_order_runs(
        Warehouse(spark, location), ORDERS.read(spark, source_dir), extracts, copied_on
    )


def summary_backfill(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    first: Day = FIRST_EXTRACT_DATE,
    last: Day = LAST_EXTRACT_DATE,
    dates_per_pass: int = BACKFILL_DATES_PER_PASS,
) -> DataFrame:
    """Backfill the daily status summary for dates in the range that aren't fully loaded yet.

    Orders are aggregated by validity interval before the intervals are expanded into dates, so an
    unchanged order is processed once per batch rather than once per date.
    """
    warehouse = Warehouse(spark, location)
    dates = date_range(first, last)
    missing_dates = [
        day for day in dates if not warehouse.is_loaded(STATUS_SUMMARY.name, day)
    ]
    metrics = {
        "order_count": Metric.rows(),
        "total_amount": Metric.total("tax_included_amount"),
    }
    for start in range(0, len(missing_dates), dates_per_pass):
        batch_dates = missing_dates[start : start + dates_per_pass]
        intervals = _live_validity_intervals(
            spark, source_dir, batch_dates, "status", "tax_included_amount"
        )
        interval_totals = aggregate_metrics(
            intervals, [TENANT_COLUMN, "status", "valid_from", "valid_to"], metrics
        )
        daily_totals = aggregate_metrics(
            on_each_date(interval_totals, batch_dates),
            [*LEADING_COLUMNS, "status"],
            {name: Metric.total(name) for name in metrics},
        )
        publish_dates(
            warehouse,
            STATUS_SUMMARY,
            daily_totals.hint("rebalance", PARTITION_COLUMN),
            batch_dates,
        )
    return warehouse.scan_dates(STATUS_SUMMARY.name, dates)
