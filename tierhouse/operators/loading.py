"""Publish models as daily partitions: full snapshots, incremental loads, retention and schema evolution."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.conventions import (
    INCREMENT_SUFFIX,
    LANDED_LAYER,
    LEADING_COLUMNS,
    MODEL_LAYERS,
    PARTITION_COLUMN,
    REPORT_INPUT_LAYERS,
    REPORT_LAYERS,
    RETENTION_DAYS,
    SNAPSHOT_SUFFIX,
    WIDE_LAYERS,
    Day,
    as_date,
    is_valid_column_name,
    layer_of,
)
from tierhouse.operators.joins import join_dimension
from tierhouse.operators.projection import conform_types, with_standard_columns
from tierhouse.operators.unions import latest_per_key, union_by_name
from tierhouse.sources.model import Join, Model
from tierhouse.sources.warehouse import Warehouse

_ALLOWED_SOURCE_LAYERS = dict.fromkeys(WIDE_LAYERS, (LANDED_LAYER,)) | dict.fromkeys(
    REPORT_LAYERS, REPORT_INPUT_LAYERS
)


def validate_model(model: Model, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if a model violates the naming, leading-column or layering rules.

    Layers in the model's ``also_reads`` are exempt here, but the layering audit still reports them.
    """
    if model.layer not in MODEL_LAYERS or not model.name.endswith(
        (SNAPSHOT_SUFFIX, INCREMENT_SUFFIX)
    ):
        raise ValueError(
            f"{model.name} must start with its layer and end in _df or _di"
        )
    if tuple(columns[:2]) != LEADING_COLUMNS:
        raise ValueError(
            f"the first columns of {model.name} must be {' and '.join(LEADING_COLUMNS)}"
        )
    if invalid_columns := [name for name in columns if not is_valid_column_name(name)]:
        raise ValueError(
            f"column names are not ASCII snake_case: {', '.join(invalid_columns)}"
        )
    allowed_layers = (
        [*_ALLOWED_SOURCE_LAYERS[model.layer], *model.also_reads]
        if model.layer in _ALLOWED_SOURCE_LAYERS
        else None
    )
    if allowed_layers and (
        disallowed_tables := [
            name for name in model.upstream if layer_of(name) not in allowed_layers
        ]
    ):
        raise ValueError(
            f"{model.name} may read only {', '.join(allowed_layers)} tables, not {', '.join(disallowed_tables)}"
        )


def publish_table(
    warehouse: Warehouse, model: Model, rows: DataFrame, bizdate: Day
) -> DataFrame:
    """Cast ``rows`` to standard types, overwrite the model's ``bizdate`` partition, and return the stored rows.

    The table is created from the schema of ``rows`` if it does not exist. Other partitions are unchanged.
    """
    return publish_dates(warehouse, model, rows, [bizdate])


def publish_dates(
    warehouse: Warehouse, model: Model, rows: DataFrame, dates: Sequence[Day]
) -> DataFrame:
    """Like ``publish_table``, but write several date partitions in a single pass over ``rows``."""
    validate_model(model, rows.columns)
    warehouse.overwrite_partitions(
        model, conform_types(rows), [as_date(day) for day in dates]
    )
    return warehouse.scan_dates(model.name, dates)


def publish_with_schema_evolution(
    warehouse: Warehouse, model: Model, rows: DataFrame, bizdate: Day
) -> DataFrame:
    """Like ``publish_table``, but first add any new columns and lineage to the existing table.

    Other partitions are not rewritten and return null for new columns. Columns missing from ``rows`` are set to null.
    """
    rows = conform_types(rows)
    if warehouse.exists(model.name):
        stored_comments = {
            column["name"]: column["comment"]
            for column in warehouse.record(model.name)["columns"]
        }
        model = replace(model, comments=stored_comments | dict(model.comments))
        stored_schema = warehouse.read(model.name).schema
        missing_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in stored_schema
            if field.name not in rows.columns
        }
        rows = rows.withColumns(missing_columns).select(
            *dict.fromkeys([*stored_schema.names, *rows.columns])
        )
        validate_model(model, rows.columns)
        warehouse.add_columns(model, rows.schema)
    return publish_table(warehouse, model, rows, bizdate)


def load_snapshot(
    warehouse: Warehouse, model: Model, snapshot: DataFrame, bizdate: Day
) -> DataFrame:
    """Add the business date to a full snapshot and write it to a ``_df`` model."""
    _require_suffix(model, SNAPSHOT_SUFFIX)
    return publish_table(
        warehouse, model, with_standard_columns(snapshot, bizdate), bizdate
    )


def load_increment(
    warehouse: Warehouse,
    model: Model,
    changes: DataFrame,
    change_time_column: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    first: Day,
    last: Day,
) -> list[date]:
    """Upsert changes, including late-arriving ones, into a ``_di`` model by the date of ``change_time_column``.

    Each partition keeps the latest row per key by ``order_by``, so reloading a batch is idempotent.
    Changes dated outside ``first`` to ``last`` are ignored. Only the affected partitions are read and
    rewritten; their dates are returned.
    """
    _require_suffix(model, INCREMENT_SUFFIX)
    dated_df = conform_types(
        with_standard_columns(changes, F.to_date(change_time_column))
    )
    dated_df = dated_df.filter(
        F.col(PARTITION_COLUMN).between(as_date(first), as_date(last))
    )
    validate_model(model, dated_df.columns)
    warehouse.create(model, dated_df.schema)
    affected_dates = {
        row[0] for row in dated_df.select(PARTITION_COLUMN).distinct().collect()
    }

    backup = Model(
        f"tmp_{model.name}_backup", f"{model.comment}（改写前的副本）", model.comments
    )
    backup_dates = _back_up_partitions(warehouse, model, backup, affected_dates)
    dates = sorted(affected_dates.union(backup_dates))
    if backup_dates:
        dated_df = union_by_name(
            [
                dated_df,
                *(
                    warehouse.scan_dates(table.name, backup_dates)
                    for table in (model, backup)
                ),
            ]
        )
    if dates:
        publish_dates(
            warehouse,
            model,
            latest_per_key(dated_df, [PARTITION_COLUMN, *keys], order_by),
            dates,
        )
    warehouse.drop_partitions(backup.name, backup_dates)
    return dates


def _back_up_partitions(
    warehouse: Warehouse, model: Model, backup: Model, dates: set[date]
) -> list[date]:
    """Back up partitions that are about to be rewritten in place, and return all dates that have a backup.

    Without a backup, a failure during a partition swap would lose rows from earlier batches. Backups
    left by a failed run are preserved so that their rows are merged back in.
    """
    backup_dates = map(
        as_date,
        warehouse.partitions(backup.name) if warehouse.exists(backup.name) else [],
    )
    recovery_dates = {
        day for day in backup_dates if warehouse.is_loaded(backup.name, day)
    }
    pending_dates = sorted(
        day for day in dates - recovery_dates if warehouse.is_loaded(model.name, day)
    )
    if pending_dates:
        warehouse.overwrite_partitions(
            backup, warehouse.scan_dates(model.name, pending_dates), pending_dates
        )
    return sorted(recovery_dates.union(pending_dates))


def expire_partitions(
    warehouse: Warehouse, table: str, as_of: Day, days: int = RETENTION_DAYS
) -> list[date]:
    """Drop partitions that are at least ``days`` days old on ``as_of``, and return their dates."""
    if days < 1:
        raise ValueError("retention must keep at least one day")
    cutoff_date = as_date(as_of) - timedelta(days=days)
    expired_dates = sorted(
        day for day in map(as_date, warehouse.partitions(table)) if day <= cutoff_date
    )
    warehouse.drop_partitions(table, expired_dates)
    return expired_dates


@dataclass(frozen=True)
class LookupField:
    """A new field read from column ``value`` of the landed ``table``, joining its ``key`` to the wide table's ``via``."""

    name: str
    comment: str
    via: str
    table: str
    key: str = "id"
    value: str = "name"


def add_report_field(
    warehouse: Warehouse,
    wide: Model,
    report: Model,
    rows: DataFrame,
    field: LookupField,
    bizdate: Day,
) -> None:
    """Add a lookup field to an existing wide table, and then to its downstream report.

    ``rows`` are the wide table's rows for ``bizdate`` without the field. The report reads the field only
    from the wide table. Other partitions are not rewritten and return null for it. Both catalog
    records get the column and the new lineage. The operation is idempotent.
    """
    lookup_join = Join(
        field.table, f"{wide.name}.{field.via} = {field.table}.{field.key}"
    )
    wide = replace(
        wide,
        comments={**wide.comments, field.name: field.comment},
        joins=[*wide.joins, lookup_join],
    )
    enriched_df = join_dimension(
        conform_types(rows),
        warehouse.read(field.table),
        {field.via: field.key},
        {field.name: field.value},
    )
    wide_df = publish_with_schema_evolution(warehouse, wide, enriched_df, bizdate)
    report_df = wide_df.select(
        *dict.fromkeys([*warehouse.read(report.name).columns, field.name])
    )
    publish_with_schema_evolution(warehouse, report, report_df, bizdate)


def _require_suffix(model: Model, suffix: str) -> None:
    if not model.name.endswith(suffix):
        raise ValueError(
            f"this kind of load needs a table whose name ends in {suffix}, not {model.name}"
        )
