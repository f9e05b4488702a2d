"""The warehouse: a Spark database of commented, partitioned tables under one folder.

::

    <location>/<table>/_pt=2024-06-30/part-....parquet
    <location>/<table>/_pt=2024-06-30/_LOADED      empty marker, written last; a load is incomplete without it
    <location>/metadata/<layer>/<table>.json       the table's catalog record

Catalog records let a new session discover the tables without a metastore, and they identify which
folders the warehouse manages. Stored rows are only ever replaced through Spark's
``INSERT OVERWRITE`` on one of these tables.
"""

import hashlib
import json
import secrets
import threading
from collections import ChainMap
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.conventions import PARTITION_COLUMN, Day, as_date, layer_of
from tierhouse.runtime import (
    MAX_CONCURRENT_STEPS,
    SPLIT_BYTES,
    Result,
    bounded_tasks,
    run_concurrently,
    new_scratch_path,
)
from tierhouse.sources.folder import Folder
from tierhouse.sources.model import Model
from tierhouse.sources.totals import ControlTotalsObserver, TotalsMismatch
from tierhouse.sources.workspace import METADATA_FOLDER, read_visible_files

LOAD_MARKER = "_LOADED"
# Above this partition count, file lookups and marker writes run concurrently.
_MAX_SEQUENTIAL_PARTITIONS = 32
_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"
# A Hive metastore cannot parse a filter on a column that starts with an underscore, such as _pt.
# These settings make Spark fall back to pruning by partition name instead of failing.
_PRUNING_FALLBACK_SETTINGS = (
    "spark.sql.hive.metastorePartitionPruningFallbackOnException",
    "spark.sql.hive.metastorePartitionPruningFastFallback",
)

# Row groups are not splittable, so cap them at the input split size of downstream loads.
_FILE_OPTIONS = {
    "parquet": {"compression": "zstd", "parquet.block.size": str(SPLIT_BYTES)}
}
# Parquet sizes each row group's Bloom filter to its key count, halving from a 4 MB maximum.
_BLOOM_OPTIONS = """'parquet.bloom.filter.enabled#{key}' 'true', 'parquet.bloom.filter.adaptive.enabled' 'true',
    'parquet.bloom.filter.max.bytes' '4194304', 'parquet.bloom.filter.candidates.number#{key}' '12' """

# A business date, an integer or a string without special characters.
PartitionValue = date | int | str


class Warehouse:
    """Creates, loads and reads the tables under ``location``, which defaults to a new scratch folder."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, location or new_scratch_path(spark, "warehouse"))
        self._records: dict[str, dict] = {}
        self._attaching = threading.RLock()
        self.location = self._folder.location
        self.database = (
            database
            or f"tierhouse_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        if spark.conf.get("spark.sql.catalogImplementation") == "hive":
            for setting in _PRUNING_FALLBACK_SETTINGS:
                spark.conf.set(setting, "true")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_identifier(self.database)} LOCATION {sql_string_literal(self.location)}"
        )

    def sql_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{sql_identifier(self.database)}.{sql_identifier(table)}"

    def exists(self, table: str) -> bool:
        """Return whether the table is defined, loaded or not. Registers it if an earlier session created it."""
        with self._attaching:
            if table not in self._records and self._folder.exists(
                _get_metadata_path(table)
            ):
                self._reattach(
                    table,
                    json.loads(self._folder.read_text(_get_metadata_path(table)))[
                        table
                    ],
                )
            return table in self._records

    def record(self, table: str) -> dict:
        """Return the table's catalog record."""
        if not self.exists(table):
            raise LookupError(f"no table {table} in {self.location}")
        return self._records[table]

    def record_files(self) -> DataFrame:
        """Return all catalog records as ``(path, content)`` workspace files for the catalog jobs."""
        if not self._folder.exists(METADATA_FOLDER):
            return self.spark.sql("SELECT '' AS path, '' AS content WHERE false")
        return read_visible_files(self.spark, self._folder, [METADATA_FOLDER]).select(
            "path", "content"
        )

    def create(self, model: Model, schema: StructType) -> bool:
        """Create the table if it doesn't exist, and return whether it was created.

        An existing table must match ``schema``. Its catalog record is updated with the model's lineage
        to reflect the inputs of the latest load.
        """
        record = model.record(schema)
        if self.exists(model.name):
            existing_record = self.record(model.name)
            if _get_schema_signature(record) != _get_schema_signature(existing_record):
                raise ValueError(
                    f"the rows don't fit the stored columns of {model.name}; see add_columns"
                )
            if (
                updated_record := existing_record
                | {key: record[key] for key in ("base_table", "joins")}
            ) != existing_record:
                self._save_record(model.name, updated_record)
                self._records[model.name] = updated_record
            return False
        has_files = self._folder.first_match(f"{model.name}/*") is not None
        if has_files or self.spark.catalog.tableExists(self.sql_name(model.name)):
            raise FileExistsError(
                f"{model.name} exists in {self.location} but is not a warehouse table"
            )
        self._save_record(model.name, record)
        self._register(model.name, record)
        return True

    def add_columns(self, model: Model, schema: StructType) -> None:
        """Add the new columns in ``schema`` and update the table's lineage. They are null for existing rows."""
        existing_record = self.record(model.name)
        record = model.record(schema)
        if not _get_schema_signature(existing_record) <= _get_schema_signature(record):
            raise ValueError(
                f"columns of {model.name} can be added, but not dropped or retyped"
            )
        if record != existing_record:
            self._save_record(model.name, record)
            self._reattach(model.name, record)

    def read(self, table: str) -> DataFrame:
        """Read the whole table, with columns in their published order."""
        columns = [
            sql_identifier(column["name"]) for column in self.record(table)["columns"]
        ]
        self.spark.catalog.refreshTable(self.sql_name(table))
        return self.spark.sql(
            f"SELECT {', '.join(columns)} FROM {self.sql_name(table)}"
        )

    def scan_partition(self, table: str, bizdate: Day) -> DataFrame:
        """Read one business date, pruning all other partitions. The date is required."""
        return self.scan_dates(table, [bizdate])

    def scan_dates(self, table: str, dates: Iterable[Day]) -> DataFrame:
        """Read the partitions for several business dates, typically from an incremental table."""
        partition_dates = [as_date(day) for day in dates]
        return self.read(table).filter(F.col(PARTITION_COLUMN).isin(partition_dates))

    def partitions(self, table: str) -> list[str]:
        """Return the table's partition values from the catalog."""
        self.record(table)
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.sql_name(table)}"
        ).collect()
        return [row.partition.partition("=")[2] for row in partition_rows]

    def loaded_at(
        self, table: str, partition: PartitionValue | None = None
    ) -> int | None:
        """Return when the last load of the partition or whole table completed, or None if none has."""
        if not self.exists(table):
            return None
        return self._folder.touched_at(f"{self._path(table, partition)}/{LOAD_MARKER}")

    def is_loaded(self, table: str, partition: PartitionValue | None = None) -> bool:
        """Return whether the partition or whole table is fully loaded."""
        return self.loaded_at(table, partition) is not None

    def loaded_partitions(self, table: str) -> list[str]:
        """Return the sorted values of fully loaded partitions, or an empty list if the table doesn't exist."""
        existing_partitions = self.partitions(table) if self.exists(table) else []
        return sorted(
            value for value in existing_partitions if self.is_loaded(table, value)
        )

    def overwrite_partition(self, model: Model, rows: DataFrame, bizdate: Day) -> None:
        """Overwrite one business date with ``rows``, leaving other partitions unchanged."""
        self.overwrite_partitions(model, rows, [as_date(bizdate)])

    def overwrite_partitions(
        self,
        model: Model,
        rows: DataFrame,
        values: Sequence[PartitionValue],
        observer: ControlTotalsObserver | None = None,
    ) -> None:
        """Overwrite exactly the listed partitions in one job.

        The old files stay in place until the new ones are complete, so ``rows`` may read from the target
        table and a failed job changes nothing. A listed partition with no rows is truncated, and a row in
        an unlisted partition fails the job. If ``observer`` fails validation, no new file is marked as loaded.
        """
        created = self.create(model, rows.schema)
        partition_col = F.col(model.partition_by)
        partition_error = F.raise_error(
            F.lit(f"a row lies outside the partitions of {model.name} being loaded")
        )
        validated_df = rows.withColumn(
            model.partition_by,
            F.when(partition_col.isin(*values), partition_col).otherwise(
                partition_error
            ),
        )
        for value in self._swap_in(
            model.name, validated_df, [] if created else values, observer
        ):
            self._empty(model.name, value)
        # Spark only registers partitions that receive rows, but a date with no data still counts as loaded.
        first_files = self._for_each(self._first_file, model.name, values)
        if empty_partition_clauses := [
            self._clause(model.name, value)
            for value in values
            if not first_files[value]
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(model.name)} ADD IF NOT EXISTS {' '.join(empty_partition_clauses)}"
            )
        self._for_each(self._mark_loaded, model.name, values)

    def replace(
        self,
        model: Model,
        rows: DataFrame,
        observer: ControlTotalsObserver | None = None,
    ) -> None:
        """Overwrite the whole table. If ``observer`` fails validation, the table doesn't count as loaded."""
        created = self.create(model, rows.schema)
        existing_partitions = (
            self.partitions(model.name) if model.partition_by and not created else []
        )
        try:
            self.drop_partitions(
                model.name,
                self._swap_in(model.name, rows, existing_partitions, observer),
            )
        except TotalsMismatch as exc:
            # Overwriting partitions leaves the table-level marker in place, so invalidate it explicitly.
            if self.is_loaded(model.name):
                self._folder.write_text(f"{model.name}/{LOAD_MARKER}", str(exc))
            raise
        self._mark_loaded(model.name)

    def append(
        self,
        model: Model,
        rows: DataFrame,
        observer: ControlTotalsObserver | None = None,
    ) -> None:
        """Append ``rows`` to the table."""
        self.create(model, rows.schema)
        # Hadoop commits every finished task under the attempt ID, including those left behind by a
        # killed job. A unique ID prevents this job from committing that orphaned output.
        writer = self._arranged(model.name, rows, observer).write.option(
            _ATTEMPT_SETTING, 1 + secrets.randbelow(2**30)
        )
        writer = writer.options(**_FILE_OPTIONS.get(model.format, {}))
        with bounded_tasks(rows):
            writer.save(
                self._folder.uri(model.name), model.format, "append", model.partition_by
            )
        self._sync_partitions(model.name)

    def drop_partitions(self, table: str, values: Sequence[PartitionValue]) -> None:
        """Remove the given partitions from storage and the catalog, leaving the others unchanged."""
        for value in values:
            self._empty(table, value)
        if clauses := ", ".join(self._clause(table, value) for value in values):
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(table)} DROP IF EXISTS {clauses}"
            )

    def _arranged(
        self, table: str, rows: DataFrame, observer: ControlTotalsObserver | None
    ) -> DataFrame:
        """Select columns in table order, then repartition by bucket key if bucketed, or else sort within partitions."""
        record = self.record(table)
        sort_columns = [
            column for column in (record["partition_by"], *record["order_by"]) if column
        ]
        rows = rows.selectExpr(
            *map(sql_identifier, self.spark.table(self.sql_name(table)).columns)
        )
        if record.get("bucket_by"):
            rows = rows.repartition(record["buckets"], record["bucket_by"])
            sort_columns = []
        rows = observer.watch(rows) if observer else rows
        return rows.sortWithinPartitions(*sort_columns) if sort_columns else rows

    def _swap_in(
        self,
        table: str,
        rows: DataFrame,
        values: Sequence[PartitionValue],
        observer: ControlTotalsObserver | None,
    ) -> list[PartitionValue]:
        """Run a dynamic partition overwrite and return the partitions in ``values`` that still hold old files."""
        old_files = {
            value: path
            for value, path in self._for_each(self._first_file, table, values).items()
            if path
        }
        with bounded_tasks(rows):
            self._arranged(table, rows, observer).write.insertInto(
                self.sql_name(table), overwrite=True
            )
        if observer:
            observer.settle()
        new_files = self._for_each(self._first_file, table, list(old_files))
        return [value for value, path in old_files.items() if path == new_files[value]]

    def _for_each(
        self,
        action: Callable[[str, PartitionValue], Result],
        table: str,
        values: Sequence[PartitionValue],
    ) -> dict[PartitionValue, Result]:
        """Return the result of ``action`` for each partition. It is I/O-bound, so large sets run concurrently."""

        def run_sequentially(
            chunk: Sequence[PartitionValue],
        ) -> dict[PartitionValue, Result]:
            return {value: action(table, value) for value in chunk}

        values = list(dict.fromkeys(values))
        if len(values) <= _MAX_SEQUENTIAL_PARTITIONS:
            return run_sequentially(values)
        steps = [
            partial(run_sequentially, values[start::MAX_CONCURRENT_STEPS])
            for start in range(MAX_CONCURRENT_STEPS)
        ]
        results = ChainMap(*run_concurrently(self.spark, steps))
        return {value: results[value] for value in values}

    def _first_file(self, table: str, value: PartitionValue) -> str | None:
        return self._folder.first_match(f"{self._path(table, value)}/[^_.]*")

    def _empty(self, table: str, value: PartitionValue) -> None:
        nulls = ", ".join(["NULL"] * (len(self.record(table)["columns"]) - 1))
        target = f"{self.sql_name(table)} {self._clause(table, value)}"
        self.spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} WHERE false")

    def _mark_loaded(self, table: str, value: PartitionValue | None = None) -> None:
        self._folder.touch(f"{self._path(table, value)}/{LOAD_MARKER}")

    def _clause(self, table: str, value: PartitionValue) -> str:
        return f"PARTITION ({sql_identifier(self.record(table)['partition_by'])} = {sql_string_literal(str(value))})"

    def _path(self, table: str, value: PartitionValue | None) -> str:
        return (
            table
            if value is None
            else f"{table}/{self.record(table)['partition_by']}={value}"
        )

    def _save_record(self, table: str, record: dict) -> None:
        document = json.dumps({table: record}, ensure_ascii=False, indent=2)
        self._folder.write_text(_get_metadata_path(table), document)

    def _register(self, table: str, record: dict) -> None:
        options = "partitionOverwriteMode 'dynamic'"
        options += "".join(
            f", '{name}' '{value}'"
            for name, value in _FILE_OPTIONS.get(record["format"], {}).items()
        )
        layout = (
            f"PARTITIONED BY ({sql_identifier(record['partition_by'])})"
            if record["partition_by"]
            else ""
        )
        if bucket_key := record.get("bucket_by"):
            options += f", {_BLOOM_OPTIONS.format(key=bucket_key)}"
            column = sql_identifier(bucket_key)
            layout += f" CLUSTERED BY ({column}) SORTED BY ({column}) INTO {record['buckets']} BUCKETS"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.sql_name(table)} ({_build_column_ddl(record["columns"])})
            USING {record["format"]} OPTIONS ({options}) {layout}
            LOCATION {sql_string_literal(self._folder.uri(table))} COMMENT {sql_string_literal(record["logic_summary"])}
            TBLPROPERTIES (layer = {sql_string_literal(record["layer"])})"""
        )
        self._records[table] = record

    def _reattach(self, table: str, record: dict) -> None:
        """Sync Spark's catalog with a catalog record and the partitions written by other sessions."""
        self._register(table, record)
        existing_columns = self.spark.table(self.sql_name(table)).columns
        if new_columns := [
            column
            for column in record["columns"]
            if column["name"] not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(table)} ADD COLUMNS ({_build_column_ddl(new_columns)})"
            )
        self._sync_partitions(table)

    def _sync_partitions(self, table: str) -> None:
        if self.record(table)["partition_by"] and self._folder.exists(table):
            self.spark.sql(f"MSCK REPAIR TABLE {self.sql_name(table)} SYNC PARTITIONS")


def _get_metadata_path(table: str) -> str:
    return f"{METADATA_FOLDER}{layer_of(table).lower()}/{table}.json"


def _get_schema_signature(record: dict) -> set[tuple[str, str, bool]]:
    return {
        (c["name"], c["stored_as"], c["name"] == record["partition_by"])
        for c in record["columns"]
    }


def _build_column_ddl(columns: Iterable[dict]) -> str:
    return ", ".join(
        f"{sql_identifier(c['name'])} {c['stored_as']} COMMENT {sql_string_literal(c['comment'])}"
        for c in columns
    )


def sql_identifier(identifier: str) -> str:
    """Quote a table or column name for use in SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Return a SQL string literal. ``$`` is escaped because Spark substitutes ``${...}`` even inside literals."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\047").replace("$", "\\u0024")
        + "'"
    )
