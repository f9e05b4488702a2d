"""Test helpers for comparing results and inspecting query plans and data files."""

import contextlib
import io
import json
import uuid
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tierhouse import Warehouse


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(records) -> list[tuple]:
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(left: DataFrame, right: DataFrame) -> None:
    assert left.dtypes == right.dtypes
    assert rows(left) == rows(right)


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in a directory and return its schema and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.execute(sql)
        return [
            (column[0], str(column[1])) for column in result.description
        ], result.fetchall()


_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, with a small tolerance for doubles."""
    expected_schema, expected = run_sql(data_dir, sql)
    assert [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ] == expected_schema
    actual = to_tuples(df.toArrow())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_scan_metrics(df: DataFrame) -> tuple[int, int]:
    """Run a single-scan query and return the number of files opened and rows read before filtering."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    partitions = scan.inputRDD().partitions()
    return (
        sum(len(partition.files()) for partition in partitions),
        scan.metrics().apply("numOutputRows").value(),
    )


def get_table_dir(warehouse: Warehouse, table: str = "") -> Path:
    return Path(warehouse.location.removeprefix("file:")) / table


def data_files(warehouse: Warehouse, table: str) -> list[Path]:
    return sorted(get_table_dir(warehouse, table).rglob("part-*"))


def assert_files_sorted(warehouse: Warehouse, table: str, column: str) -> None:
    files = data_files(warehouse, table)
    assert files
    for path in files:
        values = to_tuples(pq.ParquetFile(path).read([column]))
        assert values == sort_rows(values)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Simulate opening the warehouse in a new process: its files exist but are not registered in Spark's catalog."""
    return Warehouse(
        warehouse.spark, warehouse.location, database=f"{warehouse.database}_again"
    )


def make_workspace_files(spark: SparkSession, files: dict[str, object]) -> DataFrame:
    """Build a DataFrame of workspace file paths and contents, serializing non-string contents as JSON."""
    contents = [
        (path, body if isinstance(body, str) else json.dumps(body))
        for path, body in files.items()
    ]
    return spark.createDataFrame(contents, "path string, content string")


@contextlib.contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage that ran inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    attempts = map(
        jvm_sc.statusStore().lastStageAttempt,
        sorted({stage for job in jobs for stage in job.stageIds}),
    )
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())


def count_shuffled_rows(stages: list) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)
