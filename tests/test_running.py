"""Tests for the CLI, the shared directory, predicate pushdown and column pruning."""

import inspect
import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import get_query_plan, rows
from tierhouse import cli, runtime
from tierhouse.plans.reports import details, summaries


def test_every_job_is_a_documented_command():
    for name, job in cli.all_jobs().items():
        assert inspect.getdoc(job), name
        assert next(iter(inspect.signature(job).parameters)) == "spark"
    assert "warehouse_daily_run" in cli.build_parser().format_help()


def test_cli_options_are_passed_to_job(
    spark, warehouse, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    date_args = ["--first", "2024-07-02", "--last", "2024-07-03"]
    cli.main(
        ["summary_backfill", small_dir, "--location", warehouse.location, *date_args]
    )
    output = str(tmp_path / "expired")
    cli.main(
        [
            "expire_table",
            warehouse.location,
            "ads_po_order_status_df",
            "2024-07-03",
            "--days",
            "1",
            "--output",
            output,
        ]
    )
    assert rows(spark.read.parquet(output).selectExpr("string(_pt)", "expired")) == [
        ("2024-07-02", True),
        ("2024-07-03", False),
    ]


def test_scratch_path_is_under_configured_shared_dir(spark):
    assert runtime.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "EqualTo(audit_status,3)" in get_query_plan(
        details.open_order_list(spark, small_dir)
    )
    assert "EqualTo(pt,2024-07-08)" in get_query_plan(
        details.lines_with_day_header(spark, small_dir)
    )
    assert "remark" not in get_query_plan(
        summaries.sales_summary_levels(spark, small_dir)
    )


def test_date_partition_is_readable_through_hive_metastore(small_dir, tmp_path):
    """Run in a subprocess with an embedded metastore, because a JVM supports only one catalog implementation."""
    script = f"""
from tierhouse import build_session
from tierhouse.plans.history.partitions import partition_scan_day
spark = build_session("local[2]", {{"spark.sql.catalogImplementation": "hive"}})
print(*partition_scan_day(spark, {small_dir!r}).selectExpr("min(_pt)", "max(_pt)").first())
"""
    environment = os.environ | {"PYTHONPATH": str(Path(cli.__file__).parents[1])}
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert "2024-07-08 2024-07-08" in result.stdout, result.stderr[-2000:]
