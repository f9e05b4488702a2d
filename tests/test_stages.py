"""Tests for materialized intermediate results and the helpers that use their statistics."""

from pathlib import Path

import pytest

from tests.support import rows
from tierhouse import runtime
from tierhouse.operators import membership
from tierhouse.operators.reports import with_position
from tierhouse.runtime import (
    get_stage_metric,
    fits_broadcast,
    materialize,
    row_count,
    run_concurrently,
    temporary_stages,
)


@pytest.mark.parametrize("as_parquet", [False, True])
def test_stage_metrics_are_collected_during_materialization(
    spark, as_parquet, monkeypatch
):
    df = spark.range(100).selectExpr(
        "id", "struct(repeat('é', 5) AS `a.b`, array(1, 2) AS pair) AS nested"
    )
    stage = materialize(df, as_parquet=as_parquet, top="max(id)")
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup())
    assert (
        row_count(stage),
        get_stage_metric(stage, "bytes"),
        get_stage_metric(stage, "top"),
    ) == (100, 5800, 99)
    assert fits_broadcast(stage) and fits_broadcast(stage.select("id"), part_of=stage)
    assert max(tracker.getJobIdsForGroup()) == last_job_id
    monkeypatch.setattr(runtime, "observed_figures", lambda _: None)
    assert get_stage_metric(stage, "bytes") == 5800


def test_temporary_stages_are_released_unless_promoted_to_outer_scope(spark):
    def list_stage_dirs() -> set[Path]:
        return {
            path.parent for path in Path(runtime.get_shared_dir(spark)).rglob("part-*")
        }

    initial_dirs = list_stage_dirs()
    with temporary_stages():
        with temporary_stages() as retain:
            retained_df = retain(
                run_concurrently(spark, [lambda: materialize(spark.range(3))] * 2)[0]
            )
            materialize(spark.range(3), as_parquet=True)
        assert retained_df.count() == 3 and len(list_stage_dirs() - initial_dirs) == 1
    assert list_stage_dirs() <= initial_dirs


def test_reclaim_memory_trims_native_heap_and_preserves_live_stages(spark, caplog):
    stage = materialize(spark.range(3))
    with caplog.at_level("DEBUG", runtime.__name__):
        runtime.reclaim_memory(spark)
    assert "Trim native heap" in caplog.text and stage.count() == 3


@pytest.mark.parametrize(
    ("max_words", "most_passing"), [(membership.MAX_WORDS, 3000), (16, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(membership, "MAX_WORDS", max_words)
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    keys = spark.range(0, 100_000, 100).selectExpr("int(nullif(id, 0)) AS key")
    filtered_df = membership.apply_bloom_filter(df, keys, ["key"])
    assert (
        filtered_df.filter("coalesce(key, 0) % 100 = 0").count()
        == 1000
        <= filtered_df.count()
        <= most_passing
    )


def test_positions_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = (
        session.range(1000)
        .selectExpr("id", "nullif(id DIV 10, 0) AS tens")
        .orderBy("id", ascending=False)
    )
    assert rows(with_position(df, ["tens"], ["id"]).select("id", "position")) == [
        (n, n) for n in range(1000)
    ]
