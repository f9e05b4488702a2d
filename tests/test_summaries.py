"""Tests for aggregation, ranking and sketch-based profiling."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_query_plan, rows, run_sql
from tierhouse.operators.aggregation import (
    Metric,
    aggregate_metrics,
    distinct_count,
    salted_aggregate,
    summarize_levels,
)
from tierhouse.operators.profiling import estimate_distinct, hot_keys
from tierhouse.operators.reports import summary_report, top_n
from tierhouse.operators.unions import latest_per_key
from tierhouse.plans.models.sql import WITH_LINES
from tierhouse.plans.quality.checks import (
    approx_distinct_summary,
    approx_line_amount_quantiles,
)

BASIC_METRICS = {
    "lines": Metric.rows(),
    "total": Metric.total("amount"),
    "most": Metric.greatest("amount"),
}
DISTINCT_METRICS = {
    "orders": Metric.distinct("order_id"),
    "amounts": Metric.distinct("amount"),
}


@pytest.fixture
def lines(spark):
    return spark.range(5000).selectExpr(
        "id",
        "nullif(id % 3, 0) AS key",
        "nullif(id % 41, 0) AS order_id",
        "if(id % 3 = 2, NULL, id % 17) AS amount",
    )


@pytest.mark.parametrize("dims", [["key"], []])
@pytest.mark.parametrize(
    "metrics", [BASIC_METRICS, DISTINCT_METRICS, BASIC_METRICS | DISTINCT_METRICS]
)
def test_salted_aggregate_matches_unsalted(lines, dims, metrics):
    assert_same_rows(
        salted_aggregate(lines, dims, metrics), aggregate_metrics(lines, dims, metrics)
    )


def test_distinct_count_ignores_nulls(lines):
    assert rows(distinct_count(lines, ["key"], "order_id")) == [
        (None, 40),
        (1, 40),
        (2, 40),
    ]


def test_heavy_level_computes_distinct_counts_from_detail_rows(lines):
    levels = summarize_levels(
        lines, ["key"], [], {"orders": Metric.distinct("order_id")}
    )
    assert rows(levels) == [
        ("heavy", None, 40),
        ("light", None, 40),
        ("light", 1, 40),
        ("light", 2, 40),
    ]


def test_summary_report_filters_by_date_and_exclusive_threshold(spark):
    wide_df = spark.sql(
        """VALUES (DATE '2024-07-01', 'a', 1000.00), (DATE '2024-07-01', 'b', 1000.01), (DATE '2024-07-02', 'a', 5.00)
        AS wide(_pt, pur_id, amount)"""
    )
    summary = summary_report(
        wide_df,
        "2024-07-01",
        [],
        {"total": Metric.total("amount")},
        having="total > 1000",
    )
    assert rows(summary.select("pur_id")) == [("b",)]


@pytest.mark.parametrize("n", [3, 1200])
def test_top_n_per_group_for_small_and_large_n(lines, n):
    ranked = top_n(lines, [F.desc("id")], n, per=["key"]).filter("key IS NULL")
    assert (
        rows(ranked.select("rank", "id"))
        == list(enumerate(range(4998, -1, -3), start=1))[:n]
    )


def test_rank_limit_is_applied_before_the_shuffle(lines):
    for ranked in (
        top_n(lines, ["id"], 10, per=["key"]),
        latest_per_key(lines, ["key"], ["id"]),
    ):
        assert "WindowGroupLimit" in get_query_plan(ranked)
        assert ", Partial" in get_query_plan(ranked)
    assert "TakeOrderedAndProject" in get_query_plan(top_n(lines, [F.desc("id")], 10))


def test_hot_keys_are_detected_whether_clustered_or_evenly_distributed(spark):
    df = spark.range(200_000).selectExpr(
        "CASE WHEN id >= 198000 THEN -1 WHEN id % 50 = 0 THEN NULL ELSE id END AS key"
    )
    assert rows(hot_keys(df, ["key"])) == [
        ("key", None, 3960, 200_000),
        ("key", -1, 2000, 200_000),
    ]


def test_high_cardinality_estimates_are_within_three_percent(spark):
    df = spark.range(600_000).selectExpr("id % 2 AS half", "id div 2 AS value")
    for row in estimate_distinct(
        df, {"fine": ["half"], "all": []}, {"estimate": "value"}
    ).collect():
        assert row.estimate == pytest.approx(300_000, rel=0.03)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_distinct_estimates_are_close_to_the_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, exact = run_sql(
        data_dir,
        f"""{WITH_LINES}
        SELECT if(grouping(month) = 0, 'month', 'tenant'), pur_id, month,
               count(*), count(DISTINCT order_id), count(DISTINCT product_id)
        FROM (SELECT *, date_trunc('month', create_time)::DATE AS month FROM live_lines)
        GROUP BY GROUPING SETS ((pur_id, month), (pur_id))""",
    )
    estimated = {
        row[:3]: row[3:] for row in approx_distinct_summary(spark, data_dir).collect()
    }
    assert len(estimated) == len(exact)
    for row in exact:
        line_count, *estimates = estimated[row[:3]]
        assert line_count == row[3]
        assert estimates == pytest.approx(list(row[4:]), rel=0.05)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    amounts = defaultdict(list)
    for tenant, amount in run_sql(
        data_dir, f"{WITH_LINES} SELECT pur_id, amount FROM live_lines"
    )[1]:
        amounts[tenant].append(amount)
    result = approx_line_amount_quantiles(spark, data_dir).collect()
    assert len(result) == len(amounts)
    for tenant, line_count, *values in result:
        assert line_count == len(amounts[tenant])
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in amounts[tenant]
            assert (
                sum(amount < value for amount in amounts[tenant])
                <= (quantile + 0.005) * line_count
            )
            assert (
                sum(amount <= value for amount in amounts[tenant])
                >= (quantile - 0.005) * line_count
            )
