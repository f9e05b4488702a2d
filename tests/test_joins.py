"""Tests for broadcast joins, salted joins and wide table joins."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_query_plan, rows
from tierhouse.operators.aggregation import Metric
from tierhouse.operators.integrity import audit_join
from tierhouse.operators.joins import (
    join_dimension,
    join_domains,
    join_header,
    null_salted_join,
    skew_aware_join,
)
from tierhouse.sources.declared import Relation


@pytest.fixture
def shuffled(spark):
    """Disable auto-broadcast and partition coalescing to simulate joins on large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have a null key and another third share one hot key."""
    return spark.range(30_000).selectExpr(
        "id",
        "CAST(CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 5 ELSE id END AS INT) AS key",
    )


@pytest.fixture
def dimension(spark):
    base_df = spark.range(0, 30_000, 5).selectExpr("id AS key", "string(id) AS label")
    return base_df.union(spark.sql("VALUES (NULL, 'null key'), (5, 'repeated key')"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, dimension, shuffled, how):
    salted_df = null_salted_join(facts, dimension, "key", how)
    assert_same_rows(
        salted_df, facts.join(dimension, "key", how).select(salted_df.columns)
    )


def test_null_and_hot_keys_are_distributed_across_partitions(
    facts, dimension, shuffled
):
    def get_max_partition_fraction(df):
        sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
        return max(sizes) / sum(sizes)

    assert get_max_partition_fraction(facts.join(dimension, "key", "left")) > 0.45
    assert get_max_partition_fraction(skew_aware_join(facts, dimension, "key")) < 0.2


def test_only_small_tables_are_broadcast(spark, facts, dimension):
    assert "BroadcastHashJoin" in get_query_plan(
        skew_aware_join(facts, dimension, "key")
    )
    assert "Broadcast" not in get_query_plan(
        skew_aware_join(facts, spark.range(10**9).toDF("key"), "key")
    )


def test_table_with_large_uncompressed_size_is_not_broadcast(spark, facts, tmp_path):
    spark.range(20_000).selectExpr(
        "id AS key", "repeat('x', 32000) AS label"
    ).write.parquet(f"{tmp_path}/side")
    compressed_df = spark.read.parquet(f"{tmp_path}/side")
    assert "Broadcast" in get_query_plan(facts.join(compressed_df, "key", "left"))
    assert "Broadcast" not in get_query_plan(
        skew_aware_join(facts, compressed_df, "key")
    )

    large_df = spark.range(10**9).toDF("key")
    assert "Broadcast" in get_query_plan(compressed_df.join(large_df, "key"))
    assert "Broadcast" not in get_query_plan(
        skew_aware_join(compressed_df, large_df, "key", "inner", row_key="key")
    )


def test_salted_join_supports_composite_hot_key(facts, dimension, shuffled):
    left, right = (df.withColumn("tenant", F.lit("a")) for df in (facts, dimension))
    salted_df = null_salted_join(left, right, ["tenant", "key"])
    assert_same_rows(
        salted_df, left.join(right, ["tenant", "key"], "left").select(salted_df.columns)
    )


def test_invalid_joins_are_rejected(facts, dimension):
    with pytest.raises(ValueError, match="at least one key"):
        skew_aware_join(facts, dimension, [])
    with pytest.raises(TypeError, match="differ in type"):
        skew_aware_join(facts, dimension, {"key": "label"})
    with pytest.raises(ValueError, match="both sides"):
        join_dimension(facts, dimension, "key", {"id": "label"})
    with pytest.raises(ValueError, match="without keys"):
        audit_join(facts, dimension, [], "n:1")
    with pytest.raises(ValueError, match="without keys"):
        Relation("line", "", "n:1", "order", "id")


def test_join_header_ignores_other_date_partitions(spark):
    lines = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id int, order_id int")
    headers = spark.createDataFrame(
        [(date(2024, 7, 1), 10, "a"), (date(2024, 7, 2), 20, "b")],
        "_pt date, id int, code string",
    )
    join_args = lines, headers, {"order_id": "id"}, ["code"]
    assert rows(join_header(*join_args, "2024-07-01")) == [(1, 10, "a")]
    assert rows(join_header(*join_args, "2024-07-01", keep_orphans=True)) == [
        (1, 10, "a"),
        (2, 20, None),
        (3, None, None),
    ]
    with pytest.raises(ValueError, match="date"):
        join_header(*join_args)


def test_join_domains_matches_within_tenant_without_fan_out(spark):
    orders = spark.createDataFrame([("a", 1), (None, 2)], "pur_id string, id int")
    shipments = spark.createDataFrame(
        [("a", 1, 2), ("a", 1, 3), ("b", 1, 9), (None, 2, 9)],
        "pur_id string, line int, n int",
    )
    assert rows(
        join_domains(orders, shipments, {"id": "line"}, {"sent": Metric.total("n")})
    ) == [
        (None, 2, 0),
        ("a", 1, 5),
    ]
