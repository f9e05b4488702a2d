"""Tests for projections, type standardization and row-level measures."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from tests.support import assert_same_rows, rows
from tierhouse.operators.projection import (
    conform_types,
    drop_deleted,
    filter_values,
    project,
    with_standard_columns,
)
from tierhouse.operators.scalars import (
    cast_columns,
    decode_enums,
    fill_defaults,
    line_amount,
    safe_ratio,
)
from tierhouse.operators.unions import latest_per_key, merge_by_key, union_by_name

EXACT_DECIMAL_CONTEXT = Context(prec=80, rounding=ROUND_HALF_UP)


@pytest.fixture
def orders(spark):
    values = [(1, 7, "NEW", 0), (2, None, "new", 1), (3, 8, None, None)]
    return spark.createDataFrame(
        values,
        "id int, tenant_id bigint, status string COMMENT '状态', is_deleted tinyint",
    )


@pytest.mark.parametrize(
    "columns",
    [["*"], ["nope"], ["ID"], {"订单": "id"}, {"OrderId": "id"}, {"a\n": "id"}],
)
def test_project_rejects_unknown_columns_and_invalid_names(orders, columns):
    with pytest.raises(ValueError):
        project(orders, columns)


def test_drop_deleted_keeps_only_rows_with_zero_flag(orders):
    assert rows(drop_deleted(orders).select("id")) == [(1,)]


def test_filter_values_requires_exact_match(orders):
    assert rows(
        filter_values(orders, {"status": ["NEW", "DONE"], "id": 1}).select("id")
    ) == [(1,)]
    assert rows(filter_values(orders, {"status": []})) == []


def test_standard_columns_are_prepended(orders):
    result = with_standard_columns(orders, "2024-06-30")
    assert result.columns[:2] == ["_pt", "pur_id"]
    assert rows(result.select("_pt", "pur_id")) == [
        (date(2024, 6, 30), tenant) for tenant in (None, "7", "8")
    ]


def test_standard_columns_require_tenant_and_date(orders):
    with pytest.raises(ValueError, match="tenant"):
        with_standard_columns(orders.drop("tenant_id"), "2024-06-30")
    with pytest.raises(ValueError, match="date"):
        with_standard_columns(orders, None)


def test_conform_types_widens_types_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, 0.1, "4.5")],
        "key smallint, a int, b tinyint COMMENT '乙', c float, d string",
    )
    conformed = conform_types(df, declared={"d": "decimal(3,1)"}, keep=["key"])
    assert [dtype for _, dtype in conformed.dtypes] == [
        "smallint",
        "int",
        "bigint",
        "decimal(30,10)",
        "decimal(30,10)",
    ]
    assert rows(conformed) == [(1, 2, 3, Decimal("0.1"), Decimal("4.5"))]
    assert conformed.schema["b"].metadata["comment"] == "乙"
    assert_same_rows(conform_types(conformed, keep=["key"]), conformed)


def test_double_converts_via_shortest_decimal_representation(spark):
    rng = random.Random(0)
    doubles = [
        float(f"{rng.uniform(-10, 10):.{rng.randrange(17)}f}e{rng.randrange(-12, 19)}")
        for _ in range(20_000)
    ]
    doubles += [2.0**power for power in range(-40, 66)]
    df = spark.createDataFrame(
        [(value, value) for value in doubles], "original double, converted double"
    )
    for original, converted in conform_types(df, keep=["original"]).collect():
        assert converted == EXACT_DECIMAL_CONTEXT.quantize(
            Decimal(repr(original)), Decimal("1e-10")
        )


def test_non_finite_or_overflowing_double_becomes_null(spark):
    df = spark.createDataFrame(
        [(float(text),) for text in ("nan", "inf", "-inf", "1e20", "-1e300")],
        "value double",
    )
    assert rows(conform_types(df)) == [(None,)] * 5


def test_unmapped_and_null_codes_get_default_label(orders):
    decoded = decode_enums(orders, {"status": {"NEW": "新建"}})
    assert rows(decoded.select("id", "status_desc")) == [
        (1, "新建"),
        (2, "未知"),
        (3, "未知"),
    ]


def test_defaults_and_casts(spark):
    df = spark.createDataFrame(
        [(Decimal("-2.7"), "x"), (None, "3")], "quantity decimal(5,1), text string"
    )
    cleaned = cast_columns(
        fill_defaults(df, {"quantity": 0}),
        {"quantity": "bigint", "text": "int"},
        lenient=True,
    )
    assert rows(cleaned) == [(-2, None), (0, 3)]


def test_safe_ratio_returns_null_for_zero_or_null_denominator(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (1, 4)], "a int, b int")
    assert rows(safe_ratio(df, "a", "b", "ratio").select("ratio")) == [
        (None,),
        (None,),
        (0.25,),
    ]


def test_line_amounts_are_exact_in_the_standard_decimal_type(spark):
    rng = random.Random(0)
    pairs = [
        ("1.005", "1"),
        ("-1.005", "1"),
        ("0.0045", "1.111"),
        ("12345678901234567890.5", "0.0000000001"),
    ]
    for _ in range(2000):
        digits = rng.randrange(1, 30)
        precisions = digits, min(30, 35 - digits)
        pairs.append(
            tuple(
                EXACT_DECIMAL_CONTEXT.scaleb(rng.randrange(-(10**p), 10**p), -10)
                for p in precisions
            )
        )
    df = spark.createDataFrame(
        [tuple(map(Decimal, pair)) for pair in pairs],
        "a decimal(30,10), b decimal(30,10)",
    )
    for a, b, amount in line_amount(df, "a", "b", "amount").collect():
        assert amount == EXACT_DECIMAL_CONTEXT.quantize(
            EXACT_DECIMAL_CONTEXT.multiply(a, b), Decimal("0.01")
        )


def test_union_aligns_columns_by_name_and_rejects_type_mismatch(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a")], "id int, rate string")
    right = spark.createDataFrame(
        [(True, "b", 2)], "extra boolean, rate string, id int"
    )
    assert rows(union_by_name([left, right], distinct=True)) == [
        (1, "a", None),
        (2, "b", True),
    ]
    with pytest.raises(TypeError, match="rate"):
        union_by_name([left, right.selectExpr("id", "0.13 AS rate")])


def test_merge_by_key_overwrites_all_columns_except_keep_first(spark):
    schema = "id int, value string, origin string"
    earlier = spark.createDataFrame([(1, "old", "first"), (2, "old", "first")], schema)
    later = spark.createDataFrame([(2, None, "second"), (3, "new", "second")], schema)
    merged = merge_by_key([earlier, later], ["id"], keep_first=["origin"])
    assert rows(merged) == [
        (1, "old", "first"),
        (2, None, "first"),
        (3, "new", "second"),
    ]


def test_latest_per_key_ranks_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, 2, None), (1, 2, 1), (1, 1, 9), (None, 1, None)],
        "id int, version int, day int",
    )
    assert rows(latest_per_key(df, ["id"], ["version", "day"])) == [
        (None, 1, None),
        (1, 2, 1),
    ]
