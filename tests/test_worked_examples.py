"""Tests that check job output on a small synthetic workspace against hand-written expected rows."""

import json
from datetime import datetime

import pytest

from tests.awkward import write_tables
from tests.support import rows
from tierhouse.plans.metadata import catalog, imports, lineage
from tierhouse.plans.reports import fulfilment
from tierhouse.plans.search import context

ORDER_COLUMNS = [
    {"name": "id", "type": "BIGINT(20)", "comment": "a | b"},
    {"name": "creator"},
    {"type": "int"},
]
FILES = {
    "metadata/source_db/shop.json": {
        "ods_shop_db_order": {
            "layer": "ODS",
            "group": "订单-po",
            "source_db": "shop",
            "source_table": "order",
            "logic_summary": "订单",
            "columns": ORDER_COLUMNS,
        },
        "ods_shop_db_order_line": {
            "layer": "ODS",
            "group": "x-ship",
            "source": {"db": "shop", "table": "line"},
        },
        "ods_shop_db_orders": {
            "layer": "ODS",
            "group": "a-b-po",
            "description": "旧表",
            "columns": [],
        },
    },
    "metadata/ods/landed.json": {"ods_shop_db_order": {}},
    "metadata/dwd/models.json": {
        "dwd_order_df": {
            "layer": "DWD",
            "group": "po",
            "base_table": "ods_shop_db_order",
            "joins": [{"table": "dim_user_df"}, {}, {"table": "dim_user_df"}],
        },
        "dwm_loose_df": {
            "group": "订单-po",
            "base_table": "ods_shop_db_order_line",
            "logic_summary": "",
            "joins": [],
        },
        "dim_user_df": {"columns": [{"name": "creator", "type": ""}]},
        "ads_top_df": {"layer": "ADS", "base_table": "dwd_order_df"},
        "dws_loop_df": {
            "layer": "DWS",
            "base_table": "dws_loop_df",
            "columns": [{"name": "Creator"}],
        },
    },
    "exports/shop.json": {
        "data": {
            "dbName": "shop",
            "umlContent": {
                "tables": [{"tableName": "order"}, {"tableName": "order-line"}],
                "edges": [
                    {
                        "source": {"port": "old-order"},
                        "target": {"port": "old-order-id"},
                    },
                    {
                        "source": {"port": "old-order-id"},
                        "target": {"port": "old-order-line-order_id"},
                    },
                    {
                        "source": {"port": "hub-user-id"},
                        "target": {"port": "old-order-by"},
                        "label": {"text": "0 : n"},
                    },
                ],
            },
        }
    },
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    def make_shipment(
        carrier: str | None, *hours: int | None, is_deleted: int = 0
    ) -> dict:
        times = (hour and datetime(2024, 3, 10, hour) for hour in hours)
        timestamps = dict(
            zip(("send_time", "arrive_time", "estimated_arrive_time"), times)
        )
        return {
            "purchaser_id": 7,
            "express_name": carrier,
            "is_deleted": is_deleted,
            **timestamps,
        }

    # Each of the two points has at least eight vectors, so a query at one point only returns vectors from that point.
    vectors = [
        ("ods_shop_db_order", 0.0),
        *[("gone", 0.0)] * 7,
        *[("ads_top_df", 9.0)] * 8,
        ("dws_loop_df", 9.0),
    ]
    source_columns = [
        ("order", "id", "int"),
        ("order", "id", "bigint"),
        ("order", "Creator", "int"),
    ]
    tables = {
        "meta_file": [
            {"path": path, "content": json.dumps(content)}
            for path, content in FILES.items()
        ],
        "meta_vector": [
            {"id": n, "table_name": name, "embedding": [x]}
            for n, (name, x) in enumerate(vectors)
        ],
        "report_request": [
            {"request_id": 1, "embedding": [0.0]},
            {
                "request_id": 2,
                "embedding": [0.0],
                "entities": [{"embedding": [9.0]}, {"embedding": None}],
            },
            {"request_id": 3, "embedding": [0.0], "entities": []},
        ],
        "info_column": [
            {
                "table_schema": "shop",
                "table_name": table,
                "ordinal_position": n,
                "column_name": col,
                "data_type": dtype,
            }
            for n, (table, col, dtype) in enumerate(source_columns)
        ],
        "shipments": [
            *(
                make_shipment("Fast", *hours)
                for hours in [
                    (1, 4, 4),
                    (1, 6, 5),
                    (1, 2, None),
                    (3, 2, 9),
                    (1, None, 9),
                ]
            ),
            *(
                make_shipment("Fast", 1, 2, 3, is_deleted=1),
                make_shipment(None, None, 2, 3),
            ),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("examples"), tables)


def test_context_adds_siblings_by_whole_tokens_and_one_hop_of_lineage(spark, folder):
    assert rows(context.request_context(spark, folder)) == [
        (1, "ods_shop_db_order", "search", True, True, False),
        (1, "ods_shop_db_order_line", "sibling", True, False, False),
        (2, "ads_top_df", "search", False, False, False),
        (2, "dwd_order_df", "lineage", False, False, True),
    ]


def test_group_context_adds_same_group_and_all_upstream_tables(spark, folder):
    assert rows(context.request_context_by_group(spark, folder)) == [
        (1, "ods_shop_db_order", "search", 0),
        (1, "ods_shop_db_orders", "sibling", 0),
        (2, "ads_top_df", "search", 0),
        (2, "dim_user_df", "lineage", 2),
        (2, "dwd_order_df", "lineage", 1),
        (2, "ods_shop_db_order", "lineage", 2),
    ]


def test_model_scope_uses_declared_sources_or_falls_back_to_group(spark, folder):
    assert rows(lineage.model_source_scope(spark, folder)) == [
        ("dwd_order_df", "ods_shop_db_order", "po", True, "id, creator"),
        ("dwm_loose_df", "ods_shop_db_order", "po", False, "id, creator"),
        ("dwm_loose_df", "ods_shop_db_orders", "po", False, ""),
    ]


def test_field_origin_is_nearest_upstream_table_with_ties_broken_by_name(spark, folder):
    assert rows(lineage.field_origin_trace(spark, folder)) == [
        ("ads_top_df", "dim_user_df", "UNKNOWN", 2),
        ("dws_loop_df", None, None, None),
    ]


def test_er_import_creates_relations_only_for_exported_tables(spark, folder):
    order = "ods_shop_order"
    line = "ods_shop_order-line"
    user = "ods_hub_user"
    assert rows(imports.er_import_relations(spark, folder).drop("path")) == [
        (2, "forward", order, line, f"{order}.id = {line}.order_id", "1:n"),
        (2, "reverse", line, order, f"{line}.order_id = {order}.id", "n:1"),
        (3, "reverse", order, user, f"{order}.by = {user}.id", "n:0"),
    ]


def test_search_text_uses_fallbacks_only_for_missing_values(spark, folder):
    texts = dict(catalog.catalog_search_text(spark, folder).collect())
    fields_header = "Fields Detail:\n| Field | Type | Comment |\n|---|---|---|"
    assert texts["ods_shop_db_order"] == (
        "Table Name: ods_shop_db_order. Table Business Comment: 订单. Data Layer: ODS. "
        f"{fields_header}\n| id | BIGINT(20) | a | b |\n| creator | String |  |\n|  | int |  |"
    )
    assert texts["ods_shop_db_orders"].endswith(
        f"Comment: 旧表. Data Layer: ODS. {fields_header}"
    )
    assert texts["dwd_order_df"].endswith(
        "Comment: 无业务描述. Data Layer: DWD. Source Table: ods_shop_db_order. Related Tables: dim_user_df, , dim_user_df"
    )
    assert texts["dwm_loose_df"].endswith(
        "Comment: . Data Layer: UNKNOWN. Source Table: ods_shop_db_order_line. Related Tables: "
    )


def test_data_dictionary_lists_fields_only_when_present(spark, folder):
    entries = dict(catalog.catalog_dictionary(spark, folder).collect())
    assert (
        entries["ods_shop_db_orders"]
        == "### 表名: `ods_shop_db_orders` (所在层级: ODS)\n**业务逻辑**: N/A\n\n"
    )
    assert entries["dim_user_df"] == (
        "### 表名: `dim_user_df` (所在层级: UNKNOWN)\n**业务逻辑**: N/A\n"
        "| 字段名 | 数据类型 | 业务注释 |\n|---|---|---|\n| creator |  |  |\n\n"
    )


def test_schema_drift_detects_column_changes_and_dropped_tables(spark, folder):
    assert rows(catalog.catalog_schema_drift(spark, folder)) == [
        ("ods_shop_db_order", "Creator", "column_added", None, "int"),
        ("ods_shop_db_order", "creator", "column_dropped", None, None),
        ("ods_shop_db_order", "id", "type_changed", "BIGINT(20)", "int"),
        ("ods_shop_db_order_line", "", "table_dropped", None, None),
    ]


def test_timeliness_counts_only_valid_deliveries_and_ignores_daylight_saving(
    spark, folder
):
    assert rows(fulfilment.delivery_timeliness(spark, folder)) == [
        ("7", None, 1, 0, 0, 0, None, None),
        ("7", "Fast", 5, 3, 1, 1, 0.5, 3.0),
    ]
