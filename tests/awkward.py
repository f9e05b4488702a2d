"""Small source tables covering edge cases. All data, including the malformed text, is synthetic.

Keys are drawn from narrow ranges to force collisions, and values include the boundaries of their types.
The tables satisfy only the invariants that every source guarantees: ids are unique, and extracts with
the same id, version and delivery date are exact duplicates.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.sources import purchasing, workspace
from tierhouse.sources.declared import SourceTable

ALL_TABLES = [
    *purchasing.TABLES.values(),
    purchasing.ORDER_EXTRACTS,
    *(
        workspace.FILES,
        workspace.COLUMN_LISTING,
        workspace.TABLE_VECTORS,
        workspace.REQUESTS,
        workspace.DOCUMENTS,
    ),
    workspace.PURCHASING_FILES,
]

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    'say "hi"',
    "it's",
    "tab\there",
    "two\r\nlines\r",
    "\\",
    "\\N",
    "\\t\\\\n",
    "易碎📦",
]
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 6, 29, 23, 59, 59),
    datetime(2024, 6, 30),
    *(datetime(2024, 7, day, hour) for day in (1, 5, 14) for hour in (0, 23)),
    datetime(2024, 7, 15),
]
VALUES_BY_COLUMN = {
    "is_deleted": [0] * 8 + [1, 2],
    "purchaser_id": [7, 7, 7, 10, -1],
    "supplier_id": [1, 2],
    "customer_id": [1, 2],
    "audit_status": [3, 3, 3, 0, 4, 9],
    "status": ["NEW", "NEW", "CONFIRMED", "DONE", "new", "NEW ", ""],
    "currency": ["CNY", "cny", ""],
    "category_name": ["手机", "家电", "手机 ", "ＩＴ", "it"],
    "express_name": ["自送", "自送 ", "Fast"],
    "express_nos": ["", ",", "a", " a ,b,,a, B", "a，b", "\ta,a"],
    "tax_point": [Decimal(text) for text in ("0", "0.13", "-1", "99.9999")],
    "market_price": [
        8.59,
        0.0,
        -0.0,
        5e-11,
        1e-12,
        1e20,
        2.5e15,
        float("nan"),
        float("inf"),
    ],
    "tax_rate": [
        *(
            "0.13",
            " 0.13 ",
            "13%",
            "0.00000001%",
            "0.123456789",
            "0.12345678901",
            "9" * 20,
            "9" * 21,
            "9" * 20 + "%",
        ),
        *(
            "",
            " ",
            "0,13",
            "０.１３",
            "13 %",
            "-1",
            ".5",
            "5.",
            "1e2",
            "0.13\n",
            "\t1",
            "免税",
        ),
    ],
    "extend_content": [
        *(
            '{"channel": "web"}',
            ' {"channel": "Web", "flags": [1]} ',
            '{"channel": 12}',
            '{"channel": ""}',
        ),
        *(
            '{"channel": null}',
            '{"Channel": "web"}',
            '{"a": {"channel": "web"}}',
            '[{"channel": "web"}]',
            "{}",
        ),
        *(
            '{"channel": "web"',
            '{"channel": "web", "flags": [',
            '{"channel": "web"} x',
            "{'channel': 'web'}",
            "",
        ),
    ],
}

TABLE_NAMES = [
    *(
        "ods_shop_db_order",
        "ods_shop_db_order_line",
        "ods_shop_db_orders",
        "ods_shop_db",
        "ods_shop",
        "src_shop_db_x",
    ),
    *(
        "ods_hub_member",
        "ods_hub_member_df",
        "ODS_hub_member",
        "dwd_order_df",
        "dwd_order",
        "dwm_order_di",
    ),
    *(
        "dim_member_df",
        "dws_order_df",
        "dws_Order_df",
        "ads_order_di",
        "ads_sales_df",
        "tmp_1",
        "报表",
        "😀",
        "～",
    ),
    *(f"dws_step{i}_df" for i in range(12)),
]
COLUMN_NAMES = [
    "_pt",
    "pur_id",
    "id",
    "ID",
    "creator",
    "create_time",
    "modify_time",
    "名称",
    "a\n",
    "2x",
    "",
]
COLUMN_TYPES = [
    "Int64",
    "int(11)",
    "INTEGER",
    "bigint unsigned",
    "Decimal(30, 10)",
    "varchar(8)",
    "DateTime",
    "blob",
    "",
]
COMMENTS = [
    "",
    " \t\n",
    "名称",
    "a | b",
    "状态{0:开, 1 ：关，1:又,2:早 8:30,:无,3:,坏}",
    "{a:b",
    "}{x:{y:z}}{p:q}",
    "100%s",
]
SCRIPT_FRAGMENTS = [
    *(
        "INSERT OVERWRITE TABLE dw.`dwd_order_df`",
        "insert\n overwrite  table ads_new_df",
        "SELECT a, COUNT(*) * 2",
    ),
    *(
        "select\t*",
        "SELECT t . *",
        "SELECT DISTINCT/**/*",
        "FROM ods_shop_db_order",
        "from `dw`.`dim_member_df` m",
    ),
    *(
        "JOIN dwd_order ON a = b",
        "left join Dwd_Order using (id)",
        "CROSS /* c */ JOIN tmp_1",
        "JOIN picked",
    ),
    *(
        "WITH picked AS (",
        "FROM (",
        "WHERE _pt = '1'",
        "WHERE dept = 1",
        "where pt\n=2",
        "valid_from x",
        "AS 名称",
    ),
    *("-- don't read from hidden\n", "/* join 隐藏 ' */", "'from 文本 -- /*'"),
]
_LINE_ORDER_JOIN_CONDITION = (
    "ods_trade_po_order_item.order_id = ods_trade_po_order_item.id"
)
ORDER_LINE_METADATA = {
    "ods_trade_po_order_item": {
        "relations": [
            {"on": _LINE_ORDER_JOIN_CONDITION.replace(" ", ""), "cardinality": "n:n"},
            {"on": _LINE_ORDER_JOIN_CONDITION, "cardinality": "1:1"},
            {"on": _LINE_ORDER_JOIN_CONDITION, "cardinality": "n:1"},
            {"on": _LINE_ORDER_JOIN_CONDITION.replace("order_id", "product_id")},
            {
                "on": _LINE_ORDER_JOIN_CONDITION.replace("order_id", "product_id"),
                "cardinality": "n:1",
            },
        ]
    }
}


def make_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        table.name: _generate_business_rows(rng, table, 40)
        for table in purchasing.TABLES.values()
    }
    for table in (purchasing.ORDER_LINES, purchasing.SHIPMENT_LINES):
        tables[table.name] = _generate_business_rows(rng, table, 300)
    return tables | {
        "po_order_extract": _generate_extracts(rng),
        "meta_file": _generate_workspace_files(rng),
        "purchasing_meta_file": [
            {
                "path": "metadata/source_db/lines.json",
                "content": json.dumps(ORDER_LINE_METADATA),
            }
        ],
        "info_column": _generate_column_listing(rng),
        "meta_vector": [
            {
                "id": 500 - i,
                "table_name": rng.choice([*TABLE_NAMES, "gone"]),
                "embedding": _random_vector(rng),
            }
            for i in range(200)
        ],
        "report_request": [
            _random_request(rng, request_id) for request_id in range(12)
        ],
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate([None, *EDGE_CASE_STRINGS])
        ],
    }


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every source table to ``folder``; tables without rows are written empty."""
    for table in ALL_TABLES:
        write_rows(folder / f"{table.name}.parquet", table, tables.get(table.name, []))
    return str(folder)


def write_rows(path: Path, table: SourceTable, rows: list[dict]) -> None:
    """Write one Parquet file with the table's declared schema, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(table.ddl))), path
    )


def _random_value(rng: random.Random, column_name: str, data_type: str) -> object:
    if rng.random() < 0.1:
        return None
    if column_name in VALUES_BY_COLUMN:
        return rng.choice(VALUES_BY_COLUMN[column_name])
    if data_type.startswith("decimal"):
        precision, scale = map(int, data_type[8:-1].split(","))
        unscaled_value = rng.choice(
            [
                0,
                1,
                5,
                45,
                1111,
                10**scale,
                1005 * 10**scale // 1000,
                27 * 10**scale // 10,
                10**precision - 1,
            ]
        )
        return Decimal(unscaled_value * rng.choice([1, 1, 1, -1])).scaleb(-scale)
    values_by_type = {
        "string": EDGE_CASE_STRINGS,
        "timestamp_ntz": EDGE_CASE_TIMESTAMPS,
        "bigint": [1] * 20 + list(range(45)),
    }
    return rng.choice(values_by_type.get(data_type, range(4)))


def _generate_business_rows(
    rng: random.Random, table: SourceTable, num_rows: int
) -> list[dict]:
    return [
        {
            name: _random_value(rng, name, data_type)
            for name, data_type, _ in table.columns
        }
        | {
            "id": row_id,
            "version": rng.randrange(4),
        }
        for row_id in range(num_rows)
    ]


def _generate_extracts(rng: random.Random) -> list[dict]:
    # Use few distinct payloads so that new versions are often no-ops or revert to an earlier state.
    payloads = _generate_business_rows(rng, purchasing.ORDERS, 8)
    extracts_by_key = {}
    for _ in range(300):
        key = (
            rng.choice([1, rng.randrange(50)]),
            rng.randrange(6),
            date(2024, 6, 29) + timedelta(rng.randrange(18)),
        )
        extracts_by_key[key] = rng.choice(payloads) | dict(
            zip(("id", "version", "pt"), key)
        )
    rows = list(extracts_by_key.values())
    return rows + rng.sample(rows, 40)


def _random_sparse_object(rng: random.Random, **fields: object) -> dict:
    """Return ``fields`` with some entries randomly omitted or set to null."""
    present_fields = {
        name: value for name, value in fields.items() if rng.random() > 0.1
    }
    return {
        name: value if rng.random() > 0.05 else None
        for name, value in present_fields.items()
    }


def _random_list(rng: random.Random, max_length: int, make_item) -> list:
    return [make_item() for _ in range(rng.randrange(max_length + 1))]


def _random_catalog_record(rng: random.Random) -> dict:
    def random_table_name() -> str:
        return rng.choice([*TABLE_NAMES, "gone", ""])

    def random_flag() -> bool:
        return rng.random() < 0.3

    def random_column() -> dict:
        base_fields = {
            "name": rng.choice(COLUMN_NAMES),
            "type": rng.choice(COLUMN_TYPES),
            "comment": rng.choice(COMMENTS),
        }
        return _random_sparse_object(
            rng,
            **base_fields,
            default=rng.choice(["", "0"]),
            nullable=random_flag(),
            primary_key=random_flag(),
            is_primary=random_flag(),
        )

    def random_relation() -> dict:
        return _random_sparse_object(
            rng,
            target=random_table_name(),
            cardinality=rng.choice(["1:1", "n:1", "1:n", "N:1", "1 : 1"]),
        )

    def random_join() -> dict:
        return _random_sparse_object(
            rng,
            table=random_table_name(),
            on=f"{random_table_name()}.id = {random_table_name()}.creator.x AND a.b>0.5 AND 1a.id = . id",
        )

    record = _random_sparse_object(
        rng,
        layer=rng.choice(
            [
                "ODS",
                "ODS",
                "ODS",
                "DWD",
                "DWD",
                "DWM",
                "DIM",
                "DWS",
                "ADS",
                "ods",
                "UNKNOWN",
                "",
            ]
        ),
        source_db=rng.choice(["shop", "shop_db", "other"]),
        source_table=rng.choice(["order", "db_order", "gone"]),
        logic_summary=rng.choice(COMMENTS),
        description=rng.choice(COMMENTS),
        group=rng.choice(
            [
                "订单-po",
                "a-b-po",
                "po",
                "发货-ship",
                "发货-Ship",
                "无-",
                "x-default",
                "",
            ]
        ),
        base_table=rng.choice([None, random_table_name()]),
        columns=_random_list(rng, 12, random_column),
        relations=_random_list(rng, 3, random_relation),
        joins=_random_list(rng, 2, random_join),
    )
    return record | (
        {"source": _random_sparse_object(rng, db="shop", table="order")}
        if random_flag()
        else {}
    )


def _random_er_export(rng: random.Random) -> dict:
    def random_table() -> dict:
        fields = _random_list(
            rng,
            3,
            lambda: _random_sparse_object(
                rng,
                name="id",
                type="int",
                comment="键",
                nullable=False,
                primaryKey=True,
            ),
        )
        return _random_sparse_object(
            rng,
            tableName=rng.choice(["order", "db_order", "a-b", "Order"]),
            comment="表",
            fields=fields,
        )

    def random_endpoint() -> dict:
        valid_ports = [
            "old-order-id",
            "old-db_order-id",
            "shop-a-b-key",
            "hub-member-id",
        ] * 3
        return _random_sparse_object(
            rng,
            port=rng.choice(
                [
                    *valid_ports,
                    "old-id",
                    "-order-id",
                    "old--id",
                    "old---id",
                    "old-order-",
                ]
            ),
        )

    def random_edge() -> dict:
        return _random_sparse_object(
            rng,
            source=random_endpoint(),
            target=random_endpoint(),
            label=_random_sparse_object(rng, text=rng.choice(["1 : n", "a:b:c", ""])),
        )

    content = _random_sparse_object(
        rng,
        tables=_random_list(rng, 5, random_table),
        edges=_random_list(rng, 8, random_edge),
    )
    return {
        "data": _random_sparse_object(
            rng, dbName=rng.choice(["shop", "shop_db", "hub", ""]), umlContent=content
        )
    }


def _generate_workspace_files(rng: random.Random) -> list[dict]:
    files = {}
    for i in range(50):
        folder = rng.choice(
            ["source_db", "source_db/deep/er", "ods", "dwd", "ads", "～", "😀"]
        )
        document = {
            name: _random_catalog_record(rng)
            for name in rng.sample(TABLE_NAMES, rng.randrange(4))
        }
        files[f"metadata/{folder}/{i}.json"] = json.dumps(
            document, indent=i % 2 or None, ensure_ascii=i % 3 == 0
        )
    valid_json = '{"dwd_order_df": {"layer": "DWD"}}'
    malformed = [
        "",
        " ",
        "null",
        "[]",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + " x",
        valid_json * 2,
        f"```json\n{valid_json}\n```",
    ]
    malformed += ['{"a": null}', '{"a": "{}"}', '{"a": {}, "b": []}', "{'a': {}}"]
    files |= {f"metadata/tmp/damaged{i}.json": text for i, text in enumerate(malformed)}
    files |= {
        "metadata/tmp/a.JSON": valid_json,
        "metadata/tmp/a.json.bak": valid_json,
        "elsewhere/a.json": valid_json,
    }
    files |= {
        f"exports/{i}.json": json.dumps(_random_er_export(rng)) for i in range(15)
    }
    files["exports/cut.json"] = json.dumps(_random_er_export(rng))[:-1]

    def random_database() -> dict:
        tables = _random_list(
            rng, 3, lambda: rng.choice(["order", "db_order", "Order", "gone", None])
        )
        return _random_sparse_object(
            rng, name=rng.choice(["shop", "shop_db", "Shop", "other"]), tables=tables
        )

    files |= {
        f"config/{i}.json": json.dumps(
            {"databases": _random_list(rng, 3, random_database)}
        )
        for i in range(4)
    }
    files["config/cut.json"] = '{"databases": [{"name": "unasked"}]'
    for i in range(60):
        files[f"output/{i}/{rng.choice(TABLE_NAMES)}.sql"] = " ".join(
            _random_list(rng, 9, lambda: rng.choice(SCRIPT_FRAGMENTS))
        )
    return [
        {
            "path": path,
            "content": content,
            "modified_at": rng.choice(EDGE_CASE_TIMESTAMPS),
        }
        for path, content in files.items()
    ]


def _generate_column_listing(rng: random.Random) -> list[dict]:
    return [
        {
            "table_schema": database,
            "table_name": table,
            "ordinal_position": position,
            "column_name": rng.choice(COLUMN_NAMES),
            "data_type": rng.choice(["int", "bigint", "varchar"]),
            "is_nullable": rng.choice(["YES", "NO", "yes"]),
            "column_default": rng.choice([None, "", "0"]),
            "column_comment": rng.choice(EDGE_CASE_STRINGS),
            "column_key": rng.choice(["PRI", "pri", "MUL", ""]),
        }
        for database in ("shop", "shop_db", "unasked")
        for table in ("order", "db_order", "Order")
        for position in rng.sample(range(1, 20), 6)
    ]


def _random_vector(rng: random.Random) -> list[float]:
    """Sample a vector from a coarse grid so that duplicate vectors and distance ties are common."""
    return [rng.choice([0.0, 0.5, 1.0]) for _ in range(5)]


def _random_request(rng: random.Random, request_id: int) -> dict:
    def random_embedding() -> list[float] | None:
        return _random_vector(rng) if rng.random() > 0.2 else None

    entities = _random_list(
        rng,
        3,
        lambda: rng.choice(
            [
                None,
                *[
                    {
                        "entity": rng.choice([None, "order"]),
                        "embedding": random_embedding(),
                    }
                ]
                * 4,
            ]
        ),
    )
    return {
        "request_id": request_id,
        "request_text": rng.choice(
            ["", "按月汇总名称", "top 3 order", "给报表加上creator", "shop order 明细"]
        ),
        "embedding": random_embedding(),
        "entities": entities if rng.random() > 0.3 else None,
    }
