"""Tests comparing report forms with a row-by-row reference implementation. Edge-case forms are synthetic."""

import operator
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import rows, run_sql
from tierhouse.catalog.audits import audit_comments, audit_layering
from tierhouse.catalog.records import read_catalog
from tierhouse.operators import reports
from tierhouse.plans.models.sql import SALES_WIDE, SHIPPING_FACTS
from tierhouse.sources.workspace import FORMS

EVE, DAY = date(2024, 6, 29), date(2024, 6, 30)
SUBJECT_QUERIES = {
    "sales": f"""SELECT s.*, u.name AS "platform_user.name", o.audit_status AS "po_order.audit_status"
        FROM ({SALES_WIDE}) s JOIN po_order o ON o.id = order_id LEFT JOIN platform_user u ON u.id = o.creator""",
    "shipping": f"""SELECT s.*, h.create_time AS "shipments.create_time"
        FROM ({SHIPPING_FACTS}) s LEFT JOIN shipments h ON h.id = shipments_id AND h.is_deleted = 0""",
    "fulfilment": f"""SELECT s.*,
            coalesce(sum(send_count), 0) AS send_count, coalesce(sum(send_amount), 0) AS send_amount
        FROM ({SALES_WIDE}) s LEFT JOIN ({SHIPPING_FACTS}) USING (pur_id, order_item_id) GROUP BY ALL""",
}


def make_form(
    kind, subject, fields, *filters, metrics=(), title="报表", **options
) -> dict:
    filters = [
        spec and {"field": spec[0], "op": spec[1], "operands": list(spec[2:])}
        for spec in filters
    ]
    metrics = [spec and dict(zip(("op", "field"), spec.split())) for spec in metrics]
    return dict(
        kind=kind,
        subject=subject,
        fields=fields,
        filters=filters or None,
        metrics=metrics,
        title=title,
        **options,
    )


VALID_FORMS = [
    make_form(
        "DETAIL",
        "sales",
        ["price", "order_item_id", "price"],
        ("product_name", "in", "it's", "\\", "a "),
        title="a'${x}",
    ),
    make_form(
        "DETAIL",
        "sales",
        ["quantity"],
        ("quantity", ">=", "0.000000000001"),
        ("price", "<", "9" * 50),
        title=None,
    ),
    make_form(
        "DETAIL",
        "sales",
        ["order_time"],
        ("quantity", "in", "1.000", "2.00000000001"),
        ("order_time", "<", "2024-07-01"),
    ),
    make_form(
        "DETAIL",
        "shipping",
        ["express_name", "send_time"],
        ("express_name", ">=", "自送"),
    ),
    make_form(
        "DETAIL",
        "fulfilment",
        ["send_count"],
        ("send_amount", "<", "-0.5"),
        title="催发",
    ),
    make_form(
        "DETAIL", "sales", ["price"], ("price", "in", "0.00000000001"), title=" "
    ),
    make_form(
        "SUMMARY",
        "sales",
        ["order_time", "category_name", "order_time"],
        metrics=["avg price", "min order_time"],
    ),
    make_form(
        "SUMMARY",
        "sales",
        None,
        metrics=[
            "count product_id",
            "avg quantity",
            "max product_name",
            "count product_id",
        ],
    ),
    make_form(
        "SUMMARY",
        "shipping",
        ["express_name"],
        metrics=["min supplier_id"],
        top_n=3,
        lowest_first=True,
    ),
    make_form(
        "SUMMARY",
        "fulfilment",
        ["product_id"],
        metrics=["count_distinct order_id", "sum send_amount"],
        threshold=Decimal(1),
    ),
    make_form("SUMMARY", "sales", ["order_id"], metrics=["sum customer_id"], top_n=0),
]
INVALID_FORMS = [
    *(
        make_form("DETAIL", subject, ["order_id"])
        for subject in (None, "Sales", "stock")
    ),
    *(
        make_form("DETAIL", "sales", fields)
        for fields in (None, [], [None], ["pur_id"], ["Price"], ["send_count"])
    ),
    *(
        make_form("DETAIL", "sales", ["price"], invalid_filter)
        for invalid_filter in (
            *(
                None,
                ("price", ">", "1"),
                ("price", "in"),
                ("price", "<", "1", "2"),
                ("price", "in", "1", None),
            ),
            *(
                ("price", "<", number)
                for number in ("1e3", ".5", "+1", " 1", "１", "1\n")
            ),
            *(
                ("order_time", "<", day)
                for day in ("2024-02-30", "20240701", "2024-7-1", "2024-07-01 00:00:00")
            ),
        )
    ),
    *(
        make_form("SUMMARY", "sales", [], metrics=metrics)
        for metrics in (
            [],
            [None],
            ["median price"],
            ["count price", "sum product_name"],
            ["max order_time"],
        )
    ),
]
ADD_FIELD_FORMS = [
    make_form(
        "ADD_FIELD",
        None,
        [
            "platform_user.name",
            "order_time",
            "po_order.audit_status",
            "platform_user.name",
        ],
    ),
    make_form("ADD_FIELD", None, ["shipments.create_time"]),
    make_form("ADD_FIELD", None, ["send_amount"], title="催发"),
    make_form("ADD_FIELD", None, ["price"], title="a'${x}"),
    make_form("ADD_FIELD", None, ["order_id", "po_order.nothing"], title="催发"),
    make_form("ADD_FIELD", None, ["price"], title=None),
]
ALL_FORMS = [
    {"form_id": form_id, **form}
    for form_id, form in enumerate(VALID_FORMS + INVALID_FORMS + ADD_FIELD_FORMS)
]
ADDED_FIELDS = {
    2: ["platform_user.name", "po_order.audit_status"],
    3: ["shipments.create_time"],
    4: ["send_amount"],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("forms")
    awkward.write_rows(path / f"{FORMS.name}.parquet", FORMS, ALL_FORMS)
    return awkward.write_tables(path, awkward.make_tables(seed=4))


def get_valid_forms(kind: str) -> list[dict]:
    return [form for form in ALL_FORMS[: len(VALID_FORMS)] if form["kind"] == kind]


def get_filtered_rows(data_dir: str, form: dict) -> list[dict]:
    def matches_filter(value, op, operands, **_):
        parse = {str: str, datetime: datetime.fromisoformat}.get(type(value), Decimal)
        compare = {"in": operator.eq, ">=": operator.ge, "<": operator.lt}[op]
        return value is not None and any(
            compare(value, parse(operand)) for operand in operands
        )

    columns, values = run_sql(data_dir, SUBJECT_QUERIES[form["subject"]])
    records = (dict(zip(dict(columns), row)) for row in values)
    return [
        row
        for row in records
        if all(
            matches_filter(row[spec["field"]], **spec) for spec in form["filters"] or ()
        )
    ]


def to_typed_values(value) -> tuple:
    return tuple(
        value if isinstance(value, value_type) else None
        for value_type in (str, int | Decimal, datetime)
    )


def expected_detail_cells(
    data_dir: str, form: dict, day: date, added_fields: list[str]
) -> list[tuple]:
    key = "shipment_item_id" if form["subject"] == "shipping" else "order_item_id"
    return [
        (
            form["form_id"],
            day,
            row["pur_id"],
            row[key],
            name,
            *to_typed_values(
                None if day == EVE and name in added_fields else row[name]
            ),
        )
        for row in get_filtered_rows(data_dir, form)
        for name in {*form["fields"], *added_fields}
    ]


def compute_metric(op: str, values: list):
    if op == "avg" and values:
        with localcontext(prec=60):
            return (Decimal(sum(values)) / len(values)).quantize(
                Decimal("0.0001"), ROUND_HALF_UP
            )
    aggregators = {
        "count": len,
        "count_distinct": lambda items: len(set(items)),
        "sum": sum,
    }
    return (
        aggregators[op](values)
        if op in aggregators
        else {"min": min, "max": max}[op](values) if values else None
    )


def expected_summary_cells(data_dir: str, form: dict) -> list[tuple]:
    groups = defaultdict(list)
    by_tenant = defaultdict(list)
    cells = []
    for row in get_filtered_rows(data_dir, form):
        key = (row[name] for name in form["fields"] or ())
        groups[
            row["pur_id"],
            *(
                datetime(v.year, v.month, 1) if isinstance(v, datetime) else v
                for v in key
            ),
        ].append(row)
    for (tenant, *key), group_rows in groups.items():
        values = [
            compute_metric(
                m["op"],
                [r[m["field"]] for r in group_rows if r[m["field"]] is not None],
            )
            for m in form["metrics"]
        ]
        if "threshold" not in form or values[0] > form["threshold"]:
            sort_value = (
                values[0]
                if values[0] is None or form.get("lowest_first")
                else -values[0]
            )
            by_tenant[tenant].append(
                ([(v is None, v) for v in (sort_value, *key)], [*key, *values])
            )
    for tenant, tenant_rows in by_tenant.items():
        for row_no, (_, values) in enumerate(
            sorted(tenant_rows)[: form.get("top_n")], 1
        ):
            cells += [
                (form["form_id"], DAY, tenant, row_no, col_no, *to_typed_values(v))
                for col_no, v in enumerate(values, 1)
            ]
    return cells


def expected_rejected_ids(kind: str) -> set[int]:
    return {
        form["form_id"]
        for form in ALL_FORMS[len(VALID_FORMS) :]
        if form["kind"] == kind
    }


def test_distributed_row_numbering_matches_single_task_numbering(spark, monkeypatch):
    df = spark.range(5000).selectExpr(
        "nullif(least(id % 5, 2), 2) AS tenant", "xxhash64(id) AS amount"
    )
    args = df, [F.desc("amount")], ["tenant"], "place"
    expected = rows(reports.number_rows(*args))
    monkeypatch.setattr(reports, "MAX_SORTED_GROUP_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        rows(reports.number_rows(session.createDataFrame(df.toArrow()), *args[1:]))
        == expected
    )
