"""Tests comparing load script inputs and outputs with handwritten rows. The scripts and catalog are synthetic."""

import json

import pytest

from tests.awkward import write_rows
from tests.support import rows
from tierhouse.catalog.records import list_columns, read_catalog
from tierhouse.plans.metadata import audits, imports, lineage
from tierhouse.sources.workspace import FILES

CATALOG = {
    "ods_order": {
        "columns": [
            {"name": "id", "type": "BIGINT", "comment": "订单"},
            {"name": "total", "type": "decimal(9,2)"},
            {"name": "total", "type": "text", "comment": "listed twice"},
        ],
    },
    "ods_user": {
        "columns": [
            {"name": "id", "type": "INT", "comment": "用户"},
            {"name": "full name", "type": "blob"},
        ]
    },
    "ods_bare": {},
}
SCRIPTS = {
    "clean": r"""INSERT OVERWRITE TABLE dw.`dwd_order_df` WITH picked AS (SELECT id, total * 2 AS twice FROM ods_order)
        select DISTINCT u.id, p . total AS amount, 'it\'s from nowhere' AS note, `full name`, twice, /* , hidden */
            CASE WHEN id IS NULL THEN 1 ELSE CAST(total AS INT) END, COALESCE(id, 0), NULL, u.*, 7 AS seven
        FROM picked p JOIN db.ods_user u ON ghost = 1 WHERE phantom > 0;""",
    "invented": "SELECT ID, SUM(o.discount) OVER (PARTITION BY id), later, 1 AS later FROM ods_order o",
    "doubtful": "SELECT id, mystery FROM ods_order JOIN ods_bare",
    "worded": """SELECT id + INTERVAL 7 DAY, LAST(id) IGNORE NULLS OVER (PARTITION BY id ORDER BY total DESC NULLS FIRST
        ROWS UNBOUNDED PRECEDING), DATE '2024-01-01' - INTERVAL '1' MONTH, SUM(id) OVER (RANGE BETWEEN 1 PRECEDING AND
        CURRENT ROW), date, CASE WHEN first THEN o.day END FROM ods_order o""",
    "nested": "INSERT OVERWRITE TABLE tmp_1 (SELECT id FROM ods_user)",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("scripts")
    files = {"metadata/ods/all.json": json.dumps(CATALOG)} | {
        f"output/{n}.sql": text for n, text in SCRIPTS.items()
    }
    write_rows(
        path / f"{FILES.name}.parquet",
        FILES,
        [{"path": name, "content": text} for name, text in files.items()],
    )
    return str(path)


def test_unknown_columns_are_flagged_and_valid_script_passes(spark, folder):
    assert rows(audits.unknown_script_columns(spark, folder)) == [
        ("output/doubtful.sql", "mystery", "doubtful", "unverifiable"),
        ("output/invented.sql", "ID", "invented", "unknown_column"),
        ("output/invented.sql", "discount", "invented", "unknown_column"),
        ("output/invented.sql", "later", "invented", "unknown_column"),
        *(
            ("output/worded.sql", name, "worded", "unknown_column")
            for name in ("date", "day", "first")
        ),
    ]


def test_table_lineage(spark, folder):
    assert rows(
        lineage.script_lineage(spark, folder)
        .filter("path != 'output/clean.sql'")
        .drop("path")
    ) == [
        ("ods_bare", "doubtful", "join"),
        ("ods_order", "doubtful", "base"),
        ("ods_order", "invented", "base"),
        ("ods_order", "worded", "base"),
        ("ods_user", "tmp_1", "base"),
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "job", [audits.unknown_script_columns, imports.script_output_columns]
)
def test_malformed_scripts_produce_unique_keys(spark, request, tables, job):
    keys = [row[:2] for row in rows(job(spark, request.getfixturevalue(tables)))]
    assert len(keys) == len(set(keys))
