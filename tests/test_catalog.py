"""Tests for reading, importing and storing catalogs. The malformed documents are synthetic."""

import contextlib
import json
import random

import pyarrow.parquet as pq
import pytest

from tests.awkward import write_rows
from tests.support import assert_matches_sql, data_files, rows, make_workspace_files
from tierhouse.catalog.records import find_invalid_files, file_report, read_catalog
from tierhouse.catalog.script_columns import output_columns
from tierhouse.functions.json_text import is_object
from tierhouse.plans.metadata import imports, sql
from tierhouse.plans.metadata.catalog import (
    SKIPPED_FILES,
    catalog_create_statements,
    catalog_file_report,
    catalog_read,
    ods_landing_plan,
)
from tierhouse.sources.workspace import FILES


def read_stored_documents(warehouse, table) -> dict:
    lines = [
        line
        for path in data_files(warehouse, table)
        for line in path.read_text().split("\n")
        if line
    ]
    return {name: record for line in lines for name, record in json.loads(line).items()}


def test_catalog_from_directory_matches_catalog_from_table(
    spark, awkward_dir, tmp_path, caplog
):
    root = tmp_path / "my 工作区"
    for file in pq.read_table(f"{awkward_dir}/meta_file.parquet").to_pylist():
        (root / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (root / file["path"]).write_text(file["content"])
    assert_matches_sql(
        catalog_read(spark, str(root)), awkward_dir, sql.CATALOG_OVERVIEW
    )
    assert "metadata/tmp/damaged5.json" in caplog.text


def test_file_report_includes_hidden_and_empty_files(spark, tmp_path):
    valid_paths = [
        "ods/a.json",
        "ods/_b.json",
        "_old/c.json",
        "_old/.x/d.json",
        "_old/.e.json",
        "_[1]/f.json",
        "_pt=1/g.json",
    ]
    files = {path: json.dumps({path: {}}) for path in valid_paths} | {
        "empty.json": "",
        "_old/_empty.json": "",
        ".notes": "x",
    }
    for path, content in files.items():
        (tmp_path / "metadata" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "metadata" / path).write_text(content)
    expected = dict.fromkeys(valid_paths, "loaded") | {
        "empty.json": "bad",
        "_old/_empty.json": "bad",
        ".notes": "ignored",
    }
    report = catalog_file_report(spark, str(tmp_path)).selectExpr(
        "substr(path, 10)", "status"
    )
    assert rows(report) == sorted(expected.items())


def test_every_invalid_file_is_recorded_and_logged(spark, warehouse, tmp_path, caplog):
    write_rows(
        tmp_path / "meta_file.parquet",
        FILES,
        [{"path": f"metadata/{n}.json", "content": "{"} for n in range(500)],
    )
    assert catalog_read(spark, str(tmp_path), warehouse.location).isEmpty()
    assert (
        warehouse.read(SKIPPED_FILES).select("path").distinct().count()
        == caplog.text.count("skipping")
        == 500
    )


@pytest.mark.parametrize(
    "text",
    [
        *(
            '{"a": {"x": NaN}}',
            '{"a": {},}',
            '{"a": {"x": 01}}',
            '{"a": {}}]',
            '{"a": {}},{}',
        ),
        *(
            '{"a":{}}],"x":[1',
            '{"a":{}}],"reached_end":true}',
            '{"a":{}},"x":1',
            '],"documents":[{"a":{}}',
        ),
    ],
)
def test_rejects_malformed_json(spark, text):
    files = make_workspace_files(spark, {"metadata/a.json": text})
    assert read_catalog(files).isEmpty()
    assert find_invalid_files(files).count() == 1


def test_validation_matches_strict_parser_on_fuzzed_json(spark):
    rng = random.Random(0)
    base_json = (
        '{"a": {"x": [1, {"y": "z"}, -2.5e1], "n": null}, "b": {"t": true}, "c": {}}'
    )
    texts = set()
    for _ in range(30_000):
        text = base_json
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ \n0ex'])
                + text[pos + rng.choice([0, 1, 1, 8]) :]
            )
        texts.add(text)

    def try_parse(text):
        with contextlib.suppress(ValueError):
            return json.loads(text)

    object_texts = {text for text in texts if isinstance(try_parse(text), dict)}
    valid_texts = {
        text
        for text in object_texts
        if all(isinstance(value, dict) for value in try_parse(text).values())
    }
    files = make_workspace_files(
        spark, {f"metadata/{text}.json": text for text in texts}
    )
    assert {
        row.content for row in files.filter(is_object(files.content)).collect()
    } == object_texts
    assert {row.path for row in find_invalid_files(files).collect()} == {
        f"metadata/{text}.json" for text in texts - valid_texts
    }


def test_duplicate_key_counts_once_and_keeps_last_record(spark):
    files = make_workspace_files(
        spark, {"metadata/a.json": '{"t": {"layer": "ODS"}, "t": {"layer": "DWD"}}'}
    )
    assert rows(read_catalog(files).select("layer", "file_count")) == [("DWD", 1)]
    assert rows(file_report(files)) == [("metadata/a.json", "loaded", 1, 1, None)]


def test_field_type_mismatch_does_not_drop_record(spark):
    files = make_workspace_files(
        spark,
        {"metadata/a.json": {"t": {"columns": "none", "joins": [1], "layer": "DWD"}}},
    )
    assert rows(read_catalog(files).select("table_name", "layer", "columns")) == [
        ("t", "DWD", None)
    ]


def test_imported_catalog_is_readable_as_workspace(spark, warehouse, medium_dir):
    imported = imports.er_import_tables(spark, medium_dir, warehouse.location)
    reloaded = catalog_read(spark, f"{warehouse.location}/{imports.ER_CATALOG}")
    assert rows(reloaded.select("table_name", "column_count")) == rows(
        imported.groupBy("table_name").max("position")
    )


def test_invalid_exports_are_reported(spark, warehouse, awkward_dir):
    imports.er_import_tables(spark, awkward_dir, warehouse.location)
    assert (
        dict(rows(warehouse.read(imports.ER_SKIPPED)))["exports/cut.json"]
        == "the file is not one complete JSON object"
    )


def test_harvested_records_omit_empty_fields(spark, warehouse, medium_dir):
    imports.harvest_source_catalog(spark, medium_dir, warehouse.location)
    records = read_stored_documents(warehouse, imports.HARVESTED_CATALOG).values()
    columns = [column for record in records for column in record["columns"]]
    assert {record["source"]["type"] for record in records} == {"mysql"}
    assert {column.get("nullable") for column in columns} == {True, None}
    assert all(
        column.get("comment") != "" and None not in column.values()
        for column in columns
    )
    assert (
        warehouse.read(imports.HARVEST_SKIPPED)
        .filter("problem LIKE 'the database % is unknown'")
        .count()
        > 0
    )


def test_all_generated_create_statements_execute(spark, warehouse, medium_dir):
    statements = catalog_create_statements(
        spark, medium_dir, warehouse.database
    ).collect()
    for row in statements:
        spark.sql(row.statement)
    assert (
        spark.sql(f"SHOW TABLES IN {warehouse.database}").count()
        == len(statements)
        > 200
    )
