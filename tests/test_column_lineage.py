"""Tests for column lineage against hand-written rows and a reference BFS. The scripts and catalogs are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.support import sort_rows, rows, make_workspace_files
from tierhouse.catalog.column_lineage import (
    ColumnLineage,
    column_impact,
    find_drift_affected_columns,
    trace_columns,
)
from tierhouse.catalog.records import read_catalog
from tierhouse.catalog.scripts import read_scripts
from tierhouse.plans.metadata import lineage as jobs
from tierhouse.plans.metadata.catalog import catalog_schema_drift
from tierhouse.runtime import create_local_df

DRIFT_COLUMNS = "table_name string, column_name string, change string"


def record(
    layer: str, columns: str, base_table: str | None = None, *join_tables: str
) -> dict:
    column_defs = [{"name": name} for name in columns.split()]
    return {
        "layer": layer,
        "columns": column_defs,
        "base_table": base_table,
        "joins": [{"table": name} for name in join_tables],
    }


def build_column_lineage(spark, catalog: dict, scripts: dict) -> ColumnLineage:
    files = make_workspace_files(
        spark,
        {"metadata/all.json": catalog}
        | {f"output/{n}.sql": code for n, code in scripts.items()},
    )
    return trace_columns(read_catalog(files), read_scripts(files, escapes=True))


def make_downstream_lookup(sources: list[tuple]):
    """Return a function that gives the minimum hop count from a column to each of its downstream columns."""
    dependents = defaultdict(set)
    for edge in sources:
        dependents[edge[2:]].add(edge[:2])

    def find_downstream(start: tuple) -> dict[tuple, int]:
        hops, queue = {start: 0}, [start]
        for column in queue:
            for dependent in dependents[column] - hops.keys():
                hops[dependent] = hops[column] + 1
                queue.append(dependent)
        return {column: count for column, count in hops.items() if count}

    return find_downstream


@pytest.fixture(scope="module")
def sales(spark) -> ColumnLineage:
    catalog = {
        "ods_line": record("ODS", "id price quantity creator price INT"),
        "ods_user": record("ODS", "id name"),
        "dwd_sales": record("DWD", "outdated", "ods_user"),
        "dws_sales": record(
            "DWS", "id amount seller own", "dws_sales", "gone", "dwd_sales", "ods_user"
        ),
    }
    scripts = {
        "a_draft": "INSERT OVERWRITE TABLE dwd_sales SELECT creator AS id FROM ods_line",
        "b_final": """INSERT OVERWRITE TABLE dwd_sales
            WITH priced AS (SELECT id, creator, COALESCE(price, 0) * CAST(l.quantity AS INT) AS gross FROM ods_line l)
            SELECT p.id, ROUND(gross, 2) AS amount, u.name AS seller, 'price' AS quantity, COUNT(*)
            FROM priced AS p JOIN ods_user AS u ON p.creator = u.id""",
        "dws_sales": "SELECT * FROM ods_user",
        "ads_top": "SELECT seller, top AS best FROM (SELECT seller, MAX(amount) AS top FROM dws_sales GROUP BY seller)",
    }
    return build_column_lineage(spark, catalog, scripts)


def test_traces_columns_through_names_aliases_and_expressions(sales):
    assert rows(sales.sources) == [
        ("ads_top", "best", "dws_sales", "amount"),
        ("ads_top", "seller", "dws_sales", "seller"),
        ("dwd_sales", "amount", "ods_line", "price"),
        ("dwd_sales", "amount", "ods_line", "quantity"),
        ("dwd_sales", "id", "ods_line", "id"),
        ("dwd_sales", "seller", "ods_user", "name"),
        *(
            ("dws_sales", name, "dwd_sales", name)
            for name in ("amount", "id", "seller")
        ),
    ]
    output_columns = sales.columns.filter(
        "table_name IN ('dwd_sales', 'ads_top')"
    ).drop("table_name")
    assert rows(output_columns) == sort_rows(
        [
            ("best", "ADS"),
            ("seller", "ADS"),
            *((name, "DWD") for name in ("id", "amount", "seller", "quantity")),
        ]
    )


def test_schema_drift_propagates_downstream_once_per_change_type(spark, sales):
    drift = [
        ("ods_line", "quantity", "type_changed"),
        ("ods_line", "price", "type_changed"),
        ("ods_line", "creator", "column_dropped"),
        ("ods_line", "id", "column_added"),
        ("ods_user", "", "table_dropped"),
    ]
    assert rows(
        find_drift_affected_columns(sales, create_local_df(spark, drift, DRIFT_COLUMNS))
    ) == [
        ("ads_top", "best", "ADS", "type_changed", "ods_line", "price", 3),
        ("ads_top", "seller", "ADS", "table_dropped", "ods_user", "name", 3),
        ("dwd_sales", "amount", "DWD", "type_changed", "ods_line", "price", 1),
        ("dwd_sales", "seller", "DWD", "table_dropped", "ods_user", "name", 1),
        ("dws_sales", "amount", "DWS", "type_changed", "ods_line", "price", 2),
        ("dws_sales", "seller", "DWS", "table_dropped", "ods_user", "name", 2),
    ]


def test_lineage_with_hub_and_cycles_matches_reference_bfs(spark, without_broadcasts):
    rng = random.Random(0)
    names = [f"t{number}" for number in range(60)]
    columns = {name: rng.sample(["a", "b", "c", "a.b"], 3) for name in names}
    upstream = {
        name: list(dict.fromkeys([*rng.sample(names, rng.randrange(3)), "t0"]))
        for name in names
    }
    layers = {name: rng.choice(["DWD", "ADS"]) for name in names}
    lineage = build_column_lineage(
        spark,
        {n: record(layers[n], " ".join(columns[n]), *upstream[n]) for n in names},
        {},
    )

    candidate_sources = {
        (name, column): [
            other
            for other in upstream[name]
            if other != name and column in columns[other]
        ]
        for name in names
        for column in columns[name]
    }
    sources = [
        (name, column, matches[0], column)
        for (name, column), matches in candidate_sources.items()
        if matches
    ]
    assert rows(lineage.sources) == sort_rows(sources)
    downstream = dict(
        zip(candidate_sources, map(make_downstream_lookup(sources), candidate_sources))
    )
    assert any(
        column in downstream[other]
        for column in downstream
        for other in downstream[column]
    )
    assert rows(column_impact(lineage)) == sort_rows(
        (
            *column,
            list(hops.values()).count(1),
            len(hops),
            sum(layers[table] == "ADS" for table, _ in hops),
            max(hops.values(), default=0),
        )
        for column, hops in downstream.items()
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_column_and_drift_impact_are_consistent_with_column_sources(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    find_downstream = make_downstream_lookup(
        rows(jobs.lineage_column_sources(spark, data_dir))
    )
    impact = {
        row[:2]: row[3] for row in rows(jobs.lineage_column_impact(spark, data_dir))
    }
    assert impact == {column: len(find_downstream(column)) for column in impact}

    drift_sources = defaultdict(list)
    for table, name, change, *_ in rows(
        catalog_schema_drift(spark, data_dir).filter("change != 'column_added'")
    ):
        for source in (
            [(table, name)]
            if name
            else [column for column in impact if column[0] == table]
        ):
            for column, hops in ({source: 0} | find_downstream(source)).items():
                drift_sources[*column, change].append((hops, *source))
    actual = jobs.lineage_drift_impact(spark, data_dir)
    expected = sort_rows(
        (*key, *min(candidates))
        for key, candidates in drift_sources.items()
        if min(candidates)[0]
    )
    assert (
        rows(
            actual.select(
                *actual.columns[:2], "change", "hops", "source_table", "source_column"
            )
        )
        == expected
    )
    assert expected or tables != "medium_dir"
