"""Test audit and lineage jobs against hand-computed results on a synthetic workspace."""

import json

import pytest

from tests.awkward import write_rows
from tests.support import rows
from tierhouse.plans.metadata import audits, lineage
from tierhouse.sources.workspace import FILES


def table(
    layer, group=None, base_table=None, joins=(), relations=(), comment="说明"
) -> dict:
    return {
        "layer": layer,
        "group": group,
        "description": "表",
        "base_table": base_table,
        "joins": [{"table": name, "on": condition} for name, condition in joins],
        "relations": [
            {"target": name, "cardinality": cardinality}
            for name, cardinality in relations
        ],
        "columns": [
            {"name": "id", "comment": "编号"},
            {"name": "note", "comment": comment},
        ],
    }


CATALOG = {
    "order": table(
        "ODS", "a-po", relations=[("line", None), ("gone", "1:1"), ("order", "1:1")]
    ),
    "line": table(
        "ODS", "b-po", relations=[("order", "n:1"), ("parcel", "1:n")], comment=" \n"
    ),
    "parcel": table("ODS", "a-ship", relations=[("line", "1:1"), ("order", "n:1")]),
    "wide": table(
        "DWD", "a-po", "line", [("parcel", "line.id = parcel.line_id AND p.x > 0.5")]
    ),
    "wider": table("DWM", "po", "wide", [("gone", "")]),
    "report": table(
        "ADS", None, "wider", [("order", "order.id = wider.id"), ("report", "")]
    ),
}
SCRIPTS = {
    "output/clean.sql": "SELECT COUNT(*) * 2, '名' FROM a JOIN b USING (id) WHERE _pt = '1' -- select * 注",
    "output/smelly.sql": "select a.* , 1 AS 名 from a join b join c on 1 = 1 where dept = 1",
}
EXPECTED = {
    audits.broken_relations: [
        ("line", 2, "parcel", "1:n", "cardinality_clash"),
        ("order", 2, "gone", "1:1", "missing_target"),
        ("parcel", 1, "line", "1:1", "cardinality_clash"),
        ("parcel", 2, "order", "n:1", "no_reverse"),
    ],
    audits.layering_violations: [
        ("report", "order", "ADS", "ODS", "report_on_ods"),
        ("report", "report", "ADS", "ADS", "report_not_on_wide"),
        ("wider", "gone", "DWM", None, "missing_upstream"),
        ("wider", "wide", "DWM", "DWD", "wide_not_on_ods"),
    ],
    audits.group_violations: [
        ("mixed_groups", "wide", 2, "po,ship"),
        ("several_wide_tables", "po", 2, "wide,wider"),
    ],
    audits.broken_column_refs: [
        ("wide", "p", "x", "unknown_table"),
        ("wide", "parcel", "line_id", "unknown_column"),
    ],
    audits.comment_gaps: [("line", "ODS", True, 2, 1, 0.5)],
    audits.script_smells: [
        ("output/smelly.sql", smell)
        for smell in (
            "cartesian_join",
            "no_partition_filter",
            "non_ascii_name",
            "select_star",
        )
    ],
    lineage.lineage_impact: [
        ("line", 1, 3, 1, 3),
        ("order", 1, 1, 1, 1),
        ("parcel", 1, 3, 1, 3),
        ("report", 0, 0, 0, 0),
        ("wide", 1, 2, 1, 2),
        ("wider", 1, 1, 1, 1),
    ],
    lineage.lineage_build_order: [
        *((name, "ok", 0) for name in ("line", "order", "parcel")),
        ("report", "cycle", None),
        ("wide", "ok", 1),
        ("wider", "ok", 2),
    ],
    lineage.relation_join_reach: [("line", "order", "po", 1)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, tmp_path, job):
    files = SCRIPTS | {"metadata/all.json": json.dumps(CATALOG)}
    write_rows(
        tmp_path / f"{FILES.name}.parquet",
        FILES,
        [{"path": p, "content": text} for p, text in files.items()],
    )
    assert rows(job(spark, str(tmp_path))) == EXPECTED[job]
