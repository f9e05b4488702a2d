"""Convert source tables declared in code to workspace files so that they appear in the catalog."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tierhouse.conventions import LANDED_LAYER, landed_name
from tierhouse.runtime import create_local_df
from tierhouse.sources.declared import Relation, SourceTable
from tierhouse.sources.workspace import SOURCE_FOLDER


def describe_sources(
    spark: SparkSession,
    database: str,
    tables: Iterable[SourceTable],
    relations: Sequence[Relation],
    primary_keys: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return one metadata file per table, with value labels in column comments and relations in both directions.

    ``primary_keys`` overrides the declared key columns for the tables it lists.
    """
    directed_relations = [
        directed
        for relation in relations
        for directed in (relation, relation.reversed())
    ]

    def describe_column(
        table: SourceTable, name: str, data_type: str, comment: str
    ) -> dict:
        if name in table.labels:
            comment += (
                "{"
                + ",".join(
                    f"{code}:{label}" for code, label in table.labels[name].items()
                )
                + "}"
            )
        is_key = name in (primary_keys or {}).get(table.name, [table.key])
        return {
            "name": name,
            "type": data_type,
            "comment": comment,
            "primary_key": is_key,
        }

    def describe_relation(relation: Relation) -> dict:
        source = landed_name(database, relation.table)
        target = landed_name(database, relation.target)
        return {
            "target": target,
            "on": f"{source}.{relation.column} = {target}.{relation.target_column}",
            "cardinality": relation.cardinality,
        }

    def build_metadata_file(table: SourceTable) -> tuple[str, str]:
        name = landed_name(database, table.name)
        record = {
            "layer": LANDED_LAYER,
            "source_db": database,
            "source_table": table.name,
            "logic_summary": table.comment,
            "group": table.group,
            "columns": [describe_column(table, *column) for column in table.columns],
            "relations": [
                describe_relation(rel)
                for rel in directed_relations
                if rel.table == table.name
            ],
        }
        return f"{SOURCE_FOLDER}{name}.json", json.dumps(
            {name: record}, ensure_ascii=False
        )

    return create_local_df(
        spark,
        [build_metadata_file(table) for table in tables],
        "path string, content string",
    )
