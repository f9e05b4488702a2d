"""Warehouse table models: name, description and lineage. The schema comes from the query that loads the table."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StructType

from tierhouse.conventions import (
    LEADING_COMMENTS,
    PARTITION_COLUMN,
    STANDARD_TYPES,
    TENANT_COLUMN,
    is_snake_case,
    layer_of,
)
from tierhouse.runtime import estimate_size_bytes

BUCKET_BYTES = 256 * 2**20
MIN_BUCKETS, MAX_BUCKETS = 8, 2**16

_TYPE_NAMES = {spark_type: name for name, spark_type in STANDARD_TYPES.items()} | {
    DateType(): "Date"
}


@dataclass(frozen=True)
class Join:
    """A joined table in a model's lineage."""

    table: str
    on: str
    type: str = "LEFT"


@dataclass(frozen=True)
class Model:
    """Metadata and storage layout of a warehouse table.

    ``comments`` only needs to cover columns that don't inherit a comment from their source.
    ``definition`` is saved in the catalog record for jobs that later rebuild or extend the table.
    ``also_reads`` lists extra layers this model may read as exceptions to the modelling rules.
    """

    name: str
    comment: str
    comments: Mapping[str, str] = field(default_factory=dict)
    group: str | None = None
    base_table: str | None = None
    joins: Sequence[Join] = ()
    partition_by: str | None = PARTITION_COLUMN
    order_by: Sequence[str] = (TENANT_COLUMN,)
    format: str = "parquet"
    definition: Mapping[str, object] = field(default_factory=dict)
    also_reads: Sequence[str] = ()
    bucket_by: str | None = None
    buckets: int | None = None

    def __post_init__(self):
        if not is_snake_case(self.name):
            raise ValueError(f"table name {self.name!r} is not ASCII snake_case")
        if not self.comment.strip():
            raise ValueError(f"table {self.name} has no comment")

    @property
    def layer(self) -> str:
        """The warehouse layer, derived from the table name."""
        return layer_of(self.name)

    @property
    def upstream(self) -> list[str]:
        """The names of the base table and all joined tables."""
        return [
            name
            for name in (self.base_table, *(join.table for join in self.joins))
            if name
        ]

    def bucketed(self, key: str, num_buckets: int) -> "Model":
        """Return a copy of the model that is bucketed and sorted by ``key``, with Bloom filters on it.

        Tables with the same bucket count join on their keys without a shuffle, and a filter on the key
        skips nearly all their data. The bucket count is fixed when the table is created.
        """
        return replace(self, bucket_by=key, buckets=num_buckets, order_by=[key])

    def reading(
        self, table_mapping: Mapping[str, str], also_reads: Sequence[str] = ()
    ) -> "Model":
        """Return a copy of the model with upstream tables replaced using an old-to-new name mapping."""

        def replace_table_names(text: str) -> str:
            return re.sub(
                r"\w+", lambda match: table_mapping.get(match[0], match[0]), text
            )

        joins = [
            Join(
                replace_table_names(join.table), replace_table_names(join.on), join.type
            )
            for join in self.joins
        ]
        base_table = self.base_table and replace_table_names(self.base_table)
        return replace(self, base_table=base_table, joins=joins, also_reads=also_reads)

    def record(self, schema: StructType) -> dict:
        """Build the table's catalog record for ``schema``. Every column must have a comment."""
        declared_comments = LEADING_COMMENTS | dict(self.comments)
        columns = [
            {
                "name": column.name,
                "type": _TYPE_NAMES.get(
                    column.dataType, column.dataType.simpleString()
                ),
                "comment": declared_comments.get(column.name)
                or column.metadata.get("comment", ""),
                "stored_as": column.dataType.simpleString(),
            }
            for column in schema
        ]
        if uncommented_columns := [
            column["name"] for column in columns if not column["comment"].strip()
        ]:
            raise ValueError(
                f"columns of {self.name} have no comment: {', '.join(uncommented_columns)}"
            )
        return {
            "layer": self.layer,
            "logic_summary": self.comment,
            "group": self.group,
            "base_table": self.base_table,
            "joins": [asdict(join) for join in self.joins],
            "columns": columns,
            "format": self.format,
            "partition_by": self.partition_by,
            "order_by": list(self.order_by),
            "bucket_by": self.bucket_by,
            "buckets": self.buckets,
            "definition": dict(self.definition),
        }


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate a power-of-two bucket count such that each bucket of ``df`` fits in one task."""
    return min(
        MAX_BUCKETS,
        max(MIN_BUCKETS, 2 ** (estimate_size_bytes(df) // BUCKET_BYTES).bit_length()),
    )
