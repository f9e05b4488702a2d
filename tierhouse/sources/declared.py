"""Source table definitions and readers for ``<table>.parquet`` files or directories."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tierhouse.runtime import estimate_size_bytes
from tierhouse.sources.folder import Folder

MEGABYTE = 2**20
# Below this much compressed input per task, startup overhead outweighs the gain from parallelism.
REPARTITION_BYTES = MEGABYTE // 4


@dataclass(frozen=True)
class Relation:
    """A declared join on ``table.column = target.target_column``.

    Cardinality is read from ``table`` to ``target``. For example, line items are ``n:1`` to their header.
    """

    table: str
    column: str
    cardinality: str
    target: str
    target_column: str

    def __post_init__(self):
        if not (self.column and self.target_column):
            raise ValueError(
                f"the join of {self.table} and {self.target} is declared without keys"
            )
        if self.cardinality not in ("1:1", "1:n", "n:1", "n:n"):
            raise ValueError(f"unknown cardinality {self.cardinality!r}")

    def reversed(self) -> "Relation":
        """Return the same join with source and target swapped."""
        return Relation(
            self.target,
            self.target_column,
            self.cardinality[::-1],
            self.table,
            self.column,
        )


@dataclass(frozen=True)
class SourceTable:
    """A source table with a declared schema of ``(name, type, comment)`` columns.

    ``labels`` maps status codes to labels. ``formats`` holds patterns that columns must match when the
    table is read from text. ``split_bytes`` is the approximate minimum input split size of its files.
    """

    name: str
    comment: str
    columns: Sequence[tuple[str, str, str]]
    group: str | None = None
    key: str = "id"
    labels: Mapping[str, Mapping[Hashable, str]] = field(default_factory=dict)
    formats: Mapping[str, str] = field(default_factory=dict)
    split_bytes: int = 2 * MEGABYTE

    @classmethod
    def inferred(cls, spark: SparkSession, folder: str, name: str) -> "SourceTable":
        """Infer a table definition from its Parquet schema, with no key and with names used as comments."""
        columns = spark.read.parquet(f"{folder}/{name}.parquet").dtypes
        return cls(
            name, name, [(column, dtype, column) for column, dtype in columns], key=""
        )

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, including column comments."""
        return ", ".join(
            f"`{name}` {dtype} COMMENT {comment!r}"
            for name, dtype, comment in self.columns
        )

    @property
    def comments(self) -> dict[str, str]:
        """Comments keyed by column name, in column order."""
        return {name: comment for name, _, comment in self.columns}

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.ddl).parquet(f"{folder}/{self.name}.parquet")

    def read_spread(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table with enough partitions for expensive downstream work, such as parsing or writing.

        A table with too few input splits to use all cores is repartitioned. Tiny tables, and larger ones
        that are already read in parallel, are not shuffled.
        """
        df = self.read(spark, folder)
        num_cores = spark.sparkContext.defaultParallelism
        size_bytes = estimate_size_bytes(df)
        if 4 * REPARTITION_BYTES < size_bytes < num_cores * self.split_bytes:
            return df.repartition(
                min(num_cores, size_bytes // REPARTITION_BYTES), self.key
            )
        return df

    def read_stream(
        self, spark: SparkSession, folder: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Read the table's files as a stream, in arrival order."""
        reader = spark.readStream.schema(self.ddl).option(
            "maxFilesPerTrigger", files_per_batch
        )
        name = f"{self.name}.parquet"
        # The streaming file source accepts a single file only as a glob pattern.
        return reader.parquet(
            f"{folder}/{{{name}}}"
            if Folder(spark, folder).is_file(name)
            else f"{folder}/{name}"
        )
