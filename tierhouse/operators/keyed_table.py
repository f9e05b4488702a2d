"""A merge-on-read table that supports upserts by key."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.joins import skew_aware_join
from tierhouse.operators.skipping import prune_by_keys
from tierhouse.operators.unions import latest_per_key
from tierhouse.runtime import materialize
from tierhouse.sources.model import Model
from tierhouse.sources.warehouse import Warehouse

GENERATION = "generation"


class KeyedTable:
    """Holds the latest row per key by ``order_by``; ties go to the most recent write.

    An upsert writes only its own rows, as a new partition, and reads deduplicate by key. After
    ``max_generations`` upserts the partitions are compacted into one. Upsert cost therefore scales
    with the batch rather than the table. No row is dropped until its replacement is fully written,
    and writes are idempotent, so any step can be interrupted and retried.

    If the model is bucketed by the key, which must then be non-null, reads never shuffle the stored rows,
    and lookups of a few keys use bucket pruning and Bloom filters to skip other buckets and row groups.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        model: Model,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        max_generations: int = 16,
    ):
        self._warehouse = warehouse
        self._model = replace(
            model,
            partition_by=GENERATION,
            comments={**model.comments, GENERATION: "写入序号"},
        )
        self._keys = list(keys)
        self._order_by = [*order_by, GENERATION]
        self._max_generations = max_generations

    def is_loaded(self) -> bool:
        """Return whether any write has completed."""
        return bool(self._warehouse.loaded_partitions(self._model.name))

    def last_batch(self) -> int:
        """Return the batch ID of the most recently started write, or 0 if there is none."""
        return (max(self._generations(), default=0) + 1) // 2

    def create(self, df: DataFrame) -> None:
        """Create the table from the schema of ``df`` if it does not exist."""
        self._warehouse.create(self._model, df.withColumn(GENERATION, F.lit(0)).schema)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, filtering to the keys in ``among``, if given, before deduplicating."""
        df = self._warehouse.read(self._model.name)
        if among is not None:
            df = self._matching(prune_by_keys(df, among, self._keys[0]), among)
        if len(self._generations()) > 1:
            df = latest_per_key(df, self._keys, self._order_by)
        return df.drop(GENERATION)

    def read_before_last(self) -> DataFrame:
        """Return the latest row per key as it was before the last upsert."""
        df = self._warehouse.read(self._model.name).filter(
            F.col(GENERATION) < _generation_of(self.last_batch())
        )
        return latest_per_key(df, self._keys, self._order_by).drop(GENERATION)

    def last_written(self) -> DataFrame:
        """Return the rows written by the last upsert, including stale versions. No other partition is read."""
        df = self._warehouse.read(self._model.name)
        return df.filter(F.col(GENERATION) == _generation_of(self.last_batch())).drop(
            GENERATION
        )

    def last_changes(self, tracked_columns: Sequence[str]) -> DataFrame:
        """Return ``(*keys, old, new)`` where the last upsert changed a tracked column. ``old`` is null for new keys."""
        df = self._warehouse.read(self._model.name)
        is_last_batch = F.col(GENERATION) == _generation_of(self.last_batch())
        versions = df.join(
            df.filter(is_last_batch).hint("shuffle_hash"), self._keys, "left_semi"
        )
        version = F.struct(*self._order_by, F.struct(*tracked_columns).alias("values"))
        old, new = (
            F.max(candidate)["values"]
            for candidate in (F.when(~is_last_batch, version), version)
        )
        return (
            versions.groupBy(*self._keys)
            .agg(old.alias("old"), new.alias("new"))
            .filter("old IS DISTINCT FROM new")
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert new keys, and update existing keys unless the stored row is newer by ``order_by``.

        Explicit batch IDs must be increasing, except that reusing the last ID overwrites that batch.
        """
        generation = _generation_of(
            self.last_batch() + 1 if batch_id is None else batch_id
        )
        self._fold_into(generation - 1)
        self._write(
            latest_per_key(
                df.withColumn(GENERATION, F.lit(generation)), self._keys, self._order_by
            ),
            generation,
        )

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key and may be derived from the table itself."""
        old_generations = self._generations()
        self._write(df, _generation_of(self.last_batch() + 1))
        self._warehouse.drop_partitions(self._model.name, old_generations)

    def _matching(self, df: DataFrame, among: DataFrame) -> DataFrame:
        if self._model.bucket_by:
            return df.join(
                among.select(*self._keys).distinct(), self._keys, "left_semi"
            )
        # Joining on a hash makes the match null-safe. A hash collision only adds an unrequested row.
        key_hash = F.xxhash64(
            *(F.col(name).cast(df.schema[name].dataType) for name in self._keys)
        ).alias("_key")
        requested_hashes = materialize(among.select(key_hash).distinct())
        return skew_aware_join(
            df.select("*", key_hash),
            requested_hashes,
            "_key",
            "left_semi",
            row_key="_key",
        ).drop("_key")

    def _fold_into(self, generation: int) -> None:
        """Compact earlier generations into this one at ``max_generations``, or finish an interrupted compaction."""
        table = self._model.name
        old_generations = [
            existing for existing in self._generations() if existing < generation
        ]
        if len(
            old_generations
        ) >= self._max_generations and not self._warehouse.is_loaded(table, generation):
            df = self._warehouse.read(table).filter(F.col(GENERATION) < generation)
            self._write(latest_per_key(df, self._keys, self._order_by), generation)
        if self._warehouse.is_loaded(table, generation):
            self._warehouse.drop_partitions(table, old_generations)

    def _write(self, df: DataFrame, generation: int) -> None:
        self._warehouse.overwrite_partitions(
            self._model, df.withColumn(GENERATION, F.lit(generation)), [generation]
        )

    def _generations(self) -> list[int]:
        if not self._warehouse.exists(self._model.name):
            return []
        return sorted(map(int, self._warehouse.partitions(self._model.name)))


def _generation_of(batch_id: int) -> int:
    """Map a batch ID to an even generation number; odd numbers are reserved for compacting earlier generations."""
    return 2 * batch_id
