"""A plain Parquet sink for upserts and deletes whose cost per micro-batch scales with batch size, not table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattshed.operators.top import latest_per_key
from wattshed.sources.batch_log import BATCH_COL, BatchLog


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read change log. Reads take the latest change per key, and compaction drops superseded changes.

    ``read_by`` is the subset of key columns used for lookups, and defaults to the full key.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    read_by: Sequence[str] = ()
    compact_every: int = BatchLog.compact_every

    @property
    def _log(self) -> BatchLog:
        schema = f"{self.schema}, deleted boolean"
        return BatchLog(
            self.spark,
            self.path,
            schema,
            self.read_by or self.key,
            self.compact_every,
            self._latest,
        )

    def _latest(self, changes: DataFrame, is_full_history: bool) -> DataFrame:
        """Return the latest change per key. Tombstones must be retained while older changes exist elsewhere."""
        latest = latest_per_key(changes, self.key, [BATCH_COL])
        return latest.filter(~col("deleted")) if is_full_history else latest

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows. If ``keys`` is given, return only matching rows and scan only their buckets."""
        changes = self._log.read(near=keys)
        if keys is not None:
            changes = changes.join(keys, keys.columns, "left_semi").select(
                *changes.columns
            )
        return self._latest(changes, True).drop("deleted", BATCH_COL)

    def apply(
        self, changes: DataFrame, batch_id: int, deleted: Column | bool = False
    ) -> None:
        """Upsert one row per key, or delete the key where ``deleted`` is true. Replaying a batch is a no-op."""
        self._log.append(changes.withColumn("deleted", lit(deleted)), batch_id)
