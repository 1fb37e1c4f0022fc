"""An append-only Parquet table with automatic compaction and key-based bucket pruning."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from wattshed.sources import filesystem
from wattshed.sources.tables import create_local_df

BATCH_COL = "batch"

# Level 0 has BASE_BUCKETS buckets. The count doubles with each level, up to MAX_BUCKETS.
BASE_BUCKETS = 16
MAX_BUCKETS = 4096

_BUCKET_COL = "key_bucket"


def _bucket_count(level: int) -> int:
    return min(MAX_BUCKETS, BASE_BUCKETS << level)


def read_parts(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Read and union Parquet folders that may be partitioned differently."""
    dfs = [
        spark.read.schema(schema)
        .parquet(filesystem.escape_glob(folder))
        .drop(_BUCKET_COL)
        for folder in folders
    ]
    return reduce(DataFrame.union, dfs) if dfs else create_local_df(spark, [], schema)


@dataclass(frozen=True)
class BatchLog:
    """An append-only log of rows tagged with a monotonically increasing ``batch`` ID.

    Each batch is written as a delta. After ``compact_every`` deltas, they are compacted into the first free level
    along with all lower levels. Levels fill like the bits of a binary counter, so a row is rewritten about log n times
    over n batches. Each level is hash-partitioned into buckets by ``key``. The optional ``condense`` callback can
    reduce the merged rows; its second argument says whether the compaction covers the whole log.

    A manifest file lists the live folders. Writes only go to other folders and the manifest is replaced last, so an
    interruption at any point leaves the log at a fully committed batch.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    compact_every: int = 8
    condense: Callable[[DataFrame, bool], DataFrame] | None = None

    @property
    def stored_schema(self) -> str:
        """The DDL schema of the stored rows, including the batch column."""
        return f"{self.schema}, {BATCH_COL} long"

    def _pointer(self) -> dict[str, Any]:
        manifest = filesystem.read_json(
            self.spark, filesystem.join(self.path, "_log.json")
        )
        return manifest or {"last_batch": None, "deltas": 0, "levels": []}

    def _folders(self, delta_count: int, levels: Sequence[int]) -> list[str]:
        names = [
            *(f"delta_{delta}" for delta in range(delta_count)),
            *(f"level_{level}" for level in levels),
        ]
        return [filesystem.join(self.path, name) for name in names]

    def _bucket(self, num_buckets: int) -> Column:
        schema = StructType.fromDDL(self.schema)
        return pmod(
            xxhash64(*[col(name).cast(schema[name].dataType) for name in self.key]),
            lit(num_buckets),
        )

    def live_folders(self) -> list[str]:
        """Return the table's current folders. They are not modified until another batch has been appended."""
        manifest = self._pointer()
        return self._folders(manifest["deltas"], manifest["levels"])

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        last_batch_id = self._pointer()["last_batch"]
        return last_batch_id is not None and batch_id <= last_batch_id

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently: replaying a committed batch is a no-op."""
        if self.has(batch_id):
            return
        manifest = self._pointer()
        delta_count = manifest["deltas"] + 1
        levels = manifest["levels"]
        batch_df = df.withColumn(BATCH_COL, lit(batch_id)).to(
            StructType.fromDDL(self.stored_schema)
        )
        batch_df.write.mode("overwrite").parquet(self._folders(delta_count, [])[-1])
        if delta_count >= self.compact_every:
            delta_count, levels = 0, self._compact(delta_count, levels)
        manifest = {"last_batch": batch_id, "deltas": delta_count, "levels": levels}
        filesystem.write_json(
            self.spark, filesystem.join(self.path, "_log.json"), manifest
        )

    def _compact(self, delta_count: int, levels: list[int]) -> list[int]:
        target_level = next(level for level in count() if level not in levels)
        higher_levels = [level for level in levels if level > target_level]
        df = read_parts(
            self.spark,
            self._folders(delta_count, range(target_level)),
            self.stored_schema,
        )
        if self.condense:
            df = self.condense(df, not higher_levels)
        partition_cols = (
            {_BUCKET_COL: self._bucket(_bucket_count(target_level))} if self.key else {}
        )
        writer = (
            df.withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
            .write.partitionBy(*partition_cols)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            *self._folders(0, [target_level])
        )
        return [target_level, *higher_levels]

    def read(
        self, through: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read rows up to and including batch ``through``, pruning buckets that no key in ``near`` hashes to."""
        manifest = self._pointer()
        if near is None or not manifest["levels"]:
            df = read_parts(
                self.spark,
                self._folders(manifest["deltas"], manifest["levels"]),
                self.stored_schema,
            )
        else:
            key_buckets = [
                row[0]
                for row in near.select(self._bucket(MAX_BUCKETS)).distinct().collect()
            ]
            df = read_parts(
                self.spark, self._folders(manifest["deltas"], []), self.stored_schema
            )
            for level, folder in zip(
                manifest["levels"], self._folders(0, manifest["levels"])
            ):
                reader = self.spark.read.schema(
                    f"{self.stored_schema}, {_BUCKET_COL} int"
                )
                level_df = reader.parquet(filesystem.escape_glob(folder))
                buckets_to_read = sorted(
                    {bucket % _bucket_count(level) for bucket in key_buckets}
                )
                df = df.union(
                    level_df.filter(col(_BUCKET_COL).isin(buckets_to_read)).drop(
                        _BUCKET_COL
                    )
                )
        return df if through is None else df.filter(col(BATCH_COL) <= through)
