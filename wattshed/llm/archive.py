"""A content-addressed archive of WARC records.

``payloads`` stores deduplicated payloads keyed by SHA-256. ``headers`` stores the exact header of every record with
the digest of its payload. Joining the two tables reconstructs the records byte for byte.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    sha2,
    unhex,
    when,
    xxhash64,
)

from wattshed.llm.key_filter import split_by_bloom_filter
from wattshed.sources import filesystem
from wattshed.sources.scratch import materialize
from wattshed.sources.tables import create_local_df

_SCHEMAS = {
    "headers": "digest binary, witness long, header binary",
    "payloads": "digest binary, payload binary",
}


def _digest(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


@dataclass(frozen=True)
class Archive:
    """An archive stored in a directory. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the 'headers' or 'payloads' table, or return an empty DataFrame if it does not exist yet."""
        path = filesystem.join(self.folder, name)
        if not filesystem.exists(self.spark, path):
            return create_local_df(self.spark, [], _SCHEMAS[name])
        return self.spark.read.schema(_SCHEMAS[name]).parquet(
            filesystem.escape_glob(path)
        )

    def _append(self, df: DataFrame, name: str) -> None:
        df.write.parquet(
            filesystem.join(self.folder, name), "append", compression="zstd"
        )

    def add(self, records_df: DataFrame) -> None:
        """Append records with ``header`` and ``payload`` columns. Only possible duplicate payloads are shuffled.

        Digests are computed from the payload bytes, never read from a header. To detect collisions, payloads with the
        same digest must also match on an independent hash (``witness``); otherwise nothing is written. Payloads are
        written before headers, so an interrupted job leaves no incomplete records and can be rerun.

        Null headers and payloads are treated as empty. Duplicate records are preserved, and other columns are ignored.
        """
        records_df = records_df.select(
            *[coalesce(name, lit(b"")).alias(name) for name in ("header", "payload")]
        )
        records_df = records_df.withColumn("digest", _digest(col("payload")))
        headers_df = materialize(
            records_df.select("digest", xxhash64("payload").alias("witness"), "header"),
            "headers",
        )

        stored_digests_df = self.table("payloads").select("digest")
        digest_stats = (
            headers_df.union(self.table("headers"))
            .unionByName(stored_digests_df, allowMissingColumns=True)
            .groupBy("digest")
        )
        digest_stats = digest_stats.agg(
            count("*").alias("uses"),
            (F.min("witness") != F.max("witness")).alias("collides"),
        )
        duplicates_df = materialize(
            digest_stats.filter(col("uses") > 1).join(
                headers_df, "digest", "left_semi"
            ),
            "repeated",
        )
        if collision := duplicates_df.filter("collides").first():
            raise ValueError(
                f"Different payloads have the digest {collision.digest.hex()}"
            )

        candidates_df, unique_df = split_by_bloom_filter(
            records_df.select("digest", "payload"),
            col("digest"),
            duplicates_df.select("digest"),
        )
        deduplicated_df = candidates_df.dropDuplicates(["digest"]).join(
            stored_digests_df, "digest", "left_anti"
        )
        self._append(unique_df.unionByName(deduplicated_df), "payloads")
        self._append(headers_df, "headers")

    def records(self, where: Column | None = None) -> DataFrame:
        """Read the stored records, optionally filtered on ``header``. A missing or corrupt payload fails the job.

        Spark's adaptive skew join handles the hot keys that arise when many records share a payload.
        """
        headers_df = (
            self.table("headers")
            if where is None
            else self.table("headers").filter(where)
        )
        payload = col("payload")
        digest = col("digest")
        integrity_error = raise_error(
            concat(lit("Missing or damaged payload "), F.hex(digest))
        )
        joined_df = headers_df.join(
            self.table("payloads").hint("merge"), "digest", "left"
        )
        return joined_df.select(
            "header",
            when(_digest(payload) == digest, payload)
            .otherwise(integrity_error)
            .alias("payload"),
        )
