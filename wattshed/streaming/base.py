"""Shared utilities for streaming jobs: file sources, message deduplication and triggers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wattshed.functions.specs import is_withdrawal
from wattshed.operators.joins import get_shuffle_partitions
from wattshed.schema import UPDATE_SCHEMA
from wattshed.sources import filesystem
from wattshed.sources.batch_log import BatchLog
from wattshed.sources.scratch import materialize, scratch_scope
from wattshed.streaming.upserts import UpsertTable

# By default, Spark ignores a newly moved-in file whose modification time is over a week older than the newest file's.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

BatchHandler = Callable[[DataFrame, int], None]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from new Parquet files in a folder and its subfolders."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **ANY_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def watch_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the update messages that arrive in a folder."""
    return read_parquet_stream(spark, folder, UPDATE_SCHEMA, files_per_batch)


def deduplicate_listings(
    feed: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Filter out withdrawals and deduplicate the remaining listing messages by ``update_id``.

    IDs stay in state indefinitely unless ``watermark_delay`` bounds how long after a message a duplicate can arrive.
    The watermark uses processing time rather than event time, so messages are never dropped for being late.
    """
    listings = feed.filter(~is_withdrawal())
    if watermark_delay is None:
        return listings.dropDuplicates(["update_id"])
    watermarked = listings.withColumn("_seen_at", current_timestamp()).withWatermark(
        "_seen_at", watermark_delay
    )
    return watermarked.dropDuplicatesWithinWatermark(["update_id"]).drop("_seen_at")


@dataclass(frozen=True)
class StreamJob:
    """Base streaming job rooted at ``folder``. Processes available data and stops, or triggers every ``interval``.

    ``state_partitions`` is fixed on the job's first start, and defaults to the session's shuffle partitions.
    ``remember_ids_for``, such as '14 days', limits state retention in jobs that deduplicate messages. The job's
    tables are compacted every ``compact_every`` batches.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    state_partitions: int | None = None
    remember_ids_for: str | None = None
    compact_every: int = BatchLog.compact_every

    def path(self, name: str) -> str:
        """Return the path of a table or file in the job's folder."""
        return filesystem.join(self.folder, name)

    @property
    def checkpoint(self) -> str:
        """Checkpoint location for the job's offsets and state, created on its first start."""
        return self.path("_checkpoint")

    def _log(self, name: str, schema: str, key_cols: Sequence[str] = ()) -> BatchLog:
        return BatchLog(
            self.spark, self.path(name), schema, key_cols, self.compact_every
        )

    def _table(
        self,
        name: str,
        schema: str,
        key_cols: Sequence[str],
        read_by: Sequence[str] = (),
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, self.path(name), schema, key_cols, read_by, self.compact_every
        )

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        original_partitions = get_shuffle_partitions(self.spark)
        # A query copies the session config on start, so the original value can be restored right afterwards.
        self.spark.conf.set(
            "spark.sql.shuffle.partitions", self.state_partitions or original_partitions
        )
        try:
            return writer.option("checkpointLocation", self.checkpoint).start()
        finally:
            self.spark.conf.set("spark.sql.shuffle.partitions", original_partitions)

    def _for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, batch_id)

        return self._launch(
            stream.writeStream.outputMode(output_mode).foreachBatch(handle_with_cleanup)
        )

    def _for_each_stateful_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Materialize each batch exactly once, so that state is committed regardless of how the handler reads it.

        The handler receives the batch in the job's own session, since a stateful stream's session has AQE disabled.
        """

        def handle_materialized(batch_df: DataFrame, batch_id: int) -> None:
            handler(materialize(batch_df, "batch", self.spark), batch_id)

        return self._for_each_batch(stream, handle_materialized, output_mode)
