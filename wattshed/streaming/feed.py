"""Streaming jobs that clean the update feed and monitor its data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from wattshed.cleaning.vehicles import clean, kept_rows
from wattshed.functions.logic import all_of
from wattshed.functions.specs import VIOLATION_COUNT_COLUMNS, passes_cleaning, is_valid
from wattshed.functions.times import seconds_between
from wattshed.operators.joins import skew_aware_join
from wattshed.operators.ordered import add_running_totals
from wattshed.schema import CLEANED_COLUMNS, RANGE_COL, UPDATE_SCHEMA, VEHICLE_KEY
from wattshed.sources.batch_log import BATCH_COL, BatchLog
from wattshed.sources.tables import create_local_df
from wattshed.streaming.base import StreamJob, deduplicate_listings
from wattshed.streaming.upserts import UpsertTable

LATE_AFTER_SECONDS = 3600
ALERT_PERCENT = 10


class CleanUpdates(StreamJob):
    """Deduplicate and clean listing messages, and append them to a processed table."""

    @staticmethod
    def _cleaned(messages: DataFrame) -> DataFrame:
        return clean(messages).select("update_id", "issued_at", *CLEANED_COLUMNS)

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query. The file sink's commit log makes replays idempotent."""
        cleaned = self._cleaned(
            deduplicate_listings(feed.filter(passes_cleaning()), self.remember_ids_for)
        )
        return self._launch(
            cleaned.writeStream.format("parquet").option("path", self.path("processed"))
        )

    def result(self) -> DataFrame:
        """Return the processed table."""
        schema = self._cleaned(
            create_local_df(self.spark, [], UPDATE_SCHEMA.toDDL())
        ).schema
        return self.spark.read.schema(schema).parquet(self.path("processed"))


class HourlyQuality(StreamJob):
    """Count quality rule violations in hourly tumbling windows on ``issued_at``, including all late messages."""

    @property
    def _hours(self) -> UpsertTable:
        counters_ddl = ", ".join(
            f"{name} long"
            for name in ("messages", "late", "kept", *VIOLATION_COUNT_COLUMNS.values())
        )
        schema = f"hour_start timestamp, {counters_ddl}, passed boolean"
        return self._table("hours", schema, ["hour_start"])

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start or resume the query. Windows have no watermark and stay open for late data, at one state row each."""
        by_hour = deduplicate_listings(feed, self.remember_ids_for).groupBy(
            window("issued_at", "1 hour")
        )
        hourly_counts = by_hour.agg(
            count("*").alias("messages"),
            count_if(
                seconds_between("issued_at", "received_at") > LATE_AFTER_SECONDS
            ).alias("late"),
            count_if(passes_cleaning()).alias("kept"),
            *[
                count_if(passes_cleaning() & ~is_valid(name)).alias(counter)
                for name, counter in VIOLATION_COUNT_COLUMNS.items()
            ],
        )
        passed = all_of(
            col(counter) == 0 for counter in VIOLATION_COUNT_COLUMNS.values()
        )
        hourly_counts = hourly_counts.withColumns(
            {"hour_start": col("window.start"), "passed": passed}
        )
        return self._for_each_stateful_batch(hourly_counts, self._hours.apply, "update")

    def result(self) -> DataFrame:
        """Return the stored hourly quality metrics."""
        return self._hours.read()


class RangeAlerts(StreamJob):
    """Maintain an alert for each message whose range differs by more than 10% from the vehicle's previous message.

    Messages can arrive out of order and arbitrarily late, so the full history is retained. It is stored in a table
    rather than in per-vehicle state, where all messages for a hot key would have to fit in a single task.
    """

    @property
    def _messages(self) -> BatchLog:
        schema = "brand string, model string, issued_at timestamp, update_id long, range_km int"
        return self._log("messages", schema, VEHICLE_KEY)

    @property
    def _alerts(self) -> UpsertTable:
        schema = "update_id long, brand string, model string, range_km int, previous_update_id long, previous_range_km int"
        return self._table("alerts", schema, ["update_id"])

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query."""
        messages = kept_rows(
            deduplicate_listings(feed.filter(passes_cleaning()), self.remember_ids_for)
        )
        return self._for_each_stateful_batch(
            messages.select(*VEHICLE_KEY, "issued_at", "update_id", RANGE_COL),
            self.handle,
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Evaluate alerts for new messages, and re-evaluate existing messages whose predecessor is in this batch."""
        self._messages.append(batch_df, batch_id)
        vehicles = batch_df.select(*VEHICLE_KEY).distinct()
        history = skew_aware_join(
            self._messages.read(batch_id, near=batch_df),
            vehicles,
            VEHICLE_KEY,
            "left_semi",
        )
        message = struct("update_id", RANGE_COL, BATCH_COL)
        with_previous = add_running_totals(
            history,
            VEHICLE_KEY,
            ["issued_at", "update_id"],
            previous={"previous": message},
        )

        previous = col("previous")
        exceeds_threshold = (
            F.abs(col(RANGE_COL) - previous[RANGE_COL]).cast("long") * 100
            > previous[RANGE_COL].cast("long") * ALERT_PERCENT
        )
        changes = with_previous.filter(
            when(col(BATCH_COL) == batch_id, exceeds_threshold).otherwise(
                previous[BATCH_COL] == batch_id
            )
        )
        changes = changes.withColumns(
            {f"previous_{name}": previous[name] for name in ("update_id", RANGE_COL)}
        )
        self._alerts.apply(changes, batch_id, deleted=~exceeds_threshold)

    def result(self) -> DataFrame:
        """Return the current alerts."""
        return self._alerts.read()
