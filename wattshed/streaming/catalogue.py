"""Streaming jobs that maintain each vehicle's current specifications and the brand report derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wattshed.cleaning.vehicles import fill_blank_names
from wattshed.functions.specs import passes_cleaning, is_plausible, is_withdrawal
from wattshed.functions.stats import as_decimal, rounded_ratio
from wattshed.operators.top import latest_per_key
from wattshed.reports.rankings import BATTERY_PLACES, SPEED_PLACES
from wattshed.schema import (
    BATTERY_COL,
    CORE_MEASURES,
    RANGE_COL,
    SPEED_COL,
    VEHICLE_KEY,
)
from wattshed.streaming.base import StreamJob
from wattshed.streaming.upserts import UpsertTable

_VEHICLE_SCHEMA = (
    "brand string, model string, update_id long, issued_at timestamp, "
    "top_speed_kmh int, battery_capacity_kwh double, range_km int, drivetrain string"
)


def _get_latest_messages(feed: DataFrame, listing_filter: Column) -> DataFrame:
    """Return the latest message per vehicle among withdrawals and listings that match ``listing_filter``.

    Withdrawals stay in state as tombstones, so an older message cannot restore a vehicle. Duplicates do not affect
    the max aggregation. Partial aggregation reduces each task's input to one message per vehicle before the shuffle.
    """
    messages = fill_blank_names(feed.filter(is_withdrawal() | listing_filter))
    messages = messages.select(
        *VEHICLE_KEY,
        "update_id",
        "issued_at",
        *CORE_MEASURES,
        "drivetrain",
        "withdrawn"
    )
    return latest_per_key(messages, VEHICLE_KEY, ["issued_at", "update_id"])


class CurrentSpecs(StreamJob):
    """Maintain a table of each vehicle's current specifications, handling revisions, withdrawals and late messages."""

    @property
    def _vehicles(self) -> UpsertTable:
        return self._table("vehicles", _VEHICLE_SCHEMA, VEHICLE_KEY)

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query."""
        return self._for_each_stateful_batch(
            _get_latest_messages(feed, passes_cleaning()), self.handle, "update"
        )

    def handle(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the vehicles updated in this batch, and delete the withdrawn ones."""
        self._vehicles.apply(updates, batch_id, deleted=is_withdrawal())

    def result(self) -> DataFrame:
        """Return the currently listed vehicles."""
        return self._vehicles.read()


class BrandReport(CurrentSpecs):
    """Incrementally maintain each brand's averages and maximum range without re-aggregating all its vehicles.

    The old values of a revised or withdrawn vehicle are retracted from exact sums. Sums are stored per brand and
    range (at most 1,981 rows per brand), so the maximum range can be recomputed when the current maximum is removed.
    """

    @property
    def _sums(self) -> UpsertTable:
        schema = "brand string, range_km int, vehicles long, battery decimal(28,6), speed long"
        return self._table("sums", schema, ["brand", RANGE_COL], read_by=["brand"])

    @property
    def _report(self) -> UpsertTable:
        schema = "brand string, vehicles long, avg_battery double, avg_speed double, max_range_km int"
        return self._table("report", schema, ["brand"])

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query, ignoring listings that fail the plausibility checks."""
        return self._for_each_stateful_batch(
            _get_latest_messages(feed, is_plausible()), self.handle, "update"
        )

    def handle(self, updates: DataFrame, batch_id: int) -> None:
        """Update the sums, vehicles and report. Sums go first, while the vehicle table holds the values to retract."""

        def compute_deltas(vehicles: DataFrame, sign: int) -> DataFrame:
            measures = {
                "vehicles": lit(1),
                "battery": as_decimal(BATTERY_COL),
                "speed": col(SPEED_COL),
            }
            return vehicles.select(
                "brand",
                RANGE_COL,
                *[(value * sign).alias(name) for name, value in measures.items()]
            )

        brands = updates.select("brand").distinct()
        sum_exprs = [
            F.sum(name).alias(name) for name in ("vehicles", "battery", "speed")
        ]
        combined = self._sums.read(brands).unionByName(
            compute_deltas(updates.filter(~is_withdrawal()), 1)
        )
        combined = combined.unionByName(
            compute_deltas(self._vehicles.read(updates.select(*VEHICLE_KEY)), -1)
        )
        self._sums.apply(
            combined.groupBy("brand", RANGE_COL).agg(*sum_exprs),
            batch_id,
            deleted=col("vehicles") == 0,
        )
        super().handle(updates, batch_id)

        vehicle_count = F.sum("vehicles")
        brand_stats = (
            self._sums.read(brands)
            .unionByName(brands, allowMissingColumns=True)
            .groupBy("brand")
            .agg(
                vehicle_count.alias("vehicles"),
                rounded_ratio(F.sum("battery"), vehicle_count, BATTERY_PLACES).alias(
                    "avg_battery"
                ),
                rounded_ratio(F.sum("speed"), vehicle_count, SPEED_PLACES).alias(
                    "avg_speed"
                ),
                F.max(RANGE_COL).alias("max_range_km"),
            )
        )
        self._report.apply(brand_stats, batch_id, deleted=col("vehicles").isNull())

    def result(self) -> DataFrame:
        """Return the stored brand report."""
        return self._report.read()
