"""Merge and compare the feed of update messages with the snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit

from wattshed.cleaning.vehicles import fill_blank_names, kept_rows
from wattshed.functions.specs import passes_cleaning, is_withdrawal
from wattshed.functions.times import seconds_between, utc_date
from wattshed.operators.ordered import as_of_join, exact_quantiles
from wattshed.operators.top import latest_per_key
from wattshed.schema import CORE_MEASURES, RANGE_COL, SNAPSHOT_COL, VEHICLE_KEY
from wattshed.sources.scratch import materialize

_SPEC_COLUMNS = (*VEHICLE_KEY, *CORE_MEASURES, "drivetrain")

# The latest record takes precedence. Ties are broken by origin ('update' over 'snapshot'), then by highest id.
_PRECEDENCE = ("as_of", "origin", "source_id")


def build_catalogue(snapshot: DataFrame) -> DataFrame:
    """Build a catalogue from a snapshot, keeping each vehicle's last row that passes cleaning."""
    records = kept_rows(snapshot).select(
        *_SPEC_COLUMNS,
        col("delivered_at").alias("as_of"),
        lit("snapshot").alias("origin"),
        col("row_id").alias("source_id"),
        lit(False).alias("withdrawn"),
    )
    return latest_per_key(records, VEHICLE_KEY, ["source_id"])


def apply_updates(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge inserts, updates and withdrawals into a catalogue.

    Withdrawn vehicles are kept as tombstones, so the merge is idempotent and independent of message order.
    """
    messages = fill_blank_names(
        updates.filter(is_withdrawal() | passes_cleaning())
    ).select(
        *_SPEC_COLUMNS,
        col("issued_at").alias("as_of"),
        lit("update").alias("origin"),
        col("update_id").alias("source_id"),
        is_withdrawal().alias("withdrawn"),
    )
    return latest_per_key(catalogue.unionByName(messages), VEHICLE_KEY, _PRECEDENCE)


def filter_active_vehicles(catalogue: DataFrame) -> DataFrame:
    """Return the vehicles in a catalogue that are not withdrawn."""
    return catalogue.filter(~col("withdrawn")).select(*_SPEC_COLUMNS, "as_of", "origin")


def join_listings_as_of(updates: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each message to its vehicle's latest listing delivered at or before the message's issue time."""
    messages = kept_rows(updates.filter(~is_withdrawal()))
    messages = messages.select(
        *VEHICLE_KEY, col("issued_at").alias("at"), "update_id", RANGE_COL
    ).distinct()
    listings = kept_rows(snapshots).select(
        *VEHICLE_KEY,
        col("delivered_at").alias("at"),
        col("row_id").alias("known_row_id"),
        SNAPSHOT_COL,
        col(RANGE_COL).alias("known_range_km"),
    )
    range_change = (col(RANGE_COL) - col("known_range_km")).alias("range_change_km")
    return as_of_join(messages, listings, VEHICLE_KEY, "at").select(
        "update_id", SNAPSHOT_COL, "known_row_id", "known_range_km", range_change
    )


def compute_delivery_delays(updates: DataFrame) -> DataFrame:
    """Compute duplicate and early message counts and exact delay percentiles per UTC issue date."""
    delay = floor(seconds_between("issued_at", "received_at")).alias("delay")
    messages = updates.groupBy(
        "update_id", utc_date("issued_at").alias("issued_day"), delay
    ).count()
    messages = materialize(messages.drop("update_id"), "delays")
    daily_counts = messages.groupBy("issued_day").agg(
        count("*").alias("messages"),
        F.sum(col("count") - 1).alias("repeats"),
        count_if(col("delay") < 0).alias("early"),
    )
    percentiles = {
        "median_delay_s": 50,
        "p95_delay_s": 95,
        "p99_delay_s": 99,
        "max_delay_s": 100,
    }
    return daily_counts.join(
        exact_quantiles(messages, ["issued_day"], "delay", percentiles), "issued_day"
    )
