"""Queries on ``spec_snapshots`` (full exports) and ``spec_updates`` (the change feed between exports)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattshed.history import feed, trends, versions
from wattshed.history.snapshots import (
    calendar,
    get_latest_snapshot_names,
    get_latest_snapshot,
    filter_snapshots,
)
from wattshed.schema import SNAPSHOT_COL
from wattshed.sources.scratch import new_scratch_path
from wattshed.sources.sinks import overwrite_table
from wattshed.sources.tables import load_table


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of the latest snapshot.

    One row per vehicle that is 'added', 'removed' or 'changed' in speed, battery or range since the previous
    snapshot in name order.
    """
    snapshots = load_table(spark, data_dir, "spec_snapshots")
    names = get_latest_snapshot_names(snapshots, 2)
    return versions.diff_snapshots(
        filter_snapshots(snapshots, names[-2:-1]),
        filter_snapshots(snapshots, names[-1:]),
    )


def spec_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each vehicle's specifications as a type 2 slowly changing dimension.

    The table is built from all but the latest snapshot and then updated incrementally, as in a daily run. A
    version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    """
    snapshots = load_table(spark, data_dir, "spec_snapshots")
    history_dir = new_scratch_path(spark, "history")
    versions.update_history(
        snapshots.filter(
            ~col(SNAPSHOT_COL).isin(get_latest_snapshot_names(snapshots, 1))
        ),
        history_dir,
    )
    return versions.update_history(snapshots, history_dir)


def catalogue_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure churn to detect truncated or largely rewritten exports, which row-level rules cannot catch.

    One row per snapshot, with counts of listed, new, returned, changed and removed vehicles.
    """
    snapshots = load_table(spark, data_dir, "spec_snapshots")
    return versions.compute_churn(
        versions.build_history(snapshots), calendar(snapshots)
    )


def brand_ranking_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each brand's rank by average battery capacity across snapshots.

    One row per snapshot and brand with plausible rows, with its averages, its rank and its rank in the previous
    snapshot.
    """
    return trends.compute_brand_trend(load_table(spark, data_dir, "spec_snapshots"))


def snapshot_measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift to detect a bad export even when every row is within bounds.

    One row per measure and snapshot after the first. ``max_gap`` ranges from 0 (unchanged distribution) to 1.
    """
    return trends.compute_measure_drift(load_table(spark, data_dir, "spec_snapshots"))


def merge_updates_into_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current catalogue by merging update messages into the latest snapshot.

    One row per vehicle that is not withdrawn, with the timestamp and ``origin`` of its most recent record.
    """
    catalogue = feed.build_catalogue(
        get_latest_snapshot(load_table(spark, data_dir, "spec_snapshots"))
    )
    merged = feed.apply_updates(catalogue, load_table(spark, data_dir, "spec_updates"))
    return feed.filter_active_vehicles(
        overwrite_table(merged, new_scratch_path(spark, "merge"), "catalogue")
    )


def updates_against_known_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each message with the specifications known at its issue time.

    One row per listing message that passes cleaning, joined to its vehicle's most recently delivered snapshot row
    at that time, or to nulls if there was none.
    """
    updates = load_table(spark, data_dir, "spec_updates")
    return feed.join_listings_as_of(
        updates, load_table(spark, data_dir, "spec_snapshots")
    )


def feed_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery delays, which show when daily figures are final and how long streams should retain ids.

    One row per UTC issue date, with counts of duplicate and early messages and exact delay percentiles in
    seconds.
    """
    return feed.compute_delivery_delays(load_table(spark, data_dir, "spec_updates"))
