"""Vehicle-level change tracking: snapshot diffs and SCD type 2 version history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    stack,
    when,
    xxhash64,
    zeroifnull,
)

from wattshed.cleaning.vehicles import kept_rows
from wattshed.functions.logic import any_of
from wattshed.history.snapshots import list_snapshot_names, filter_snapshots
from wattshed.operators.joins import get_shuffle_partitions
from wattshed.schema import (
    BATTERY_COL,
    CORE_MEASURES,
    RANGE_COL,
    SNAPSHOT_COL,
    SPEED_COL,
    VEHICLE_KEY,
)
from wattshed.sources import filesystem
from wattshed.sources.batch_log import BATCH_COL, BatchLog, read_parts
from wattshed.sources.sinks import overwrite_table
from wattshed.sources.tables import table_path

_SHORT_NAMES = {SPEED_COL: "speed", BATTERY_COL: "battery", RANGE_COL: "range"}


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, removed and changed vehicles, comparing each vehicle's last cleaned row in each snapshot."""
    combined = old.withColumn("side", lit("old")).unionByName(
        new.withColumn("side", lit("new"))
    )
    measure_aggs = {
        f"{side}_{short_name}": max_by(name, when(col("side") == side, col("row_id")))
        for name, short_name in _SHORT_NAMES.items()
        for side in ("old", "new")
    }
    compared = (
        kept_rows(combined)
        .groupBy(*VEHICLE_KEY)
        .agg(*[expr.alias(name) for name, expr in measure_aggs.items()])
    )
    has_changed = any_of(
        col(f"old_{short_name}") != col(f"new_{short_name}")
        for short_name in _SHORT_NAMES.values()
    )
    change_type = (
        when(isnull("old_speed"), "added")
        .when(isnull("new_speed"), "removed")
        .when(has_changed, "changed")
    )
    return compared.select(
        *VEHICLE_KEY, change_type.alias("change"), *measure_aggs
    ).dropna(subset="change")


def _deduplicate_if_skewed(listings: DataFrame) -> DataFrame:
    """Deduplicate skewed partitions before a shuffle by vehicle, keeping the last row per vehicle and snapshot.

    Deduplication costs an extra shuffle, so it is only applied to partitions that it would more than halve, such as
    those with a hot key. The estimate affects only performance, never the result.
    """
    partition_id = pmod(
        F.hash(*VEHICLE_KEY), lit(get_shuffle_partitions(listings.sparkSession))
    )
    distinct_count = approx_count_distinct(xxhash64(*VEHICLE_KEY, "place"), rsd=0.1)
    partitions = listings.groupBy(partition_id).agg(
        (count("*") > 2 * distinct_count).alias("is_crowded")
    )
    skewed_ids = [row[0] for row in partitions.filter("is_crowded").collect()]
    if not skewed_ids:
        return listings
    last_values = [
        max_by(name, "row_id").alias(name) for name in ("row_id", *CORE_MEASURES)
    ]
    deduplicated = (
        listings.filter(partition_id.isin(skewed_ids))
        .groupBy(*VEHICLE_KEY, "place")
        .agg(*last_values)
    )
    return listings.filter(~partition_id.isin(skewed_ids)).unionByName(deduplicated)


def _build_validity_periods(
    snapshots: DataFrame,
    sorted_names: Sequence[str],
    latest_versions: DataFrame | None = None,
) -> DataFrame:
    """Return each vehicle's last cleaned row per named snapshot, valid until the next snapshot.

    ``place`` is the 1-based index into ``sorted_names``. Existing ``latest_versions`` go through the same shuffle at
    index 0, and any that are still open are closed at the first snapshot.
    """
    names_array = lit(list(sorted_names)).cast("array<string>")
    snapshot_index = col("place")
    listings = kept_rows(snapshots).select(
        *VEHICLE_KEY,
        zeroifnull(array_position(names_array, col(SNAPSHOT_COL)))
        .cast("int")
        .alias("place"),
        "row_id",
        # A row with a null id marks its vehicle as listed, but its measures are ignored.
        *[when(isnotnull("row_id"), col(name)).alias(name) for name in CORE_MEASURES],
    )
    candidates, validity_cols = _deduplicate_if_skewed(listings), {
        "valid_from": get(names_array, snapshot_index - 1),
        "valid_to": get(names_array, snapshot_index),
    }
    if latest_versions is not None:
        candidates = latest_versions.withColumn("place", lit(0)).unionByName(
            candidates, allowMissingColumns=True
        )
        validity_cols = {
            name: coalesce(name, expr) for name, expr in validity_cols.items()
        }
    next_index = lead(snapshot_index).over(
        Window.partitionBy(*VEHICLE_KEY).orderBy(snapshot_index, "row_id")
    )
    last_rows = candidates.withColumn(
        "is_last", ~snapshot_index.eqNullSafe(next_index)
    ).filter("is_last")
    return last_rows.withColumns(validity_cols).drop("row_id", "is_last")


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge each vehicle's adjacent periods with equal measures, numbering from any existing ``version``.

    The window holds at most one row per snapshot. Each run keeps its first period and reads its end from the next
    run, which avoids another shuffle or sort. ``is_latest`` marks each vehicle's last version.
    """
    vehicle_window = Window.partitionBy(*VEHICLE_KEY).orderBy("place")
    unbounded_window = vehicle_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_end = lag("valid_to").over(vehicle_window)
    measure_changes = [
        ~col(name).eqNullSafe(lag(name).over(vehicle_window)) for name in CORE_MEASURES
    ]
    boundary_cols = {
        "is_new": coalesce(col("valid_from") != previous_end, lit(True))
        | any_of(measure_changes),
        "previous_end": previous_end,
        "last_end": last("valid_to").over(unbounded_window),
    }
    run_starts = periods.withColumns(boundary_cols).filter("is_new")

    is_latest = lead("place").over(vehicle_window).isNull()
    version_offset = (
        zeroifnull(F.max("version").over(vehicle_window) - 1)
        if "version" in periods.columns
        else 0
    )
    return run_starts.select(
        *VEHICLE_KEY,
        (row_number().over(vehicle_window) + version_offset).alias("version"),
        *CORE_MEASURES,
        "valid_from",
        when(is_latest, col("last_end"))
        .otherwise(lead("previous_end").over(vehicle_window))
        .alias("valid_to"),
        is_latest.alias("is_latest"),
    )


def build_history(snapshots: DataFrame) -> DataFrame:
    """Build one version per vehicle and run of consecutive snapshots with the same speed, battery and range.

    ``valid_to`` is the snapshot in which the vehicle changed or was removed, or null if the version is still current.
    """
    return _merge_adjacent_periods(
        _build_validity_periods(snapshots, list_snapshot_names(snapshots))
    ).drop("is_latest")


def compute_churn(history: DataFrame, snapshot_calendar: DataFrame) -> DataFrame:
    """Count the listed, new, returned, changed and removed vehicles for each snapshot in a ``calendar``."""
    vehicle_window = Window.partitionBy(*VEHICLE_KEY).orderBy("valid_from")
    start = col("valid_from")
    end = col("valid_to")
    previous_end = lag(end).over(vehicle_window)
    next_start = lead(start).over(vehicle_window)
    start_event = (
        when(previous_end.isNull(), "new")
        .when(previous_end == start, "changed")
        .otherwise("returned")
    )
    classified = history.withColumns(
        {
            "arrival": start_event,
            "departure": when(~end.eqNullSafe(next_start), "removed"),
        }
    )

    events = classified.select(
        stack(lit(2), start, "arrival", end, "departure").alias(SNAPSHOT_COL, "event")
    )
    event_types = ("new", "returned", "changed", "removed")
    counts = events.groupBy(SNAPSHOT_COL).agg(
        *[
            count_if(col("event") == event_type).alias(event_type)
            for event_type in event_types
        ]
    )
    listed_count = F.sum(col("new") + col("returned") - col("removed")).over(
        Window.orderBy(SNAPSHOT_COL)
    )
    return (
        snapshot_calendar.join(counts, SNAPSHOT_COL, "left")
        .fillna(0)
        .select(SNAPSHOT_COL, listed_count.alias("listed"), *event_types)
    )


def update_history(snapshots: DataFrame, history_dir: str) -> DataFrame:
    """Incrementally merge unprocessed snapshots into the history in ``history_dir`` and return the full history.

    New snapshots are merged with only each vehicle's latest version. The result is the head, which alternates between
    two tables so that the current one stays intact while the next is written. Superseded versions in the head are
    appended to an archive at the next step and never merged again.

    A late-arriving snapshot, whose name sorts before one already processed, triggers a full rebuild. In that case
    ``snapshots`` must contain every snapshot.
    """
    spark = snapshots.sparkSession
    state_file = filesystem.join(history_dir, "_history.json")
    state = filesystem.read_json(spark, state_file) or {"step": 0, "snapshots": []}
    processed_names = set(state["snapshots"])
    input_names = list_snapshot_names(snapshots)
    new_names = [name for name in input_names if name not in processed_names]
    step = state["step"] + 1

    def read_head() -> DataFrame:
        return read_parts(
            spark,
            [table_path(history_dir, f"head_{state['step'] % 2}")],
            state["schema"],
        )

    def open_archive() -> BatchLog:
        return BatchLog(
            spark, filesystem.join(history_dir, state["archive"]), state["schema"]
        )

    if new_names or not processed_names:
        if processed_names and new_names[0] > max(processed_names):
            open_archive().append(read_head().filter(~col("is_latest")), state["step"])
            periods = _build_validity_periods(
                filter_snapshots(snapshots, new_names),
                new_names,
                read_head().filter("is_latest"),
            )
        elif processed_names <= set(input_names):
            periods, state["archive"] = (
                _build_validity_periods(snapshots, input_names),
                f"archive_{step}",
            )
        else:
            raise ValueError(
                f"Snapshot {new_names[0]} came late; pass all snapshots so that the history can be rebuilt"
            )
        new_head = overwrite_table(
            _merge_adjacent_periods(periods), history_dir, f"head_{step % 2}"
        )
        state.update(
            step=step,
            schema=new_head.schema.toDDL(),
            snapshots=sorted(processed_names.union(input_names)),
        )
        filesystem.write_json(spark, state_file, state)
    return (
        read_head()
        .union(open_archive().read(state["step"] - 1).drop(BATCH_COL))
        .drop("is_latest")
    )
