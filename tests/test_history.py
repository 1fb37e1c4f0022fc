"""Tests for version history edge cases and shuffle volume. All snapshots are synthetic."""

import pytest

from tests.support import assert_rows_equal, make_vehicle_df, work_done
from wattshed.history.snapshots import filter_snapshots
from wattshed.history.versions import build_history, update_history
from wattshed.schema import BATTERY_COL, RANGE_COL, SNAPSHOT_COL, SNAPSHOT_SCHEMA

HISTORY_COLUMNS = ("model", "version", RANGE_COL, "valid_from", "valid_to")


def make_snapshots(spark, rows):
    """Build a snapshot DataFrame from tuples of row ID, snapshot name, model, range and optional battery capacity."""
    columns = ("row_id", SNAPSHOT_COL, "model", RANGE_COL, BATTERY_COL)
    return make_vehicle_df(
        spark, SNAPSHOT_SCHEMA, [dict(zip(columns, row)) for row in rows]
    )


@pytest.mark.parametrize("copies", [1, 5])
def test_full_and_incremental_history_handle_nulls_duplicates_and_gaps(
    spark, tmp_path, copies
):
    rows = [
        (2, "a", "One", 400),
        (1, "a", "One", 390),
        (3, "b", "One", 400),
        (None, "b", "One", 380),
    ]
    rows += [(4, "c", "One", 410), (5, "c", "One", None), (6, "d", "One", 0)]
    rows += [
        (7, "a", None, 400),
        (7, "a", None, 400),
        (7, "c", " ", 400),
        (8, "d", "", 400),
    ]
    rows += [(9, name, "NaN", 400, float("nan")) for name in "abc"] + [
        (None, "b", "No id", 400)
    ]
    expected = [
        ("One", 1, 400, "a", "c"),
        ("One", 2, 410, "c", "d"),
        ("NaN", 1, 400, "a", "d"),
    ]
    expected += [
        ("Unknown", 1, 400, "a", "b"),
        ("Unknown", 2, 400, "c", None),
        ("No id", 1, None, "b", "c"),
    ]

    snapshots = make_snapshots(spark, rows * copies)
    assert_rows_equal(build_history(snapshots).select(*HISTORY_COLUMNS), expected)
    update_history(filter_snapshots(snapshots, ["a", "b"]), str(tmp_path))
    assert_rows_equal(
        update_history(snapshots, str(tmp_path)).select(*HISTORY_COLUMNS), expected
    )


def test_snapshot_rows_and_latest_versions_are_shuffled_once(spark, tmp_path):
    snapshots = make_snapshots(
        spark, [(n, "abcd"[n // 1000], f"M{n % 1000}", 400) for n in range(4000)]
    )
    with work_done(spark) as initial_metrics:
        update_history(filter_snapshots(snapshots, ["a", "b", "c"]), str(tmp_path))
    with work_done(spark) as incremental_metrics:
        update_history(snapshots, str(tmp_path))
    assert (
        3000 <= initial_metrics["shuffled"] < 3500
        and 2000 <= incremental_metrics["shuffled"] < 2500
    )


def test_skewed_key_is_aggregated_before_shuffle(spark):
    snapshots = make_snapshots(
        spark, [(n, "a", "Hot" if n % 50 else f"M{n}", 400 + n) for n in range(5000)]
    )
    with work_done(spark) as metrics:
        history = build_history(snapshots).select(*HISTORY_COLUMNS).collect()
    assert len(history) == 101 and ("Hot", 1, 5399, "a", None) in history
    assert metrics["shuffled"] < 1000
