"""Test that merges are idempotent and that incremental merges match a single full merge."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_rows_equal, tuples
from wattshed.cleaning.vehicles import clean
from wattshed.history.feed import apply_updates, build_catalogue
from wattshed.history.snapshots import (
    get_latest_snapshot_names,
    get_latest_snapshot,
    filter_snapshots,
)
from wattshed.history.versions import build_history, update_history
from wattshed.sources.tables import load_table
from wattshed.star.merge import merge_dimensions, upsert_facts
from wattshed.star.tables import STORED_TABLE_NAMES, read_star


@pytest.fixture
def snapshots(spark, data_folders):
    return load_table(spark, data_folders["odd"], "spec_snapshots")


def test_incremental_history_matches_full_rebuild(snapshots, tmp_path):
    names = get_latest_snapshot_names(snapshots, 8)
    for batch in (
        [],
        names[:1],
        names[1:4],
        *[[name] for name in names[4:]],
        names[-2:],
    ):
        history = update_history(filter_snapshots(snapshots, batch), str(tmp_path))
    assert_rows_equal(history, tuples(build_history(snapshots)))


def test_incremental_update_does_not_read_archived_versions(snapshots, tmp_path):
    names = get_latest_snapshot_names(snapshots, 8)
    for batch in (names[:4], names[4:5]):
        update_history(filter_snapshots(snapshots, batch), str(tmp_path))
    archived_files = {
        path: path.read_bytes() for path in tmp_path.glob("archive_*/*/*.parquet")
    }
    assert archived_files
    for path in archived_files:
        path.write_bytes(b"made unreadable for the test")
    update_history(filter_snapshots(snapshots, names[5:]), str(tmp_path))
    for path, content in archived_files.items():
        path.write_bytes(content)
    assert_rows_equal(
        update_history(snapshots, str(tmp_path)), tuples(build_history(snapshots))
    )


def test_late_snapshot_is_merged_into_history_in_order(snapshots, tmp_path):
    first, late, last = names = get_latest_snapshot_names(snapshots, 3)
    update_history(filter_snapshots(snapshots, [first, last]), str(tmp_path))
    with pytest.raises(ValueError, match="came late"):
        update_history(filter_snapshots(snapshots, [late]), str(tmp_path))
    assert_rows_equal(
        update_history(filter_snapshots(snapshots, names), str(tmp_path)),
        tuples(build_history(filter_snapshots(snapshots, names))),
    )


def test_apply_updates_is_order_independent_and_idempotent(
    spark, snapshots, data_folders
):
    updates = load_table(spark, data_folders["odd"], "spec_updates")
    catalogue = build_catalogue(get_latest_snapshot(snapshots))
    after_withdrawals = apply_updates(catalogue, updates.filter(col("withdrawn")))
    after_replay = apply_updates(apply_updates(after_withdrawals, updates), updates)
    assert_rows_equal(after_replay, tuples(apply_updates(catalogue, updates)))


def test_star_schema_merge_is_idempotent(spark, snapshots, data_folders):
    star = read_star(spark, data_folders["odd"], STORED_TABLE_NAMES)
    cleaned = clean(get_latest_snapshot(snapshots))
    brands, models = merge_dimensions(cleaned, "row_id", star.brands, star.models)
    facts = upsert_facts(cleaned, models, star.facts)

    remerged_brands, remerged_models = merge_dimensions(
        cleaned, "row_id", brands, models
    )
    assert_rows_equal(remerged_brands, tuples(brands))
    assert_rows_equal(remerged_models, tuples(models.withColumn("is_new", lit(False))))
    assert_rows_equal(upsert_facts(cleaned, models, facts), tuples(facts))
