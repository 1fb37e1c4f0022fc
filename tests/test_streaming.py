"""Test streaming jobs with restarts, batch replays, and late or duplicate messages."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, input_file_name, isnull

from tests.by_hand import (
    CORE_MEASURES,
    DRIVETRAINS,
    fill_blank_name,
    is_kept,
    is_valid,
    litres,
)
from tests.odd_data import SCHEMAS, make_edge_case_tables
from tests.support import VALID_VEHICLE, assert_rows_equal, at, settings, tuples
from wattshed.schema import SNAPSHOT_SCHEMA
from wattshed.sources.batch_log import BatchLog
from wattshed.sources.sinks import count_rows_by_table
from wattshed.sources.tables import load_table, create_local_df
from wattshed.sources.zones import Zones
from wattshed.star.audit import find_integrity_violations
from wattshed.star.tables import read_star
from wattshed.streaming.arrivals import RawFileLander, SnapshotGate, watch_raw_folder
from wattshed.streaming.base import read_parquet_stream, watch_feed
from wattshed.streaming.catalogue import BrandReport, CurrentSpecs
from wattshed.streaming.feed import CleanUpdates, HourlyQuality, RangeAlerts
from wattshed.streaming.star import StarLoader
from wattshed.streaming.upserts import UpsertTable

FEED = make_edge_case_tables()["spec_updates"]
MESSAGES = [
    {
        **row,
        "brand": fill_blank_name(row["brand"]),
        "model": fill_blank_name(row["model"]),
    }
    for _, row in sorted(
        {(row["issued_at"], row["update_id"]): row for row in FEED}.items()
    )
]
LISTINGS = [row for row in MESSAGES if not row["withdrawn"] and is_kept(row)]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def watched(tmp_path):
    (tmp_path / "watched").mkdir()
    return tmp_path / "watched"


def _write_input_file(input_dir, table_name, rows):
    path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def _delete_last_commit(job):
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = Path(job.checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def _run_feed(job, input_dir, batches=(FEED[:250], FEED[250:500], FEED[500:])):
    """Run the job once per input batch and return its result.

    The default feed is shuffled, so batches contain late and duplicate messages.
    The third run, if any, also replays the previous micro-batch.
    """
    for batch_index, rows in enumerate(batches):
        if batch_index == 2:
            _delete_last_commit(job)
        _write_input_file(input_dir, "spec_updates", rows)
        job.start(watch_feed(job.spark, str(input_dir))).awaitTermination()
    return job.result()


def _get_expected_active_listings(predicate):
    latest = {
        (row["brand"], row["model"]): row
        for row in MESSAGES
        if row["withdrawn"] or predicate(row)
    }
    return [row for row in latest.values() if not row["withdrawn"]]


def _make_message(update_id, hour, **overrides):
    return {
        **VALID_VEHICLE,
        "update_id": update_id,
        "issued_at": at(hour),
        "received_at": at(hour),
        **overrides,
    }


def test_clean_updates(spark, tmp_path, watched):
    result = _run_feed(CleanUpdates(spark, str(tmp_path / "job")), watched)
    expected = [
        (row["update_id"], row["brand"], litres(row["cargo_volume_l"]))
        for row in LISTINGS
    ]
    assert_rows_equal(result.select("update_id", "brand", "cargo_volume_l"), expected)


def test_deduplication_state_expires_without_dropping_late_messages(
    spark, tmp_path, watched
):
    job = CleanUpdates(spark, str(tmp_path / "job"), remember_ids_for="0 seconds")
    for update_id in range(4):
        _write_input_file(
            watched, "spec_updates", [_make_message(update_id, -1000 * update_id)] * 2
        )
        query = job.start(watch_feed(spark, str(watched)))
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 1
    assert_rows_equal(job.result().select("update_id"), zip(range(4)))


def test_current_specs(spark, tmp_path, watched):
    result = _run_feed(CurrentSpecs(spark, str(tmp_path / "job")), watched)
    assert_rows_equal(
        result,
        [
            tuple(map(row.get, result.columns))
            for row in _get_expected_active_listings(is_kept)
        ],
    )


def test_brand_report(spark, tmp_path, watched):
    def rounded_mean(rows, column, scale):
        return (
            int(
                sum(Fraction(str(row[column])) for row in rows) / len(rows) * scale
                + Fraction(1, 2)
            )
            / scale
        )

    rows_by_brand = defaultdict(list)
    for row in _get_expected_active_listings(is_valid):
        rows_by_brand[row["brand"]].append(row)
    expected = [
        (
            brand,
            len(rows),
            rounded_mean(rows, CORE_MEASURES[1], 100),
            rounded_mean(rows, CORE_MEASURES[0], 10),
            max(row["range_km"] for row in rows),
        )
        for brand, rows in rows_by_brand.items()
    ]
    assert_rows_equal(
        _run_feed(BrandReport(spark, str(tmp_path / "job"), compact_every=2), watched),
        expected,
    )


@pytest.mark.parametrize("failing_table", ["sums", "vehicles", "report"])
def test_brand_report_retracts_exactly_once_after_partial_batch_failure(
    spark, tmp_path, watched, monkeypatch, failing_table
):
    job = BrandReport(spark, str(tmp_path / "job"))
    original_append = BatchLog.append
    _run_feed(
        job,
        watched,
        [
            [
                _make_message(1, 0),
                _make_message(2, 0, model="Far", range_km=700),
                _make_message(3, 0, brand="Gone"),
            ]
        ],
    )

    def append_and_fail(log, df, batch_id):
        original_append(log, df, batch_id)
        if log.path.startswith(job.path(failing_table)):
            raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="went away"):
        patch.setattr(BatchLog, "append", append_and_fail)
        _run_feed(
            job,
            watched,
            [
                [
                    _make_message(4, 1, model="Far", range_km=300),
                    _make_message(5, 1, brand="Gone", withdrawn=True),
                ]
            ],
        )
    job.start(watch_feed(spark, str(watched))).awaitTermination()
    assert_rows_equal(job.result(), [("Alpha", 2, 60.0, 180.0, 400)])


@pytest.mark.parametrize("memory", [None, "1 day"])
def test_hourly_quality(spark, tmp_path, watched, memory):
    rows_by_hour = defaultdict(list)
    for row in MESSAGES:
        if not row["withdrawn"]:
            rows_by_hour[row["issued_at"]].append(row)
    expected = []
    for hour, rows in rows_by_hour.items():
        late_count = sum(
            (row["received_at"] - hour).total_seconds() > 3600 for row in rows
        )
        cleaned_rows = list(filter(is_kept, rows))
        violation_counts = [
            sum(not is_valid(row, name) for row in cleaned_rows)
            for name in CORE_MEASURES
        ]
        violation_counts.append(
            sum(row["drivetrain"] not in (None, *DRIVETRAINS) for row in cleaned_rows)
        )
        expected.append(
            (
                hour,
                len(rows),
                late_count,
                len(cleaned_rows),
                *violation_counts,
                not any(violation_counts),
            )
        )
    assert_rows_equal(
        _run_feed(
            HourlyQuality(spark, str(tmp_path / "job"), remember_ids_for=memory),
            watched,
        ),
        expected,
    )


def test_hourly_quality_groups_messages_by_event_time_hour(spark, tmp_path, watched):
    messages = [
        _make_message(update_id, hour)
        for update_id, hour in enumerate([0.25, 0.999, 1, 1.5, 1.75])
    ]
    result = _run_feed(HourlyQuality(spark, str(tmp_path / "job")), watched, [messages])
    assert_rows_equal(result.select("hour_start", "messages"), [(at(0), 2), (at(1), 3)])


def test_range_alerts_are_added_and_cancelled_by_late_messages(
    spark, tmp_path, watched
):
    updates_by_vehicle = defaultdict(list)
    for row in LISTINGS:
        updates_by_vehicle[row["brand"], row["model"]].append(
            (row["update_id"], row["range_km"])
        )
    expected = [
        (update_id, *vehicle, km, previous_id, previous_km)
        for vehicle, updates in updates_by_vehicle.items()
        for (previous_id, previous_km), (update_id, km) in pairwise(updates)
        if abs(km - previous_km) * 10 > previous_km
    ]
    assert_rows_equal(
        _run_feed(RangeAlerts(spark, str(tmp_path / "job"), compact_every=2), watched),
        expected,
    )


def test_star_loader_assigns_unique_stable_surrogate_keys(
    spark, tmp_path, watched, data_folders
):
    brands, models = (
        load_table(spark, data_folders["odd"], name)
        for name in ("stored_brands", "stored_models")
    )
    job = StarLoader(spark, str(tmp_path / "job"), compact_every=3)
    job.seed(brands, models)
    initial_rows = tuples(_run_feed(job, watched, [FEED[:60]]).drop(*CORE_MEASURES))
    result = _run_feed(job, watched)
    columns = ["update_id", "brand", "model", *CORE_MEASURES]
    assert_rows_equal(
        result.select(columns), [tuple(map(row.get, columns)) for row in LISTINGS]
    )
    assert set(initial_rows) <= set(tuples(result.drop(*CORE_MEASURES)))

    seeded_models = set(tuples(models))
    assert (
        set(tuples(result.filter(~col("is_new")).select(models.columns)))
        <= seeded_models
    )
    all_models = seeded_models | set(tuples(result.select(models.columns)))
    assert (
        len(all_models)
        == len({row[0] for row in all_models})
        == len({row[1:3] for row in all_models})
    )
    all_brands = set(tuples(brands)) | set(
        tuples(result.filter("is_new").select(brands.columns))
    )
    assert (
        len(all_brands) == len(dict(all_brands)) == len(set(dict(all_brands).values()))
    )
    assert not {key for key, _ in all_brands - set(tuples(brands))} & {
        row[3] for row in seeded_models
    }
    assert (
        find_integrity_violations(read_star(spark, job.folder))
        .filter("problem = 'fact_without_model'")
        .isEmpty()
    )


def test_star_loader_seed_is_noop_after_keys_are_assigned(
    spark, tmp_path, watched, data_folders
):
    job = StarLoader(spark, str(tmp_path / "job"))
    _run_feed(job, watched, [[_make_message(1, 0)]])
    job.seed(
        *[
            load_table(spark, data_folders["supplied"], name)
            for name in ("stored_brands", "stored_models")
        ]
    )
    assert_rows_equal(
        read_star(spark, job.folder).brands.select("brand", "brand_id"), [("Alpha", 1)]
    )


def test_raw_files_are_ingested_exactly_once_despite_malformed_file(
    spark, tmp_path, watched
):
    job = RawFileLander(spark, str(tmp_path / "job"))
    # Synthetic files; cut.csv is deliberately truncated.
    batches = [
        {
            "a b+%20.csv": b"brand,extra\nCitro\xebn,1\nBeta\n",
            "cut.csv": b'brand\n"x',
            "notes.txt": b"brand\nx\n",
        },
        {"c.csv": b"model,brand\nOne,Gamma\n"},
        {"d.csv": b"brand\n"},
    ]
    for batch_index, files in enumerate(batches):
        if batch_index == 2:
            _delete_last_commit(job)
        for name, content in files.items():
            (watched / name).write_bytes(content)
        job.start(watch_raw_folder(spark, str(watched))).awaitTermination()
    expected = [
        ("a b+%20.csv", "Citroën", "Citroën,1"),
        ("a b+%20.csv", "Beta", "Beta"),
        ("c.csv", "Gamma", "One,Gamma"),
    ]
    assert_rows_equal(job.records().select("file_name", "brand", "record"), expected)
    assert_rows_equal(job.result().groupBy().sum(), [(3, 1, 1, 3)])


def test_empty_and_hidden_files_are_logged_exactly_once(spark, tmp_path, watched):
    job = RawFileLander(spark, str(tmp_path / "job"))
    batches = [
        ({"a.csv": "brand\nA\n", "empty.csv": "", "_u.csv": "brand\nU\n"}, 2),
        ({".v.csv": "brand\nV\n"}, 3),
    ]
    for files, ingested_count in batches:
        for name, text in files.items():
            (watched / name).write_text(text)
        job.start(watch_raw_folder(spark, str(watched))).awaitTermination()
        assert_rows_equal(
            job.result().groupBy().sum(), [(ingested_count, 1, 0, ingested_count)]
        )
    assert_rows_equal(
        job.records().select("file_name", "brand"),
        [("a.csv", "A"), ("_u.csv", "U"), (".v.csv", "V")],
    )


def test_snapshot_is_rejected_when_later_part_is_invalid(spark, tmp_path, watched):
    job = SnapshotGate(spark, str(tmp_path / "job"), compact_every=2)
    for hour, (name, speed) in enumerate([("a", 180), ("b", 180), ("b", 999)]):
        row = {
            **VALID_VEHICLE,
            "row_id": hour,
            "snapshot_name": name,
            "delivered_at": at(hour),
            "top_speed_kmh": speed,
        }
        _write_input_file(watched, "spec_snapshots", [row])
        job.start(
            read_parquet_stream(spark, str(watched), SNAPSHOT_SCHEMA)
        ).awaitTermination()
    assert_rows_equal(
        job.result(), [("a", 1, 1, True, "a", 1), ("b", 2, 2, False, "a", 1)]
    )
    assert_rows_equal(
        count_rows_by_table(spark, Zones(job.folder).processed), [("processed_a", 1)]
    )


def test_rejected_and_late_snapshots_do_not_replace_served_snapshot(
    spark, tmp_path, watched
):
    job = SnapshotGate(spark, str(tmp_path / "job"))
    batches = [
        ("x", 1, 999),
        ("c", 2, 180),
        ("a", 3, 180),
        ("d", 4, 180),
        ("d", 1, 180),
    ]
    for hour, (name, row_count, speed) in enumerate(batches):
        if hour == 2:
            _delete_last_commit(job)
        row = {
            **VALID_VEHICLE,
            "row_id": hour,
            "snapshot_name": name,
            "delivered_at": at(hour),
            "top_speed_kmh": speed,
        }
        _write_input_file(watched, "spec_snapshots", [row] * row_count)
        job.start(
            read_parquet_stream(spark, str(watched), SNAPSHOT_SCHEMA)
        ).awaitTermination()
    expected = [
        ("x", 1, 1, False, None, None),
        ("c", 2, 2, True, "c", 2),
        ("a", 3, 3, True, "c", 2),
        ("d", 4, 5, True, "d", 5),
    ]
    assert_rows_equal(job.result(), expected)
    zones = Zones(job.folder)
    assert_rows_equal(
        count_rows_by_table(spark, zones.processed),
        [("processed_c", 2), ("processed_a", 3), ("processed_d", 5)],
    )
    assert Path(zones.validation_report("x")).exists()


def test_upsert_table_is_consistent_across_compactions_and_replays(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path / "table"), "key int, value int", ["key"], compact_every=2
    )
    rng, expected = random.Random(0), {}
    for batch_id in range(7):
        changes = {
            key: rng.choice([None, batch_id, batch_id])
            for key in rng.sample(range(12), 4)
        }
        expected |= changes
        table.apply(
            create_local_df(spark, changes.items(), table.schema),
            batch_id,
            deleted=isnull("value"),
        )
        table.apply(create_local_df(spark, [(99, 99)], table.schema), batch_id)
        assert_rows_equal(
            table.read(), [row for row in expected.items() if row[1] is not None]
        )
    assert sorted(path.name for path in Path(table.path).glob("*_?")) == [
        "delta_0",
        "delta_1",
        "level_0",
        "level_1",
    ]


def test_batch_log_compacts_and_prunes_buckets_on_key_lookup(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "key long", ["key"], compact_every=2)
    for batch_id in range(4):
        log.append(spark.range(1000).toDF("key"), batch_id)
    assert log.live_folders() == [str(tmp_path / "level_1")]
    assert log.read().count() == 4000

    pruned_df = log.read(through=2, near=create_local_df(spark, [(7,)], "key int"))
    assert_rows_equal(pruned_df.filter("key = 7"), [(7, 0), (7, 1), (7, 2)])
    assert (
        pruned_df.select(input_file_name()).distinct().count() == 1
        and pruned_df.count() < 200
    )
