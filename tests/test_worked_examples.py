"""Query tests on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import date

import pytest

from tests.odd_data import write_tables
from tests.support import VALID_VEHICLE, assert_rows_equal, at, tuples
from wattshed.cli import find_queries
from wattshed.star.repair import repair
from wattshed.star.tables import STORED_TABLE_NAMES, read_star


def make_listing(snapshot, brand, model, battery=60.0, km=400):
    base_fields = {
        "snapshot_name": f"s{snapshot}",
        "delivered_at": at(24 * snapshot),
        "brand": brand,
        "model": model,
    }
    return {**base_fields, "battery_capacity_kwh": battery, "range_km": km}


SNAPSHOTS = [
    make_listing(1, "A", "stays"),
    make_listing(1, "A", "returns"),
    make_listing(1, "B", "grows", 50.0),
    make_listing(1, "B", "leaves", 50.0),
    make_listing(2, "A", "stays"),
    make_listing(2, "B", "grows", 50.0),
    make_listing(2, "B", "leaves", 50.0),
    make_listing(2, "A", "returns", km=0),
    make_listing(3, "A", "stays"),
    make_listing(3, "A", "returns"),
    make_listing(3, "B", "grows", 80.0, 600),
    make_listing(3, "C", "new", 40.0),
]

# Eight rows at 150-160 Wh/km, one at 240 (range given in miles), one at 60, and one with battery capacity in Wh.
CONSUMPTION = [
    *[{"battery_capacity_kwh": battery} for battery in [60.0] * 4 + [64.0] * 4],
    {"range_km": 250},
    {"range_km": 1000},
    {"battery_capacity_kwh": 58_000.0},
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        defaults = {**VALID_VEHICLE, "cargo_volume_l": None}
        inputs = {
            name: [{"row_id": n, **defaults, **row} for n, row in enumerate(rows, 1)]
            for name, rows in tables.items()
        }
        return find_queries()[query_name](spark, write_tables(tmp_path, inputs))

    return run_query


def test_snapshot_diff(run):
    assert_rows_equal(
        run("snapshot_diff", spec_snapshots=SNAPSHOTS).select(
            "model", "change", "old_battery", "new_range"
        ),
        [
            ("returns", "added", None, 400),
            ("new", "added", None, 400),
            ("grows", "changed", 50.0, 600),
            ("leaves", "removed", 50.0, None),
        ],
    )


def test_catalogue_churn(run):
    expected = [("s1", 4, 4, 0, 0, 0), ("s2", 3, 0, 0, 0, 1), ("s3", 4, 1, 1, 1, 1)]
    assert_rows_equal(run("catalogue_churn", spec_snapshots=SNAPSHOTS), expected)


def test_brand_ranking_trend(run):
    assert_rows_equal(
        run("brand_ranking_trend", spec_snapshots=SNAPSHOTS)
        .filter("snapshot_name > 's1'")
        .drop("avg_speed"),
        [
            ("s2", "A", 60.0, 1, 1),
            ("s2", "B", 50.0, 2, 2),
            ("s3", "B", 80.0, 1, 2),
            ("s3", "A", 60.0, 2, 1),
            ("s3", "C", 40.0, 3, None),
        ],
    )


def test_snapshot_measure_drift(run):
    drift_df = run("snapshot_measure_drift", spec_snapshots=SNAPSHOTS).filter(
        "snapshot_name = 's3'"
    )
    # Battery capacities change from 50, 50, 60 to 40, 60, 60, 80; the empirical CDFs at 50 are 2/3 and 1/4.
    expected = [
        ("top_speed_kmh", 1.0, 0.0),
        ("battery_capacity_kwh", 1.125, 5 / 12),
        ("range_km", 1.125, 0.25),
    ]
    assert_rows_equal(drift_df.select("measure", "mean_ratio", "max_gap"), expected)


def test_retired_models(run):
    names = [
        ("A", "stays"),
        ("A", "returns"),
        ("B", "leaves"),
        ("B", "unheard of"),
        ("B", "grows"),
    ]
    models = [
        {"model_id": key, "brand": brand, "model": model}
        for key, (brand, model) in enumerate(names)
    ]
    withdrawals = [
        {
            "update_id": hour,
            "issued_at": at(hour),
            "brand": "A",
            "model": model,
            "withdrawn": True,
        }
        for model, hour in (("stays", 73), ("returns", 71))
    ]
    retired_df = run(
        "retired_models",
        spec_snapshots=SNAPSHOTS,
        stored_models=models,
        spec_updates=withdrawals,
    )
    expected = [
        (0, "withdrawn", "s3"),
        (2, "delisted", "s2"),
        (3, "never_listed", None),
    ]
    assert_rows_equal(retired_df.select("model_id", "reason", "last_listed"), expected)


def test_feed_delivery_delays(run):
    times = [(1, 0.5), (2, 2.25), (3, 4), (3, 4), (23.5, 25.5), (24, 24)]
    feed = [
        {"update_id": int(sent), "issued_at": at(sent), "received_at": at(received)}
        for sent, received in times
    ]
    expected = [
        (date(2025, 3, 1), 4, 1, 1, 900, 7200, 7200, 7200),
        (date(2025, 3, 2), 1, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(run("feed_delivery_delays", spec_updates=feed), expected)


def test_consumption_outliers(run):
    expected = [
        (9, "FWD", 240.0, 150.0, 160.0, "high"),
        (10, "FWD", 60.0, 150.0, 160.0, "low"),
    ]
    assert_rows_equal(run("consumption_outliers", vehicle_specs=CONSUMPTION), expected)


def test_unit_repairs(run):
    expected = [
        (9, "range_km", 250.0, "mi", 402.0),
        (11, "battery_capacity_kwh", 58_000.0, "Wh", 58.0),
    ]
    assert_rows_equal(run("propose_unit_repairs", vehicle_specs=CONSUMPTION), expected)


def test_range_rank_in_battery_class(run):
    values = [
        (60.0, 500),
        (69.9, 500),
        (65.0, 401),
        (61.0, 300),
        (70.0, 100),
        (65.0, 2001),
    ]
    rows = [{"battery_capacity_kwh": battery, "range_km": km} for battery, km in values]
    class_60_ranks = [
        (1, 60, 500, 1),
        (2, 60, 500, 1),
        (3, 60, 401, 3),
        (4, 60, 300, 4),
    ]
    expected = [
        *[(*row, 4, 450.5) for row in class_60_ranks],
        (5, 70, 100, 1, 1, 100.0),
    ]
    assert_rows_equal(run("range_rank_in_battery_class", vehicle_specs=rows), expected)


def test_shared_name_bias(run):
    rows = [
        {},
        {"model": "Two", "top_speed_kmh": 200},
        {"brand": "Beta", "battery_capacity_kwh": 100.0},
    ]
    expected = [
        ("Alpha", 2, 60.0, 190.0, 3, 73.33, 186.7),
        ("Beta", 1, 100.0, 180.0, 2, 80.0, 180.0),
    ]
    assert_rows_equal(run("shared_name_bias_by_brand", vehicle_specs=rows), expected)


def test_profile_columns(run):
    rows = [
        {"brand": None},
        {"brand": " "},
        {"battery_capacity_kwh": math.nan},
        {"battery_capacity_kwh": None},
    ]
    assert_rows_equal(
        run("profile_columns", vehicle_specs=rows).filter(
            "column_name IN ('brand', 'battery_capacity_kwh')"
        ),
        [
            ("raw", "brand", "string", 4, 1, 2),
            ("raw", "battery_capacity_kwh", "double", 4, 1, 2),
            ("clean", "brand", "string", 3, 0, 2),
            ("clean", "battery_capacity_kwh", "double", 3, 0, 2),
        ],
    )


def test_star_repair(spark, run, tmp_path):
    brands = [
        {"brand_id": key, "brand": name}
        for key, name in ((1, "skoda "), (2, "Beta"), (7, "Idle"))
    ]
    model_rows = [
        (10, "skoda ", "One", 1),
        (11, "Škoda", "One", 9),
        (12, "Škoda", "Two", 9),
        (13, "Beta", "One", 7),
    ]
    models = [
        dict(zip(("model_id", "brand", "model", "brand_id"), row)) for row in model_rows
    ]
    facts = [
        {"model_id": key, "battery_capacity_kwh": math.nan}
        for key in (10, 11, 11, 13, 99, 99)
    ]
    result_df = run(
        "repair_stored_star",
        stored_brands=brands,
        stored_models=models,
        stored_facts=facts,
    )
    expected = [
        (outcome, 10, "One", "Škoda", 8) for outcome in ("kept", "repeat", "repeat")
    ]
    expected += [
        ("kept", 13, "One", "Beta", 2),
        *[("orphan", 99, None, None, None)] * 2,
    ]
    assert_rows_equal(result_df.select(result_df.columns[:5]), expected)

    repaired, _ = repair(read_star(spark, str(tmp_path), STORED_TABLE_NAMES))
    assert_rows_equal(repaired.brands, [("Beta", 2), ("Idle", 7), ("Škoda", 8)])
    assert_rows_equal(repaired.models.select("model_id"), [(10,), (12,), (13,)])
    repaired_twice, quarantined_df = repair(repaired)
    assert quarantined_df.isEmpty()
    for actual_df, expected_df in zip(repaired_twice.tables(), repaired.tables()):
        assert_rows_equal(actual_df, tuples(expected_df))
