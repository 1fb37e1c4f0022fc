"""Test report rounding, tie-breaking, undefined values and CSV output."""

import math

from tests.support import assert_rows_equal, export, tuples
from wattshed.reports.rankings import (
    HIGHEST_SPEED,
    LARGEST_BATTERY,
    LONGEST_RANGE,
    battery_range_correlation,
)


def test_means_round_half_away_from_zero_in_decimal(spark):
    capacities = {
        "a": [64.08, 64.09, math.nan],
        "b": [-64.08, -64.09],
        "c": [1e300, math.inf],
    }
    rows = [
        {"brand": brand, "battery_capacity_kwh": value}
        for brand, values in capacities.items()
        for value in values
    ]
    assert tuples(LARGEST_BATTERY.top(export(spark, *rows))) == [
        ("c", 1e300),
        ("a", 64.09),
        ("b", -64.09),
    ]
    speeds = export(
        spark, *[{"top_speed_kmh": speed} for speed in (180, 180, 180, 181)]
    )
    assert tuples(HIGHEST_SPEED.top(speeds)) == [("Alpha", 180.3)]


def test_means_of_large_values_do_not_lose_precision(spark):
    rows = [{"battery_capacity_kwh": value} for value in (1e20, 0.02, -1e20, 0.0)]
    assert tuples(LARGEST_BATTERY.top(export(spark, *rows).coalesce(1))) == [
        ("Alpha", 0.01)
    ]


def test_brands_rank_by_rounded_mean_then_name(spark):
    df = export(
        spark,
        {"brand": "b", "battery_capacity_kwh": 60.004},
        {"brand": "a", "battery_capacity_kwh": 60.001},
    )
    assert tuples(LARGEST_BATTERY.top(df, length=1)) == [("a", 60.0)]


def test_correlation_is_null_when_undefined(spark):
    constant_capacity_rows = [
        {"battery_capacity_kwh": 77.7, "range_km": km} for km in range(300, 340)
    ]
    for rows in ([], [{}], constant_capacity_rows):
        assert_rows_equal(
            battery_range_correlation(export(spark, *rows).repartition(7)), [(None,)]
        )


def test_report_is_written_as_single_csv_in_rank_order(spark, tmp_path):
    LONGEST_RANGE.publish(
        export(spark, *[{"model": str(i)} for i in range(11)]), str(tmp_path)
    )
    path = tmp_path / "top_longest_range.csv"
    assert [line.split(",")[1] for line in path.read_text().splitlines()] == [
        "model",
        "0",
        "1",
        "10",
        *"2345678",
    ]

    LONGEST_RANGE.publish(
        export(spark, {}, {"brand": " Škoda, a.s.", "model": '21"', "range_km": 500}),
        str(tmp_path),
    )
    assert (
        path.read_text()
        == 'brand,model,range_km\n" Škoda, a.s.","21""",500\nAlpha,One,400\n'
    )
