"""Tests for value-level cleaning rules."""

import math

from pyspark.sql.functions import col, lit, when

from tests.support import assert_rows_equal, export, tuples
from wattshed.cleaning.vehicles import clean
from wattshed.schema import CORE_MEASURES


def _cleaned(spark, column, values):
    cleaned_df = clean(export(spark, *[{column: value} for value in values]))
    return [row[0] for row in tuples(cleaned_df.orderBy("row_id").select(column))]


def test_fills_only_blank_names_and_does_not_trim(spark):
    names = [None, "", "   ", "\t", "\xa0", " Alpha "]
    assert (
        _cleaned(spark, "brand", names)
        == _cleaned(spark, "model", names)
        == ["Unknown"] * 3 + names[3:]
    )


def test_parses_cargo_volume_strings(spark):
    litres_by_text = {
        "450": 450,
        "450.5 L": 450.5,
        "1,200": 1200,
        "10 banana boxes": 200,
        "10 Banana Boxes": 10,
        "-50": 50,
    }
    litres_by_text |= {"400-500": 400500, "approx. 450": 0.45, "450 l.": 450}
    litres_by_text |= dict.fromkeys(
        [None, "", "unlisted", "banana", "1.2.3", ".", "９５５"]
    )
    assert _cleaned(spark, "cargo_volume_l", litres_by_text) == list(
        litres_by_text.values()
    )


def test_drops_rows_with_null_or_non_positive_measures_but_keeps_nan_for_validation(
    spark,
):
    for name in CORE_MEASURES:
        assert _cleaned(spark, name, [None, 0, -1, 1]) == [1]
    assert math.isnan(*_cleaned(spark, "battery_capacity_kwh", [math.nan]))


def test_converts_dimensions_to_metres_and_preserves_extra_columns(spark):
    cleaned_df = clean(
        export(
            spark,
            {
                "length_mm": 4725,
                "width_mm": None,
                "towing_capacity_kg": None,
                "notes": " x\n",
            },
        )
    )
    assert not {"battery_type", "length_mm", "width_mm", "height_mm"} & set(
        cleaned_df.columns
    )
    assert cleaned_df.columns[-4:] == ["notes", "length_m", "width_m", "height_m"]
    assert_rows_equal(
        cleaned_df.select("towing_capacity_kg", *cleaned_df.columns[-4:]),
        [(0, " x\n", 4.725, None, 1.5)],
    )


def test_handles_mixed_case_column_names_and_numeric_strings(spark):
    raw_df = export(spark, {}, {}).withColumnRenamed(
        "battery_capacity_kwh", "battery_capacity_kWh"
    )
    raw_df = raw_df.withColumns(
        {
            "range_km": when(col("row_id") == 1, "400.5").otherwise("NA"),
            "price (k.EUR)": lit(9),
        }
    )
    (row,) = clean(raw_df).collect()
    assert (row["battery_capacity_kwh"], row["range_km"], row["price (k.EUR)"]) == (
        60.0,
        400.5,
        9,
    )
