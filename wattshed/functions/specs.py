"""Predicates and expressions on the specification columns, shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, try_divide

from wattshed.functions.logic import all_of
from wattshed.functions.numbers import parse_quantity
from wattshed.functions.text import default_if_blank
from wattshed.schema import (
    BATTERY_COL,
    MEASURE_BOUNDS,
    CARGO_COL,
    CARGO_UNITS,
    DRIVETRAINS,
    RANGE_COL,
    SIZE_COLUMNS_MM,
    SPEED_COL,
    UNKNOWN,
)

# Maps each column constrained by the quality rules to the name of its violation count column.
VIOLATION_COUNT_COLUMNS = {
    SPEED_COL: "bad_speed",
    BATTERY_COL: "bad_battery",
    RANGE_COL: "bad_range",
    "drivetrain": "bad_drivetrain",
}


def name_or_unknown(col_name: str) -> Column:
    """Replace blank values in a name column with 'Unknown'."""
    return default_if_blank(col_name, UNKNOWN).alias(col_name)


def passes_cleaning() -> Column:
    """Return true for rows that pass the cleaning filter: speed, battery and range are all positive.

    Rows with a NaN battery capacity are retained so the quality gate can flag them. The explicit ``isnan`` check is
    needed because Parquet statistics exclude NaN, so a pushed-down ``> 0`` filter alone could skip those rows.
    """
    return (
        (col(SPEED_COL) > 0)
        & ((col(BATTERY_COL) > 0) | isnan(BATTERY_COL))
        & (col(RANGE_COL) > 0)
    )


def is_valid(col_name: str) -> Column:
    """Return true if the speed, battery, range or drivetrain column has an allowed value, or null for null input."""
    return (
        col(col_name).isin(*DRIVETRAINS)
        if col_name == "drivetrain"
        else col(col_name).between(*MEASURE_BOUNDS[col_name])
    )


def is_plausible() -> Column:
    """Return true if speed, battery and range are all non-null and within bounds."""
    return all_of(is_valid(col_name) for col_name in MEASURE_BOUNDS)


def has_positive_dimensions() -> Column:
    """Return true if a raw row's length, width and height are all positive."""
    return all_of(col(col_name) > 0 for col_name in SIZE_COLUMNS_MM)


def is_withdrawal() -> Column:
    """Return true if a feed message withdraws its vehicle. A null flag is treated as false."""
    return col("withdrawn").eqNullSafe(True)


def parse_cargo_litres(col_name: str = CARGO_COL) -> Column:
    """Parse a free-text cargo volume into litres, or null if it has no parseable number."""
    return parse_quantity(col(col_name), CARGO_UNITS)


def wh_per_km() -> Column:
    """Compute energy consumption in Wh/km from battery capacity and range."""
    return try_divide(col(BATTERY_COL) * 1000, col(RANGE_COL))
