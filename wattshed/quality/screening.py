"""Row-level quality checks, for cases where rejecting an entire export is too strict."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from wattshed.functions.logic import any_of
from wattshed.functions.specs import (
    VIOLATION_COUNT_COLUMNS,
    is_plausible,
    is_valid,
    wh_per_km,
)
from wattshed.operators.joins import skew_aware_join
from wattshed.operators.ordered import exact_quantiles
from wattshed.schema import BATTERY_COL, MEASURE_BOUNDS, CORE_MEASURES, RANGE_COL
from wattshed.sources.scratch import materialize

ACCEPTED = "accepted"

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

KM_PER_MILE = 1.609344


def classify_rows(raw_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column and a ``reasons`` column listing the columns that failed.

    A row is 'dropped' if cleaning would drop it, 'quarantined' if it would fail the quality gate, else 'accepted'.
    """
    missing_conditions = {
        name: ~(col(name) > 0).eqNullSafe(True) for name in CORE_MEASURES
    }
    invalid_conditions = {name: ~is_valid(name) for name in VIOLATION_COUNT_COLUMNS}

    def format_reasons(conditions: Mapping[str, Column]) -> Column:
        return concat_ws(
            ",", *[when(condition, name) for name, condition in conditions.items()]
        )

    is_dropped = any_of(missing_conditions.values())
    is_quarantined = any_of(invalid_conditions.values())
    return raw_df.withColumns(
        {
            "outcome": when(is_dropped, "dropped")
            .when(is_quarantined, "quarantined")
            .otherwise(ACCEPTED),
            "reasons": when(is_dropped, format_reasons(missing_conditions)).when(
                is_quarantined, format_reasons(invalid_conditions)
            ),
        }
    )


def _with_quartiles(raw_df: DataFrame) -> DataFrame:
    """Filter to plausible rows and add ``wh_per_km`` and its per-drivetrain quartiles, ``q1`` and ``q3``."""
    consumption_df = raw_df.filter(is_plausible()).withColumn("wh_per_km", wh_per_km())
    quartiles_df = materialize(
        exact_quantiles(
            consumption_df, ["drivetrain"], "wh_per_km", {"q1": 25, "q3": 75}
        ),
        "quartiles",
    )

    # Wrap the key in a struct for a null-safe join, so rows with a null drivetrain also match their quartiles.
    join_key = struct("drivetrain").alias("group")
    return skew_aware_join(
        consumption_df.select("*", join_key),
        quartiles_df.select(join_key, "q1", "q3"),
        ["group"],
    ).drop("group")


def _outlier_direction(consumption: Column) -> Column:
    q1, q3 = col("q1"), col("q3")
    return when(consumption < q1 - IQR_MULTIPLIER * (q3 - q1), "low").when(
        consumption > q3 + IQR_MULTIPLIER * (q3 - q1), "high"
    )


def find_consumption_outliers(raw_df: DataFrame) -> DataFrame:
    """Return in-bounds rows whose consumption is outside their drivetrain's Tukey fences, e.g. ranges in miles."""
    direction = _outlier_direction(col("wh_per_km")).alias("side")
    return (
        _with_quartiles(raw_df)
        .select("row_id", "drivetrain", "wh_per_km", "q1", "q3", direction)
        .dropna(subset="side")
    )


def suggest_unit_corrections(raw_df: DataFrame) -> DataFrame:
    """Return values that were likely reported in the wrong unit, each with a proposed conversion.

    Flags out-of-bounds battery capacities that are valid as watt-hours, and ranges whose consumption is above the upper
    Tukey fence but within the fences if read as miles. Corrections are not applied; the provider should confirm them.
    """

    def build_corrections(
        df: DataFrame, column: str, unit: str, converted: Column
    ) -> DataFrame:
        return df.filter(converted.between(*MEASURE_BOUNDS[column])).select(
            "row_id",
            lit(column).alias("column_name"),
            col(column).cast("double").alias("stated"),
            lit(unit).alias("likely_unit"),
            converted.alias("proposed"),
        )

    consumption = col("wh_per_km")
    is_likely_miles = (_outlier_direction(consumption) == "high") & _outlier_direction(
        consumption / KM_PER_MILE
    ).isNull()
    range_corrections_df = build_corrections(
        _with_quartiles(raw_df).filter(is_likely_miles),
        RANGE_COL,
        "mi",
        F.round(col(RANGE_COL) * KM_PER_MILE),
    )
    return build_corrections(raw_df, BATTERY_COL, "Wh", col(BATTERY_COL) / 1000).union(
        range_corrections_df
    )
