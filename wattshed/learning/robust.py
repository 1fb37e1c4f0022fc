"""Robust linear regression of range on battery capacity per drivetrain, using iterative outlier trimming."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from wattshed.functions.logic import any_of
from wattshed.functions.specs import is_plausible, is_valid
from wattshed.functions.stats import has_multiple_values
from wattshed.schema import BATTERY_COL, RANGE_COL
from wattshed.sources.scratch import materialize
from wattshed.sources.tables import create_local_df

MAX_FITS = 10

# A row is an outlier if its absolute residual exceeds both this multiple of the RMSE and the tolerance.
OUTLIER_ERROR_MULTIPLIER = 3
RESIDUAL_TOLERANCE_KM = 1.0


class _LinearFit(NamedTuple):
    slope: float
    intercept: float
    error: float
    rows: int

    def keeps(self) -> Column:
        residual = col(RANGE_COL) - (self.intercept + self.slope * col(BATTERY_COL))
        return F.abs(residual) <= max(
            RESIDUAL_TOLERANCE_KM, OUTLIER_ERROR_MULTIPLIER * self.error
        )


def _fit_lines(points_df: DataFrame) -> dict[str, _LinearFit]:
    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("count")) / F.sum("count")

    x = col(BATTERY_COL) - col("x_origin")
    y = col(RANGE_COL) - col("y_origin")
    moments_df = points_df.groupBy("drivetrain").agg(
        F.sum("count"),
        has_multiple_values(BATTERY_COL),
        weighted_mean(col(BATTERY_COL)),
        weighted_mean(col(RANGE_COL)),
        weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x),
        weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y),
        weighted_mean(y * y) - weighted_mean(y) * weighted_mean(y),
    )
    fits = {}
    for (
        drivetrain,
        row_count,
        x_varies,
        mean_x,
        mean_y,
        var_x,
        cov_xy,
        var_y,
    ) in moments_df.collect():
        slope = cov_xy / var_x if x_varies and var_x > 0 else 0.0
        fits[drivetrain] = _LinearFit(
            slope,
            mean_y - slope * mean_x,
            math.sqrt(max(0.0, var_y - slope * cov_xy)),
            row_count,
        )
    return fits


def fit_robust_lines(raw_df: DataFrame) -> DataFrame:
    """Fit a line per drivetrain, dropping outliers and refitting until none remain or ``MAX_FITS`` is reached.

    The input is scanned once and aggregated to counts per battery capacity and range. Each iteration fits all
    drivetrains together from those counts.
    """
    valid_df = raw_df.filter(is_plausible() & is_valid("drivetrain"))
    points_df = materialize(
        valid_df.groupBy("drivetrain", BATTERY_COL, RANGE_COL).count(), "points"
    )

    # Centre the data before computing moments to avoid catastrophic cancellation.
    origin = points_df.agg(
        avg(BATTERY_COL).alias("x_origin"), avg(RANGE_COL).alias("y_origin")
    ).first()
    points_df = points_df.withColumns(
        {name: lit(value or 0.0) for name, value in origin.asDict().items()}
    )

    initial_fits = fits = _fit_lines(points_df)
    results, fit_count = [], 0
    while fits:
        fit_count += 1
        points_df = points_df.filter(
            any_of(
                (col("drivetrain") == name) & fit.keeps() for name, fit in fits.items()
            )
        )
        next_fits = _fit_lines(points_df)
        for name, fit in fits.items():
            inlier_count = next_fits[name].rows
            if inlier_count == fit.rows or fit_count == MAX_FITS:
                outlier_count = initial_fits[name].rows - inlier_count
                results.append(
                    (
                        name,
                        fit.slope,
                        fit.intercept,
                        fit_count,
                        inlier_count,
                        outlier_count,
                    )
                )
                del next_fits[name]
        fits = next_fits
    return create_local_df(
        raw_df.sparkSession,
        results,
        "drivetrain string, slope double, intercept double, rounds int, remaining_rows long, removed_rows long",
    )
