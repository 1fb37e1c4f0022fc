"""Aggregate expressions that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    isnan,
    nullifzero,
    stddev_pop,
    try_divide,
    try_sum,
    when,
)


def as_decimal(col_name: str) -> Column:
    """Cast a measure to six decimal places so sums are exact. Magnitudes of 10^22 or more overflow to null."""
    return col(col_name).try_cast("decimal(28,6)")


def rounded_ratio(total: Column, count: Column, places: int) -> Column:
    """Return ``total / count`` rounded half away from zero, using integer division to avoid double rounding."""
    scale = 10**places
    dividend = F.abs(total).cast("decimal(38,6)") * (2 * scale) + count
    divisor = 2 * nullifzero(count)
    quotient = (dividend - dividend % divisor) / divisor
    return (when(total < 0, -quotient).otherwise(quotient) / scale).cast("double")


def rounded_mean(col_name: str, places: int) -> Column:
    """Return the exact decimal mean of a column, rounded half away from zero: 64.08 and 64.09 give 64.09.

    Falls back to the floating-point mean for groups with a value that overflows ``as_decimal``. Such values are over
    a million times larger than any double with a fractional part.
    """
    decimal_col = as_decimal(col_name)
    mean = rounded_ratio(try_sum(decimal_col), F.count(col_name), places)
    return coalesce(
        when(F.count(decimal_col) == F.count(col_name), mean),
        F.round(avg(col_name), places),
    )


def has_multiple_values(value: Column | str) -> Column:
    """Return true if a group has multiple distinct values. Floating-point error makes a variance check unreliable."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null instead of raising if either is constant."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y) & ~isnan(correlation),
        correlation,
    )
