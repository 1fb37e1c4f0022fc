"""Column expressions for parsing numbers from strings. They never raise, regardless of ANSI mode."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, nanvl, regexp_replace, when
from pyspark.sql.types import DataType, FractionalType, IntegralType

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Candidate types for schema inference, from narrowest to widest.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def is_finite(value: Column | str) -> Column:
    """Return true if the value is neither NaN nor infinite, or null for null input."""
    return F.abs(nanvl(value, lit(float("inf")))) < float("inf")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Strictly parse a string as the given type. Numbers with padding, units or decimal commas become null."""
    if isinstance(data_type, IntegralType):
        return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def infer_type_rank(text: Column) -> Column:
    """Return the ``TYPE_WIDENING_ORDER`` index of the narrowest type that fits the string, or null for null input.

    The maximum rank across a column's values determines the column's type.
    """
    int_rank = (
        when(text.try_cast("int").isNotNull(), 0)
        .when(text.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        when(text.rlike(INTEGER_PATTERN), int_rank)
        .when(text.rlike(DECIMAL_PATTERN), 2)
        .when(text.isNotNull(), 3)
    )


def rank_to_type_name(rank: Column) -> Column:
    """Look up a rank in ``TYPE_WIDENING_ORDER``, defaulting to string for a column with no values."""
    return coalesce(get(lit(list(TYPE_WIDENING_ORDER)), rank), lit("string"))


def extract_number(text: Column) -> Column:
    """Strip everything but ASCII digits and dots, then cast to double: '1,200 L' gives 1200, '1.2.3' gives null."""
    return regexp_replace(text.cast("string"), "[^0-9.]", "").try_cast("double")


def parse_quantity(text: Column, unit_factors: Mapping[str, float]) -> Column:
    """Extract the number from a string and scale it by the first matching entry in ``unit_factors``, if any."""
    factors = [
        when(text.cast("string").contains(unit), factor)
        for unit, factor in unit_factors.items()
    ]
    return extract_number(text) * coalesce(*factors, lit(1))
