"""Audit reports on the rows dropped and values changed by cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from wattshed.functions.logic import any_of
from wattshed.functions.numbers import extract_number
from wattshed.functions.specs import (
    parse_cargo_litres,
    passes_cleaning,
    name_or_unknown,
)
from wattshed.functions.text import is_blank
from wattshed.schema import CARGO_COL, CARGO_UNITS, TOWING_COL

# Matches a minus sign or a second group of digits, where stripping non-numeric characters changes the value.
_AMBIGUOUS_QUANTITY = r"-|[0-9.][^0-9.]++[0-9.]"


def audit_cargo_parsing(raw_df: DataFrame) -> DataFrame:
    """Return each distinct cargo string with its parsed volume in litres and an ambiguity flag."""
    cargo_text = col("cargo_text")
    counts_df = (
        raw_df.filter(col(CARGO_COL).isNotNull())
        .groupBy(col(CARGO_COL).alias("cargo_text"))
        .count()
    )
    return counts_df.select(
        cargo_text,
        extract_number(cargo_text).alias("extracted"),
        parse_cargo_litres("cargo_text").alias("litres"),
        cargo_text.rlike(_AMBIGUOUS_QUANTITY).alias("ambiguous"),
        col("count").alias("row_count"),
    )


def audit_by_brand(raw_df: DataFrame) -> DataFrame:
    """Count dropped rows per brand, along with filled, converted and unparseable values in the retained rows."""
    is_retained = passes_cleaning()
    cargo = col(CARGO_COL)
    is_parseable = extract_number(cargo).isNotNull()
    needs_conversion = any_of(cargo.contains(unit) for unit in CARGO_UNITS)
    return raw_df.groupBy(name_or_unknown("brand")).agg(
        count("*").alias("raw_rows"),
        count_if(is_retained).alias("kept_rows"),
        (count("*") - count_if(is_retained)).alias("dropped_rows"),
        count_if(is_retained & is_blank("model")).alias("model_filled"),
        count_if(is_retained & col(TOWING_COL).isNull()).alias("towing_filled"),
        count_if(is_retained & needs_conversion & is_parseable).alias(
            "cargo_converted"
        ),
        count_if(is_retained & cargo.isNotNull() & ~is_parseable).alias("cargo_lost"),
    )
