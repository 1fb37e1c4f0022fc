"""Cleaning of specification rows. Uses only a projection and a filter, so it also supports streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from wattshed.functions.specs import (
    parse_cargo_litres,
    passes_cleaning,
    name_or_unknown,
)
from wattshed.schema import (
    CARGO_COL,
    SIZE_COLUMNS_M,
    SIZE_COLUMNS_MM,
    SPEC_SCHEMA,
    TOWING_COL,
    VEHICLE_KEY,
)


def conform_schema(raw_df: DataFrame) -> DataFrame:
    """Lower-case the specification column names and cast non-numeric columns declared as numeric to double."""
    expected_types = {field.name: field.dataType for field in SPEC_SCHEMA}
    spec_fields = [
        field for field in raw_df.schema if field.name.lower() in expected_types
    ]
    cols_to_cast = [
        field.name
        for field in spec_fields
        if isinstance(expected_types[field.name.lower()], NumericType)
        and not isinstance(field.dataType, NumericType)
    ]
    typed_df = raw_df.withColumns(
        {name: col(name).try_cast("double") for name in cols_to_cast}
    )
    return typed_df.withColumnsRenamed(
        {
            field.name: field.name.lower()
            for field in spec_fields
            if not field.name.islower()
        }
    )


def fill_blank_names(df: DataFrame) -> DataFrame:
    """Replace a null, empty or spaces-only brand or model with 'Unknown'. Other names are unchanged."""
    return df.withColumns({name: name_or_unknown(name) for name in VEHICLE_KEY})


def kept_rows(df: DataFrame) -> DataFrame:
    """Return the rows that pass the cleaning filter, with blank names filled and other columns unchanged."""
    return fill_blank_names(df.filter(passes_cleaning()))


def convert_units(
    df: DataFrame, renames: Mapping[str, str], divisor: float
) -> DataFrame:
    """Divide each source column by ``divisor``, append the result under its new name and drop the source."""
    return df.withColumns(
        {target: col(source) / divisor for source, target in renames.items()}
    ).drop(*renames)


def standardise(raw_df: DataFrame) -> DataFrame:
    """Fill blank names, convert dimensions to metres and cargo to litres, and default null towing capacity to 0.

    Drops the uninformative ``battery_type`` column. Non-specification columns pass through, and no rows are filtered.
    """
    df = convert_units(
        fill_blank_names(conform_schema(raw_df)),
        dict(zip(SIZE_COLUMNS_MM, SIZE_COLUMNS_M)),
        1000,
    )
    return (
        df.withColumn(CARGO_COL, parse_cargo_litres())
        .fillna({TOWING_COL: 0})
        .drop("battery_type")
    )


def clean(raw_df: DataFrame) -> DataFrame:
    """Standardise rows and keep those with a positive speed, battery and range. Does not deduplicate vehicles."""
    return standardise(raw_df).filter(passes_cleaning())
