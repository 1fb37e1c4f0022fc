"""Column names, schemas and value bounds for the vehicle catalogue."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SNAPSHOT_COL = "snapshot_name"
SPEED_COL = "top_speed_kmh"
BATTERY_COL = "battery_capacity_kwh"
RANGE_COL = "range_km"
TOWING_COL = "towing_capacity_kg"
CARGO_COL = "cargo_volume_l"

VEHICLE_KEY = ("brand", "model")
CORE_MEASURES = (SPEED_COL, BATTERY_COL, RANGE_COL)
SIZE_COLUMNS_MM = ("length_mm", "width_mm", "height_mm")
SIZE_COLUMNS_M = ("length_m", "width_m", "height_m")
FACT_MEASURES = (*CORE_MEASURES, *SIZE_COLUMNS_M, CARGO_COL, TOWING_COL)
CLEANED_COLUMNS = (
    *VEHICLE_KEY,
    *CORE_MEASURES,
    TOWING_COL,
    CARGO_COL,
    "drivetrain",
    *SIZE_COLUMNS_M,
)

# Placeholder for a missing brand or model name.
UNKNOWN = "Unknown"

# Inclusive bounds for plausible measure values, and the valid drivetrains.
MEASURE_BOUNDS = {SPEED_COL: (1, 500), BATTERY_COL: (5, 300), RANGE_COL: (20, 2000)}
DRIVETRAINS = ("FWD", "RWD", "AWD", "4WD")

# Keywords that identify an alternative cargo volume unit, mapped to litres per unit.
CARGO_UNITS = {"banana": 20}


def _struct_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


SPEC_SCHEMA = StructType(
    _struct_fields(
        brand=StringType(),
        model=StringType(),
        top_speed_kmh=IntegerType(),
        battery_capacity_kwh=DoubleType(),
        battery_type=StringType(),
        range_km=IntegerType(),
        towing_capacity_kg=IntegerType(),
        cargo_volume_l=StringType(),
        drivetrain=StringType(),
        length_mm=IntegerType(),
        width_mm=IntegerType(),
        height_mm=IntegerType(),
    )
)

# Columns required to clean a snapshot and run its quality checks.
REQUIRED_COLUMNS = tuple(name for name in SPEC_SCHEMA.names if name != "battery_type")

SNAPSHOT_SCHEMA = StructType(
    _struct_fields(
        row_id=LongType(), snapshot_name=StringType(), delivered_at=TimestampType()
    )
    + SPEC_SCHEMA.fields
)

UPDATE_SCHEMA = StructType(
    _struct_fields(
        update_id=LongType(),
        issued_at=TimestampType(),
        received_at=TimestampType(),
        withdrawn=BooleanType(),
    )
    + SPEC_SCHEMA.fields
)

FILE_SCHEMA = StructType(
    _struct_fields(
        file_name=StringType(), modified_at=TimestampType(), content=BinaryType()
    )
)
