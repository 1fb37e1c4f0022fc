"""Helpers for writing synthetic snapshots to a data root and reading its tables."""

from pathlib import Path

from wattshed.sources.sinks import table_folder
from wattshed.sources.tables import read_parquet

HEADER = (
    "brand,model,top_speed_kmh,battery_capacity_kWh,battery_type,range_km,"
    "towing_capacity_kg,cargo_volume_l,drivetrain,length_mm,width_mm,height_mm,seats"
)


def write_raw_snapshot(zones, file_name, *vehicles, encoding="utf-8"):
    """Write a CSV snapshot to the raw zone, with each vehicle given as 'brand,model,speed'."""
    rows = [
        f"{vehicle},{60 + n % 9}.5,Li,{400 + n % 9},,450 L,FWD,4500,1800,1500,5"
        for n, vehicle in enumerate(vehicles)
    ]
    Path(zones.raw, file_name).write_text("\n".join([HEADER, *rows]), encoding)


def table(spark, zone, name):
    """Read a Parquet table from a zone."""
    return read_parquet(spark, table_folder(zone, name))
