"""Cleaning queries on ``vehicle_specs``, a single large raw export."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.cleaning.audit import audit_by_brand, audit_cargo_parsing
from wattshed.cleaning.vehicles import clean
from wattshed.sources.tables import load_table


def clean_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a raw export for analysis without running the quality gate.

    Keeps rows with a positive speed, battery and range. Fills blank names with 'Unknown' and null towing capacity
    with 0, converts dimensions to metres and parses cargo volume into litres.
    """
    return clean(load_table(spark, data_dir, "vehicle_specs"))


def normalize_cargo_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw cargo strings and their parsed volumes for manual review.

    Returns one row per distinct string. A string is ``ambiguous`` if it contains a dash or multiple numbers, which
    the parser concatenates: '400-500' becomes 400500.
    """
    return audit_cargo_parsing(load_table(spark, data_dir, "vehicle_specs"))


def cleaning_audit_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the impact of cleaning on each brand.

    Returns one row per brand. Retained and dropped rows sum to the raw row count; the counts of filled, converted
    and unparseable values cover retained rows only.
    """
    return audit_by_brand(load_table(spark, data_dir, "vehicle_specs"))
