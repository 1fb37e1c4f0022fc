"""Matching queries on ``vehicle_specs``."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.matching.listings import (
    build_golden_records,
    find_nearest_competitors,
    resolve_identities,
)
from wattshed.matching.names import build_brand_lookup, find_model_typos
from wattshed.sources.tables import load_table


def best_record_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a golden record for every vehicle in the export.

    Each measure comes from the last row in which it is valid, so a record may combine several rows. ``conflicting``
    flags vehicles whose valid values disagree.
    """
    return build_golden_records(load_table(spark, data_dir, "vehicle_specs"))


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table that normalises brand names differing in case, padding or accents.

    Returns one row per spelling, mapped to the most frequent spelling in its group.
    """
    return build_brand_lookup(load_table(spark, data_dir, "vehicle_specs"))


def near_duplicate_model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List likely typos in the model dimension for manual merging.

    Returns one row per pair of model names within a brand that differ by one inserted, deleted or substituted
    character. The search is exhaustive.
    """
    return find_model_typos(load_table(spark, data_dir, "vehicle_specs"))


def resolve_vehicle_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the same entity id to all listings of a vehicle, so that distinct vehicles can be counted.

    Returns one row per listing. Rows share an id if they match on names or measures, directly or transitively.
    """
    return resolve_identities(load_table(spark, data_dir, "vehicle_specs"))


def similar_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vehicle's five most similar competitors from other brands.

    Uses exact nearest-neighbour search with Euclidean distance over the six standardised measures.
    """
    return find_nearest_competitors(load_table(spark, data_dir, "vehicle_specs"))
