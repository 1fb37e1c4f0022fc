"""Golden records, entity resolution and competitor search over the listings in a raw export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnan, lit, max_by, when

from wattshed.cleaning.vehicles import fill_blank_names
from wattshed.functions.logic import all_of, any_of
from wattshed.functions.specs import VIOLATION_COUNT_COLUMNS, is_valid, name_or_unknown
from wattshed.functions.text import fold_case, is_blank
from wattshed.learning.measures import (
    SIX_MEASURES,
    filter_valid_measures,
    standardise_measures,
)
from wattshed.operators.components import connected_components
from wattshed.operators.joins import skew_aware_join
from wattshed.operators.neighbours import find_cross_group_neighbours
from wattshed.schema import BATTERY_COL, VEHICLE_KEY
from wattshed.sources.scratch import materialize


def build_golden_records(raw_df: DataFrame) -> DataFrame:
    """Build one record per vehicle from the latest valid value of each column, flagging conflicting valid values."""
    valid_values = [when(is_valid(name), col(name)) for name in VIOLATION_COUNT_COLUMNS]
    return (
        fill_blank_names(raw_df)
        .groupBy(*VEHICLE_KEY)
        .agg(
            *[
                max_by(name, when(is_valid(name), col("row_id"))).alias(name)
                for name in VIOLATION_COUNT_COLUMNS
            ],
            count("*").alias("listings"),
            any_of(F.min(value) < F.max(value) for value in valid_values)
            .eqNullSafe(True)
            .alias("conflicting"),
        )
    )


def _build_match_edges(df: DataFrame) -> DataFrame:
    """Link rows that match on all other columns to their smallest ``row_id``, giving one edge per row, not per pair."""
    join_keys = [name for name in df.columns if name != "row_id"]
    groups = df.groupBy(*join_keys).agg(
        F.min("row_id").alias("b"), count("*").alias("size")
    )
    duplicate_groups = materialize(
        groups.filter(col("size") > 1).drop("size"), "shared"
    )
    return skew_aware_join(df, duplicate_groups, join_keys).select(
        col("row_id").alias("a"), "b"
    )


def resolve_identities(raw_df: DataFrame) -> DataFrame:
    """Group listings of the same physical vehicle, using each group's smallest ``row_id`` as its entity id.

    Listings match if their names are equal ignoring case and padding, or if all six measures are positive and equal.
    Entities are the connected components of these matches, so they span spelling variants, revisions and rebadging.
    """
    with_names = raw_df.filter(~is_blank("brand") & ~is_blank("model"))
    name_keys = with_names.select(
        "row_id", *[fold_case(name).alias(name) for name in VEHICLE_KEY]
    )
    with_measures = raw_df.filter(
        all_of(col(name) > 0 for name in SIX_MEASURES) & ~isnan(BATTERY_COL)
    )
    measure_keys = with_measures.select("row_id", *SIX_MEASURES)

    components = connected_components(
        _build_match_edges(name_keys).union(_build_match_edges(measure_keys))
    )
    entities = components.groupBy("component").agg(
        F.min("node").alias("entity_id"), count("*").alias("entity_size")
    )
    entity_lookup = skew_aware_join(
        components, entities, ["component"]
    ).withColumnRenamed("node", "row_id")
    return raw_df.join(entity_lookup, "row_id", "left").select(
        "row_id",
        coalesce("entity_id", "row_id").alias("entity_id"),
        coalesce("entity_size", lit(1)).alias("entity_size"),
    )


def find_nearest_competitors(raw_df: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours from other brands for each listing with all six measures, after standardising."""
    points = standardise_measures(filter_valid_measures(raw_df)).select(
        "row_id", name_or_unknown("brand"), *SIX_MEASURES
    )
    neighbours = find_cross_group_neighbours(points, "row_id", "brand", SIX_MEASURES, k)
    return neighbours.withColumnRenamed("neighbour", "rival_row_id")
