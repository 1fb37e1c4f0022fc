"""Split cleaned rows into dimensions with gapless surrogate keys and a fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wattshed.operators.joins import skew_aware_join
from wattshed.operators.ordered import number_rows
from wattshed.schema import FACT_MEASURES, VEHICLE_KEY
from wattshed.sources.scratch import materialize
from wattshed.star.tables import BRAND_COLUMNS, MODEL_COLUMNS, StarSchema

FIRST_SEEN_COL = "first_seen"

# Join keys for the model lookup. Joining on name alone fans out: a name shared by k brands yields k facts per row.
MODEL_NAME_JOIN_KEY = ("model",)
VEHICLE_JOIN_KEY = VEHICLE_KEY


def distinct_vehicles(df: DataFrame, order_col: Column | str | None) -> DataFrame:
    """Return one row per brand and model, with its minimum ``order_col`` value as ``first_seen``.

    If ``order_col`` is None, all vehicles tie and surrogate keys are assigned in name order.
    """
    first_seen = F.min(lit(0) if order_col is None else order_col)
    return materialize(
        df.groupBy(*VEHICLE_KEY).agg(first_seen.alias(FIRST_SEEN_COL)), "vehicles"
    )


def assign_brand_keys(vehicles_df: DataFrame, offset: int = 0) -> DataFrame:
    """Assign ``brand_id`` to each brand in order of first appearance, starting at ``offset + 1``."""
    brands_df = vehicles_df.groupBy("brand").agg(
        F.min(FIRST_SEEN_COL).alias(FIRST_SEEN_COL)
    )
    return number_rows(brands_df, [FIRST_SEEN_COL, "brand"], "brand_id", offset).select(
        *BRAND_COLUMNS
    )


def assign_model_keys(vehicles_df: DataFrame, offset: int = 0) -> DataFrame:
    """Assign ``model_id`` to each vehicle in order of first appearance, starting at ``offset + 1``."""
    return number_rows(
        vehicles_df, [FIRST_SEEN_COL, "model", "brand"], "model_id", offset
    ).drop(FIRST_SEEN_COL)


def with_brand_keys(models_df: DataFrame, brands_df: DataFrame) -> DataFrame:
    """Look up ``brand_id`` for each keyed model and select the model dimension's columns."""
    return skew_aware_join(
        models_df, brands_df.select(*BRAND_COLUMNS), ["brand"]
    ).select(*MODEL_COLUMNS)


def build_dimensions(
    df: DataFrame, order_col: Column | str | None
) -> tuple[DataFrame, DataFrame]:
    """Build the brand and model dimensions. Surrogate keys follow ``order_col``, never the physical row layout."""
    vehicles_df = distinct_vehicles(df, order_col)
    brands_df = assign_brand_keys(vehicles_df)
    return brands_df, with_brand_keys(assign_model_keys(vehicles_df), brands_df)


def build_facts(
    cleaned_df: DataFrame,
    models_df: DataFrame,
    join_keys: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Replace the natural key with ``model_id``, keeping the eight measures and the columns in ``keep``."""
    joined_df = skew_aware_join(
        cleaned_df, models_df.select(*join_keys, "model_id"), join_keys
    )
    return joined_df.select(*keep, "model_id", *FACT_MEASURES)


def build_star(
    cleaned_df: DataFrame,
    order_col: Column | str | None,
    join_keys: Sequence[str],
    keep: Sequence[str] = (),
) -> StarSchema:
    """Build the dimensions and the fact table from a single assignment of surrogate keys."""
    brands_df, models_df = build_dimensions(cleaned_df, order_col)
    return StarSchema(
        brands_df, models_df, build_facts(cleaned_df, models_df, join_keys, keep)
    )
