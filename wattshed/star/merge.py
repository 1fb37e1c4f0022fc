"""Merge new rows into an existing star schema while keeping its surrogate keys stable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from wattshed.operators.joins import skew_aware_join
from wattshed.schema import FACT_MEASURES, VEHICLE_KEY
from wattshed.sources.scratch import materialize
from wattshed.star.build import (
    VEHICLE_JOIN_KEY,
    build_facts,
    distinct_vehicles,
    assign_brand_keys,
    assign_model_keys,
    with_brand_keys,
)


def get_max_key(dimension_df: DataFrame, key_col: str) -> int:
    """Return the dimension's highest surrogate key, or 0 if it is empty. New keys start after this value."""
    return dimension_df.agg(zeroifnull(F.max(key_col))).first()[0]


def build_new_brands(
    vehicles_df: DataFrame, brands_df: DataFrame, offset: int
) -> DataFrame:
    """Return the brands missing from the brand dimension, with keys assigned in order of first appearance."""
    return assign_brand_keys(
        skew_aware_join(vehicles_df, brands_df.select("brand"), ["brand"], "left_anti"),
        offset,
    )


def new_models(vehicles_df: DataFrame, models_df: DataFrame, offset: int) -> DataFrame:
    """Return the vehicles missing from the model dimension, with keys assigned in order of first appearance."""
    return assign_model_keys(
        materialize(
            vehicles_df.join(models_df, list(VEHICLE_KEY), "left_anti"), "unknown"
        ),
        offset,
    )


def merge_dimensions(
    df: DataFrame, order_col: Column | str, brands_df: DataFrame, models_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return both dimensions with the new brands and models from ``df`` appended. ``is_new`` flags the new models."""
    vehicles_df = distinct_vehicles(df, order_col)
    all_brands_df = build_new_brands(
        vehicles_df, brands_df, get_max_key(brands_df, "brand_id")
    )
    all_brands_df = all_brands_df.unionByName(brands_df.select(*all_brands_df.columns))
    added_df = with_brand_keys(
        new_models(vehicles_df, models_df, get_max_key(models_df, "model_id")),
        all_brands_df,
    )
    stored_df = models_df.select(*added_df.columns, lit(False).alias("is_new"))
    return all_brands_df, stored_df.unionByName(
        added_df.withColumn("is_new", lit(True))
    )


def upsert_facts(
    cleaned_df: DataFrame, models_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Replace all facts for the models in ``cleaned_df`` with one fact per input row, and keep all other facts.

    ``models_df`` must contain every vehicle in ``cleaned_df``. ``origin`` marks each fact as 'snapshot' or 'stored'.
    """
    incoming_df = materialize(
        build_facts(cleaned_df, models_df, VEHICLE_JOIN_KEY), "facts"
    )
    unchanged_df = skew_aware_join(
        facts_df, incoming_df.select("model_id").distinct(), ["model_id"], "left_anti"
    )
    stored_df = unchanged_df.select(
        "model_id", *FACT_MEASURES, lit("stored").alias("origin")
    )
    return stored_df.unionByName(incoming_df.withColumn("origin", lit("snapshot")))
