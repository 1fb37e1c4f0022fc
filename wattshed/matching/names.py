"""Detect spelling variants that split one brand or model into several dimension members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from wattshed.functions.text import fold_case, is_blank, strip_accents
from wattshed.operators.joins import skew_aware_join
from wattshed.operators.typos import find_one_edit_pairs
from wattshed.schema import VEHICLE_KEY
from wattshed.sources.scratch import materialize


def map_canonical_brands(df: DataFrame) -> DataFrame:
    """Map each brand to its most frequent spelling among variants that differ only in case, padding or accents."""
    counts = df.groupBy("brand").agg(count("*").alias("row_count"))
    spellings = materialize(
        counts.withColumn("folded", fold_case(strip_accents("brand"))), "spellings"
    )
    groups = spellings.groupBy("folded").agg(
        min_by("brand", struct(-col("row_count"), "brand")).alias("canonical_brand"),
        count("*").alias("spellings"),
    )
    return skew_aware_join(spellings, groups, ["folded"]).select(
        "brand", "canonical_brand", "row_count", "spellings"
    )


def build_brand_lookup(raw_df: DataFrame) -> DataFrame:
    """Apply ``map_canonical_brands`` to the rows of an export that have a non-blank brand."""
    return map_canonical_brands(raw_df.filter(~is_blank("brand")))


def find_model_typos(raw_df: DataFrame) -> DataFrame:
    """Find all pairs of model names at edit distance 1 within a brand, with the row count for each name."""
    model_counts = (
        raw_df.filter(~is_blank("brand") & ~is_blank("model"))
        .groupBy(*VEHICLE_KEY)
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("rows"))
    )
    return find_one_edit_pairs(model_counts, "first_row_id", "brand", "model").select(
        "a.brand",
        *[
            col(side)[name].alias(f"{name}_{side}")
            for name in ("model", "rows")
            for side in "ab"
        ],
    )
