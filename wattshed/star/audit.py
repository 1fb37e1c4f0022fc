"""Data quality checks for the star schema and its natural keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct, when

from wattshed.operators.joins import skew_aware_join
from wattshed.schema import SNAPSHOT_COL, VEHICLE_KEY
from wattshed.star.tables import StarSchema


def compute_name_fanout(df: DataFrame) -> DataFrame:
    """Compute the fan-out from joining on model name alone, for each name shared by multiple brands."""
    source_rows = col("source_rows")
    fact_rows = col("source_rows") * col("brands")
    return (
        df.groupBy(*VEHICLE_KEY)
        .count()
        .groupBy("model")
        .agg(count("*").alias("brands"), F.sum("count").alias("source_rows"))
        .filter(col("brands") > 1)
        .withColumns({"fact_rows": fact_rows, "surplus_rows": fact_rows - source_rows})
    )


def find_integrity_violations(star: StarSchema) -> DataFrame:
    """Find orphans, unused dimension members, brand mismatches and duplicate facts. A valid star returns no rows."""
    fact_counts_df = (
        star.facts.groupBy(*star.facts.columns)
        .count()
        .groupBy("model_id")
        .agg(F.sum("count").alias("facts"), F.sum(col("count") - 1).alias("repeats"))
    )
    brands_df = star.brands.select("brand_id", col("brand").alias("keyed_brand"))
    models_df = skew_aware_join(
        star.models.select("model_id", "brand", "brand_id"),
        brands_df,
        ["brand_id"],
        "left",
    )
    joined_df = models_df.withColumn("is_model", lit(True)).join(
        fact_counts_df, "model_id", "full"
    )

    def flag_violation(name: str, condition: Column, row_count: Column) -> Column:
        return when(
            condition,
            struct(
                lit(name).alias("problem"), row_count.cast("long").alias("row_count")
            ),
        )

    one = lit(1)
    violations = array(
        flag_violation("fact_without_model", col("is_model").isNull(), col("facts")),
        flag_violation("repeated_fact", col("repeats") > 0, col("repeats")),
        flag_violation("model_without_fact", col("facts").isNull(), one),
        flag_violation(
            "model_without_brand", col("is_model") & col("keyed_brand").isNull(), one
        ),
        flag_violation("brand_mismatch", col("keyed_brand") != col("brand"), one),
    )
    model_violations_df = joined_df.select("model_id", inline(violations)).dropna(
        subset="problem"
    )
    unused_brands_df = star.brands.join(
        star.models.select("brand_id").distinct(), "brand_id", "left_anti"
    )
    return model_violations_df.select(
        "problem", col("model_id").alias("member_id"), "row_count"
    ).union(unused_brands_df.select(lit("brand_without_model"), "brand_id", one))


def find_retired_models(
    models_df: DataFrame, catalogue_df: DataFrame, listings_df: DataFrame
) -> DataFrame:
    """Find models not on sale in the current catalogue, with the reason and the last snapshot that listed them."""
    last_listed_df = listings_df.groupBy(*VEHICLE_KEY).agg(
        F.max(SNAPSHOT_COL).alias("last_listed")
    )
    status_df = models_df.join(
        catalogue_df.select(*VEHICLE_KEY, "withdrawn"), list(VEHICLE_KEY), "left"
    )
    retired_df = status_df.filter(~col("withdrawn").eqNullSafe(False)).join(
        last_listed_df, list(VEHICLE_KEY), "left"
    )
    reason = (
        when(col("withdrawn"), "withdrawn")
        .when(isnull("last_listed"), "never_listed")
        .otherwise("delisted")
    )
    return retired_df.select(
        "model_id", *VEHICLE_KEY, reason.alias("reason"), "last_listed"
    )
