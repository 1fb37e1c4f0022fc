"""Approximate aggregations that shuffle only small mergeable sketches instead of rows or distinct values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from wattshed.cleaning.vehicles import fill_blank_names
from wattshed.functions.numbers import is_finite
from wattshed.functions.specs import passes_cleaning, name_or_unknown
from wattshed.operators.sampling import sample_per_group
from wattshed.schema import CORE_MEASURES, VEHICLE_KEY
from wattshed.sources import filesystem
from wattshed.sources.scratch import materialize
from wattshed.sources.tables import read_parquet

# A HyperLogLog sketch with 2^n registers has a standard error of about 1 / sqrt(2^n): 0.8% and 0.4% here.
BRAND_SKETCH_BITS = 14
SNAPSHOT_SKETCH_BITS = 16

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate percentile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def estimate_models_per_brand(df: DataFrame) -> DataFrame:
    """Return each brand's exact row count and approximate distinct count of model names."""
    sketch = hll_sketch_agg("model", BRAND_SKETCH_BITS)
    return df.groupBy("brand").agg(
        count("*").alias("row_count"),
        hll_sketch_estimate(sketch).alias("approx_models"),
    )


def store_snapshot_sketches(snapshots_df: DataFrame, path: str) -> None:
    """Append a HyperLogLog sketch of the vehicle keys for each snapshot not already stored at ``path``."""
    spark = snapshots_df.sparkSession
    if filesystem.exists(spark, path) and filesystem.list_folder(spark, path):
        existing_snapshots = [
            row.snapshot_name
            for row in read_parquet(spark, path).select("snapshot_name").collect()
        ]
        snapshots_df = snapshots_df.filter(
            ~col("snapshot_name").isin(existing_snapshots)
        )
    sketch = hll_sketch_agg(
        when(passes_cleaning(), xxhash64(*VEHICLE_KEY)), SNAPSHOT_SKETCH_BITS
    )
    by_snapshot = fill_blank_names(snapshots_df).groupBy("snapshot_name")
    by_snapshot.agg(
        count_if(passes_cleaning()).alias("kept_rows"), sketch.alias("sketch")
    ).write.mode("append").parquet(path)


def estimate_catalogue_growth(spark: SparkSession, path: str) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct vehicle counts using only the stored sketches."""
    cumulative_window = Window.orderBy("snapshot_name").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return read_parquet(spark, path).select(
        "snapshot_name",
        "kept_rows",
        hll_sketch_estimate("sketch").alias("approx_vehicles"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "approx_vehicles_to_date"
        ),
    )


def estimate_measure_quantiles(raw_df: DataFrame) -> DataFrame:
    """Estimate per-brand percentiles of speed, battery capacity and range, using only finite, positive values."""
    measures = [col(name).cast("double") for name in CORE_MEASURES]
    unpivoted_df = raw_df.select(name_or_unknown("brand"), *measures).unpivot(
        "brand", CORE_MEASURES, "measure", "value"
    )
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in PERCENTS], QUANTILE_ACCURACY
    )
    return (
        unpivoted_df.filter((col("value") > 0) & is_finite("value"))
        .groupBy("brand", "measure")
        .agg(
            count("*").alias("value_count"),
            map_from_arrays(lit(list(PERCENTS)), quantiles).alias("quantiles"),
        )
        .select("*", explode("quantiles").alias("pct", "value"))
        .select("brand", "measure", "pct", "value_count", "value")
    )


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return values found in at least a ``min_support`` fraction of rows, with their counts and the total row count.

    A heavy-hitter sketch yields at most ``2 / min_support`` candidates with no false negatives. A second pass counts
    each candidate and puts all other values in a single group.
    """
    candidates_df = df.freqItems([column], min_support / 2).select(
        explode(f"{column}_freqItems").alias("candidate")
    )
    joined_df = df.join(
        broadcast(materialize(candidates_df, "candidates")),
        col(column) == col("candidate"),
        "left",
    )
    counts_df = joined_df.groupBy(col("candidate").alias(column)).agg(
        count("*").alias("approx_rows")
    )
    counts_df = counts_df.withColumn(
        "total_rows", F.sum("approx_rows").over(Window.partitionBy())
    )
    return counts_df.dropna().filter(
        col("approx_rows") >= col("total_rows") * lit(min_support).cast("decimal(9,8)")
    )


def sample_for_review(
    df: DataFrame, percent: int = 1, min_rows: int = 5, seed: int = 0
) -> DataFrame:
    """Reproducibly sample ``percent`` of each brand's rows for manual review (rounded up, ``min_rows`` minimum)."""

    def get_sample_size(group_size: Column) -> Column:
        return greatest(ceil(group_size * percent / 100), lit(min_rows))

    sample_df = sample_per_group(
        df.select("brand", "row_id"), "brand", "row_id", get_sample_size, seed
    )
    return sample_df.select(
        "brand", "draw_no", "row_id", col("group_size").alias("brand_rows")
    )
