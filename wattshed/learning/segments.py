"""Market segmentation with k-means clustering and Pareto tiers."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    struct,
)

from wattshed.functions.specs import is_plausible
from wattshed.learning.measures import (
    SIX_MEASURES,
    filter_valid_measures,
    standardise_measures,
)
from wattshed.operators.dominance import pareto_tiers
from wattshed.operators.joins import skew_aware_join
from wattshed.schema import (
    BATTERY_COL,
    MEASURE_BOUNDS,
    CORE_MEASURES,
    RANGE_COL,
    SPEED_COL,
)
from wattshed.sources.scratch import materialize

MAX_ITERATIONS = 100

# The first fit stops once no centroid moves by more than this many standard deviations. The model is refitted with
# zero tolerance only if too many rows end up closer to another cluster's centroid than to their own.
CONVERGENCE_TOLERANCE = 0.01
MAX_MISASSIGNED_FRACTION = 0.03


def _compute_misassigned_fraction(
    clustered_df: DataFrame, centroids: Sequence[Row]
) -> float:
    def distance_to(centroid: Row) -> Column:
        squared_distance = sum(
            F.pow(col(name) - centroid[name], 2) for name in SIX_MEASURES
        )
        return struct(
            squared_distance.alias("squared"), lit(centroid.cluster).alias("cluster")
        )

    nearest_cluster = array_min(array(*map(distance_to, centroids)))["cluster"]
    return clustered_df.agg(
        avg((nearest_cluster != col("cluster")).cast("int"))
    ).first()[0]


def assign_market_segments(
    raw_df: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Assign a k-means ``segment`` to each row with complete measures, numbering segments from 1 by min ``row_id``."""
    points_df = standardise_measures(filter_valid_measures(raw_df)).select(
        "row_id", *SIX_MEASURES
    )
    if points_df.isEmpty():
        return points_df.select("row_id", lit(1).alias("segment"))
    points_df = points_df.withColumn("features", array_to_vector(array(*SIX_MEASURES)))

    # The default block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        solver="row",
        predictionCol="cluster",
    )
    mean_exprs = [avg(name).alias(name) for name in SIX_MEASURES]
    for tolerance in (CONVERGENCE_TOLERANCE, 0.0):
        model = kmeans.setTol(tolerance).fit(points_df)
        clustered_df = materialize(
            model.transform(points_df).drop("features"), "clusters"
        )
        centroids = sorted(
            clustered_df.groupBy("cluster").agg(F.min("row_id"), *mean_exprs).collect(),
            key=lambda row: row[1],
        )
        if (
            _compute_misassigned_fraction(clustered_df, centroids)
            <= MAX_MISASSIGNED_FRACTION
        ):
            break
    segment = array_position(lit([row.cluster for row in centroids]), col("cluster"))
    return clustered_df.select("row_id", segment.cast("int").alias("segment"))


def compute_tradeoff_tiers(raw_df: DataFrame, num_tiers: int = 5) -> DataFrame:
    """Return the plausible rows in the top Pareto tiers, maximising range and speed and minimising battery capacity."""
    plausible_df = raw_df.filter(is_plausible()).select("row_id", *CORE_MEASURES)
    tiers_df = pareto_tiers(
        plausible_df,
        grade=SPEED_COL,
        gain=RANGE_COL,
        cost=BATTERY_COL,
        max_grade=MEASURE_BOUNDS[SPEED_COL][1],
        tiers=num_tiers,
    )
    return skew_aware_join(
        plausible_df, materialize(tiers_df, "tiers"), CORE_MEASURES
    ).select("row_id", "tier", *CORE_MEASURES)
