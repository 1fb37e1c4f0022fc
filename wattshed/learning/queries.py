"""Machine learning queries over ``vehicle_specs``."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.learning.measures import (
    compute_anomaly_scores,
    compute_principal_components,
)
from wattshed.learning.prediction import (
    predicted_cargo,
    predicted_drivetrains,
    predicted_ranges,
)
from wattshed.learning.robust import fit_robust_lines
from wattshed.learning.segments import assign_market_segments, compute_tradeoff_tiers
from wattshed.sources.tables import load_table


def best_tradeoff_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicles into Pareto tiers by range, speed and battery capacity.

    Tier 1 is the Pareto front that maximises range and speed and minimises battery capacity. Tiers 2 to 5 are the
    successive fronts after removing the previous tiers.
    """
    return compute_tradeoff_tiers(load_table(spark, data_dir, "vehicle_specs"))


def robust_range_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the range per kilowatt-hour of each drivetrain using outlier-robust regression.

    Returns one row per drivetrain with the final coefficients, the number of fits, and the inlier and outlier counts.
    """
    return fit_robust_lines(load_table(spark, data_dir, "vehicle_specs"))


def predict_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's range, to impute missing values or validate reported ones.

    Returns one row per listing with a plausible speed and battery. Rows marked ``held_out`` are excluded from training.
    """
    return predicted_ranges(load_table(spark, data_dir, "vehicle_specs"))


def predict_drivetrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's drivetrain, for use where the value is missing or fails validation.

    Returns one row per plausible listing. Rows marked ``held_out`` are excluded from training.
    """
    return predicted_drivetrains(load_table(spark, data_dir, "vehicle_specs"))


def impute_cargo_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cargo volume from vehicle body features, for use where the cargo text is unreliable.

    Returns one row per listing. Training uses only plain numeric cargo values and excludes rows marked ``held_out``.
    """
    return predicted_cargo(load_table(spark, data_dir, "vehicle_specs"))


def cluster_vehicle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into at most eight market segments.

    Returns one row per listing with complete measures, with its k-means cluster as ``segment``.
    """
    return assign_market_segments(load_table(spark, data_dir, "vehicle_specs"))


def spec_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run principal component analysis (PCA) on the six measures.

    Returns one row per component and measure, in descending order of explained variance. The result is empty if any
    measure is constant.
    """
    return compute_principal_components(load_table(spark, data_dir, "vehicle_specs"))


def spec_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multivariate outliers: vehicles whose measures are individually valid but unusual in combination.

    Returns one row per listing with complete measures, with its squared Mahalanobis distance, which averages 6.
    """
    return compute_anomaly_scores(load_table(spark, data_dir, "vehicle_specs"))
