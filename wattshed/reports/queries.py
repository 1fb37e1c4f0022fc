"""Report queries on the stored star schema, ``vehicle_specs`` and ``spec_snapshots``."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.cleaning.vehicles import kept_rows
from wattshed.reports import estimates, rankings, summaries
from wattshed.schema import FACT_MEASURES
from wattshed.sources.scratch import new_scratch_path
from wattshed.sources.tables import load_table
from wattshed.star.tables import STORED_TABLE_NAMES, read_star


def _load_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_star(spark, data_dir, STORED_TABLE_NAMES).vehicle_full()


def top_longest_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top ten fact rows by range.

    Ties are broken by brand and model. A model with multiple fact rows can appear more than once.
    """
    return rankings.LONGEST_RANGE.publish(
        _load_vehicles(spark, data_dir), new_scratch_path(spark, "analysis")
    )


def avg_battery_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top ten brands by mean battery capacity.

    The mean is computed over fact rows with a finite capacity and rounded to two decimal places before ranking.
    """
    return rankings.LARGEST_BATTERY.publish(
        _load_vehicles(spark, data_dir), new_scratch_path(spark, "analysis")
    )


def avg_speed_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top ten brands by mean top speed.

    The mean is computed over fact rows and rounded to one decimal place before ranking.
    """
    return rankings.HIGHEST_SPEED.publish(
        _load_vehicles(spark, data_dir), new_scratch_path(spark, "analysis")
    )


def corr_battery_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between battery capacity and range.

    Always returns one row: Pearson's r over fact rows with a finite capacity, to three decimals, or null if undefined.
    """
    return rankings.battery_range_correlation(_load_vehicles(spark, data_dir))


def top_range_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's top three models by range with the overall maximum range.

    Each model is ranked once, by its maximum range. ``gap_km`` is the difference from the overall maximum.
    """
    return rankings.top_models_by_range(_load_vehicles(spark, data_dir))


def brand_drivetrain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube for dashboards that drill down by brand, drivetrain or both.

    Aggregates the plausible rows into one row per group at each ``level``. Dimensions that are rolled up at a level
    have the value 'ALL'.
    """
    return summaries.brand_drivetrain_cube(load_table(spark, data_dir, "vehicle_specs"))


def measure_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the stored measures.

    Always returns 28 rows, one per pair of measures, each computed over the fact rows where both are finite.
    """
    return summaries.correlation_matrix(
        load_table(spark, data_dir, "stored_facts"), FACT_MEASURES
    )


def range_battery_fit_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of range on battery capacity for each brand.

    Returns one row per brand, with ``slope`` in kilometres per kilowatt-hour. The fit is undefined for a brand with
    only one distinct battery capacity.
    """
    return summaries.regress_range_on_battery_by_brand(_load_vehicles(spark, data_dir))


def range_rank_in_battery_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each listing by range within its 10 kWh battery capacity bucket.

    Returns one row per plausible listing. Ties share a rank, and the bucket's median is exact.
    """
    return summaries.rank_in_battery_class(load_table(spark, data_dir, "vehicle_specs"))


def shared_name_bias_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much shared model names distort the brand reports.

    Returns one row per brand, comparing its own fact count and averages with those from a star schema joined on model name.
    """
    return summaries.compute_shared_name_bias(
        load_table(spark, data_dir, "vehicle_specs")
    )


def approx_models_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the model dimension in a single inexpensive pass.

    Returns one row per brand, with its exact row count after cleaning and a distinct model count accurate to about 1%.
    """
    return estimates.estimate_models_per_brand(
        kept_rows(load_table(spark, data_dir, "vehicle_specs"))
    )


def approx_catalogue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate catalogue size over time from one small stored sketch per snapshot.

    Returns one row per snapshot, with its own and cumulative distinct vehicle counts, both accurate to about 1%.
    """
    sketch_path = new_scratch_path(spark, "sketches")
    estimates.store_snapshot_sketches(
        load_table(spark, data_dir, "spec_snapshots"), sketch_path
    )
    return estimates.estimate_catalogue_growth(spark, sketch_path)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's speed, battery capacity and range percentiles, to compare with the quality gate bounds.

    Returns one row per brand, measure and selected percentile from 1 to 99. Each value occurs in the data and has a
    rank error of about 0.05%.
    """
    return estimates.estimate_measure_quantiles(
        load_table(spark, data_dir, "vehicle_specs")
    )


def frequent_model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder names such as 'Concept' before they become hot keys in the star schema.

    Returns one row per model name found in at least 0.1% of the rows kept by cleaning, across all snapshots.
    """
    return estimates.find_frequent_values(
        kept_rows(load_table(spark, data_dir, "spec_snapshots")), "model", 0.001
    )


def brand_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rows for manual review, stratified by brand so that small brands are represented.

    Takes 1% of each brand's rows kept by cleaning, and at least five where available. The sample is deterministic.
    """
    return estimates.sample_for_review(
        kept_rows(load_table(spark, data_dir, "vehicle_specs"))
    )
