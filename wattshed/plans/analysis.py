"""Analysis: generate CSV reports for analysts from the star schema."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from wattshed.plans.model import run_model
from wattshed.plans.transform import run_transform
from wattshed.reports.rankings import RANKINGS, Ranking, battery_range_correlation
from wattshed.schema import CORE_MEASURES, VEHICLE_KEY
from wattshed.session import run_concurrently
from wattshed.sources.tables import create_local_df
from wattshed.sources.zones import Zones
from wattshed.star.tables import StarSchema, read_star

log = logging.getLogger(__name__)

REPORTS_SCHEMA = "report string, position int, brand string, model string, value double"


def _to_report_rows(ranking: Ranking, report: DataFrame) -> DataFrame:
    """Add row numbers to a top-ten report and project it to the common report schema."""
    return report.select(
        lit(ranking.name).alias("report"),
        row_number().over(Window.orderBy(*ranking.order())).alias("position"),
        *[
            name if name in ranking.names else lit(None).cast("string").alias(name)
            for name in VEHICLE_KEY
        ],
        col(ranking.value).cast("double").alias("value"),
    )


def analyse(star: StarSchema, output_dir: str) -> DataFrame:
    """Register the star schema as SQL views, overwrite the CSV reports, and return the rows of all four reports."""
    spark = star.facts.sparkSession
    # Cache so the star schema is joined once rather than once per report.
    vehicles = star.register_views().select(*VEHICLE_KEY, *CORE_MEASURES).persist()
    try:
        correlation = battery_range_correlation(vehicles).first().correlation
        reports = run_concurrently(
            spark, lambda ranking: ranking.publish(vehicles, output_dir), RANKINGS
        )
    finally:
        vehicles.unpersist()
    log.info("Correlation of battery and range: %s", correlation)
    correlation_df = create_local_df(
        spark, [("corr_battery_range", 1, None, None, correlation)], REPORTS_SCHEMA
    )
    return reduce(
        DataFrame.union, [*map(_to_report_rows, RANKINGS, reports), correlation_df]
    )


def run_analysis(spark: SparkSession, zones: Zones) -> DataFrame:
    """Analyse the star schema written by the model job."""
    return analyse(read_star(spark, zones.modeled), zones.analysis)


def run_reports(spark: SparkSession, zones: Zones) -> DataFrame:
    """Clean, validate and model the latest raw snapshot, then generate the reports.

    A quality gate failure leaves the existing reports unchanged.
    """
    run_transform(spark, zones)
    return analyse(run_model(spark, zones), zones.analysis)
