"""Data quality queries on ``vehicle_specs`` and ``spec_snapshots``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from wattshed.cleaning.vehicles import clean, kept_rows
from wattshed.quality.profiling import profile_column_values, profile
from wattshed.quality.rules import GATE_RULES, VALUE_RULES
from wattshed.quality.screening import (
    find_consumption_outliers,
    suggest_unit_corrections,
)
from wattshed.quality.suggestions import (
    filter_accepted_snapshots,
    back_test,
    learn_rules,
)
from wattshed.quality.validation import read_report, validate, write_report
from wattshed.schema import DRIVETRAINS
from wattshed.sources.scratch import new_scratch_path
from wattshed.sources.tables import load_table
from wattshed.sources.zones import Zones


def validate_raw_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw export, since cleaning masks missing names and drops rows.

    Returns one row for each of the six value rules, with its violation count.
    """
    return validate(load_table(spark, data_dir, "vehicle_specs"), VALUE_RULES).select(
        inline("results")
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality gate's JSON report for the cleaned export and return its contents.

    Returns one row for each of the eight rules, with the overall suite result. Does not raise if the suite fails.
    """
    path = Zones(new_scratch_path(spark, "validation")).validation_report(
        "vehicle_specs"
    )
    report = validate(
        clean(load_table(spark, data_dir, "vehicle_specs")), GATE_RULES
    ).first()
    write_report(spark, report, GATE_RULES, path)
    return read_report(spark, path)


def observed_drivetrains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed drivetrain values to help diagnose drivetrain rule failures.

    Returns one row per snapshot and exact non-null value in the rows kept by cleaning, with a ``first_row_id`` to look up.
    """
    kept_df = kept_rows(load_table(spark, data_dir, "spec_snapshots"))
    return profile_column_values(kept_df, "snapshot_name", "drivetrain", DRIVETRAINS)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export's columns before and after cleaning.

    Returns one row per ``stage`` ('raw' or 'clean') and column. All counts are exact.
    """
    raw_df = load_table(spark, data_dir, "vehicle_specs")
    raw_profile_df = profile(raw_df).select(lit("raw").alias("stage"), "*")
    return raw_profile_df.union(profile(clean(raw_df)).select(lit("clean"), "*"))


def consumption_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose battery capacity and range are individually plausible but inconsistent with each other.

    Returns one row per plausible listing whose Wh/km is more than 1.5 interquartile ranges outside the exact quartiles
    for its drivetrain.
    """
    return find_consumption_outliers(load_table(spark, data_dir, "vehicle_specs"))


def propose_unit_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for values reported in the wrong unit.

    Returns one row per battery capacity that appears to be in watt-hours and per range that appears to be in miles.
    """
    return suggest_unit_corrections(load_table(spark, data_dir, "vehicle_specs"))


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn tighter rules than the manually defined ones from the snapshots that passed the quality gate.

    Returns one row per learned rule, with its tolerated violation rate and backtest results: how many snapshots it
    rejects, and how many of those passed the quality gate.
    """
    cleaned_df = clean(load_table(spark, data_dir, "spec_snapshots"))
    return back_test(cleaned_df, learn_rules(filter_accepted_snapshots(cleaned_df)))
