"""Transform stage: clean and validate raw snapshots, and write those that pass the quality gate to the processed zone."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat, lit, zeroifnull

from wattshed.cleaning.vehicles import clean, conform_schema, standardise
from wattshed.functions.specs import VIOLATION_COUNT_COLUMNS, passes_cleaning
from wattshed.functions.text import quoted
from wattshed.quality.rules import GATE_RULES, Rule
from wattshed.quality.screening import ACCEPTED, classify_rows
from wattshed.quality.validation import enforce_quality_gate, validate, write_report
from wattshed.schema import REQUIRED_COLUMNS, SNAPSHOT_COL, SPEC_SCHEMA
from wattshed.session import run_concurrently
from wattshed.sources.datasets import (
    CsvParser,
    Dataset,
    get_latest_dataset,
    list_datasets,
    read_dataset,
)
from wattshed.sources.sinks import (
    TABLE_COL,
    replace_table,
    replace_tables,
    count_rows_by_table,
)
from wattshed.sources.tables import create_local_df, read_parquet
from wattshed.sources.zones import PROCESSED_PREFIX, QUARANTINED_PREFIX, Zones

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def read_snapshot(
    spark: SparkSession, dataset: Dataset, parser: CsvParser | None = None
) -> DataFrame:
    """Read a raw dataset, raising ``ValueError`` if a column required for cleaning or validation is missing."""
    raw_df = read_dataset(spark, dataset, SPEC_SCHEMA, parser)
    missing_columns = set(REQUIRED_COLUMNS) - set(map(str.lower, raw_df.columns))
    if missing_columns:
        raise ValueError(
            f"{dataset.entry.path} lacks the columns {', '.join(sorted(missing_columns))}"
        )
    return raw_df


def transform_snapshot(
    raw_df: DataFrame, name: str, zones: Zones, rules: Sequence[Rule] = GATE_RULES
) -> str:
    """Clean one snapshot, write its validation report, overwrite its processed table and return the table name.

    Raises ``QualityGateError`` after writing the report if any rule fails, leaving the existing table unchanged.
    """
    cleaned_df = clean(raw_df)
    if log.isEnabledFor(logging.INFO):
        log.info("Schema of %s before cleaning:\n%s", name, raw_df.schema.treeString())
        log.info("Schema after cleaning:\n%s", cleaned_df.schema.treeString())
        log.info(
            "First cleaned rows:\n%s",
            "\n".join(map(str, cleaned_df.take(PREVIEW_ROWS))),
        )
    report = enforce_quality_gate(cleaned_df, rules, zones.validation_report(name))
    replace_table(
        cleaned_df, zones.processed, PROCESSED_PREFIX + name, report.checked_rows > 0
    )
    return PROCESSED_PREFIX + name


def run_transform(
    spark: SparkSession,
    zones: Zones,
    rules: Sequence[Rule] = GATE_RULES,
    parser: CsvParser | None = None,
) -> str:
    """Transform the latest dataset, by name, in the raw zone."""
    dataset = get_latest_dataset(spark, zones.raw)
    log.info("Transforming %s", dataset.entry.path)
    return transform_snapshot(
        read_snapshot(spark, dataset, parser), dataset.name, zones, rules
    )


def gate_snapshots(
    snapshots_df: DataFrame, zones: Zones, rules: Sequence[Rule] = GATE_RULES
) -> list[Row]:
    """Validate each snapshot, write those that pass and return all reports, using two scans in total."""
    spark = snapshots_df.sparkSession
    standardised_df = standardise(snapshots_df)
    reports = validate(
        standardised_df, rules, by=[SNAPSHOT_COL], where=passes_cleaning()
    ).collect()
    for report in reports:
        write_report(
            spark, report, rules, zones.validation_report(report[SNAPSHOT_COL])
        )
        if not report.success:
            log.warning(
                "Snapshot %s is refused; see %s",
                report[SNAPSHOT_COL],
                zones.validation_report(report[SNAPSHOT_COL]),
            )

    passed_reports = [report for report in reports if report.success]
    accepted_df = standardised_df.filter(
        passes_cleaning()
        & col(SNAPSHOT_COL).isin([report[SNAPSHOT_COL] for report in passed_reports])
    )
    row_counts = {
        PROCESSED_PREFIX + report[SNAPSHOT_COL]: report.checked_rows
        for report in passed_reports
    }
    columns = [col(quoted(name)) for name in accepted_df.columns]
    replace_tables(
        accepted_df,
        concat(lit(PROCESSED_PREFIX), SNAPSHOT_COL),
        columns,
        zones.processed,
        row_counts,
    )
    return reports


def backfill(snapshots_df: DataFrame, zones: Zones) -> DataFrame:
    """Run each snapshot through the quality gate and return its violation counts and current processed row count."""

    def to_summary_row(report: Row) -> tuple:
        violations = {
            result.column_name: result.unexpected_count for result in report.results
        }
        counts = (
            report.input_rows,
            report.checked_rows,
            *[violations[name] for name in VIOLATION_COUNT_COLUMNS],
        )
        return (
            PROCESSED_PREFIX + report[SNAPSHOT_COL],
            report[SNAPSHOT_COL],
            *counts,
            report.success,
        )

    spark = snapshots_df.sparkSession
    counts_ddl = ", ".join(
        f"{name} long"
        for name in ("raw_rows", "kept_rows", *VIOLATION_COUNT_COLUMNS.values())
    )
    summary_rows = map(to_summary_row, gate_snapshots(snapshots_df, zones))
    summary_df = create_local_df(
        spark,
        summary_rows,
        f"`{TABLE_COL}` string, {SNAPSHOT_COL} string, {counts_ddl}, passed boolean",
    )
    joined_df = summary_df.join(
        count_rows_by_table(spark, zones.processed), TABLE_COL, "left"
    )
    return joined_df.withColumn("written_rows", zeroifnull("row_count")).drop(
        TABLE_COL, "row_count"
    )


def run_backfill(spark: SparkSession, zones: Zones) -> DataFrame:
    """Backfill the processed zone from every readable dataset in the raw zone."""

    def try_read_snapshot(dataset: Dataset) -> DataFrame | None:
        try:
            return conform_schema(read_snapshot(spark, dataset)).withColumn(
                SNAPSHOT_COL, lit(dataset.name)
            )
        except ValueError as error:
            log.warning("Skipping %s: %s", dataset.entry.name, error)
            return None

    # Batch snapshots by schema so they share scans; a union across schemas would widen their columns or types.
    snapshots_by_schema = defaultdict(list)
    for snapshot_df in run_concurrently(
        spark, try_read_snapshot, list_datasets(spark, zones.raw)
    ):
        if snapshot_df is not None:
            snapshots_by_schema[tuple(snapshot_df.dtypes)].append(snapshot_df)
    if not snapshots_by_schema:
        raise FileNotFoundError(f"There is no readable dataset in {zones.raw}")
    return reduce(
        DataFrame.union,
        [
            backfill(reduce(DataFrame.union, group), zones)
            for group in snapshots_by_schema.values()
        ],
    )


def quarantine(
    raw_df: DataFrame, name: str, zones: Zones
) -> tuple[DataFrame, DataFrame]:
    """Write cleaned valid rows, quarantine raw rejected rows with their outcome and reasons, and return both tables."""
    classified_df = classify_rows(conform_schema(raw_df))
    is_accepted = col("outcome") == ACCEPTED
    quarantine_path = replace_table(
        classified_df.filter(~is_accepted), zones.quarantine, QUARANTINED_PREFIX + name
    )
    accepted_df = clean(classified_df.filter(is_accepted).drop("outcome", "reasons"))
    processed_path = replace_table(
        accepted_df, zones.processed, PROCESSED_PREFIX + name
    )
    return read_parquet(raw_df.sparkSession, processed_path), read_parquet(
        raw_df.sparkSession, quarantine_path
    )


def run_quarantine(spark: SparkSession, zones: Zones) -> DataFrame:
    """Process the valid rows of the latest raw dataset and count the rejected rows by outcome and reasons."""
    dataset = get_latest_dataset(spark, zones.raw)
    _, rejected_df = quarantine(read_snapshot(spark, dataset), dataset.name, zones)
    return rejected_df.groupBy("outcome", "reasons").count()
