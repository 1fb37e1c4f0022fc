"""Run batch jobs on the tables in a data directory. Each job writes to a new directory in the shared scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattshed.plans.analysis import analyse
from wattshed.plans.consolidate import consolidate
from wattshed.plans.extract import SUMMARY_SCHEMA, NoCsvFileError, extract_files
from wattshed.plans.salvage import salvage
from wattshed.plans.transform import backfill, quarantine
from wattshed.quality.screening import ACCEPTED
from wattshed.sources.csv_blocks import split_files_into_blocks
from wattshed.sources.scratch import new_scratch_path
from wattshed.sources.tables import load_table, create_local_df
from wattshed.sources.zones import Zones
from wattshed.star.tables import STORED_TABLE_NAMES, read_star


def extract_raw_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job on ``raw_files`` to turn each source file into a queryable table.

    Return one row per top-level '.csv' file with its status ('landed' or 'failed'), encoding and table shape.
    """
    zones = Zones(
        new_scratch_path(spark, "zones"), lake=new_scratch_path(spark, "lake")
    )
    try:
        return extract_files(load_table(spark, data_dir, "raw_files"), zones)
    except NoCsvFileError:
        return create_local_df(spark, [], SUMMARY_SCHEMA)


def consolidate_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files in ``raw_files`` into one cleaned table and return it.

    Malformed files are skipped. Byte-identical files are deduplicated, keeping the first by name.
    """
    return consolidate(
        split_files_into_blocks(load_table(spark, data_dir, "raw_files")),
        new_scratch_path(spark, "zones"),
    )


def salvage_broken_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the parseable records from the files in ``raw_files`` that the extract job skips.

    Return one row per record in those files: 'recovered' with typed columns, or 'long' or 'open_quote' with raw text.
    """
    return salvage(
        split_files_into_blocks(load_table(spark, data_dir, "raw_files")),
        new_scratch_path(spark, "salvaged"),
    )


def backfill_gated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty processed zone from all of ``spec_snapshots``.

    Return one row per snapshot with its violation counts per rule, quality gate result and written row count.
    """
    return backfill(
        load_table(spark, data_dir, "spec_snapshots"),
        Zones(new_scratch_path(spark, "zones")),
    )


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``vehicle_specs``, which would fail the quality gate as a whole, into accepted and rejected tables.

    Return one row per input row: 'accepted', 'dropped' or 'quarantined', with the columns that failed validation.
    """
    raw = load_table(spark, data_dir, "vehicle_specs")
    accepted, rejected = quarantine(
        raw, "vehicle_specs", Zones(new_scratch_path(spark, "zones"))
    )
    accepted = accepted.select("row_id", lit(ACCEPTED).alias("outcome"))
    return rejected.select("row_id", "outcome", "reasons").unionByName(
        accepted, allowMissingColumns=True
    )


def analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job on the stored star schema.

    Return the rows of the three top-ten CSV reports plus one correlation row, identified by the ``report`` column.
    """
    return analyse(
        read_star(spark, data_dir, STORED_TABLE_NAMES),
        new_scratch_path(spark, "analysis"),
    )
