"""Queries on ``raw_files``, a table with one row per file in the raw folder."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.ingest.inspection import (
    validate_files,
    build_folder_inventory,
    detect_header_drift,
    malformed_records,
)
from wattshed.schema import SPEC_SCHEMA
from wattshed.sources.csv_blocks import split_files_into_blocks, decode_files
from wattshed.sources.csv_records import (
    check_files,
    infer_column_types,
    parse_typed_records,
)
from wattshed.sources.tables import load_table


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV files into a single typed table with row-level lineage.

    One row per record, keyed by ``file_name`` and ``record_no``. Columns may appear in any order. Missing columns
    and unparseable numbers are null; malformed files are logged and skipped.
    """
    scan = check_files(
        split_files_into_blocks(load_table(spark, data_dir, "raw_files"))
    )
    scan.log_faults()
    return parse_typed_records(scan.sound_blocks(), SPEC_SCHEMA)


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types to reveal problems such as 'NA' in a numeric column.

    One row per well-formed file and header field. The type is the narrowest of int, bigint, double and string that
    fits every value.
    """
    return infer_column_types(
        check_files(
            split_files_into_blocks(load_table(spark, data_dir, "raw_files"))
        ).sound_blocks()
    )


def read_folder_by_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inventory of a mixed-format folder before loading it.

    One row per top-level file, with status 'read', 'failed' or 'unsupported'. Only the lower-case suffixes '.csv' and
    '.parquet' are supported, and only successfully read files have row and brand counts.
    """
    return build_folder_inventory(load_table(spark, data_dir, "raw_files"))


def malformed_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed CSV records for senders to fix.

    One row per 'long', 'short' or 'open_quote' record, numbered with the header as 0, and a 'no_header' row for each
    file with no records.
    """
    return malformed_records(
        split_files_into_blocks(load_table(spark, data_dir, "raw_files"))
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in CSV headers.

    One row per file whose lower-cased header differs from the declared schema, with its missing columns, its extra
    columns and whether the remaining columns are reordered.
    """
    return detect_header_drift(decode_files(load_table(spark, data_dir, "raw_files")))


def gate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace invalid values to their source files before they cause a whole snapshot to be rejected.

    One row per CSV file, with its row count after cleaning and whether it passes the transform job's quality gate.
    On failure, ``reason`` is the file-level error, 'missing_columns' or 'rules', and ``failing_columns`` lists the
    affected columns.
    """
    return validate_files(
        check_files(split_files_into_blocks(load_table(spark, data_dir, "raw_files")))
    )
