"""Consolidate: clean the records from a directory of CSV files and combine them into a single table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from wattshed.cleaning.vehicles import clean
from wattshed.operators.joins import skew_aware_join
from wattshed.schema import SPEC_SCHEMA
from wattshed.sources.csv_records import CsvScan, check_files, parse_typed_records
from wattshed.sources.scratch import materialize
from wattshed.sources.sinks import overwrite_table


def _reject_duplicate_files(scan: CsvScan) -> CsvScan:
    """Flag files with identical content as duplicates, except for the first by file name."""
    digest_counts = scan.files.groupBy("digest").agg(
        F.min("file_name").alias("original"), count("*").alias("copies")
    )
    files = skew_aware_join(
        scan.files, digest_counts.filter(col("copies") > 1), ["digest"], "left"
    )
    duplicate_error = when(
        col("original") != col("file_name"), concat(lit("resent copy of "), "original")
    )
    files = files.withColumn("fault", coalesce("fault", duplicate_error)).select(
        *scan.files.columns
    )
    return CsvScan(materialize(files, "files"), scan.blocks)


def consolidate(blocks: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``consolidated.parquet`` in ``output_dir`` with the cleaned records of all CSV files, and return it.

    Malformed and duplicate files are logged and skipped.
    """
    scan = _reject_duplicate_files(check_files(blocks))
    scan.log_faults()
    return overwrite_table(
        clean(parse_typed_records(scan.sound_blocks(), SPEC_SCHEMA)),
        output_dir,
        "consolidated",
    )
