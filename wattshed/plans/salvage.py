"""Salvage: recover valid records from the CSV files that the extract job skips, and quarantine malformed records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, when

from wattshed.functions import csv
from wattshed.operators.joins import skew_aware_join
from wattshed.schema import SPEC_SCHEMA
from wattshed.sources.csv_blocks import UNREADABLE, WHOLE_FILE_BYTES, read_folder_blocks
from wattshed.sources.csv_records import (
    check_files,
    explode_records,
    parse_typed_records,
)
from wattshed.sources.scratch import materialize
from wattshed.sources.sinks import overwrite_table
from wattshed.sources.zones import Zones

log = logging.getLogger(__name__)


def salvage(blocks: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``recovered.parquet`` and ``broken.parquet`` in ``output_dir`` and return the union of both.

    A record from a malformed file is 'recovered' (typed but not cleaned) unless it has too many fields ('long') or
    an unclosed quote ('open_quote'). Those records keep their ``record_text`` so the sender can fix them.
    """
    scan = check_files(blocks)
    for row in (
        scan.files.filter(col("fault") == UNREADABLE)
        .select("file_name")
        .toLocalIterator()
    ):
        log.warning("Skipping %s: %s", row.file_name, UNREADABLE)
    malformed_files = scan.files.filter(col("fault").isin("long", "open_quote")).select(
        "file_name"
    )
    blocks = materialize(
        skew_aware_join(scan.blocks, malformed_files, ["file_name"], "left_semi"),
        "broken",
    )

    record = col("record")
    outcome = (
        when(~csv.is_closed(record), "open_quote")
        .when(array_size(csv.split_fields(record)) > array_size("header"), "long")
        .otherwise("recovered")
    )
    typed_records = parse_typed_records(blocks, SPEC_SCHEMA, keep=["record", "header"])
    recovered = overwrite_table(
        typed_records.filter(outcome == "recovered").drop("record", "header"),
        output_dir,
        "recovered",
    )
    malformed = explode_records(blocks).filter(outcome != "recovered")
    malformed = malformed.select(
        "file_name", "record_no", outcome.alias("outcome"), record.alias("record_text")
    )
    recovered = recovered.withColumn("outcome", lit("recovered"))
    return overwrite_table(malformed, output_dir, "broken").unionByName(
        recovered, allowMissingColumns=True
    )


def run_salvage(
    spark: SparkSession, zones: Zones, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Recover records from the malformed CSV files in the raw directory without modifying the source files."""
    return salvage(
        read_folder_blocks(spark, zones.raw, whole_file_bytes, keep_unclosed=True),
        zones.salvaged,
    )
