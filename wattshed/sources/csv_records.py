"""Validate files, parse records and infer column types from blocks of CSV text."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_xor,
    col,
    count,
    count_if,
    get,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wattshed.functions import csv
from wattshed.functions.logic import with_pushdown_barrier
from wattshed.functions.numbers import parse_as, rank_to_type_name, infer_type_rank
from wattshed.operators.joins import skew_aware_join
from wattshed.sources.csv_blocks import validate_blocks
from wattshed.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvScan:
    """Validation results and blocks for a set of CSV files.

    ``files`` has one row per file: ``file_name``, ``modified_at``, ``encoding``, ``header``, ``digest`` (a content
    hash), ``row_count`` and ``fault``, which is null, 'unreadable', 'no_header', 'open_quote' or 'long'.
    """

    files: DataFrame
    blocks: DataFrame

    def sound_blocks(self) -> DataFrame:
        """Return the blocks of files that passed validation."""
        invalid_files_df = self.files.filter(col("fault").isNotNull()).select(
            "file_name"
        )
        return skew_aware_join(
            self.blocks, invalid_files_df, ["file_name"], "left_anti"
        )

    def log_faults(self) -> None:
        """Log a warning for each file that is skipped because it failed validation."""
        for file_name, fault in (
            self.files.select("file_name", "fault").dropna().toLocalIterator()
        ):
            log.warning("Skipping %s: %s", file_name, fault)


def check_files(blocks_df: DataFrame) -> CsvScan:
    """Validate each block within its partition, then aggregate the results per file."""
    validated_df = validate_blocks(blocks_df)
    digest_parts = [
        bit_xor(xxhash64(lit(seed), "digest", "first_record_no")) for seed in (1, 2)
    ]
    files_df = validated_df.groupBy(
        "file_name", "modified_at", "encoding", "header"
    ).agg(
        array(*digest_parts).alias("digest"),
        when(count("fault") == 0, F.sum("record_count") - 1).alias("row_count"),
        F.max("fault").alias("fault"),
    )
    return CsvScan(
        materialize(files_df, "files"),
        validated_df.select("file_name", "header", "first_record_no", "text"),
    )


def explode_records(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into ``record`` and ``record_no`` rows, including the header record (null for an empty file)."""
    records_df = blocks_df.select(
        "*",
        posexplode_outer(csv.split_records(col("text"))).alias("record_no", "record"),
    )
    records_df = records_df.withColumn(
        "record_no", col("first_record_no") + zeroifnull("record_no")
    )
    return records_df.drop("first_record_no", "text")


def parse_data_records(
    blocks_df: DataFrame, keep_empty_text: bool = False
) -> DataFrame:
    """Return one row per non-header record, with its parsed ``fields``."""
    records_df = explode_records(blocks_df).filter(col("record_no") > 0)
    return records_df.withColumn(
        "fields",
        with_pushdown_barrier(csv.split_fields(col("record"), keep_empty_text)),
    )


def field_at(index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or the index is out of bounds."""
    return nullif(get("fields", index), lit(""))


def parse_typed_records(
    blocks_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse records into the schema's columns, along with their source file name and record number.

    Each column uses the first case-insensitive header match. Missing columns and unparsable numbers are null.
    """
    header_names = transform(
        "header", lambda name: translate(name, ascii_uppercase, ascii_lowercase)
    )
    positions = transform(
        lit([name.lower() for name in schema.names]),
        lambda name: array_position(header_names, name),
    )
    records_df = parse_data_records(
        blocks_df.withColumn("places", positions.cast("array<int>"))
    )
    typed_cols = [
        parse_as(field_at(col("places")[index] - 1), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return records_df.select("file_name", "record_no", *typed_cols, *keep)


def infer_column_types(blocks_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file, and count its rows and nulls."""
    is_data = col("record_no") > 0
    records_df = explode_records(blocks_df).withColumn(
        "fields", when(is_data, csv.split_fields(col("record")))
    )
    cells_df = records_df.select(
        "file_name",
        "record_no",
        "fields",
        posexplode("header").alias("index", "column_name"),
    )
    value = field_at(col("index"))
    return cells_df.groupBy(
        "file_name", (col("index") + 1).alias("position"), "column_name"
    ).agg(
        rank_to_type_name(F.max(infer_type_rank(value))).alias("data_type"),
        count_if(is_data).alias("row_count"),
        count_if(is_data & value.isNull()).alias("null_count"),
    )


def deduplicate_column_names(header: Iterable[str]) -> list[str]:
    """Return unique column names: empty header fields become ``_c<position>`` and duplicates get a numeric suffix."""
    seen, names = set(), []
    for position, field in enumerate(header):
        name = base_name = field or f"_c{position}"
        suffix = 0
        while name.lower() in seen:
            suffix += 1
            name = f"{base_name}_{suffix}"
        seen.add(name.lower())
        names.append(name)
    return names
