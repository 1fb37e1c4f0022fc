"""Data quality reports that tell senders what to fix in their files."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    isnull,
    lit,
    lower,
    posexplode_outer,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from wattshed.cleaning.vehicles import standardise
from wattshed.functions import csv
from wattshed.functions.logic import with_pushdown_barrier
from wattshed.functions.specs import passes_cleaning
from wattshed.quality.rules import GATE_RULES, Rule
from wattshed.quality.validation import validate
from wattshed.schema import REQUIRED_COLUMNS, SPEC_SCHEMA
from wattshed.sources.csv_blocks import (
    UNREADABLE,
    split_files_into_blocks,
    is_top_level_file,
)
from wattshed.sources.csv_records import (
    CsvScan,
    check_files,
    explode_records,
    parse_typed_records,
)


def malformed_records(blocks: DataFrame) -> DataFrame:
    """Return records with the wrong field count or an unclosed quote, plus unreadable or headerless files."""
    records = explode_records(blocks)
    record = col("record")
    field_count = col("field_count")
    header_count = col("header_count")
    with_counts = records.select(
        "file_name",
        "record_no",
        "record",
        "encoding",
        with_pushdown_barrier(
            when(csv.is_closed(record), array_size(csv.split_fields(record)))
        ).alias("field_count"),
        array_size("header").alias("header_count"),
    )
    problem = (
        when(isnull("encoding"), UNREADABLE)
        .when(record.isNull(), "no_header")
        .when(field_count.isNull(), "open_quote")
        .when(field_count > header_count, "long")
        .when(field_count < header_count, "short")
    )
    malformed = with_counts.withColumn("problem", problem).dropna(subset="problem")
    return malformed.select(
        "file_name", "record_no", "problem", field_count, header_count
    )


def detect_header_drift(
    files: DataFrame, expected: Sequence[str] = tuple(SPEC_SCHEMA.names)
) -> DataFrame:
    """Report missing, extra and reordered columns for files whose lower-cased ``header`` differs from ``expected``."""
    expected_names = lit(list(expected))
    actual_names = col("names")
    lowercase_header = transform("header", lambda name: lower(name))

    def format_names(columns: Column) -> Column:
        return array_join(sort_array(columns), ",")

    return (
        files.select(
            "file_name", with_pushdown_barrier(lowercase_header).alias("names")
        )
        .filter(actual_names != expected_names)
        .select(
            "file_name",
            format_names(array_except(expected_names, actual_names)).alias(
                "missing_columns"
            ),
            format_names(array_except(actual_names, expected_names)).alias(
                "extra_columns"
            ),
            (
                array_intersect(actual_names, expected_names)
                != array_intersect(expected_names, actual_names)
            ).alias("reordered"),
        )
    )


def validate_files(scan: CsvScan, rules: Sequence[Rule] = GATE_RULES) -> DataFrame:
    """Run the transform job's quality checks on each file as if it were the daily snapshot."""
    # Read every column as a string: cleaning parses numbers as leniently as the snapshot reader does.
    string_schema = StructType(
        [StructField(name, StringType()) for name in SPEC_SCHEMA.names]
    )
    records = standardise(parse_typed_records(scan.sound_blocks(), string_schema))
    reports = validate(records, rules, by=["file_name"], where=passes_cleaning())

    missing_columns = array_except(
        lit(list(REQUIRED_COLUMNS)), transform("header", lambda name: lower(name))
    )
    invalid_columns = F.filter("results", lambda result: ~result["success"])[
        "column_name"
    ]
    reason = coalesce(
        "fault",
        when(size(missing_columns) > 0, "missing_columns").when(
            ~col("success"), "rules"
        ),
    )
    rules_apply = coalesce(reason == "rules", lit(True))
    failing_columns = when(reason == "missing_columns", missing_columns).otherwise(
        invalid_columns
    )
    return scan.files.join(reports, "file_name", "left").select(
        "file_name",
        col("row_count").alias("raw_rows"),
        when(rules_apply, zeroifnull("checked_rows")).alias("kept_rows"),
        reason.isNull().alias("passed"),
        concat_ws(",", failing_columns).alias("failing_columns"),
        reason.alias("reason"),
    )


def _get_distinct_strings(column: pa.Array) -> list[str]:
    values = column if pa.types.is_nested(column.type) else column.unique()
    return list(
        {str(value) for value in values.to_pylist() if value not in (None, "", b"")}
    )


def _summarise_parquet_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read Parquet files from bytes and yield each batch's row count and brands, or a null count on error."""
    schema = pa.schema(
        {
            "file_name": pa.string(),
            "row_count": pa.int64(),
            "brands": pa.list_(pa.string()),
        }
    )
    for batch in batches:
        for file_name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            try:
                parquet_file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                columns = [column.lower() for column in parquet_file.schema_arrow.names]
                yield pa.record_batch([[file_name], [0], [[]]], schema=schema)
                for file_batch in parquet_file.iter_batches():
                    brands = (
                        _get_distinct_strings(file_batch.column(columns.index("brand")))
                        if "brand" in columns
                        else []
                    )
                    yield pa.record_batch(
                        [[file_name], [len(file_batch)], [brands]], schema=schema
                    )
            except (pa.ArrowException, OSError, ValueError):
                yield pa.record_batch([[file_name], [None], [[]]], schema=schema)


def build_folder_inventory(files: DataFrame) -> DataFrame:
    """Read each top-level file as CSV or Parquet based on its suffix, and count its rows and brands if readable."""
    scan = check_files(split_files_into_blocks(files))
    csv_brands = parse_typed_records(scan.sound_blocks(), SPEC_SCHEMA[:1]).select(
        "file_name", "brand"
    )
    csv_stats = scan.files.select(
        "file_name", "row_count", col("fault").isNotNull().alias("failed")
    )

    parquet_df = files.filter(is_top_level_file(".parquet")).select(
        "file_name", "content"
    )
    parquet_df = parquet_df.mapInArrow(
        _summarise_parquet_files,
        "file_name string, row_count long, brands array<string>",
    )
    parquet_df = parquet_df.select(
        "*", posexplode_outer("brands").alias("place", "brand")
    ).select(
        "file_name",
        "brand",
        when(zeroifnull("place") == 0, col("row_count")).alias("row_count"),
        col("row_count").isNull().alias("failed"),
    )

    combined = files.filter(is_top_level_file()).select("file_name")
    for df in (csv_stats, csv_brands, parquet_df):
        combined = combined.unionByName(df, allowMissingColumns=True)
    file_format = when(is_top_level_file(".csv"), "csv").when(
        is_top_level_file(".parquet"), "parquet"
    )
    failed = bool_or("failed")
    return combined.groupBy("file_name", file_format.alias("format")).agg(
        when(failed, "failed")
        .when(~failed, "read")
        .otherwise("unsupported")
        .alias("status"),
        when(~failed, F.sum("row_count")).alias("row_count"),
        when(~failed, count_distinct("brand")).alias("brand_count"),
    )
