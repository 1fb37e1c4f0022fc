"""Tests for raw file ingestion, using Python's CSV reader as the reference."""

import io
import random
from copy import copy

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.by_hand import (
    CORE_MEASURES,
    DRIVETRAINS,
    SIZE_COLUMNS,
    CsvFile,
    read_csv_files,
    fill_blank_name,
    is_kept,
    is_valid,
    litres,
)
from tests.odd_data import make_edge_case_files
from tests.support import (
    assert_rows_equal,
    read_rows,
    settings,
    get_supplied_data_dir,
    tuples,
)
from wattshed.ingest import queries
from wattshed.ingest.inspection import malformed_records
from wattshed.plans.queries import consolidate_csv_folder, salvage_broken_csv_files
from wattshed.schema import CLEANED_COLUMNS, SPEC_SCHEMA
from wattshed.sources import filesystem
from wattshed.sources.csv_blocks import read_entry_blocks, read_large_file_blocks
from wattshed.sources.csv_records import (
    check_files,
    parse_data_records,
    deduplicate_column_names,
)


@pytest.fixture(params=["supplied", "odd", "empty"])
def files(request, data_folders):
    """Return a data directory. Supplied data uses sf0.01, as the smallest scale has too few kinds of malformed files."""
    return (
        get_supplied_data_dir("sf0.01")
        if request.param == "supplied"
        else data_folders[request.param]
    )


def _find_malformed_records(files):
    for file in files:
        column_count = len(file.header) if file.header else None
        if not file.records:
            yield file.name, 0, "no_header", None, None
        for record_no, record in enumerate(file.records):
            if record is None:
                yield file.name, record_no, "open_quote", None, column_count
            elif len(record) != column_count:
                yield file.name, record_no, (
                    "long" if len(record) > column_count else "short"
                ), len(record), column_count


def test_typed_records(spark, files):
    expected = [
        (file.name, record_no, *row.values())
        for file in read_csv_files(files)
        if file.is_sound
        for record_no, row in enumerate(file.specifications(), 1)
    ]
    assert_rows_equal(queries.read_csv_records(spark, files), expected)


def test_inferred_schemas(spark, files):
    expected = [
        (
            file.name,
            index + 1,
            name,
            dtype,
            len(file.padded()),
            sum(row[index] is None for row in file.padded()),
        )
        for file in read_csv_files(files)
        if file.is_sound
        for index, (name, dtype) in enumerate(zip(file.header, file.types()))
    ]
    assert_rows_equal(queries.infer_csv_schemas(spark, files), expected)


def test_malformed_records(spark, files):
    assert_rows_equal(
        queries.malformed_csv_records(spark, files),
        _find_malformed_records(read_csv_files(files)),
    )


def test_header_drift(spark, files):
    expected, schema_columns = [], SPEC_SCHEMA.names
    for file in read_csv_files(files):
        names = [name.lower() for name in file.header or schema_columns]
        if names != schema_columns:
            matched = [name for name in dict.fromkeys(names) if name in schema_columns]
            missing = sorted(set(schema_columns) - set(names))
            extra = sorted(set(names) - set(schema_columns))
            expected.append(
                (
                    file.name,
                    ",".join(missing),
                    ",".join(extra),
                    matched != sorted(matched, key=schema_columns.index),
                )
            )
    assert_rows_equal(queries.csv_header_drift(spark, files), expected)


def test_quality_gate_result_per_file(spark, files):
    def parse_float(text):
        try:
            return float(text)
        except (TypeError, ValueError):
            return None

    def validate_file(file):
        if not file.is_sound:
            return None, None, False, ""
        names = [name.lower() for name in file.header]
        if missing := [
            name for name in SPEC_SCHEMA.names if name not in (*names, "battery_type")
        ]:
            return len(file.padded()), None, False, ",".join(missing)
        rows = [
            {name: row[names.index(name)] for name in (*CORE_MEASURES, "drivetrain")}
            for row in file.padded()
        ]
        cleaned_rows = list(
            filter(
                is_kept,
                [
                    row | {name: parse_float(row[name]) for name in CORE_MEASURES}
                    for row in rows
                ],
            )
        )
        failed_columns = [
            name
            for name in CORE_MEASURES
            if not all(is_valid(row, name) for row in cleaned_rows)
        ]
        if any(row["drivetrain"] not in (None, *DRIVETRAINS) for row in cleaned_rows):
            failed_columns.append("drivetrain")
        return (
            len(rows),
            len(cleaned_rows),
            not failed_columns,
            ",".join(failed_columns),
        )

    expected = [(file.name, *validate_file(file)) for file in read_csv_files(files)]
    assert_rows_equal(queries.gate_raw_files(spark, files).drop("reason"), expected)


def test_salvage_returns_every_record_from_malformed_files(spark, files):
    expected = []
    for file in (file for file in read_csv_files(files) if not file.is_sound):
        for record_no, record in enumerate(file.records):
            if record is None or len(record) > len(file.header):
                expected.append(
                    (
                        file.name,
                        record_no,
                        "long" if record else "open_quote",
                        *[None] * 12,
                    )
                )
            elif record_no:
                single_record_file = copy(file)
                single_record_file.records = [file.header, record]
                expected.append(
                    (
                        file.name,
                        record_no,
                        "recovered",
                        *single_record_file.specifications()[0].values(),
                    )
                )
    assert_rows_equal(
        salvage_broken_csv_files(spark, files).drop("record_text"), expected
    )


def test_inventory_by_suffix(spark, files):
    def summarise_rows(header, rows):
        names = [name.lower() for name in header]
        brands = (
            {row[names.index("brand")] for row in rows} if "brand" in names else set()
        )
        return "read", len(rows), len(brands - {None, ""})

    def summarise_file(name, content):
        if name.endswith(".csv"):
            file = CsvFile(name, content)
            return "csv", *(
                summarise_rows(file.header, file.padded())
                if file.is_sound
                else ("failed", None, None)
            )
        if not name.endswith(".parquet"):
            return None, "unsupported", None, None
        try:
            table = pq.ParquetFile(io.BytesIO(content)).read()
        except pa.ArrowInvalid:
            return "parquet", "failed", None, None
        return "parquet", *summarise_rows(table.column_names, tuples(table))

    top_level_files = [
        row for row in read_rows(files, "raw_files") if "/" not in row["file_name"]
    ]
    expected = [
        (row["file_name"], *summarise_file(row["file_name"], row["content"]))
        for row in top_level_files
    ]
    assert_rows_equal(queries.read_folder_by_suffix(spark, files), expected)


def test_consolidation_cleans_rows_and_deduplicates_files(spark, files):
    unique_files = {
        file.content: file for file in reversed(read_csv_files(files)) if file.is_sound
    }
    expected = []
    for file in unique_files.values():
        for record_no, row in enumerate(file.specifications(), 1):
            row.update(
                {
                    column[:-1]: None if row[column] is None else row[column] / 1000
                    for column in SIZE_COLUMNS
                }
            )
            row.update(
                brand=fill_blank_name(row["brand"]), model=fill_blank_name(row["model"])
            )
            row.update(
                cargo_volume_l=litres(row["cargo_volume_l"]),
                towing_capacity_kg=row["towing_capacity_kg"] or 0,
            )
            if is_kept(row):
                expected.append(
                    (file.name, record_no, *[row[name] for name in CLEANED_COLUMNS])
                )
    assert_rows_equal(consolidate_csv_folder(spark, files), expected)


@pytest.mark.parametrize("in_ranges", [False, True])
def test_whole_file_and_byte_range_reads_return_same_records(
    spark, tmp_path, in_ranges
):
    contents = make_edge_case_files(random.Random(1)).items()
    files = [
        CsvFile(name, data)
        for name, data in contents
        if name.endswith(".csv") and "/" not in name and len(data) < 999
    ]
    for file in files:
        (tmp_path / file.name).write_bytes(file.content)
    entries = filesystem.list_folder(spark, str(tmp_path))

    if in_ranges:
        with settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": "13",
                "spark.sql.files.maxPartitionNum": "8",
            },
        ):
            blocks = read_large_file_blocks(spark, entries, records_per_block=2)
    else:
        blocks = read_entry_blocks(spark, entries)

    assert_rows_equal(malformed_records(blocks), _find_malformed_records(files))
    records = parse_data_records(check_files(blocks).sound_blocks()).select(
        "file_name", "record_no", "fields"
    )
    valid_files = [file for file in files if file.is_sound]
    assert_rows_equal(
        records,
        [
            (file.name, *record)
            for file in valid_files
            for record in enumerate(file.records[1:], 1)
        ],
    )


def test_multi_megabyte_field_is_not_truncated(spark, tmp_path):
    text = 'a "quoted" word,\n' * 200_000
    (tmp_path / "long.csv").write_text('notes,n\n"' + text.replace('"', '""') + '",1\n')
    scan = check_files(
        read_entry_blocks(spark, filesystem.list_folder(spark, str(tmp_path)))
    )
    assert parse_data_records(scan.sound_blocks()).first().fields == [text, "1"]


def test_header_fields_become_unique_column_names():
    assert deduplicate_column_names(["a", "A", "", "a_1", "Table"]) == [
        "a",
        "A_1",
        "_c2",
        "a_1_1",
        "Table",
    ]
