"""Test that on-disk raw ingestion is consistent across file sizes and names, using synthetic files (some corrupt)."""

import random
from pathlib import Path

import pytest

from tests.by_hand import CsvFile
from tests.folders import HEADER, write_raw_snapshot, table
from tests.odd_data import make_edge_case_files
from tests.support import assert_rows_equal, settings, tuples
from wattshed.ingest.inspection import validate_files
from wattshed.plans.consolidate import consolidate
from wattshed.plans.daily import DailyRun
from wattshed.plans.extract import run_extract
from wattshed.plans.salvage import run_salvage
from wattshed.plans.transform import run_backfill, run_transform
from wattshed.sources import datasets, filesystem
from wattshed.sources.csv_blocks import WHOLE_FILE_BYTES, read_folder_blocks
from wattshed.sources.csv_records import check_files
from wattshed.sources.raw_files import load_entries

parametrize_file_size = pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 0], ids=["small", "large"]
)
CORE_HEADER = "brand,top_speed_kmh,battery_capacity_kwh,range_km"
BRANDS = {
    "_a": "Under",
    ".b": "Dot",
    "at 10:00%41": "Colon",
    "gap_1": "Gap",
    "gap_2": "Gap",
    "gap_3": "Gap",
}


@pytest.fixture
def awkward(spark, zones):
    """Write edge-case raw files. gap_1 and gap_2 differ only in blank line position; gap_3 is identical to gap_2."""
    for name, brand in BRANDS.items():
        prefix, suffix = ("\n", "") if name == "gap_1" else ("", "\n")
        Path(zones.raw, f"{name}.csv").write_text(
            f"{CORE_HEADER}\n{prefix}{brand},180,60,400\n{suffix}"
        )
    Path(zones.raw, "own.csv").write_text(f"{CORE_HEADER},Table\nOwn,180,60,400,oak\n")
    # Modify the file without updating its checksum to make it unreadable.
    filesystem.write_text(spark, f"{zones.raw}/rotten.csv", f"{CORE_HEADER}\nA,1,1,1\n")
    Path(zones.raw, "rotten.csv").write_text(f"{CORE_HEADER}\nB,1,1,1\n")
    return zones


@parametrize_file_size
def test_every_file_is_extracted_or_reported(spark, awkward, whole_file_bytes):
    summary = run_extract(spark, awkward, whole_file_bytes)
    expected = [(name, "landed", "utf-8", 1, 4) for name in BRANDS]
    assert_rows_equal(
        summary,
        [
            *expected,
            ("own", "landed", "utf-8", 1, 5),
            ("rotten", "failed", None, None, None),
        ],
    )
    for zone in (awkward.landed, f"{awkward.lake}/raw"):
        assert [
            table(spark, zone, f"raw_{name}").first().brand for name in BRANDS
        ] == list(BRANDS.values())
        assert table(spark, zone, "raw_own").first().Table == "oak"


@parametrize_file_size
def test_only_byte_identical_files_are_deduplicated(spark, awkward, whole_file_bytes):
    records = consolidate(
        read_folder_blocks(spark, awkward.raw, whole_file_bytes), awkward.root
    )
    expected = [
        (f"{name}.csv", brand)
        for name, brand in {**BRANDS, "own": "Own"}.items()
        if name != "gap_3"
    ]
    assert_rows_equal(records.select("file_name", "brand"), expected)


def test_salvage_preserves_malformed_record_text_for_small_and_large_files(
    spark, awkward
):
    contents = {
        "_cut.csv": b'\xef\xbb\xbfbrand,range_km\r\nA,7\r\n"x", 1,2\r\n\r\nB\n"open\r\n\r\nend\r\n',
        "cut:2.csv": b'brand\nC\xe9\n"open\n\nend',
        "header.csv": b'\n"brand\nD\n',
    }
    fuzz_files = {
        name: data
        for name, data in make_edge_case_files(random.Random(2)).items()
        if name.startswith("noise 1")
    }
    for name, content in (contents | fuzz_files).items():
        Path(awkward.raw, name).write_bytes(content)
    whole_file_rows = tuples(run_salvage(spark, awkward))
    assert sorted(row[:5] for row in whole_file_rows if row[0] in contents) == [
        ("_cut.csv", 1, "recovered", None, "A"),
        ("_cut.csv", 2, "long", '"x", 1,2', None),
        ("_cut.csv", 3, "recovered", None, "B"),
        ("_cut.csv", 4, "open_quote", '"open\r\n\r\nend\r\n', None),
        ("cut:2.csv", 1, "recovered", None, "Cé"),
        ("cut:2.csv", 2, "open_quote", '"open\n\nend', None),
        ("header.csv", 0, "open_quote", '"brand\nD\n', None),
    ]
    malformed_files = [
        file
        for file in map(CsvFile, fuzz_files, fuzz_files.values())
        if not file.is_sound
    ]
    assert len(whole_file_rows) == 7 + sum(
        len(file.records) - bool(file.header) for file in malformed_files
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "13",
            "spark.sql.files.maxPartitionNum": "8",
        },
    ):
        assert_rows_equal(
            run_salvage(spark, awkward, whole_file_bytes=0), whole_file_rows
        )


def test_backfill_preserves_column_named_table(spark, zones):
    write_raw_snapshot(zones, "a.csv", "Alpha,One,180")
    path = Path(zones.raw, "a.csv")
    path.write_text(path.read_text().replace("seats", "table"))
    assert run_backfill(spark, zones).first().written_rows == 1
    assert table(spark, zones.processed, "processed_a").first().table == 5


def test_file_validation_matches_transform_job_outcomes(spark, zones):
    speeds = {
        "a": "180",
        "b": "600.5",
        "c": " 600",
        "d": "NA",
        "e": "NaN",
        "f": "180,1",
        "g": "180",
    }
    outcomes = []
    for name, speed in speeds.items():
        write_raw_snapshot(zones, f"{name}.csv", f"Alpha,One,{speed}")
        if name == "g":
            Path(zones.raw, "g.csv").write_text(HEADER.replace("range_km", "range_mi"))
        try:
            outcomes.append(bool(run_transform(spark, zones)))
        except ValueError:
            outcomes.append(False)
    validation_results = (
        validate_files(check_files(read_folder_blocks(spark, zones.raw)))
        .orderBy("file_name")
        .collect()
    )
    assert [row.passed for row in validation_results] == outcomes
    assert [row.reason for row in validation_results] == [
        None,
        "rules",
        "rules",
        None,
        "rules",
        "long",
        "missing_columns",
    ]


def test_daily_run_parses_large_snapshot_once(spark, zones, monkeypatch):
    Path(zones.raw, "a.csv").mkdir()
    write_raw_snapshot(zones, "a.csv/part.csv", "Alpha,One,180")
    formats = []

    def load_entries_spy(session, entries, file_format, **options):
        formats.append(file_format)
        return load_entries(session, entries, file_format, **options)

    monkeypatch.setattr(datasets, "load_entries", load_entries_spy)
    assert (
        DailyRun(spark, zones, stages=("extract", "transform"), retries=0).run().count()
        == 2
    )
    assert formats == ["text", "csv"]


def test_list_folder_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    for i in range(300):
        (tmp_path / f"{i}.csv").write_text("x" * i)
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def send_command_spy(command, *args, **kwargs):
        calls.append(command)
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", send_command_spy)
    entries = filesystem.list_folder(spark, str(tmp_path))
    assert sorted(entry.size for entry in entries) == list(range(300))
    assert sum(command.startswith("c\n") for command in calls) < 30
