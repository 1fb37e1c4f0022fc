"""End-to-end tests for every CLI command."""

import logging
import shutil
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tests.support import get_supplied_data_dir
from wattshed.cli import STREAMS, main
from wattshed.sources.scratch import get_checkpoint_dir


@pytest.fixture(autouse=True)
def leaves_no_scratch(spark):
    initial_paths = set(Path(get_checkpoint_dir(spark)).iterdir())
    yield
    logging.getLogger("wattshed").setLevel(logging.NOTSET)
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == initial_paths


@pytest.fixture
def root(tmp_path):
    """Create a data root whose only snapshot violates the data quality rules."""
    (tmp_path / "raw").mkdir()
    export = pq.read_table(
        Path(get_supplied_data_dir("sf0.001"), "vehicle_specs.parquet")
    )
    pyarrow.csv.write_csv(export, tmp_path / "raw" / "export.csv")
    return str(tmp_path)


def test_rejected_export_is_loaded_and_analysed_after_quarantine(root):
    assert (
        main(["daily", root, "--lake", f"{root}/lake"])
        == main(["transform", root])
        == main(["reports", root])
        == 3
    )
    for command in (
        ["quarantine"],
        ["model", "--grain", "vehicle"],
        ["load", "--lake", f"{root}/lake"],
        ["analyse"],
    ):
        assert main([*command, root]) == 0
    facts = pq.read_table(f"{root}/modeled/version_a/fact_vehicle_spec.parquet")
    assert len(pq.read_table(f"{root}/lake/processed")) == len(facts)
    assert len(list(Path(root, "analysis").glob("*.csv"))) == 3

    assert (
        main(["reconcile", root, "--lake", f"{root}/lake", "--output", f"{root}/check"])
        == 0
    )
    assert pq.read_table(f"{root}/check")["status"].to_pylist() == ["identical"]
    assert main(["merge", root, f"{root}/modeled", f"{root}/merged"]) == 0
    assert len(
        pq.read_table(f"{root}/merged/version_a/fact_vehicle_spec.parquet")
    ) == len(facts)
    assert (
        main(
            [
                "repair",
                f"{root}/merged",
                f"{root}/repaired",
                "--output",
                f"{root}/outcomes",
            ]
        )
        == 0
    )
    assert len(pq.read_table(f"{root}/outcomes")) == len(facts)


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("extract", 1),
        ("backfill", 1),
        ("salvage", 0),
        ("inspect malformed", 0),
        ("inspect headers", 1),
        ("inspect types", 14),
    ],
)
def test_results_can_be_written_as_tables(root, command, rows):
    subcommand, *extra_args = command.split()
    assert main([subcommand, root, *extra_args, "--output", f"{root}/out"]) == 0
    assert len(pq.read_table(f"{root}/out")) == rows


def test_results_are_printed(root, capsys):
    assert (
        main(
            [
                "history",
                f"{get_supplied_data_dir('sf0.001')}/spec_snapshots.parquet",
                f"{root}/history",
            ]
        )
        == 0
    )
    assert main(["consolidate", root]) == 0
    assert main(["query", "avg_speed_by_brand", get_supplied_data_dir("sf0.001")]) == 0
    stdout = capsys.readouterr().out
    assert "valid_from" in stdout and "export.csv" in stdout and "avg_speed" in stdout


def test_transform_validates_with_learned_rules(root):
    assert (
        main(
            [
                "learn-rules",
                f"{get_supplied_data_dir('sf0.001')}/spec_snapshots.parquet",
                f"{root}/rules.json",
            ]
        )
        == 0
    )
    main(["transform", root, "--rules", f"{root}/rules.json"])
    assert "wh_per_km" in Path(root, "validation", "report_export.json").read_text()


@pytest.mark.parametrize("job", STREAMS)
def test_stream_starts_with_empty_input_directory(tmp_path, job):
    (tmp_path / "in").mkdir()
    assert main(["stream", job, f"{tmp_path}/in", f"{tmp_path}/job"]) == 0


def test_stream_processes_available_data_and_stops(tmp_path):
    (tmp_path / "in").mkdir()
    shutil.copy(
        Path(get_supplied_data_dir("sf0.001"), "spec_updates.parquet"), tmp_path / "in"
    )
    assert main(["stream", "star", f"{tmp_path}/in", f"{tmp_path}/first"]) == 0
    seed_args = ["--seed-star", f"{tmp_path}/first", "--output", f"{tmp_path}/out"]
    assert (
        main(["stream", "star", f"{tmp_path}/in", f"{tmp_path}/second", *seed_args])
        == 0
    )
    assert set(pq.read_table(f"{tmp_path}/out")["is_new"].to_pylist()) == {False}
