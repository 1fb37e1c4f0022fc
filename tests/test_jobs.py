"""Batch job integration tests on the local filesystem. All files are synthetic, and some are deliberately corrupted."""

import json
import logging
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.by_hand import read_csv_files, parsed
from tests.folders import HEADER, write_raw_snapshot, table
from tests.support import (
    assert_rows_equal,
    export,
    settings,
    get_supplied_data_dir,
    tuples,
)
from wattshed.plans.analysis import run_analysis, run_reports
from wattshed.plans.daily import DailyRun
from wattshed.plans.extract import extract_files, run_extract
from wattshed.plans.load import reconcile, run_load
from wattshed.plans.model import run_merge, run_model
from wattshed.plans.transform import run_backfill, run_quarantine, run_transform
from wattshed.quality.validation import QualityGateError
from wattshed.sources.datasets import BrokenCsvError
from wattshed.sources.sinks import table_folder
from wattshed.sources.tables import load_table, read_parquet
from wattshed.sources.zones import LAKE_SETTING, Zones
from wattshed.star.build import VEHICLE_JOIN_KEY
from wattshed.star.tables import TABLE_NAMES, read_star


def read_files_recursively(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


class TestExtract:
    @pytest.mark.parametrize("source", ["supplied", "odd"])
    def test_each_file_lands_with_its_own_schema(
        self, spark, zones, data_folders, source
    ):
        data_dir = (
            get_supplied_data_dir("sf0.01")
            if source == "supplied"
            else data_folders[source]
        )
        summary = extract_files(load_table(spark, data_dir, "raw_files"), zones)
        expected = []
        for file in read_csv_files(data_dir):
            name = file.name.removesuffix(".csv")
            table_paths = [
                table_folder(zone, f"raw_{name}")
                for zone in (zones.landed, f"{zones.lake}/raw")
            ]
            if not file.is_sound:
                expected.append((name, "failed", file.encoding, None, None))
                assert not any(Path(path).exists() for path in table_paths)
                continue
            expected.append(
                (name, "landed", file.encoding, len(file.padded()), len(file.header))
            )
            types = file.types()
            for path in table_paths:
                landed_rows = tuples(pq.read_table(path, partitioning=None))
                assert_rows_equal(
                    landed_rows,
                    [tuple(map(parsed, row, types)) for row in file.padded()],
                )
        assert_rows_equal(summary, expected)

    @pytest.mark.parametrize("whole_file_bytes", [10_000, 0], ids=["small", "large"])
    def test_malformed_file_does_not_affect_existing_table_or_other_files(
        self, spark, zones, whole_file_bytes, caplog
    ):
        contents = {
            "a.csv": b"brand,n\r\nCitro\xebn,1\r\n\r\n# x \r\n",
            "b.csv": '\ufeffbrand,n\n"Škoda\n""Auto""",2.5\n'.encode(),
            "c.csv": b"x\n",
            "d.csv": b'x\n"open\n',
            "e.csv": b"",
            "f.CSV": b"x\n1\n",
        }
        for name, content in contents.items():
            Path(zones.raw, name).write_bytes(content)
        with caplog.at_level(logging.INFO, "wattshed"):
            summary = sorted(tuples(run_extract(spark, zones, whole_file_bytes)))
        expected_landed = [
            ("a", "landed", "latin1", 2, 2),
            ("b", "landed", "utf-8", 1, 2),
            ("c", "landed", "utf-8", 0, 1),
        ]
        assert summary == expected_landed + [
            (name, "failed", "utf-8", None, None) for name in "de"
        ]
        assert (
            "a.csv (latin1): 2 rows, 2 columns" in caplog.text
            and "Citroën" in caplog.text
        )
        assert "Skipping d.csv" in caplog.text

        Path(zones.raw, "a.csv").write_bytes(b"brand\n1,2\n")
        rerun_summary = sorted(tuples(run_extract(spark, zones, whole_file_bytes)))
        assert rerun_summary == [("a", "failed", "utf-8", None, None), *summary[1:]]
        for zone in (zones.landed, f"{zones.lake}/raw"):
            assert_rows_equal(
                table(spark, zone, "raw_a"), [("Citroën", 1), ("# x ", None)]
            )
            assert_rows_equal(table(spark, zone, "raw_b"), [('Škoda\n"Auto"', 2.5)])
            assert table(spark, zone, "raw_c").dtypes == [("x", "string")]

    def test_write_failure_does_not_block_files_with_same_schema(self, spark, zones):
        overlong_name = "x" * 250
        for name in ("a", overlong_name, "z"):
            Path(zones.raw, f"{name}.csv").write_text("n\n1\n")
        summary = run_extract(spark, zones).select("dataset", "status")
        assert_rows_equal(
            summary, [("a", "landed"), (overlong_name, "failed"), ("z", "landed")]
        )
        assert_rows_equal(table(spark, f"{zones.lake}/raw", "raw_z"), [(1,)])

    def test_job_count_does_not_scale_with_schema_count(self, spark, zones):
        def count_extract_jobs(schema_count):
            for i in range(schema_count):
                Path(zones.raw, f"{i}.csv").write_text(f"c{i}\n" + "1\n" * (i % 2))
            job_group = f"{zones.root} {schema_count}"
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
            try:
                assert (
                    run_extract(spark, zones).filter("status = 'landed'").count()
                    == schema_count
                )
            finally:
                spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
            return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

        assert count_extract_jobs(10) + 10 > count_extract_jobs(40)

    def test_task_and_spark_writers_match_and_overwrite_each_other(
        self, spark, zones, monkeypatch
    ):
        contents = {
            "numbers": 'i,l,d,s\n+7,+2147483648,1e999,+x\n-007,-9223372036854775808,+.5,\n,,5.\n0,1,-1E-999,""\n1',
            "wide": f"d\n{'9' * 30}\n0.1000000000000000055511151231257827\n4.9e-324\n{'0' * 30}1",
            "padded": f"i\n{'0' * 30}1\n-0",
            "names": 'a,A,,"b. c",table\n1,2,3,4,5',
            "header": "x,y",
            "blocks": "n\n" + "\n".join(map(str, range(600))),
        }

        def extract_and_collect():
            run_extract(spark, zones)
            locations = [
                (zone, f"raw_{name}")
                for zone in (zones.landed, f"{zones.lake}/raw")
                for name in contents
            ]
            return [
                (df.dtypes, sorted(map(repr, df.collect())))
                for df in (table(spark, *loc) for loc in locations)
            ]

        for name, text in contents.items():
            Path(zones.raw, f"{name}.csv").write_text(text)
        task_writer_output = extract_and_collect()
        assert tuples(table(spark, zones.landed, "raw_blocks")) == [
            (n,) for n in range(600)
        ]
        with monkeypatch.context() as patch:
            patch.setattr("wattshed.plans.extract.SMALL_TABLE_FIELDS", -1)
            assert extract_and_collect() == task_writer_output
        assert extract_and_collect() == task_writer_output

    def test_mounted_lake_write_failure_is_logged_and_retried(
        self, spark, zones, caplog
    ):
        write_raw_snapshot(zones, "a.csv", "Alpha,One,180")
        Path(zones.lake).write_text("not a folder")
        for _ in range(2):
            assert (
                run_extract(spark, zones, only_changed=True).first().status == "landed"
            )
        assert f"Publishing the raw zone to {zones.lake}/raw failed" in caplog.text

    def test_lake_is_optional(self, spark, zones, caplog):
        write_raw_snapshot(zones, "a.csv", "Alpha,One,180")
        run_extract(spark, Zones(zones.root))
        assert "No lake is configured" in caplog.text
        assert (
            run_extract(spark, Zones(zones.root, "nowhere://lake")).first().status
            == "landed"
        )
        assert "Publishing the raw zone to nowhere://lake/raw failed" in caplog.text

    def test_incremental_extract_reads_only_new_changed_and_failed_files(
        self, spark, zones
    ):
        def extract_changed_datasets(target_zones=zones):
            return sorted(
                row.dataset
                for row in run_extract(spark, target_zones, only_changed=True).collect()
            )

        for name, text in {"a": "n\n1", "b": "n\n1", "broken": '"'}.items():
            Path(zones.raw, f"{name}.csv").write_text(text)
        failing_lake = Zones(zones.root, "nowhere://lake")
        assert (
            extract_changed_datasets(failing_lake)
            == extract_changed_datasets(failing_lake)
            == extract_changed_datasets()
            == ["a", "b", "broken"]
        )
        assert extract_changed_datasets() == ["broken"]
        for name in ("b", "broken", "c"):
            Path(zones.raw, f"{name}.csv").write_text("n\n22")
        assert extract_changed_datasets() == ["b", "broken", "c"]
        assert extract_changed_datasets() == []
        assert_rows_equal(
            read_parquet(spark, f"{zones.lake}/raw").select("n"),
            [(1,), (22,), (22,), (22,)],
        )

    def test_fails_without_any_csv_file(self, spark, zones):
        Path(zones.raw, "notes.txt").write_text("x")
        with pytest.raises(FileNotFoundError):
            run_extract(spark, zones)


class TestTransform:
    def test_selects_last_snapshot_by_name_and_preserves_compatible_types(
        self, spark, zones
    ):
        write_raw_snapshot(
            zones, "v9.csv", "Citroën,007,180.5", "Citroën,008,NA", encoding="latin1"
        )
        write_raw_snapshot(zones, "v10.csv", "Later,One,180")
        Path(zones.raw, "_upload").write_text("x")
        processed_df = table(spark, zones.processed, run_transform(spark, zones))
        assert tuples(
            processed_df.select("brand", "model", "top_speed_kmh", "seats")
        ) == [("Citroën", "007", 180.5, 5)]
        assert dict(processed_df.dtypes)["range_km"] == "int"

    def test_logs_both_schemas_and_five_cleaned_rows(self, spark, zones, caplog):
        write_raw_snapshot(zones, "a.csv", *[f"Alpha,M{i},180" for i in range(7)])
        with caplog.at_level(logging.INFO, "wattshed"):
            run_transform(spark, zones)
        _, raw_schema, cleaned_schema, preview = caplog.messages
        assert (
            "length_mm: integer" in raw_schema
            and "length_m: double" in cleaned_schema
            and "battery_type" not in cleaned_schema
        )
        assert [f"model='M{i}'" in preview for i in range(7)] == [True] * 5 + [
            False
        ] * 2

    def test_reads_parquet_and_rejects_invalid_input(self, spark, zones):
        with pytest.raises(FileNotFoundError):
            run_transform(spark, zones)
        export(spark, {}, {}).write.parquet(f"{zones.raw}/a.parquet")
        assert table(spark, zones.processed, run_transform(spark, zones)).count() == 2
        write_raw_snapshot(zones, "b.csv", "Alpha,One,too,180")
        with pytest.raises(BrokenCsvError, match="long"):
            run_transform(spark, zones)
        Path(zones.raw, "c.csv").write_text(HEADER.replace("range_km", "range_mi"))
        with pytest.raises(ValueError, match="lacks the columns range_km"):
            run_transform(spark, zones)
        Path(zones.raw, "z.json").write_text("{}")
        with pytest.raises(ValueError, match="neither"):
            run_transform(spark, zones)

    def test_validation_failure_is_reported_and_preserves_existing_output(
        self, spark, zones
    ):
        write_raw_snapshot(zones, "a.csv", "Alpha,One,180")
        run_reports(spark, zones)
        files_before = [
            read_files_recursively(zone)
            for zone in (zones.processed, zones.modeled, zones.analysis)
        ]
        write_raw_snapshot(zones, "a.csv", "Alpha,One,180", "Alpha,Two,501")
        with pytest.raises(QualityGateError):
            run_reports(spark, zones)
        assert not json.loads(Path(zones.validation_report("a")).read_text())["success"]
        assert [
            read_files_recursively(zone)
            for zone in (zones.processed, zones.modeled, zones.analysis)
        ] == files_before

    def test_quarantine_writes_valid_rows_to_processed_zone(self, spark, zones):
        write_raw_snapshot(
            zones, "a.csv", "Alpha,One,180", "Alpha,Two,501", "Alpha,Three,0"
        )
        counts = run_quarantine(spark, zones)
        assert_rows_equal(
            counts,
            [("quarantined", "top_speed_kmh", 1), ("dropped", "top_speed_kmh", 1)],
        )
        assert_rows_equal(
            table(spark, zones.processed, "processed_a").select("model", "length_m"),
            [("One", 4.5)],
        )

    def test_backfill_rerun_preserves_existing_table_of_rejected_snapshot(
        self, spark, zones
    ):
        write_raw_snapshot(zones, "a.csv", "Alpha,One,180")
        write_raw_snapshot(zones, "b.csv", "Alpha,One,180", "Alpha,Two,181")
        run_backfill(spark, zones)
        write_raw_snapshot(zones, "b.csv", "Alpha,One,999")
        export(spark, {"range_km": 0}).write.parquet(f"{zones.raw}/c.parquet")
        for invalid_file in ("d.txt", "e.csv"):
            Path(zones.raw, invalid_file).write_text("x")
        summary = run_backfill(spark, zones).select(
            "snapshot_name", "passed", "written_rows"
        )
        assert_rows_equal(summary, [("a", True, 1), ("b", False, 2), ("c", True, 0)])
        assert all(Path(zones.validation_report(name)).exists() for name in "abc")


class TestModel:
    def test_keys_follow_file_order_and_shared_model_name_fans_out_facts(
        self, spark, zones
    ):
        write_raw_snapshot(
            zones,
            "a.csv",
            "Zeta,One,101",
            "Alpha,One,102",
            "Zeta,Two,103",
            "Zeta,Two,104",
        )
        run_transform(spark, zones)
        star = run_model(spark, zones)
        assert_rows_equal(star.brands, [("Zeta", 1), ("Alpha", 2)])
        assert_rows_equal(
            star.models,
            [("One", "Zeta", 1, 1), ("One", "Alpha", 2, 2), ("Two", "Zeta", 1, 3)],
        )
        facts_without_fanout = [(1, 101), (2, 102), (3, 103), (3, 104)]
        assert_rows_equal(
            star.facts.select("model_id", "top_speed_kmh"),
            [*facts_without_fanout, (2, 101), (1, 102)],
        )
        assert_rows_equal(
            run_model(spark, zones, VEHICLE_JOIN_KEY).facts.select(
                "model_id", "top_speed_kmh"
            ),
            facts_without_fanout,
        )

    @pytest.mark.parametrize(
        "model", ["One", '"Two\nlines"'], ids=["plain", "quoted line breaks"]
    )
    def test_file_order_is_preserved_across_input_splits(
        self, spark, zones, as_if_large, model
    ):
        brands = [f"B{i * 7919 % 9001}" for i in range(9000)]
        write_raw_snapshot(
            zones, "a.csv", *[f"{brand},{model},180" for brand in brands]
        )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
            run_transform(spark, zones)
        assert_rows_equal(
            run_model(spark, zones, VEHICLE_JOIN_KEY).brands,
            [(brand, n) for n, brand in enumerate(brands, 1)],
        )

    def test_merge_preserves_keys_unmatched_facts_and_input_files(self, spark, zones):
        write_raw_snapshot(zones, "a.csv", "Zeta,One,101", "Alpha,Two,102")
        run_transform(spark, zones)
        run_model(spark, zones)
        files_before = read_files_recursively(zones.modeled)
        write_raw_snapshot(zones, "b.csv", "New,One,103", "Alpha,Two,104")
        run_transform(spark, zones)
        for _ in range(2):
            merged_df = run_merge(
                spark, zones, zones.modeled, f"{zones.root}/merged"
            ).vehicle_full()
            expected = [(1, "Zeta", 101), (2, "Alpha", 104), (3, "New", 103)]
            assert_rows_equal(
                merged_df.select("model_id", "brand", "top_speed_kmh"), expected
            )
        with pytest.raises(ValueError, match="cannot replace"):
            run_merge(spark, zones, zones.modeled, f"{zones.raw}/../modeled/")
        assert read_files_recursively(zones.modeled) == files_before


class TestLoad:
    def test_reconciliation_reports_matching_different_and_missing_tables(
        self, spark, zones
    ):
        df = spark.range(30).selectExpr("id AS a", "cast(NULL AS long) AS b")
        lake_copies = {
            "same": df.repartition(3),
            "short": df.limit(29),
            "shifted": df.select("b", "a").toDF("a", "b"),
        }
        for name in (*lake_copies, "new"):
            df.write.parquet(table_folder(zones.processed, name))
        for name, lake_df in {**lake_copies, "old": df}.items():
            lake_df.write.parquet(table_folder(f"{zones.lake}/processed", name))
        expected = [
            ("same", "identical", 30, 30),
            ("short", "different", 30, 29),
            ("shifted", "different", 30, 30),
        ]
        expected += [
            ("new", "unpublished", 30, None),
            ("old", "only_in_lake", None, 30),
        ]
        assert_rows_equal(reconcile(spark, zones), expected)

    def test_publishes_each_part_file_once_to_configured_lake(self, spark, zones):
        spark.range(5).write.parquet(table_folder(zones.processed, "processed_a"))
        spark.range(30).repartition(3).write.parquet(
            table_folder(zones.processed, "processed_b")
        )
        with settings(spark, {LAKE_SETTING: zones.lake}):
            for _ in range(2):
                run_load(spark, Zones(zones.root))
        assert_rows_equal(
            read_parquet(spark, f"{zones.lake}/processed"),
            [(n, "processed_b") for n in range(30)],
        )

    def test_fails_without_valid_lake_or_parquet_files(self, spark, zones):
        spark.range(5).write.parquet(table_folder(zones.processed, "processed_a"))
        with pytest.raises(ValueError, match="No lake"):
            run_load(spark, Zones(zones.root))
        with pytest.raises(Py4JJavaError):
            run_load(spark, Zones(zones.root, "nowhere://lake"))
        Path(table_folder(zones.processed, "processed_b")).mkdir()
        with pytest.raises(FileNotFoundError, match="no Parquet"):
            run_load(spark, zones)


class TestDailyRun:
    def test_run_is_idempotent(self, spark, zones):
        write_raw_snapshot(zones, "a.csv", "Alpha,One,180")
        write_raw_snapshot(
            zones, "b.csv", "Alpha,One,180", "Beta,One,170", "Beta,Two,0"
        )
        expected = [
            ("extract", "raw_a", 1),
            ("extract", "raw_b", 3),
            ("transform", "processed_b", 2),
        ]
        expected += [
            ("model", "dim_brand", 2),
            ("model", "dim_model", 2),
            ("model", "fact_vehicle_spec", 4),
        ]
        for _ in range(2):
            assert_rows_equal(
                DailyRun(spark, zones, retries=0).run(),
                [*expected, ("load", "processed_b", 2)],
            )
        assert (
            run_analysis(spark, zones)
            .filter("report = 'corr_battery_range'")
            .first()
            .value
            == 1.0
        )
        assert (
            spark.sql("SELECT * FROM vehicle_full").count()
            == spark.table("fact_vehicle").count()
            == 4
        )

    def test_validation_failure_skips_downstream_stages_without_retry(
        self, spark, zones, caplog
    ):
        write_raw_snapshot(zones, "a.csv", "Alpha,One,999")
        daily_run = DailyRun(spark, zones, retry_seconds=0)
        with pytest.raises(QualityGateError):
            daily_run.run()
        assert_rows_equal(daily_run.written_tables(), [("extract", "raw_a", 1)])
        assert not Path(zones.modeled).exists() and "tried again" not in caplog.text

    def test_next_run_recovers_from_interrupted_star_schema_write(self, spark, zones):
        daily_run = DailyRun(
            spark, zones, stages=("transform", "model", "load"), retry_seconds=0
        )
        write_raw_snapshot(zones, "a.csv", "Old,One,180")
        daily_run.run()
        attempts = []

        def inject_failure(name, _):
            attempts.append(name)
            raise OSError("storage went away")

        write_raw_snapshot(zones, "b.csv", "New,One,180", "Old,Two,170")
        with pytest.raises(OSError, match="went away"):
            replace(daily_run, on_star_table=inject_failure).run()
        assert attempts == ["dim_brand"] * 2
        assert not Path(table_folder(f"{zones.lake}/processed", "processed_b")).exists()
        assert_rows_equal(
            read_star(spark, zones.modeled).vehicle_full().select("brand", "model"),
            [("Old", "One")],
        )

        processed_files = read_files_recursively(zones.processed)
        daily_run.run()
        assert read_files_recursively(zones.processed) == processed_files
        vehicles = (
            read_star(spark, zones.modeled).vehicle_full().select("brand", "model")
        )
        assert_rows_equal(vehicles, [("New", "One"), ("Old", "Two")])
        assert table(spark, f"{zones.lake}/processed", "processed_b").count() == 2
        temp_markers = ("_temporary", ".spark-staging", ".draft")
        assert not [
            path
            for path in Path(zones.root).rglob("*")
            if any(marker in path.name for marker in temp_markers)
        ]

    def test_star_schema_is_unchanged_after_write_and_validation_failures(
        self, spark, zones
    ):
        daily_run = DailyRun(spark, zones, stages=("transform", "model"), retries=0)
        write_raw_snapshot(zones, "a.csv", "Old,One,180")
        daily_run.run()
        tables_before = list(map(tuples, read_star(spark, zones.modeled).tables()))

        write_raw_snapshot(zones, "b.csv", "New,Two,170", "Newer,Three,160")
        for failing_table in TABLE_NAMES:

            def inject_failure(name, _, failing_table=failing_table):
                if name == failing_table:
                    raise OSError("storage went away")

            with pytest.raises(OSError, match="went away"):
                replace(daily_run, on_star_table=inject_failure).run()
            assert (
                list(map(tuples, read_star(spark, zones.modeled).tables()))
                == tables_before
            )

        write_raw_snapshot(zones, "c.csv", "Bad,One,999")
        with pytest.raises(QualityGateError):
            daily_run.run()
        assert (
            list(map(tuples, read_star(spark, zones.modeled).tables())) == tables_before
        )
