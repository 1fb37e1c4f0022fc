"""Test data quality rules, the quality gate and learned rule suites."""

import json
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import export, get_supplied_data_dir
from wattshed.cleaning.vehicles import clean
from wattshed.quality.queries import suggest_quality_rules
from wattshed.quality.rules import (
    GATE_RULES,
    VALUE_RULES,
    Rule,
    between,
    load_rules,
    save_rules,
)
from wattshed.quality.suggestions import filter_accepted_snapshots, learn_rules
from wattshed.quality.validation import QualityGateError, enforce_quality_gate, validate
from wattshed.sources.tables import load_table


@pytest.mark.parametrize(
    ("column", "passing", "failing"),
    [
        ("brand", [""], [None]),
        ("model", [" "], [None]),
        ("top_speed_kmh", [1, 500, None], [0, 501]),
        ("battery_capacity_kwh", [5.0, 300.0, None], [4.9, 300.1, math.nan]),
        ("range_km", [20, 2000, None], [19, 2001]),
        ("drivetrain", ["FWD", "RWD", "AWD", "4WD", None], ["awd", "AWD ", "2WD", ""]),
    ],
)
def test_rule_boundary_values(spark, column, passing, failing):
    report = validate(
        export(spark, *[{column: value} for value in passing + failing]), VALUE_RULES
    ).first()
    failures = [
        (rule.column_name, rule.unexpected_count)
        for rule in report.results
        if not rule.success
    ]
    assert failures == [(column, len(failing))]


def test_quality_gate_writes_report_before_raising(spark, tmp_path):
    path = tmp_path / "report.json"
    cleaned = clean(export(spark, {}))
    enforce_quality_gate(cleaned, GATE_RULES, str(path))
    assert json.loads(path.read_text())["success"]

    with pytest.raises(QualityGateError, match="length_m of_type"):
        enforce_quality_gate(
            cleaned.withColumn("length_m", col("length_m").cast("float")),
            GATE_RULES,
            str(path),
        )
    report = json.loads(path.read_text())
    assert report["statistics"] == {"evaluated": 8, "successful": 7, "unsuccessful": 1}
    assert [result["rule_id"] for result in report["results"]] == list(range(1, 9))
    assert (report["results"][2]["lower"], report["results"][2]["upper"]) == (1, 500)


def test_tolerance_on_a_derived_measure(spark):
    df = export(spark, {}, {}, {}, {"range_km": 100})
    rules = [between("wh_per_km", 100, 300, tolerance) for tolerance in (0.2, 0.25)]
    assert [rule.success for rule in validate(df, rules).first().results] == [
        False,
        True,
    ]


def test_rule_suite_round_trips_through_json(spark, tmp_path):
    save_rules(spark, str(tmp_path / "rules.json"), GATE_RULES)
    assert load_rules(spark, str(tmp_path / "rules.json")) == list(GATE_RULES)
    with pytest.raises(ValueError, match="Unknown expectation"):
        Rule("is_pretty", "model")


def test_learned_rules_accept_holdout_snapshot_and_catch_errors_missed_by_quality_gate(
    spark,
):
    cleaned = clean(
        load_table(spark, get_supplied_data_dir("sf0.01"), "spec_snapshots")
    )
    is_holdout = col("snapshot_name") == cleaned.agg(F.max("snapshot_name")).first()[0]
    rules = learn_rules(filter_accepted_snapshots(cleaned.filter(~is_holdout)))
    holdout_df = cleaned.filter(is_holdout)
    assert validate(holdout_df, rules).first().success

    # Inject synthetic errors, each into a fifth of the rows.
    corruptions = {
        "range_km": col("range_km") / 1.609,
        "length_m": col("length_m") / 10,
        "drivetrain": lit(None),
    }
    for name, bad_value in corruptions.items():
        corrupted_df = holdout_df.withColumn(
            name, when(col("row_id") % 5 == 0, bad_value).otherwise(col(name))
        )
        assert validate(corrupted_df, GATE_RULES).first().success
        assert not validate(corrupted_df, rules).first().success


def test_suggested_rules_flag_accepted_snapshot_with_ranges_in_miles(spark):
    suggested_rules = suggest_quality_rules(
        spark, get_supplied_data_dir("sf0.01")
    ).collect()
    rejected_by_column = {
        rule.column_name: rule.last_newly_refused
        for rule in suggested_rules
        if rule.newly_refused_snapshots
    }
    assert "wh_per_km" in rejected_by_column
    assert (
        set(rejected_by_column) <= {"wh_per_km", "range_km"}
        and len(set(rejected_by_column.values())) == 1
    )


def test_suggested_rules_are_well_formed_on_all_datasets(spark, data):
    for rule in suggest_quality_rules(spark, data).collect():
        assert (
            0 <= rule.tolerance <= 1
            and rule.newly_refused_snapshots <= rule.refused_snapshots
        )
        assert rule.expectation != "between" or rule.lower <= rule.upper
