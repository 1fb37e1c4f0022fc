"""Test query plan and execution properties that only matter at scale."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import get_supplied_data_dir
from wattshed.cli import find_queries
from wattshed.operators.joins import skew_aware_join
from wattshed.operators.ordered import number_rows
from wattshed.sources.scratch import materialize, scratch_scope, get_checkpoint_dir


@pytest.fixture
def plan(spark, capsys):
    def explain(name):
        find_queries()[name](spark, get_supplied_data_dir("sf0.001")).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def test_cleaning_uses_single_scan_with_predicate_pushdown_and_no_python_udfs(plan):
    plan_text = plan("clean_vehicles")
    assert "GreaterThan(top_speed_kmh,0)" in plan_text
    assert not any(
        token in plan_text for token in ("Exchange", "Python", "battery_type")
    )


@pytest.mark.parametrize(
    "name",
    ["validate_raw_specs", "brand_drivetrain_summary", "measure_correlation_matrix"],
)
def test_aggregations_share_single_scan_with_column_pruning(plan, name):
    plan_text = plan(name)
    assert plan_text.count("ReadSchema") == 1 and "notes" not in plan_text


def test_snapshot_name_filters_are_pushed_down(plan):
    assert plan("snapshot_diff").count("EqualTo(snapshot_name,") == 2


def test_dimensions_are_broadcast_only_when_small(plan, request):
    assert "BroadcastHashJoin" in plan("vehicle_full")
    request.getfixturevalue("as_if_large")
    assert "Broadcast" not in plan("vehicle_full")


def test_row_numbers_and_salted_joins_are_stable_after_shuffle_data_loss(
    spark, as_if_large
):
    numbered_df = number_rows(spark.range(1000).toDF("key"), ["key"], "n")
    skewed_df = spark.range(300_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, id % 1000, 7) AS key"
    )
    joined_rdd = skew_aware_join(skewed_df, numbered_df, ["key"]).rdd.map(tuple)
    counts_before = joined_rdd.countByValue()

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert joined_rdd.countByValue() == counts_before
    assert sum(counts_before.values()) == 300_000 and all(
        n == key + 1 for key, n in counts_before
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    paths_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    with scratch_scope(spark):
        assert materialize(unscoped_df, "inside").count() == 3
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == paths_before


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
