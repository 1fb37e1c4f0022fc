"""Tests that estimates and samples stay within their error bounds relative to exact results."""

import math
from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit, when

from tests.by_hand import CORE_MEASURES, fill_blank_name, kept_rows
from tests.support import assert_rows_equal, read_rows, get_supplied_data_dir, tuples
from wattshed.history.snapshots import get_latest_snapshot_names, filter_snapshots
from wattshed.reports import queries
from wattshed.reports.estimates import (
    estimate_catalogue_growth,
    find_frequent_values,
    estimate_models_per_brand,
    store_snapshot_sketches,
)
from wattshed.sources.tables import load_table


def _group_values(rows, key_field, value_field):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key_field]].append(row[value_field])
    return groups


def test_models_per_brand(spark, data):
    models_by_brand = _group_values(kept_rows(data, "vehicle_specs"), "brand", "model")
    actual = tuples(queries.approx_models_per_brand(spark, data))
    assert_rows_equal(
        [row[:2] for row in actual],
        [(brand, len(names)) for brand, names in models_by_brand.items()],
    )
    for brand, _, estimate in actual:
        assert abs(estimate - len(set(models_by_brand[brand]))) <= max(
            2, 0.05 * len(set(models_by_brand[brand]))
        )


def test_models_per_brand_with_high_cardinality(spark):
    df = spark.range(900_000).select(
        lit("a").alias("brand"), (col("id") % 300_000).cast("string").alias("model")
    )
    assert abs(estimate_models_per_brand(df).first().approx_models - 300_000) <= 9_000


def test_catalogue_growth(spark, data):
    cleaned_rows = kept_rows(data, "spec_snapshots")
    seen_vehicles = set()
    actual = sorted(tuples(queries.approx_catalogue_growth(spark, data)))
    assert [row[0] for row in actual] == sorted(
        {row["snapshot_name"] for row in read_rows(data, "spec_snapshots")}
    )
    for name, row_count, snapshot_estimate, cumulative_estimate in actual:
        vehicle_keys = [
            (row["brand"], row["model"])
            for row in cleaned_rows
            if row["snapshot_name"] == name
        ]
        seen_vehicles.update(vehicle_keys)
        assert row_count == len(vehicle_keys)
        assert abs(snapshot_estimate - len(set(vehicle_keys))) <= max(
            2, 0.03 * len(set(vehicle_keys))
        )
        assert abs(cumulative_estimate - len(seen_vehicles)) <= max(
            2, 0.03 * len(seen_vehicles)
        )


def test_storing_snapshot_sketches_is_idempotent(spark, tmp_path):
    snapshots = load_table(spark, get_supplied_data_dir("sf0.001"), "spec_snapshots")
    store_path = str(tmp_path / "store")
    names = get_latest_snapshot_names(snapshots, 8)
    for batch in (names[:3], names[2:], names):
        store_snapshot_sketches(filter_snapshots(snapshots, batch), store_path)
    assert_rows_equal(
        estimate_catalogue_growth(spark, store_path),
        tuples(
            queries.approx_catalogue_growth(spark, get_supplied_data_dir("sf0.001"))
        ),
    )


def test_measure_quantiles(spark, data):
    values_by_group = defaultdict(list)
    for row in read_rows(data, "vehicle_specs"):
        for name in CORE_MEASURES:
            if row[name] is not None and 0 < row[name] < math.inf:
                values_by_group[fill_blank_name(row["brand"]), name].append(row[name])
    actual = tuples(queries.approx_measure_quantiles(spark, data))
    expected = [
        (*key, pct, len(values))
        for key, values in values_by_group.items()
        for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    for brand, name, pct, count, quantile in actual:
        values = values_by_group[brand, name]
        assert quantile in values
        assert sum(x < quantile for x in values) <= (pct + 0.5) / 100 * count
        assert sum(x <= quantile for x in values) >= (pct - 0.5) / 100 * count


def test_frequent_model_names(spark, data):
    counts = Counter(row["model"] for row in kept_rows(data, "spec_snapshots"))
    expected = [
        (name, count, counts.total())
        for name, count in counts.items()
        if count * 1000 >= counts.total()
    ]
    assert_rows_equal(queries.frequent_model_names(spark, data), expected)


def test_finds_value_at_exact_frequency_threshold_among_rare_values(spark):
    value = when(col("id") % 1000 == 0, "frequent").otherwise(col("id").cast("string"))
    df = spark.range(200_000, numPartitions=7).select(value.alias("value"))
    assert_rows_equal(
        find_frequent_values(df, "value", 0.001), [("frequent", 200, 200_000)]
    )


def test_review_sample(spark, data):
    ids_by_brand = {
        brand: sorted(ids)
        for brand, ids in _group_values(
            kept_rows(data, "vehicle_specs"), "brand", "row_id"
        ).items()
    }
    actual = sorted(tuples(queries.brand_review_sample(spark, data)))
    sample_sizes = {
        brand: min(len(ids), max(5, math.ceil(len(ids) / 100)))
        for brand, ids in ids_by_brand.items()
    }
    expected = [
        (brand, draw, len(ids_by_brand[brand]))
        for brand, sample_size in sample_sizes.items()
        for draw in range(1, sample_size + 1)
    ]
    assert_rows_equal(
        [(brand, draw, size) for brand, draw, _, size in actual], expected
    )
    for brand, sampled_ids in _group_values(actual, 0, 2).items():
        assert sampled_ids == sorted(set(sampled_ids) & set(ids_by_brand[brand]))

    in_lower_half = [
        ids_by_brand[brand].index(row_id) < size / 2
        for brand, _, row_id, size in actual
        if size > 10
    ]
    if in_lower_half:
        assert abs(
            sum(in_lower_half) / len(in_lower_half) - 0.5
        ) <= 0.05 + 2 / math.sqrt(len(in_lower_half))
