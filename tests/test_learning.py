"""Model tests: exact results are compared with NumPy, and predictive models are evaluated on held-out rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.by_hand import (
    CORE_MEASURES,
    DRIVETRAINS,
    SIZE_COLUMNS,
    is_valid,
    load_standardised_measures,
    compute_pareto_tiers,
)
from tests.support import (
    assert_rows_equal,
    export,
    read_rows,
    get_supplied_data_dir,
    tuples,
)
from wattshed.learning import queries
from wattshed.learning.measures import (
    compute_anomaly_scores,
    compute_principal_components,
)
from wattshed.learning.prediction import (
    predicted_cargo,
    predicted_drivetrains,
    predicted_ranges,
)
from wattshed.learning.robust import fit_robust_lines
from wattshed.learning.segments import assign_market_segments
from wattshed.sources.tables import load_table

SCALES = ("sf0.001", "sf0.01")


def _get_labelled_examples(predictions, held_out):
    return [
        (row_id, label, prediction)
        for row_id, is_held_out, label, prediction in predictions
        if is_held_out == held_out and label is not None
    ]


def test_pareto_tiers(spark, data):
    rows = list(filter(is_valid, read_rows(data, "vehicle_specs")))
    points = [
        (row["top_speed_kmh"], row["range_km"], row["battery_capacity_kwh"])
        for row in rows
    ]
    tiers = compute_pareto_tiers(points, 5)
    expected = [
        (row["row_id"], tiers[point], *map(row.get, CORE_MEASURES))
        for row, point in zip(rows, points)
        if point in tiers
    ]
    assert_rows_equal(queries.best_tradeoff_tiers(spark, data), expected)


def test_robust_regression(spark, data):
    valid_rows = [
        row
        for row in read_rows(data, "vehicle_specs")
        if is_valid(row) and row["drivetrain"] in DRIVETRAINS
    ]
    expected = []
    for drivetrain, row_count in Counter(
        row["drivetrain"] for row in valid_rows
    ).items():
        x, y = np.array(
            [
                [row[name] for name in CORE_MEASURES[1:]]
                for row in valid_rows
                if row["drivetrain"] == drivetrain
            ]
        ).T
        iterations, converged = 0, False
        while iterations < 10 and not converged:
            slope, intercept = np.polyfit(x, y, 1) if len(set(x)) > 1 else (0, y.mean())
            residuals = np.abs(y - slope * x - intercept)
            inlier_mask = residuals <= max(1, 3 * np.sqrt(np.mean(residuals**2)))
            x = x[inlier_mask]
            y = y[inlier_mask]
            iterations = iterations + 1
            converged = inlier_mask.all()
        expected.append(
            (
                drivetrain,
                float(slope),
                float(intercept),
                iterations,
                len(x),
                row_count - len(x),
            )
        )
    assert_rows_equal(queries.robust_range_fit(spark, data), expected)


def test_robust_fit_has_zero_slope_for_constant_battery_and_stops_after_ten_iterations(
    spark,
):
    # Each iteration drops only the largest remaining range as an outlier.
    ranges = [20] * 30 + [20 + 2**power for power in range(1, 11)]
    (fit,) = tuples(
        fit_robust_lines(export(spark, *[{"range_km": km} for km in ranges]))
    )
    assert fit == ("FWD", 0.0, pytest.approx(20 + 2 / 31), 10, 30, 10)


def test_principal_components(spark, data):
    rows, points = load_standardised_measures(data)
    expected = []
    if rows:
        _, singular_values, vectors = np.linalg.svd(points, full_matrices=False)
        for component, (eigenvalue, vector) in enumerate(
            zip(singular_values**2 / len(rows), vectors), 1
        ):
            loadings = vector * np.sign(max(vector, key=abs))
            expected += [
                (component, name, float(x), float(eigenvalue / 6))
                for name, x in zip(CORE_MEASURES + SIZE_COLUMNS, loadings)
            ]
    assert_rows_equal(queries.spec_principal_components(spark, data), expected)


def test_anomaly_scores(spark, data):
    rows, points = load_standardised_measures(data)
    scores = (
        ((points @ np.linalg.inv(np.cov(points.T, bias=True))) * points)
        .sum(axis=1)
        .tolist()
        if rows
        else []
    )
    expected = [
        (row["row_id"], score, score > 22.46) for row, score in zip(rows, scores)
    ]
    assert_rows_equal(queries.spec_anomaly_scores(spark, data), expected)


def test_constant_or_collinear_measures_give_null_scores(spark):
    raw_df = load_table(
        spark, get_supplied_data_dir("sf0.001"), "vehicle_specs"
    ).repartition(5)
    constant_df = raw_df.withColumn("battery_capacity_kwh", lit(77.7))
    collinear_df = raw_df.withColumn(
        "length_mm", col("width_mm") + 2 * col("height_mm")
    )
    assert compute_principal_components(constant_df).isEmpty()
    for df in (constant_df, collinear_df):
        assert tuples(compute_anomaly_scores(df).drop("row_id").distinct()) == [
            (None, None)
        ]


def test_segments_are_numbered_by_first_row_and_match_nearest_centroid(spark, data):
    rows, points = load_standardised_measures(data)
    segment_by_row_id = dict(
        sorted(tuples(queries.cluster_vehicle_segments(spark, data)))
    )
    assert list(segment_by_row_id) == sorted(row["row_id"] for row in rows)
    if rows:
        segment_ids = list(dict.fromkeys(segment_by_row_id.values()))
        assert segment_ids == list(range(1, 9))
        labels = np.array([segment_by_row_id[row["row_id"]] - 1 for row in rows])
        centroids = np.array(
            [
                points[labels == segment_id - 1].mean(axis=0)
                for segment_id in segment_ids
            ]
        )
        assert (
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        ).mean() >= 0.95


@pytest.mark.parametrize("scale", SCALES)
def test_segments_explain_most_of_the_variance(spark, scale):
    rows, points = load_standardised_measures(get_supplied_data_dir(scale))
    segment_by_row_id = dict(
        tuples(queries.cluster_vehicle_segments(spark, get_supplied_data_dir(scale)))
    )
    labels = np.array([segment_by_row_id[row["row_id"]] for row in rows])
    within_cluster_sse = sum(
        ((points[labels == n] - points[labels == n].mean(axis=0)) ** 2).sum()
        for n in set(labels)
    )
    assert within_cluster_sse <= 0.4 * (points**2).sum()


def test_fewer_distinct_vehicles_than_segments(spark):
    assert_rows_equal(
        assign_market_segments(export(spark, {}, {"range_km": 500}, {})),
        [(1, 1), (2, 2), (3, 1)],
    )
    assert_rows_equal(assign_market_segments(export(spark, {})), [(1, 1)])


def _parse_plain_litres(row):
    return (
        float(row["cargo_volume_l"])
        if re.fullmatch("[0-9]{1,4}", row["cargo_volume_l"] or "")
        else None
    )


@pytest.mark.parametrize(
    ("query", "is_used", "known"),
    [
        (
            queries.predict_range,
            lambda row: is_valid(row, *CORE_MEASURES[:2]),
            lambda row: row["range_km"] if is_valid(row, "range_km") else None,
        ),
        (
            queries.predict_drivetrain,
            is_valid,
            lambda row: row["drivetrain"] if row["drivetrain"] in DRIVETRAINS else None,
        ),
        (queries.impute_cargo_volume, lambda row: True, _parse_plain_litres),
    ],
    ids=["range", "drivetrain", "cargo"],
)
def test_every_eligible_row_gets_a_prediction(spark, data, query, is_used, known):
    predictions = tuples(query(spark, data))
    eligible_rows = filter(is_used, read_rows(data, "vehicle_specs"))
    assert_rows_equal(
        [row[:3] for row in predictions],
        [(row["row_id"], row["row_id"] % 5 == 0, known(row)) for row in eligible_rows],
    )
    assert all(
        prediction in DRIVETRAINS or 0 <= prediction < math.inf
        for *_, prediction in predictions
    )


@pytest.mark.parametrize("scale", SCALES)
def test_range_model_beats_linear_battery_baseline(spark, scale):
    battery_by_row_id = {
        row["row_id"]: row["battery_capacity_kwh"]
        for row in read_rows(get_supplied_data_dir(scale), "vehicle_specs")
    }
    predictions = tuples(queries.predict_range(spark, get_supplied_data_dir(scale)))
    coefficients = np.polyfit(
        *zip(
            *[
                (battery_by_row_id[row_id], label)
                for row_id, label, _ in _get_labelled_examples(predictions, False)
            ]
        ),
        1
    )
    baseline_error = sum(
        abs(np.polyval(coefficients, battery_by_row_id[row_id]) - label)
        for row_id, label, _ in _get_labelled_examples(predictions, True)
    )
    assert (
        sum(
            abs(prediction - label)
            for _, label, prediction in _get_labelled_examples(predictions, True)
        )
        <= 0.6 * baseline_error
    )


@pytest.mark.parametrize("scale", SCALES)
def test_drivetrain_model_beats_majority_class_baseline(spark, scale):
    predictions = tuples(
        queries.predict_drivetrain(spark, get_supplied_data_dir(scale))
    )
    majority_class = Counter(
        label for _, label, _ in _get_labelled_examples(predictions, False)
    ).most_common(1)[0][0]
    assert (
        np.mean(
            [
                (prediction == label) - (majority_class == label)
                for _, label, prediction in _get_labelled_examples(predictions, True)
            ]
        )
        >= 0.3
    )


@pytest.mark.parametrize("scale", SCALES)
def test_cargo_model_beats_median_baseline(spark, scale):
    predictions = tuples(
        queries.impute_cargo_volume(spark, get_supplied_data_dir(scale))
    )
    median = np.median(
        [label for _, label, _ in _get_labelled_examples(predictions, False)]
    )
    baseline_error = sum(
        abs(median - label) for _, label, _ in _get_labelled_examples(predictions, True)
    )
    assert (
        sum(
            abs(prediction - label)
            for _, label, prediction in _get_labelled_examples(predictions, True)
        )
        <= 0.5 * baseline_error
    )


@pytest.mark.parametrize(
    ("predict", "column", "usual", "other"),
    [
        (predicted_ranges, "range_km", 400.0, 900),
        (predicted_drivetrains, "drivetrain", "FWD", "AWD"),
        (predicted_cargo, "cargo_volume_l", 450.0, "900"),
    ],
    ids=["range", "drivetrain", "cargo"],
)
def test_models_handle_small_training_sets_and_never_train_on_held_out_rows(
    spark, predict, column, usual, other
):
    held_out_row = {"row_id": 10, column: other}
    assert [row[-1] for row in tuples(predict(export(spark, held_out_row)))] == [None]
    assert [row[-1] for row in tuples(predict(export(spark, {}, held_out_row)))] == [
        usual,
        usual,
    ]
    for rows in (
        [{}, {column: other}],
        [{}, {column: other, "length_mm": 5000}],
        [*[{}] * 30, {column: other}],
    ):
        assert all(
            prediction in DRIVETRAINS or 399 < prediction < 901
            for *_, prediction in tuples(predict(export(spark, *rows)))
        )
