"""Compare the matching queries with brute-force reference implementations."""

import math
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.by_hand import (
    CORE_MEASURES,
    SIZE_COLUMNS,
    fill_blank_name,
    is_blank,
    load_standardised_measures,
    is_one_edit_apart,
)
from tests.support import assert_rows_equal, export, read_rows, tuples
from wattshed.matching import queries
from wattshed.matching.listings import find_nearest_competitors


def test_brand_spelling_variants(spark, data):
    counts = Counter(
        row["brand"]
        for row in read_rows(data, "vehicle_specs")
        if not is_blank(row["brand"])
    )
    groups = defaultdict(list)
    for brand in counts:
        base_chars = [
            c
            for c in unicodedata.normalize("NFD", brand)
            if unicodedata.category(c) != "Mn"
        ]
        groups["".join(base_chars).lower().strip(" ")].append(brand)
    expected = [
        (
            brand,
            min(group, key=lambda name: (-counts[name], name)),
            counts[brand],
            len(group),
        )
        for group in groups.values()
        for brand in group
    ]
    assert_rows_equal(queries.brand_spelling_variants(spark, data), expected)


def test_near_duplicate_model_names(spark, data):
    names = [(row["brand"], row["model"]) for row in read_rows(data, "vehicle_specs")]
    counts = Counter(name for name in names if not any(map(is_blank, name)))
    expected = [
        (a[0], a[1], b[1], counts[a], counts[b])
        for a, b in combinations(sorted(counts), 2)
        if a[0] == b[0] and is_one_edit_apart(a[1], b[1])
    ]
    assert_rows_equal(queries.near_duplicate_model_names(spark, data), expected)


def test_resolve_vehicle_identities(spark, data):
    rows = read_rows(data, "vehicle_specs")
    cluster_by_row_id = {row["row_id"]: {row["row_id"]} for row in rows}
    first_id_by_key = {}
    for row in rows:
        names = tuple(
            (row[name] or "").lower().strip(" ") for name in ("brand", "model")
        )
        measures = tuple(row[name] or 0 for name in CORE_MEASURES + SIZE_COLUMNS)
        for match_key, is_matchable in (
            (names, all(names)),
            (measures, all(value > 0 for value in measures)),
        ):
            if is_matchable:
                merged = (
                    cluster_by_row_id[row["row_id"]]
                    | cluster_by_row_id[
                        first_id_by_key.setdefault(match_key, row["row_id"])
                    ]
                )
                cluster_by_row_id.update(dict.fromkeys(merged, merged))
    expected = [
        (row_id, min(members), len(members))
        for row_id, members in cluster_by_row_id.items()
    ]
    assert_rows_equal(queries.resolve_vehicle_identities(spark, data), expected)


def test_similar_vehicles(spark, data):
    rows, points = load_standardised_measures(data)
    index_by_id = {row["row_id"]: i for i, row in enumerate(rows)}
    brands = np.array([fill_blank_name(row["brand"]) for row in rows], object)
    actual = tuples(queries.similar_vehicles(spark, data))

    expected = []
    for row, point, brand in zip(rows, points, brands):
        distances = np.sort(np.linalg.norm(points[brands != brand] - point, axis=1))
        expected += [
            (row["row_id"], rank, float(distance))
            for rank, distance in enumerate(distances[:5], 1)
        ]
    assert_rows_equal(
        [(row_id, rank, distance) for row_id, rank, _, distance in actual], expected
    )

    assert len(
        {(row_id, competitor_id) for row_id, _, competitor_id, _ in actual}
    ) == len(actual)
    for row_id, _, competitor_id, distance in actual:
        assert brands[index_by_id[row_id]] != brands[index_by_id[competitor_id]]
        assert distance == pytest.approx(
            math.dist(points[index_by_id[row_id]], points[index_by_id[competitor_id]]),
            abs=1e-9,
        )


def test_equidistant_competitors_are_ordered_by_row_id(spark):
    grid = [(km, mm) for km in range(301, 331, 3) for mm in range(4001, 4071, 7)]
    rows = [
        {"brand": str(i), "range_km": km, "length_mm": mm}
        for i, (km, mm) in enumerate(grid)
    ]
    actual = sorted(tuples(find_nearest_competitors(export(spark, *rows))))
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert actual == sorted(actual, key=lambda row: (row[0], round(row[3], 9), row[2]))
