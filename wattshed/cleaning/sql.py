"""DuckDB SQL reference implementations of the cleaning queries, used by the tests."""

from wattshed.functions.sql import (
    CARGO_LITRES,
    CARGO_NUMBER,
    CORE_MEASURES,
    KEPT,
    blank,
    select_cleaned,
)

CLEAN_VEHICLES = f"""
SELECT row_id, brand, model, {CORE_MEASURES}, towing_capacity_kg, cargo_volume_l, drivetrain, notes,
    length_m, width_m, height_m
FROM {select_cleaned("vehicle_specs")}
"""

NORMALIZE_CARGO_VOLUME = f"""
SELECT cargo_volume_l AS cargo_text, {CARGO_NUMBER} AS extracted, {CARGO_LITRES} AS litres,
    contains(cargo_volume_l, '-') OR len(regexp_extract_all(cargo_volume_l, '[0-9.]+')) > 1 AS ambiguous,
    count(*) AS row_count
FROM vehicle_specs
WHERE cargo_volume_l IS NOT NULL
GROUP BY cargo_volume_l
"""

CLEANING_AUDIT_BY_BRAND = f"""
WITH flagged AS (
    SELECT * REPLACE (CASE WHEN {blank("brand")} THEN 'Unknown' ELSE brand END AS brand),
        coalesce({KEPT}, false) AS kept,
        regexp_matches(cargo_volume_l, '[0-9]') AND len(string_split(cargo_volume_l, '.')) <= 2 AS readable
    FROM vehicle_specs)
SELECT brand, count(*) AS raw_rows, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS dropped_rows,
    count(*) FILTER (kept AND {blank("model")}) AS model_filled,
    count(*) FILTER (kept AND towing_capacity_kg IS NULL) AS towing_filled,
    count(*) FILTER (kept AND readable AND contains(cargo_volume_l, 'banana')) AS cargo_converted,
    count(*) FILTER (kept AND NOT readable) AS cargo_lost
FROM flagged
GROUP BY brand
"""
