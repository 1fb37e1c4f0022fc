"""DuckDB SQL equivalents of the exact report queries, used as reference implementations in tests."""

from itertools import combinations

from wattshed.functions.sql import (
    FACT_MEASURES,
    PLAUSIBLE,
    select_with_filled_names,
    pearson,
    rounded_mean,
)
from wattshed.star.sql import VEHICLE_FULL

_VEHICLES_CTE = f"WITH vehicles AS ({VEHICLE_FULL})"

_LONGEST_RANGE_SQL = "SELECT brand, model, range_km FROM vehicles ORDER BY range_km DESC, brand, model LIMIT 10"
_AVG_BATTERY_SQL = f"""
SELECT brand, {rounded_mean("battery_capacity_kwh", 2)} AS avg_battery
FROM vehicles WHERE isfinite(battery_capacity_kwh) GROUP BY brand ORDER BY avg_battery DESC, brand LIMIT 10"""
_AVG_SPEED_SQL = f"""
SELECT brand, {rounded_mean("top_speed_kmh", 1)} AS avg_speed
FROM vehicles GROUP BY brand ORDER BY avg_speed DESC, brand LIMIT 10"""
_CORRELATION_SQL = f"""
SELECT round({pearson("battery_capacity_kwh", "range_km")}, 3) AS correlation
FROM vehicles WHERE isfinite(battery_capacity_kwh)"""

# Union of all four reports. Expects a relation named ``vehicles``.
REPORT_ROWS = f"""
SELECT report, (row_number() OVER (PARTITION BY report ORDER BY value DESC, brand, model))::INT AS position,
    brand, model, value
FROM (
    SELECT 'top_longest_range' AS report, brand, model, range_km::DOUBLE AS value FROM ({_LONGEST_RANGE_SQL})
    UNION ALL SELECT 'avg_battery_by_brand', brand, NULL, avg_battery FROM ({_AVG_BATTERY_SQL})
    UNION ALL SELECT 'avg_speed_by_brand', brand, NULL, avg_speed FROM ({_AVG_SPEED_SQL})
    UNION ALL SELECT 'corr_battery_range', NULL, NULL, correlation FROM ({_CORRELATION_SQL}))
"""

TOP_LONGEST_RANGE = f"{_VEHICLES_CTE} {_LONGEST_RANGE_SQL}"
AVG_BATTERY_BY_BRAND = f"{_VEHICLES_CTE} {_AVG_BATTERY_SQL}"
AVG_SPEED_BY_BRAND = f"{_VEHICLES_CTE} {_AVG_SPEED_SQL}"
CORR_BATTERY_RANGE = f"{_VEHICLES_CTE} {_CORRELATION_SQL}"

TOP_RANGE_PER_BRAND = f"""
{_VEHICLES_CTE},
models AS (SELECT brand, model_id, model, max(range_km) AS range_km FROM vehicles GROUP BY ALL)
SELECT brand, (row_number() OVER (PARTITION BY brand ORDER BY range_km DESC, model, model_id))::INT AS position,
    model_id, model, range_km, (max(range_km) OVER ())::BIGINT - range_km AS gap_km
FROM models
QUALIFY position <= 3
"""

BRAND_DRIVETRAIN_SUMMARY = f"""
WITH used AS (
    SELECT * REPLACE (coalesce(drivetrain, 'Unknown') AS drivetrain), (brand, model) AS vehicle
    FROM {select_with_filled_names("vehicle_specs", PLAUSIBLE)})
SELECT ['brand_drivetrain', 'brand', 'drivetrain', 'total'][grouping(used.brand, used.drivetrain) + 1] AS level,
    coalesce(used.brand, 'ALL') AS brand, coalesce(used.drivetrain, 'ALL') AS drivetrain,
    count(*) AS row_count, count(DISTINCT vehicle) AS vehicles, avg(battery_capacity_kwh) AS avg_battery,
    avg(top_speed_kmh) AS avg_speed, avg(range_km) AS avg_range, max(range_km) AS max_range_km
FROM used
GROUP BY CUBE (used.brand, used.drivetrain)
HAVING count(*) > 0
"""

MEASURE_CORRELATION_MATRIX = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS pair_count, {pearson(a, b)} AS correlation
    FROM stored_facts WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"""
    for a, b in combinations(sorted(FACT_MEASURES.split(", ")), 2)
)

RANGE_BATTERY_FIT_BY_BRAND = f"""
{_VEHICLES_CTE}
SELECT brand, count(*) AS fact_count,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    {pearson("x", "y")} AS correlation
FROM (SELECT brand, battery_capacity_kwh AS x, range_km AS y FROM vehicles WHERE isfinite(battery_capacity_kwh))
GROUP BY brand
"""

RANGE_RANK_IN_BATTERY_CLASS = f"""
WITH used AS (
    SELECT row_id, (floor(battery_capacity_kwh / 10) * 10)::INT AS battery_class, range_km
    FROM vehicle_specs WHERE {PLAUSIBLE})
SELECT *, rank() OVER (PARTITION BY battery_class ORDER BY range_km DESC) AS range_rank,
    count(*) OVER (PARTITION BY battery_class) AS class_size,
    median(range_km) OVER (PARTITION BY battery_class) AS class_median_km
FROM used
"""

SHARED_NAME_BIAS_BY_BRAND = f"""
WITH used AS {select_with_filled_names("vehicle_specs", PLAUSIBLE)},
facts AS (
    SELECT m.brand, battery_capacity_kwh AS battery, top_speed_kmh AS speed,
        CASE WHEN m.brand = used.brand THEN battery END AS own_battery,
        CASE WHEN m.brand = used.brand THEN speed END AS own_speed
    FROM used JOIN (SELECT DISTINCT brand, model FROM used) m USING (model))
SELECT brand, count(own_speed) AS own_facts, {rounded_mean("own_battery", 2)} AS own_avg_battery,
    {rounded_mean("own_speed", 1)} AS own_avg_speed, count(*) AS matched_facts,
    {rounded_mean("battery", 2)} AS matched_avg_battery, {rounded_mean("speed", 1)} AS matched_avg_speed
FROM facts
GROUP BY brand
"""
