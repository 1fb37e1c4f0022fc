"""DuckDB SQL reference implementations of the data quality queries, used in tests."""

from wattshed.functions.sql import (
    KEPT,
    PLAUSIBLE,
    VALID_BATTERY,
    VALID_DRIVETRAIN,
    VALID_RANGE,
    VALID_SPEED,
    select_cleaned,
)

_VALUE_RULES = (
    ("not_null", "brand", "brand IS NULL"),
    ("not_null", "model", "model IS NULL"),
    ("between", "top_speed_kmh", f"NOT {VALID_SPEED}"),
    ("between", "battery_capacity_kwh", f"NOT {VALID_BATTERY}"),
    ("between", "range_km", f"NOT {VALID_RANGE}"),
    ("in_set", "drivetrain", f"NOT {VALID_DRIVETRAIN}"),
)

_UNCHANGED_TYPES = {
    "row_id": "bigint",
    "battery_capacity_kwh": "double",
    **dict.fromkeys(["brand", "model", "drivetrain", "notes"], "string"),
    **dict.fromkeys(["top_speed_kmh", "range_km", "towing_capacity_kg"], "int"),
}
_RAW_TYPES = {
    **_UNCHANGED_TYPES,
    **dict.fromkeys(["battery_type", "cargo_volume_l"], "string"),
    **dict.fromkeys(["length_mm", "width_mm", "height_mm"], "int"),
}
_CLEAN_TYPES = {
    **_UNCHANGED_TYPES,
    **dict.fromkeys(["cargo_volume_l", "length_m", "width_m", "height_m"], "double"),
}


def _rule_results_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT {rule_id} AS rule_id, '{expectation}' AS expectation, '{column}' AS column_name,
            count(*) FILTER ({is_violation}) = 0 AS success, count(*) AS element_count,
            count(*) FILTER ({is_violation}) AS unexpected_count
        FROM {table}"""
        for rule_id, (expectation, column, is_violation) in enumerate(_VALUE_RULES, 1)
    )


def _profile_sql(stage: str, table: str, column_types: dict[str, str]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{stage}' AS stage, '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
            count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
        FROM {table}""" for column, data_type in column_types.items())


VALIDATE_RAW_SPECS = _rule_results_sql("vehicle_specs")

VALIDATION_REPORT = f"""
WITH clean AS {select_cleaned("vehicle_specs")},
results AS (
    {_rule_results_sql("clean")}
    UNION ALL SELECT 7, 'of_type', 'length_m', true, NULL, NULL
    UNION ALL SELECT 8, 'of_type', 'cargo_volume_l', true, NULL, NULL)
SELECT *, (count(*) FILTER (NOT success) OVER ())::INT AS failed_rules, bool_and(success) OVER () AS suite_success
FROM results
"""

OBSERVED_DRIVETRAINS = f"""
SELECT snapshot_name, drivetrain, {VALID_DRIVETRAIN} AS allowed, count(*) AS row_count, min(row_id) AS first_row_id
FROM spec_snapshots
WHERE {KEPT} AND drivetrain IS NOT NULL
GROUP BY snapshot_name, drivetrain
"""

PROFILE_COLUMNS = f"""
WITH clean AS {select_cleaned("vehicle_specs")}
{_profile_sql("raw", "vehicle_specs", _RAW_TYPES)}
UNION ALL {_profile_sql("clean", "clean", _CLEAN_TYPES)}
"""

CONSUMPTION_OUTLIERS = f"""
WITH used AS (
    SELECT row_id, drivetrain, battery_capacity_kwh * 1000 / range_km AS wh_per_km
    FROM vehicle_specs WHERE {PLAUSIBLE}),
shares AS (SELECT *, cume_dist() OVER (PARTITION BY drivetrain ORDER BY wh_per_km) AS share FROM used),
fenced AS (
    SELECT row_id, drivetrain, wh_per_km,
        min(wh_per_km) FILTER (share >= 0.25) OVER (PARTITION BY drivetrain) AS q1,
        min(wh_per_km) FILTER (share >= 0.75) OVER (PARTITION BY drivetrain) AS q3
    FROM shares)
SELECT *, CASE WHEN wh_per_km < q1 THEN 'low' ELSE 'high' END AS side
FROM fenced
WHERE wh_per_km < q1 - 1.5 * (q3 - q1) OR wh_per_km > q3 + 1.5 * (q3 - q1)
"""

PROPOSE_UNIT_REPAIRS = f"""
SELECT row_id, 'battery_capacity_kwh' AS column_name, battery_capacity_kwh AS stated, 'Wh' AS likely_unit,
    battery_capacity_kwh / 1000 AS proposed
FROM vehicle_specs
WHERE battery_capacity_kwh BETWEEN 5000 AND 300000
UNION ALL
SELECT row_id, 'range_km', range_km, 'mi', round(range_km * 1.609344)::DOUBLE AS proposed
FROM ({CONSUMPTION_OUTLIERS}) JOIN vehicle_specs USING (row_id)
WHERE side = 'high' AND proposed <= 2000 AND wh_per_km / 1.609344 BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""
