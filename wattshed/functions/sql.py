"""Shared DuckDB SQL fragments.

Each package's ``sql`` module uses these to build reference implementations of its queries, independent of the Spark
code. The tests compare the results of the two.
"""

KEPT = "(top_speed_kmh > 0 AND battery_capacity_kwh > 0 AND range_km > 0)"

VALID_SPEED = "(top_speed_kmh BETWEEN 1 AND 500)"
VALID_BATTERY = (
    "(battery_capacity_kwh BETWEEN 5 AND 300 AND NOT isnan(battery_capacity_kwh))"
)
VALID_RANGE = "(range_km BETWEEN 20 AND 2000)"
VALID_DRIVETRAIN = "(drivetrain IN ('FWD', 'RWD', 'AWD', '4WD'))"

PLAUSIBLE = f"({VALID_SPEED} AND {VALID_BATTERY} AND {VALID_RANGE})"
FAILS_QUALITY_GATE = (
    f"coalesce({KEPT} AND NOT ({PLAUSIBLE} AND {VALID_DRIVETRAIN}), false)"
)

CORE_MEASURES = "top_speed_kmh, battery_capacity_kwh, range_km"
FACT_MEASURES = (
    f"{CORE_MEASURES}, length_m, width_m, height_m, cargo_volume_l, towing_capacity_kg"
)
CLEANED_COLUMNS = f"brand, model, {CORE_MEASURES}, towing_capacity_kg, cargo_volume_l, drivetrain, length_m, width_m, height_m"

VIOLATION_COUNTS = f"""
    count(*) FILTER ({KEPT} AND NOT {VALID_SPEED}) AS bad_speed,
    count(*) FILTER ({KEPT} AND NOT {VALID_BATTERY}) AS bad_battery,
    count(*) FILTER ({KEPT} AND NOT {VALID_RANGE}) AS bad_range,
    count(*) FILTER ({KEPT} AND NOT {VALID_DRIVETRAIN}) AS bad_drivetrain"""

CARGO_NUMBER = "try_cast(regexp_replace(cargo_volume_l, '[^0-9.]', '', 'g') AS DOUBLE)"
CARGO_LITRES = (
    f"{CARGO_NUMBER} * CASE WHEN contains(cargo_volume_l, 'banana') THEN 20 ELSE 1 END"
)

LATEST_SNAPSHOT = "(SELECT * FROM spec_snapshots WHERE snapshot_name = (SELECT max(snapshot_name) FROM spec_snapshots))"
DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM spec_updates)"
LISTING_MESSAGES = f"(SELECT * FROM {DISTINCT_MESSAGES} WHERE withdrawn IS NOT TRUE)"


def blank(column: str) -> str:
    """Build a predicate that matches null, empty or spaces-only strings."""
    return f"(replace(coalesce({column}, ''), ' ', '') = '')"


def select_with_filled_names(table: str, where: str = "true") -> str:
    """Build a subquery that filters the table and replaces blank names with 'Unknown'."""
    return f"""(
        SELECT * REPLACE (
            CASE WHEN {blank("brand")} THEN 'Unknown' ELSE brand END AS brand,
            CASE WHEN {blank("model")} THEN 'Unknown' ELSE model END AS model)
        FROM {table} WHERE {where})"""


def select_cleaned(table: str) -> str:
    """Build a subquery that applies the cleaning filter and standardises the values."""
    return f"""(
        SELECT * REPLACE ({CARGO_LITRES} AS cargo_volume_l, coalesce(towing_capacity_kg, 0) AS towing_capacity_kg),
            length_mm::DOUBLE / 1000 AS length_m,
            width_mm::DOUBLE / 1000 AS width_m,
            height_mm::DOUBLE / 1000 AS height_m
        FROM {select_with_filled_names(table, KEPT)})"""


def rounded_mean(column: str, places: int) -> str:
    """Build an aggregate for the exact mean of values cast to six decimal places, rounded half away from zero."""
    total = f"sum(({column}::DECIMAL(24, 6) * 1000000)::HUGEINT)"
    divisor = f"(count({column})::HUGEINT * {10 ** (6 - places)})"
    return f"(sign({total}) * ((2 * abs({total}) + {divisor}) // (2 * {divisor})))::DOUBLE / {10**places}"


def pearson(x: str, y: str) -> str:
    """Build an aggregate for the Pearson correlation, which is null if either column is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )
