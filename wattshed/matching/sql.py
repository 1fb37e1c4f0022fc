"""DuckDB reference implementation of the matching query that can be expressed in SQL, used for comparison in tests."""

from wattshed.functions.sql import (
    VALID_BATTERY,
    VALID_DRIVETRAIN,
    VALID_RANGE,
    VALID_SPEED,
    select_with_filled_names,
)

_VALID = {
    "top_speed_kmh": VALID_SPEED,
    "battery_capacity_kwh": VALID_BATTERY,
    "range_km": VALID_RANGE,
    "drivetrain": VALID_DRIVETRAIN,
}
_LAST_VALID = ", ".join(
    f"arg_max({name}, row_id) FILTER {predicate} AS {name}"
    for name, predicate in _VALID.items()
)
_CONFLICT = " OR ".join(
    f"count(DISTINCT {name}) FILTER {predicate} > 1"
    for name, predicate in _VALID.items()
)

BEST_RECORD_PER_VEHICLE = f"""
SELECT brand, model, {_LAST_VALID}, count(*) AS listings, {_CONFLICT} AS conflicting
FROM {select_with_filled_names("vehicle_specs")}
GROUP BY brand, model
"""
