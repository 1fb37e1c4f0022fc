"""DuckDB reference queries that the tests use to verify batch job results."""

from wattshed.functions.sql import (
    FAILS_QUALITY_GATE,
    VIOLATION_COUNTS,
    KEPT,
    VALID_BATTERY,
    VALID_DRIVETRAIN,
    VALID_RANGE,
    VALID_SPEED,
)
from wattshed.reports.sql import REPORT_ROWS
from wattshed.star.sql import VEHICLE_FULL

ANALYSIS_REPORTS = f"WITH vehicles AS ({VEHICLE_FULL}) {REPORT_ROWS}"

BACKFILL_GATED_SNAPSHOTS = f"""
WITH counted AS (
    SELECT snapshot_name, count(*) AS raw_rows, count(*) FILTER {KEPT} AS kept_rows, {VIOLATION_COUNTS},
        NOT bool_or({FAILS_QUALITY_GATE}) AS passed
    FROM spec_snapshots GROUP BY snapshot_name)
SELECT *, CASE WHEN passed THEN kept_rows ELSE 0 END AS written_rows FROM counted
"""

QUARANTINE_BAD_ROWS = f"""
SELECT row_id,
    CASE WHEN {KEPT} IS NOT TRUE THEN 'dropped' WHEN {FAILS_QUALITY_GATE} THEN 'quarantined' ELSE 'accepted' END AS outcome,
    CASE outcome
        WHEN 'dropped' THEN concat_ws(',',
            CASE WHEN coalesce(top_speed_kmh, 0) <= 0 THEN 'top_speed_kmh' END,
            CASE WHEN coalesce(battery_capacity_kwh, 0) <= 0 THEN 'battery_capacity_kwh' END,
            CASE WHEN coalesce(range_km, 0) <= 0 THEN 'range_km' END)
        WHEN 'quarantined' THEN concat_ws(',',
            CASE WHEN NOT {VALID_SPEED} THEN 'top_speed_kmh' END,
            CASE WHEN NOT {VALID_BATTERY} THEN 'battery_capacity_kwh' END,
            CASE WHEN NOT {VALID_RANGE} THEN 'range_km' END,
            CASE WHEN NOT {VALID_DRIVETRAIN} THEN 'drivetrain' END)
    END AS reasons
FROM vehicle_specs
"""
