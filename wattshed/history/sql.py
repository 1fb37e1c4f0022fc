"""DuckDB reference SQL for the history queries, used by the tests to verify results."""

from wattshed.functions.sql import (
    CORE_MEASURES,
    KEPT,
    LATEST_SNAPSHOT,
    LISTING_MESSAGES,
    PLAUSIBLE,
    select_with_filled_names,
    rounded_mean,
)

_CALENDAR_CTE = """
calendar AS (
    SELECT snapshot_name, row_number() OVER w AS place, count(*) OVER () AS last_place,
        lag(snapshot_name) OVER w AS previous_name, lead(snapshot_name) OVER w AS next_name
    FROM (SELECT DISTINCT snapshot_name FROM spec_snapshots)
    WINDOW w AS (ORDER BY snapshot_name))"""

_LISTINGS_CTE = f"""
listings AS (
    SELECT * FROM {select_with_filled_names("spec_snapshots", KEPT)} JOIN calendar USING (snapshot_name)
    QUALIFY row_number() OVER (PARTITION BY snapshot_name, brand, model ORDER BY row_id DESC) = 1)"""

SNAPSHOT_DIFF = f"""
WITH {_CALENDAR_CTE}, {_LISTINGS_CTE}
SELECT brand, model,
    CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.top_speed_kmh AS old_speed, n.top_speed_kmh AS new_speed,
    o.battery_capacity_kwh AS old_battery, n.battery_capacity_kwh AS new_battery,
    o.range_km AS old_range, n.range_km AS new_range
FROM (SELECT * FROM listings WHERE place = last_place - 1) o
FULL JOIN (SELECT * FROM listings WHERE place = last_place) n USING (brand, model)
WHERE o.top_speed_kmh IS DISTINCT FROM n.top_speed_kmh
    OR o.battery_capacity_kwh IS DISTINCT FROM n.battery_capacity_kwh
    OR o.range_km IS DISTINCT FROM n.range_km
"""

SPEC_VERSION_HISTORY = f"""
WITH {_CALENDAR_CTE}, {_LISTINGS_CTE},
islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY brand, model, {CORE_MEASURES} ORDER BY place) AS island
    FROM listings),
runs AS (
    SELECT brand, model, {CORE_MEASURES}, min(snapshot_name) AS valid_from, max(place) AS place
    FROM islands GROUP BY brand, model, {CORE_MEASURES}, island)
SELECT brand, model, (row_number() OVER (PARTITION BY brand, model ORDER BY place))::INT AS version,
    {CORE_MEASURES}, valid_from, next_name AS valid_to
FROM runs JOIN calendar USING (place)
"""

CATALOGUE_CHURN = f"""
WITH {_CALENDAR_CTE}, {_LISTINGS_CTE},
specs AS (
    SELECT place, brand, model, ({CORE_MEASURES}) AS spec, min(place) OVER (PARTITION BY brand, model) AS first_place
    FROM listings),
compared AS (
    SELECT place, n.first_place, n.spec AS current, o.spec AS earlier
    FROM specs n FULL JOIN (SELECT * REPLACE (place + 1 AS place) FROM specs) o USING (place, brand, model))
SELECT snapshot_name, count(current) AS listed, count(*) FILTER (first_place = place) AS new,
    count(*) FILTER (first_place < place AND earlier IS NULL) AS returned,
    count(*) FILTER (current <> earlier) AS changed, count(earlier) FILTER (current IS NULL) AS removed
FROM calendar LEFT JOIN compared USING (place)
GROUP BY snapshot_name
"""

BRAND_RANKING_TREND = f"""
WITH {_CALENDAR_CTE},
averages AS (
    SELECT snapshot_name, brand, {rounded_mean("battery_capacity_kwh", 2)} AS avg_battery,
        {rounded_mean("top_speed_kmh", 1)} AS avg_speed
    FROM {select_with_filled_names("spec_snapshots", PLAUSIBLE)} GROUP BY snapshot_name, brand),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY snapshot_name ORDER BY avg_battery DESC, brand))::INT AS position
    FROM averages)
SELECT r.*, p.position AS previous_position
FROM ranked r
JOIN calendar c ON c.snapshot_name = r.snapshot_name
LEFT JOIN ranked p ON p.snapshot_name = c.previous_name AND p.brand = r.brand
"""

SNAPSHOT_MEASURE_DRIFT = f"""
WITH {_CALENDAR_CTE},
wanted AS (
    SELECT snapshot_name, unnest(string_split('{CORE_MEASURES}', ', ')) AS measure, previous_name
    FROM calendar WHERE place > 1),
used AS (
    SELECT snapshot_name AS source, unnest(string_split('{CORE_MEASURES}', ', ')) AS measure,
        unnest([{CORE_MEASURES}]::DOUBLE[]) AS x
    FROM spec_snapshots WHERE {PLAUSIBLE}),
pooled AS (
    SELECT snapshot_name, measure, x, true AS is_own FROM calendar JOIN used ON source = snapshot_name
    UNION ALL
    SELECT snapshot_name, measure, x, false FROM calendar JOIN used ON source = previous_name),
gaps AS (
    SELECT *, count(*) FILTER (is_own) OVER up_to / nullif(count(*) FILTER (is_own) OVER whole, 0)
        - count(*) FILTER (NOT is_own) OVER up_to / nullif(count(*) FILTER (NOT is_own) OVER whole, 0) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY snapshot_name, measure), up_to AS (PARTITION BY snapshot_name, measure ORDER BY x))
SELECT snapshot_name, measure, previous_name,
    avg(x) FILTER (is_own) / avg(x) FILTER (NOT is_own) AS mean_ratio, max(abs(gap)) AS max_gap
FROM wanted LEFT JOIN gaps USING (snapshot_name, measure)
GROUP BY snapshot_name, measure, previous_name
"""

MERGE_UPDATES_INTO_SNAPSHOT = f"""
WITH candidates AS (
    SELECT brand, model, {CORE_MEASURES}, drivetrain, delivered_at AS as_of, 'snapshot' AS origin,
        NULL AS update_id, false AS withdrawn
    FROM {select_with_filled_names(LATEST_SNAPSHOT, KEPT)}
    QUALIFY row_number() OVER (PARTITION BY brand, model ORDER BY row_id DESC) = 1
    UNION ALL
    SELECT brand, model, {CORE_MEASURES}, drivetrain, issued_at, 'update', update_id, withdrawn
    FROM {select_with_filled_names("spec_updates", f"withdrawn OR {KEPT}")})
SELECT * EXCLUDE (update_id, withdrawn) FROM candidates
QUALIFY row_number() OVER (PARTITION BY brand, model ORDER BY as_of DESC, update_id DESC NULLS LAST) = 1
    AND withdrawn IS NOT TRUE
"""

UPDATES_AGAINST_KNOWN_SPECS = f"""
SELECT update_id, snapshot_name, row_id AS known_row_id, s.range_km AS known_range_km,
    u.range_km - s.range_km AS range_change_km
FROM {select_with_filled_names(LISTING_MESSAGES, KEPT)} u
LEFT JOIN {select_with_filled_names("spec_snapshots", KEPT)} s ON s.brand = u.brand AND s.model = u.model AND delivered_at <= issued_at
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY delivered_at DESC, row_id DESC) = 1
"""

FEED_DELIVERY_DELAYS = """
WITH messages AS (
    SELECT update_id, make_timestamp(epoch_us(issued_at))::DATE AS issued_day,
        floor((epoch_us(received_at) - epoch_us(issued_at)) / 1e6)::BIGINT AS delay, count(*) AS deliveries
    FROM spec_updates GROUP BY ALL),
shares AS (SELECT *, cume_dist() OVER (PARTITION BY issued_day ORDER BY delay) AS share FROM messages)
SELECT issued_day, count(*) AS messages, sum(deliveries - 1)::BIGINT AS repeats, count(*) FILTER (delay < 0) AS early,
    min(delay) FILTER (share >= 0.5) AS median_delay_s, min(delay) FILTER (share >= 0.95) AS p95_delay_s,
    min(delay) FILTER (share >= 0.99) AS p99_delay_s, max(delay) AS max_delay_s
FROM shares
GROUP BY issued_day
"""
