"""DuckDB reference SQL for the star schema queries, used to compute expected results in tests."""

from wattshed.functions.sql import (
    CORE_MEASURES,
    FACT_MEASURES,
    KEPT,
    LATEST_SNAPSHOT,
    select_cleaned,
    select_with_filled_names,
)
from wattshed.history.sql import MERGE_UPDATES_INTO_SNAPSHOT


def model_dimension_subquery(table: str) -> str:
    """Return a subquery that builds the model dimension from ``table``, with surrogate keys in first-seen order."""
    return f"""(
        SELECT model, brand, brand_id, model_id
        FROM (SELECT brand, model, row_number() OVER (ORDER BY min(row_id)) AS model_id FROM {table} GROUP BY 1, 2)
        JOIN (SELECT brand, row_number() OVER (ORDER BY min(row_id)) AS brand_id FROM {table} GROUP BY 1)
        USING (brand))"""


DIMENSION_KEYS_FIRST_SEEN = f"WITH kept AS {select_with_filled_names('vehicle_specs', KEPT)} SELECT * FROM {model_dimension_subquery('kept')}"

STAR_AT_VEHICLE_GRAIN = f"""
SELECT row_id, dense_rank() OVER (ORDER BY model, brand) AS model_id, dense_rank() OVER (ORDER BY brand) AS brand_id,
    {FACT_MEASURES}
FROM {select_cleaned("vehicle_specs")}
"""

MODEL_NAME_FANOUT = f"""
SELECT model, count(DISTINCT brand) AS brands, count(*) AS source_rows, count(*) * count(DISTINCT brand) AS fact_rows,
    count(*) * (count(DISTINCT brand) - 1) AS surplus_rows
FROM {select_with_filled_names("vehicle_specs", KEPT)}
GROUP BY model
HAVING count(DISTINCT brand) > 1
"""

STAR_INTEGRITY_AUDIT = """
SELECT 'fact_without_model' AS problem, model_id AS member_id, count(*) AS row_count
FROM stored_facts ANTI JOIN stored_models USING (model_id) GROUP BY model_id
UNION ALL
SELECT 'repeated_fact', model_id, count(*)
FROM (SELECT * FROM stored_facts EXCEPT ALL SELECT DISTINCT * FROM stored_facts) GROUP BY model_id
UNION ALL
SELECT 'model_without_fact', model_id, 1 FROM stored_models ANTI JOIN stored_facts USING (model_id)
UNION ALL
SELECT 'model_without_brand', model_id, 1 FROM stored_models ANTI JOIN stored_brands USING (brand_id)
UNION ALL
SELECT 'brand_mismatch', model_id, 1 FROM stored_models m JOIN stored_brands b USING (brand_id) WHERE m.brand <> b.brand
UNION ALL
SELECT 'brand_without_model', brand_id, 1 FROM stored_brands ANTI JOIN stored_models USING (brand_id)
"""

_NEW_MODELS = f"""
kept AS {select_cleaned(LATEST_SNAPSHOT)},
new_models AS (
    SELECT (SELECT coalesce(max(model_id), 0) FROM stored_models) + row_number() OVER (ORDER BY min(row_id))
        AS model_id, model, brand
    FROM kept ANTI JOIN stored_models USING (brand, model)
    GROUP BY brand, model)"""

MERGE_DIMENSIONS_STABLE_KEYS = f"""
WITH {_NEW_MODELS},
brands AS (
    SELECT brand_id, brand FROM stored_brands
    UNION ALL
    SELECT (SELECT coalesce(max(brand_id), 0) FROM stored_brands) + row_number() OVER (ORDER BY min(row_id)), brand
    FROM kept ANTI JOIN stored_brands USING (brand)
    GROUP BY brand)
SELECT model_id, model, brand, brand_id, false AS is_new FROM stored_models
UNION ALL
SELECT model_id, model, brand, brand_id, true FROM new_models JOIN brands USING (brand)
"""

UPSERT_FACTS_FROM_SNAPSHOT = f"""
WITH {_NEW_MODELS},
models AS (SELECT model_id, model, brand FROM stored_models UNION ALL SELECT * FROM new_models),
fresh AS (SELECT model_id, {FACT_MEASURES}, 'snapshot' AS origin FROM kept JOIN models USING (brand, model))
SELECT * FROM fresh
UNION ALL
SELECT model_id, {FACT_MEASURES}, 'stored' FROM stored_facts WHERE model_id NOT IN (SELECT model_id FROM fresh)
"""

RETIRED_MODELS = f"""
SELECT model_id, brand, model,
    CASE WHEN in_feed THEN 'withdrawn' WHEN last_listed IS NULL THEN 'never_listed' ELSE 'delisted' END AS reason,
    last_listed
FROM stored_models
ANTI JOIN ({MERGE_UPDATES_INTO_SNAPSHOT}) USING (brand, model)
LEFT JOIN (SELECT DISTINCT brand, model, true AS in_feed FROM {select_with_filled_names("spec_updates", "withdrawn")}) USING (brand, model)
LEFT JOIN (SELECT brand, model, max(snapshot_name) AS last_listed FROM {select_with_filled_names("spec_snapshots", KEPT)} GROUP BY ALL)
    USING (brand, model)
"""

VEHICLE_FULL = f"""
SELECT model_id, model, b.brand, {CORE_MEASURES}, cargo_volume_l, towing_capacity_kg
FROM stored_facts JOIN stored_models USING (model_id) JOIN stored_brands b USING (brand_id)
"""
