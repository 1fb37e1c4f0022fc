"""Incrementally load a star schema from the feed. Brand and model surrogate keys never change once assigned."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wattshed.cleaning.vehicles import clean
from wattshed.functions.specs import passes_cleaning
from wattshed.operators.joins import broadcast_if_small, skew_aware_join
from wattshed.schema import CORE_MEASURES, FACT_MEASURES, VEHICLE_KEY
from wattshed.sources import filesystem
from wattshed.sources.batch_log import BATCH_COL, BatchLog
from wattshed.sources.scratch import materialize
from wattshed.star.build import (
    VEHICLE_JOIN_KEY,
    build_facts,
    distinct_vehicles,
    with_brand_keys,
)
from wattshed.star.merge import get_max_key, build_new_brands, new_models
from wattshed.star.tables import TABLE_NAMES, publish_tables, read_manifest
from wattshed.streaming.base import StreamJob, deduplicate_listings

# Batch ID for dimension members seeded before the stream started.
_STORED_BATCH_ID = -1

_FACT_SCHEMA = (
    "update_id long, model_id long, top_speed_kmh int, battery_capacity_kwh double, range_km int, "
    "length_m double, width_m double, height_m double, cargo_volume_l double, towing_capacity_kg int"
)


class StarLoader(StreamJob):
    """Append one fact per listing message to a star schema that ``read_star`` and the reports can read."""

    @property
    def _brands(self) -> BatchLog:
        return self._log("dim_brand", "brand string, brand_id long", ["brand"])

    @property
    def _models(self) -> BatchLog:
        schema = "model string, brand string, brand_id long, model_id long"
        return self._log("dim_model", schema, VEHICLE_KEY)

    @property
    def _facts(self) -> BatchLog:
        return self._log("fact_vehicle_spec", _FACT_SCHEMA)

    def _publish(self, batch_id: int, max_brand_id: int, max_model_id: int) -> None:
        """Publish all three tables as of a batch, recording the maximum keys so later batches avoid a scan."""
        logs = zip(TABLE_NAMES, (self._brands, self._models, self._facts))
        tables = {name: (log.stored_schema, log.live_folders()) for name, log in logs}
        publish_tables(
            self.spark,
            self.folder,
            tables,
            batch=batch_id,
            last_keys=[max_brand_id, max_model_id],
        )

    def seed(self, brands: DataFrame, models: DataFrame) -> None:
        """Seed the star schema with existing dimensions. No-op if the job has already been seeded or started."""
        if filesystem.exists(self.spark, self.checkpoint) or read_manifest(
            self.spark, self.folder
        ):
            return
        self._brands.append(brands, _STORED_BATCH_ID)
        self._models.append(models, _STORED_BATCH_ID)
        brands = self._brands.read()
        models = self._models.read()
        # Stored models may reference deleted brands; those keys must not be reused for new brands.
        max_brand_id = get_max_key(
            brands.select("brand_id").union(models.select("brand_id")), "brand_id"
        )
        self._publish(_STORED_BATCH_ID, max_brand_id, get_max_key(models, "model_id"))

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query."""
        cleaned = clean(
            deduplicate_listings(feed.filter(passes_cleaning()), self.remember_ids_for)
        )
        return self._for_each_stateful_batch(
            cleaned.select("update_id", *VEHICLE_KEY, *FACT_MEASURES), self.handle
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append new brands, new models and facts, then publish them atomically.

        New surrogate keys depend only on this batch and earlier ones, so a replay assigns the same keys.
        """
        manifest = read_manifest(self.spark, self.folder)
        if manifest.get("batch", _STORED_BATCH_ID) >= batch_id:
            return
        max_brand_id, max_model_id = manifest.get("last_keys", (0, 0))
        vehicles = distinct_vehicles(batch_df, "update_id")
        added_brands = build_new_brands(
            vehicles, self._brands.read(batch_id - 1, near=vehicles), max_brand_id
        )
        self._brands.append(added_brands, batch_id)

        models = self._models.read(batch_id - 1, near=vehicles)
        existing_models = materialize(
            models.join(broadcast_if_small(vehicles), list(VEHICLE_KEY), "left_semi"),
            "known",
        )
        added_models = new_models(vehicles, existing_models, max_model_id)
        self._models.append(
            with_brand_keys(added_models, self._brands.read(batch_id, near=vehicles)),
            batch_id,
        )

        batch_models = added_models.unionByName(
            existing_models.select(*added_models.columns)
        )
        self._facts.append(
            build_facts(batch_df, batch_models, VEHICLE_JOIN_KEY, keep=["update_id"]),
            batch_id,
        )
        self._publish(
            batch_id,
            max_brand_id + added_brands.count(),
            max_model_id + added_models.count(),
        )

    def result(self) -> DataFrame:
        """Return the facts joined to the model dimension, with ``is_new`` marking models added by the stream."""
        facts = skew_aware_join(
            self._facts.read().drop(BATCH_COL), self._models.read(), ["model_id"]
        )
        is_new = (col(BATCH_COL) != _STORED_BATCH_ID).alias("is_new")
        return facts.select(
            "update_id", *VEHICLE_KEY, "brand_id", "model_id", is_new, *CORE_MEASURES
        )
