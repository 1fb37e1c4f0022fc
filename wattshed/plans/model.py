"""Model: build the star schema from the latest processed snapshot, or merge the snapshot into an existing one."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from wattshed.sources import filesystem
from wattshed.sources.datasets import get_latest_dataset
from wattshed.sources.tables import read_parquet
from wattshed.sources.zones import Zones
from wattshed.star.build import MODEL_NAME_JOIN_KEY, build_star
from wattshed.star.merge import merge_dimensions, upsert_facts
from wattshed.star.tables import StarSchema, TableListener, read_star, write_star

log = logging.getLogger(__name__)


def _read_latest_processed(
    spark: SparkSession, zones: Zones
) -> tuple[DataFrame, Column]:
    """Return the latest processed table (by name) and its sort key: ``row_id`` if present, otherwise file order."""
    dataset = get_latest_dataset(spark, zones.processed)
    log.info("Modelling %s", dataset.entry.path)
    processed = read_parquet(spark, dataset.entry.path)
    file_name = col("_metadata.file_name")
    file_order = struct(
        length(file_name).alias("digits"), file_name, "_metadata.row_index"
    )
    return processed, col("row_id") if "row_id" in processed.columns else file_order


def run_model(
    spark: SparkSession,
    zones: Zones,
    match_on: Sequence[str] = MODEL_NAME_JOIN_KEY,
    on_written: TableListener | None = None,
) -> StarSchema:
    """Overwrite the star schema and return it as written. Surrogate keys are assigned in order of first appearance."""
    return write_star(
        build_star(*_read_latest_processed(spark, zones), match_on),
        zones.modeled,
        on_written,
    )


def run_merge(
    spark: SparkSession, zones: Zones, existing_dir: str, output_dir: str
) -> StarSchema:
    """Merge the latest processed snapshot into an existing star schema, write it to ``output_dir``, and return it.

    Unlike ``run_model``, this preserves all surrogate keys and the facts of models missing from the snapshot.
    """
    if filesystem.qualify_path(spark, existing_dir) == filesystem.qualify_path(
        spark, output_dir
    ):
        raise ValueError(
            "The merged star cannot replace the stored star that it is read from"
        )
    existing_star = read_star(spark, existing_dir)
    processed, row_order = _read_latest_processed(spark, zones)
    brands, models = merge_dimensions(
        processed, row_order, existing_star.brands, existing_star.models
    )
    facts = upsert_facts(processed, models, existing_star.facts)
    return write_star(
        StarSchema(brands, models.drop("is_new"), facts.drop("origin")), output_dir
    )
