"""Queries that build, update, serve and audit the star schema."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.cleaning.vehicles import clean, kept_rows
from wattshed.history.feed import apply_updates, build_catalogue
from wattshed.history.snapshots import get_latest_snapshot
from wattshed.operators.joins import skew_aware_join
from wattshed.schema import FACT_MEASURES
from wattshed.sources.scratch import new_scratch_path
from wattshed.sources.sinks import overwrite_table
from wattshed.sources.tables import load_table
from wattshed.star.audit import (
    find_integrity_violations,
    compute_name_fanout,
    find_retired_models,
)
from wattshed.star.build import (
    VEHICLE_JOIN_KEY,
    build_dimensions,
    build_star,
    distinct_vehicles,
)
from wattshed.star.merge import get_max_key, merge_dimensions, new_models, upsert_facts
from wattshed.star.repair import write_repaired_star
from wattshed.star.tables import STORED_TABLE_NAMES, read_star, write_star


def dimension_keys_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential surrogate keys, starting at 1, to the export's brands and models in order of first appearance.

    Returns one row per brand and model among the rows retained by cleaning. Ordering depends only on ``row_id``, so
    the keys are stable under repartitioning.
    """
    _, models_df = build_dimensions(
        kept_rows(load_table(spark, data_dir, "vehicle_specs")), "row_id"
    )
    return models_df


def star_at_vehicle_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a star schema with exactly one fact per cleaned row, and return those facts.

    Rows are joined to the model dimension on brand and model. Keys are assigned by name in code-point order, not by
    row order.
    """
    star = build_star(
        clean(load_table(spark, data_dir, "vehicle_specs")),
        None,
        VEHICLE_JOIN_KEY,
        keep=["row_id"],
    )
    written_star = write_star(star, new_scratch_path(spark, "star"))
    facts_df = skew_aware_join(
        written_star.facts,
        written_star.models.select("model_id", "brand_id"),
        ["model_id"],
    )
    return facts_df.select("row_id", "model_id", "brand_id", *FACT_MEASURES)


def model_name_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model names that cause fan-out when facts are joined on model name alone.

    Returns one row per name shared by multiple brands. Each source row with that name produces one fact per brand,
    and all but one of those are surplus.
    """
    return compute_name_fanout(kept_rows(load_table(spark, data_dir, "vehicle_specs")))


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity and consistency of the three stored tables.

    Returns one row per ``problem`` and dimension member: a missing parent, an unused member, a brand name mismatch or
    duplicate facts.
    """
    return find_integrity_violations(read_star(spark, data_dir, STORED_TABLE_NAMES))


def repair_stored_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a consistent copy of the stored star schema, merging spelling variants and quarantining invalid facts.

    Returns one row per stored fact with its repaired dimension member, classified as 'kept', 'repeat' (a duplicate of
    a kept fact) or 'orphan' (no matching model).
    """
    return write_repaired_star(
        read_star(spark, data_dir, STORED_TABLE_NAMES), new_scratch_path(spark, "star")
    )


def merge_dimensions_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot into the stored dimensions, keeping existing surrogate keys stable.

    Writes both dimensions and returns the model dimension. New members get keys after the current maximum, in order
    of first appearance, and new models are flagged with ``is_new``.
    """
    snapshot_df = kept_rows(
        get_latest_snapshot(load_table(spark, data_dir, "spec_snapshots"))
    )
    brands_df, models_df = merge_dimensions(
        snapshot_df,
        "row_id",
        load_table(spark, data_dir, "stored_brands"),
        load_table(spark, data_dir, "stored_models"),
    )
    output_dir = new_scratch_path(spark, "dimensions")
    overwrite_table(brands_df, output_dir, "dim_brand")
    written_df = overwrite_table(models_df, output_dir, "dim_model")
    return written_df.select("model_id", "model", "brand", "brand_id", "is_new")


def upsert_facts_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot into the stored facts, preserving facts for models that are not in the snapshot.

    Facts for each model in the snapshot are replaced with one fact per cleaned row. Returns the written table, with
    each fact's ``origin``.
    """
    cleaned_df = clean(
        get_latest_snapshot(load_table(spark, data_dir, "spec_snapshots"))
    )
    models_df = load_table(spark, data_dir, "stored_models").drop("brand_id")
    added_df = new_models(
        distinct_vehicles(cleaned_df, "row_id"),
        models_df,
        get_max_key(models_df, "model_id"),
    )
    facts_df = upsert_facts(
        cleaned_df,
        models_df.unionByName(added_df),
        load_table(spark, data_dir, "stored_facts"),
    )
    return overwrite_table(
        facts_df, new_scratch_path(spark, "upsert"), "fact_vehicle_spec"
    )


def retired_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored models that are no longer sold but are still included in every report.

    Returns one row per model that is 'withdrawn' by the feed, 'delisted' from the latest snapshot or 'never_listed'
    in any snapshot.
    """
    snapshots_df = load_table(spark, data_dir, "spec_snapshots")
    catalogue_df = apply_updates(
        build_catalogue(get_latest_snapshot(snapshots_df)),
        load_table(spark, data_dir, "spec_updates"),
    )
    return find_retired_models(
        load_table(spark, data_dir, "stored_models"),
        catalogue_df,
        kept_rows(snapshots_df),
    )


def vehicle_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored star schema as SQL views for analysts, and return the denormalized view.

    Returns one row per fact that has both a model and a brand. Duplicate facts are not removed.
    """
    return read_star(spark, data_dir, STORED_TABLE_NAMES).register_views()
