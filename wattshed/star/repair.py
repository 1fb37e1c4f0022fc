"""Repair inconsistencies between the fact and dimension tables of a star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from wattshed.matching.names import map_canonical_brands
from wattshed.operators.joins import broadcast_if_small, skew_aware_join
from wattshed.operators.ordered import number_rows
from wattshed.schema import FACT_MEASURES, VEHICLE_KEY
from wattshed.sources.scratch import materialize
from wattshed.star.merge import get_max_key
from wattshed.star.tables import (
    BRAND_COLUMNS,
    MODEL_COLUMNS,
    TABLE_NAMES,
    StarSchema,
    write_version,
)

QUARANTINE_TABLE = "quarantined_facts"


def _repair_brands(brands: DataFrame, brand_mapping: DataFrame) -> DataFrame:
    is_canonical = col("brand") == col("canonical_brand")
    missing_brands = (
        brand_mapping.filter(is_canonical)
        .select("brand")
        .join(brands, "brand", "left_anti")
    )
    new_brands = number_rows(
        missing_brands, ["brand"], "brand_id", get_max_key(brands, "brand_id")
    )
    retained_brands = brands.join(
        brand_mapping.filter(~is_canonical), "brand", "left_anti"
    )
    return materialize(
        retained_brands.select(*BRAND_COLUMNS).unionByName(new_brands), "brands"
    )


def repair(star: StarSchema) -> tuple[StarSchema, DataFrame]:
    """Return the repaired star schema and the quarantined facts, whose ``outcome`` is 'orphan' or 'repeat'.

    Brand names are normalized to the spelling most models use, and each model's brand key is looked up by name.
    Models with the same normalized brand and name are merged under their smallest key, and their facts are remapped
    to it. Merged duplicates are dropped from the dimensions; other unreferenced members are kept. This is idempotent.
    """
    brand_mapping = materialize(
        map_canonical_brands(star.models).select("brand", "canonical_brand"),
        "spellings",
    )
    brands = _repair_brands(star.brands, brand_mapping)

    normalized = skew_aware_join(star.models, brand_mapping, ["brand"]).withColumn(
        "brand", col("canonical_brand")
    )
    merged = materialize(
        normalized.groupBy(*VEHICLE_KEY).agg(F.min("model_id").alias("merged_id")),
        "merged",
    )
    key_mapping = materialize(
        normalized.join(merged, list(VEHICLE_KEY)).select("model_id", "merged_id"),
        "keys",
    )
    models = skew_aware_join(
        merged.withColumnRenamed("merged_id", "model_id"), brands, ["brand"]
    ).select(*MODEL_COLUMNS)

    rekeyed = skew_aware_join(star.facts, key_mapping, ["model_id"], "left").select(
        struct(
            coalesce("merged_id", "model_id").alias("model_id"), *FACT_MEASURES
        ).alias("fact"),
        isnull("merged_id").alias("is_orphan"),
        monotonically_increasing_id().alias("number"),
    )
    rekeyed = materialize(rekeyed, "facts")
    # Join on the unique row ID to avoid skew from heavily duplicated facts.
    first_rows = (
        rekeyed.groupBy("fact")
        .agg(F.min("number").alias("number"), lit(True).alias("is_first"))
        .drop("fact")
    )
    outcome = when(col("is_orphan"), "orphan").when(isnull("is_first"), "repeat")
    labeled = rekeyed.join(first_rows, "number", "left").select(
        "fact.*", outcome.alias("outcome")
    )
    labeled = materialize(labeled, "judged")
    return StarSchema(
        brands, models, labeled.filter(isnull("outcome")).drop("outcome")
    ), labeled.dropna(subset="outcome")


def write_repaired_star(star: StarSchema, folder: str) -> DataFrame:
    """Atomically publish the repaired and quarantine tables, and return all written facts joined to their models."""
    repaired, quarantined_facts = repair(star)
    tables = {
        **dict(zip(TABLE_NAMES, repaired.tables())),
        QUARANTINE_TABLE: quarantined_facts,
    }
    _, models, valid_facts, quarantined_facts = write_version(tables, folder)
    facts = valid_facts.withColumn("outcome", lit("kept")).unionByName(
        quarantined_facts
    )
    enriched = facts.join(broadcast_if_small(models), "model_id", "left")
    return enriched.select(
        "outcome", "model_id", "model", "brand", "brand_id", *FACT_MEASURES
    )
