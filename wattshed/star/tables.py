"""Read and write the three star schema tables, and register them as SQL views."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wattshed.operators.joins import broadcast_if_small, skew_aware_join
from wattshed.schema import CARGO_COL, CORE_MEASURES, TOWING_COL
from wattshed.sources import filesystem
from wattshed.sources.batch_log import read_parts
from wattshed.sources.sinks import overwrite_table
from wattshed.sources.tables import load_table, table_path

TABLE_NAMES = ("dim_brand", "dim_model", "fact_vehicle_spec")
STORED_TABLE_NAMES = ("stored_brands", "stored_models", "stored_facts")

BRAND_COLUMNS = ("brand", "brand_id")
MODEL_COLUMNS = ("model", "brand", "brand_id", "model_id")

_MANIFEST = "_star.json"

# Callback invoked with each table's name and path as soon as it is written.
TableListener = Callable[[str, str], None]


@dataclass(frozen=True)
class StarSchema:
    """Fact and dimension tables. Facts reference models by ``model_id``; models reference brands by ``brand_id``."""

    brands: DataFrame
    models: DataFrame
    facts: DataFrame

    def tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the tables in ``TABLE_NAMES`` order."""
        return self.brands, self.models, self.facts

    def vehicle_full(self) -> DataFrame:
        """Inner join the facts to both dimensions, taking the brand name from the brand dimension."""
        with_models = skew_aware_join(
            self.facts,
            self.models.select("model_id", "model", "brand_id"),
            ["model_id"],
        )
        with_brands = with_models.join(
            broadcast_if_small(self.brands.select(*BRAND_COLUMNS)), "brand_id"
        )
        return with_brands.select(
            "model_id", "model", "brand", *CORE_MEASURES, CARGO_COL, TOWING_COL
        )

    def register_views(self) -> DataFrame:
        """Create or replace temp views for the tables and their join, and return the ``vehicle_full`` view."""
        self.brands.createOrReplaceTempView("dim_brand")
        self.models.createOrReplaceTempView("dim_model")
        self.facts.createOrReplaceTempView("fact_vehicle")
        self.vehicle_full().createOrReplaceTempView("vehicle_full")
        return self.facts.sparkSession.table("vehicle_full")


def read_manifest(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return the manifest last written to ``folder`` by ``publish_tables``, or an empty dict if there is none."""
    return filesystem.read_json(spark, filesystem.join(folder, _MANIFEST)) or {}


def publish_tables(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, tuple[str, Sequence[str]]],
    **metadata: Any
) -> None:
    """Publish tables atomically by writing a manifest of their schemas and part paths relative to ``folder``."""
    prefix = filesystem.join(folder, "")
    entries = {
        name: {"schema": schema, "parts": [part.removeprefix(prefix) for part in parts]}
        for name, (schema, parts) in tables.items()
    }
    filesystem.write_json(
        spark, filesystem.join(folder, _MANIFEST), {**metadata, "tables": entries}
    )


def write_version(
    tables: Mapping[str, DataFrame],
    folder: str,
    on_written: TableListener | None = None,
) -> list[DataFrame]:
    """Atomically replace a set of related tables, and return the written tables.

    Writes alternate between two version folders. The inactive one is written and then published, so an interrupted
    write leaves the previous version intact for readers.
    """
    spark = next(iter(tables.values())).sparkSession
    version = (
        "version_b"
        if read_manifest(spark, folder).get("version") == "version_a"
        else "version_a"
    )
    version_folder = filesystem.join(folder, version)
    written = {}
    for name, df in tables.items():
        written[name] = overwrite_table(df, version_folder, name)
        if on_written:
            on_written(name, table_path(version_folder, name))
    table_specs = {
        name: (df.schema.toDDL(), [table_path(version_folder, name)])
        for name, df in written.items()
    }
    publish_tables(spark, folder, table_specs, version=version)
    return list(written.values())


def write_star(
    star: StarSchema, folder: str, on_written: TableListener | None = None
) -> StarSchema:
    """Atomically replace all three tables, and return the written star schema."""
    return StarSchema(
        *write_version(dict(zip(TABLE_NAMES, star.tables())), folder, on_written)
    )


def read_star(
    spark: SparkSession, folder: str, table_names: tuple[str, str, str] = TABLE_NAMES
) -> StarSchema:
    """Read the brand, model and fact tables via the manifest, or directly by name if none have been published."""
    published = read_manifest(spark, folder).get("tables")
    if not published:
        return StarSchema(*[load_table(spark, folder, name) for name in table_names])

    def read_published_table(name: str) -> DataFrame:
        parts = [filesystem.join(folder, part) for part in published[name]["parts"]]
        return read_parts(spark, parts, published[name]["schema"])

    return StarSchema(*map(read_published_table, table_names))
