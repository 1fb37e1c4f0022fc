"""Load: publish processed tables to the data lake and reconcile the copies with their sources."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64

from wattshed.functions.text import quoted
from wattshed.session import run_concurrently
from wattshed.sources import filesystem
from wattshed.sources.datasets import (
    Dataset,
    get_latest_dataset,
    list_datasets,
    list_part_files,
)
from wattshed.sources.sinks import replace_table
from wattshed.sources.tables import create_local_df, read_parquet
from wattshed.sources.zones import LAKE_SETTING, Zones

log = logging.getLogger(__name__)

RECONCILIATION_SCHEMA = (
    "table_name string, status string, processed_rows long, lake_rows long"
)


def get_published_zone(spark: SparkSession, zones: Zones) -> str:
    """Return the lake path for processed tables. Unlike the lake's raw zone, it is required."""
    zone = zones.lake_zone(spark, "processed")
    if zone is None:
        raise ValueError(f"No lake is configured; pass one or set {LAKE_SETTING}")
    return zone


def _has_parquet_files(spark: SparkSession, dataset: Dataset) -> bool:
    return any(
        part.name.endswith(".parquet") for part in list_part_files(spark, dataset.entry)
    )


def run_load(spark: SparkSession, zones: Zones) -> str:
    """Fully overwrite the lake copy of the latest processed table (by name) and return the table name."""
    dataset = get_latest_dataset(spark, zones.processed)
    if not _has_parquet_files(spark, dataset):
        raise FileNotFoundError(f"{dataset.entry.path} holds no Parquet data")
    path = replace_table(
        read_parquet(spark, dataset.entry.path),
        get_published_zone(spark, zones),
        dataset.name,
    )
    log.info("Published %s to %s", dataset.entry.path, path)
    return dataset.name


def _fingerprint(spark: SparkSession, dataset: Dataset | None) -> tuple | None:
    """Return a table's row count, checksum and column types, independent of row order and file layout."""
    if dataset is None or not _has_parquet_files(spark, dataset):
        return None
    df = read_parquet(spark, dataset.entry.path)
    # xxhash64 skips nulls, so include null flags to detect a value shifting into an adjacent null column.
    columns = [col(quoted(name)) for name in df.columns]
    checksum = F.sum(xxhash64(*columns, *map(isnull, columns)).cast("decimal(38,0)"))
    return *df.agg(count("*"), checksum).first(), df.dtypes


def reconcile(spark: SparkSession, zones: Zones) -> DataFrame:
    """Report each processed table's lake copy as 'identical', 'different', 'unpublished' or 'only_in_lake'."""
    processed_tables, lake_tables = (
        (
            {dataset.name: dataset for dataset in list_datasets(spark, zone)}
            if filesystem.exists(spark, zone)
            else {}
        )
        for zone in (zones.processed, get_published_zone(spark, zones))
    )

    def compare_table(name: str) -> tuple:
        source_fingerprint = _fingerprint(spark, processed_tables.get(name))
        lake_fingerprint = _fingerprint(spark, lake_tables.get(name))
        if source_fingerprint and lake_fingerprint:
            status = (
                "identical" if source_fingerprint == lake_fingerprint else "different"
            )
        else:
            status = "only_in_lake" if lake_fingerprint else "unpublished"
        return (
            name,
            status,
            source_fingerprint and source_fingerprint[0],
            lake_fingerprint and lake_fingerprint[0],
        )

    return create_local_df(
        spark,
        run_concurrently(
            spark, compare_table, sorted({*processed_tables, *lake_tables})
        ),
        RECONCILIATION_SCHEMA,
    )
