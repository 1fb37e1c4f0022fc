"""Read named Parquet tables from a data directory, and create small DataFrames from Python values."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattshed.sources import filesystem


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named Parquet table in a data directory."""
    return filesystem.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or a directory of part files."""
    return spark.read.parquet(filesystem.escape_glob(path))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a data directory."""
    return read_parquet(spark, table_path(data_dir, name))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow keeps it in the JVM and gives Spark size statistics."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
