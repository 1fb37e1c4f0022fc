"""Idempotent writers that overwrite the output of earlier runs, so that every job can be rerun.

A zone stores each table in a ``table=<name>`` partition directory. A single dynamic partition overwrite can then
replace any number of tables without touching the others, and a write that fails before its commit changes nothing.
"""

import csv
import io
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wattshed.session import run_concurrently
from wattshed.sources import filesystem
from wattshed.sources.scratch import materialize
from wattshed.sources.tables import create_local_df, table_path

TABLE_COL = "table"
MAX_REPORT_ROWS = 10_000


def table_folder(zone: str, name: str) -> str:
    """Return the partition directory of a table in a zone."""
    return filesystem.join(zone, f"{TABLE_COL}={filesystem.escape_path_name(name)}")


def overwrite_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the table ``<name>.parquet`` in ``output_dir`` and read it back."""
    path = table_path(output_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.escape_glob(path))


def _has_table_column(df: DataFrame) -> bool:
    return TABLE_COL in map(str.lower, df.columns)


def _write_partitions(df: DataFrame, zone: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        TABLE_COL
    ).parquet(zone)


def replace_table(
    df: DataFrame, zone: str, name: str, has_rows: bool | None = None
) -> str:
    """Overwrite one table in a zone and return its path. Pass ``has_rows``, if known, to skip the ``isEmpty`` check."""
    path = table_folder(zone, name)
    if _has_table_column(df):
        # The overwrite clears the directory first, so materialize to surface any errors before data is deleted.
        materialize(df, "table").write.mode("overwrite").parquet(path)
    elif has_rows or (has_rows is None and not df.isEmpty()):
        _write_partitions(df.withColumn(TABLE_COL, lit(name)), zone)
    else:
        df.limit(0).write.mode("overwrite").parquet(path)
    return path


def replace_tables(
    df: DataFrame,
    table_col: Column,
    columns: Sequence[Column],
    zone: str,
    row_counts: Mapping[str, int],
) -> None:
    """Overwrite the tables in ``row_counts`` with the selected ``columns``, routing each row by ``table_col``.

    All tables share one write, except for empty tables and those that have their own column named 'table'.
    """
    has_column_conflict = _has_table_column(df.select(*columns))
    batched_tables = {
        name for name, count in row_counts.items() if count and not has_column_conflict
    }
    if batched_tables:
        _write_partitions(df.select(*columns, table_col.alias(TABLE_COL)), zone)
    run_concurrently(
        df.sparkSession,
        lambda name: replace_table(
            df.filter(table_col == name).select(*columns),
            zone,
            name,
            row_counts[name] > 0,
        ),
        row_counts.keys() - batched_tables,
    )


def count_rows_by_table(spark: SparkSession, zone: str) -> DataFrame:
    """Return the ``row_count`` of each non-empty ``table`` in a zone, from Parquet footers and regardless of schema."""
    if not filesystem.exists(spark, zone):
        return create_local_df(spark, [], f"`{TABLE_COL}` string, row_count long")
    reader = spark.read.schema(f"`{TABLE_COL}` string").option(
        "ignoreInvalidPartitionPaths", True
    )
    return (
        reader.parquet(filesystem.escape_glob(zone))
        .groupBy(TABLE_COL)
        .agg(F.count("*").alias("row_count"))
    )


def write_csv_report(
    report_df: DataFrame, path: str, order_by: Sequence[Column | str]
) -> None:
    """Write a small sorted report as a single CSV file with a header, overwriting any existing file."""
    rows = report_df.orderBy(*order_by).take(MAX_REPORT_ROWS + 1)
    if len(rows) > MAX_REPORT_ROWS:
        raise ValueError(
            f"A report file holds at most {MAX_REPORT_ROWS} rows; write a table instead"
        )
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([report_df.columns, *rows])
    filesystem.write_text(report_df.sparkSession, path, buffer.getvalue())
