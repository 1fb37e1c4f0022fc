"""Corpus table loading for jobs where compute costs far more than the scan."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.sources import filesystem
from wattshed.sources.tables import load_table, table_path

# Default Parquet row group size. A row group is the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 * 1024**2


def load_and_repartition(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Load a table, repartitioning it across all cores if it is a single small file that would run as one task."""
    df = load_table(spark, data_dir, table_name)
    fs, path = filesystem.locate(spark, table_path(data_dir, table_name))
    is_single_small_file = (
        fs.isFile(path) and fs.getContentSummary(path).getLength() <= ROW_GROUP_BYTES
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if is_single_small_file
        else df
    )
