"""Consecutive row numbering within groups that are too large for a single task."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from wattshed.llm.columns import get_unused_column_name
from wattshed.operators.joins import get_shuffle_partitions


@dataclass(frozen=True)
class RowOrder:
    """A row ordering by range bucket (``stretch``), then by ``within``. One task sorts each (group, bucket) pair."""

    stretch: Column
    within: Column


def shuffled_order(
    spark: SparkSession, key: Column, *tie_breakers: Column, seed: int = 0
) -> RowOrder:
    """Return a pseudo-random ordering that depends only on the values and the seed, not on partitioning."""
    key_hash = xxhash64(lit("order"), lit(seed), key)
    bucket_bits = (4 * get_shuffle_partitions(spark)).bit_length()
    sort_keys = [
        expr.alias(f"by{index}")
        for index, expr in enumerate([key_hash, key, *tie_breakers])
    ]
    return RowOrder(shiftright(key_hash, 64 - bucket_bits), struct(*sort_keys))


def stored_order() -> RowOrder:
    """Return an ordering by file name and position in the file. Only valid directly after reading a table."""
    split = struct(
        input_file_name().alias("file"), input_file_block_start().alias("start")
    )
    return RowOrder(split, monotonically_increasing_id())


def number_rows_per_group(
    df: DataFrame,
    group_col: str,
    order: RowOrder,
    output_col: str,
    bucket_col: str | None = None,
) -> DataFrame:
    """Add a zero-based row number per group as the bigint column ``output_col``. ``group_col`` must not contain nulls.

    Bucket sizes are computed first, reading only the columns that define the buckets. Rows are then shuffled once, by
    group and bucket, and their numbers are offset by the total size of the preceding buckets. Pass ``bucket_col`` to
    keep each row's bucket in the output, so that a later join on group and bucket needs no extra shuffle.
    """
    temp_bucket_col, sort_col, offset_col = (
        get_unused_column_name(df, stem) for stem in ("stretch", "within", "before")
    )
    bucket_col = bucket_col or temp_bucket_col
    df = df.withColumns({bucket_col: order.stretch, sort_col: order.within})
    sizes_df = df.groupBy(group_col, bucket_col).agg(count("*").alias(offset_col))
    offsets_df = sizes_df.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.partitionBy(group_col).orderBy(bucket_col))
        - col(offset_col),
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(sort_col)
    )
    numbered_df = df.join(
        offsets_df.hint("shuffle_hash"), [group_col, bucket_col]
    ).withColumn(output_col, col(offset_col) + row_number - 1)
    return numbered_df.drop(temp_bucket_col, sort_col, offset_col)
