"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each record is assigned to the shard with the highest score for its key. A score depends only on the key and on that
shard's index and weight. As a result, adding a shard only moves records into it, removing a shard only moves its own
records, and changing a weight only moves records to or from that shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from wattshed.llm.columns import column, get_passthrough_columns, get_unused_column_name
from wattshed.llm.numbering import RowOrder, number_rows_per_group, shuffled_order

Shards = int | Sequence[float]


def rendezvous_shard(key: Column, shards: Shards, seed: int = 0) -> Column:
    """Return the shard for a key. ``shards`` is either a count of equally weighted shards or a sequence of weights.

    A shard's expected share of keys is proportional to its weight; weight 0 disables it. Keys are hashed as strings,
    so widening their type does not change assignments. All null keys map to the same shard.
    """
    weights = [1.0] * shards if isinstance(shards, int) else list(map(float, shards))
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shards need finite weights of 0 or more, and at least one above 0"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        key_hash = shiftrightunsigned(
            xxhash64(lit(seed), key.cast("string"), shard), 12
        )
        score = when(weight > 0, log((key_hash + 0.5) / 2.0**52) / weight)
        return struct(score.alias("score"), shard.alias("shard"))

    return array_max(transform(lit(weights), score_shard))["shard"]


def assign_shards(
    df: DataFrame,
    shards: Shards,
    key_col: str = "doc_id",
    *,
    order: RowOrder | None = None,
    seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a consecutive zero-based row number within the shard.

    Slots follow ``order``, which defaults to a pseudo-random ordering determined by the key and seed. No single task
    holds an entire shard.

    Rows with equal keys, including null, share a shard and get adjacent slots in arbitrary order. Other columns do
    not affect the assignment. Existing ``shard`` and ``slot`` columns are overwritten. Empty input gives empty output.
    """
    order = order or shuffled_order(df.sparkSession, column(key_col), seed=seed)
    shard_col = get_unused_column_name(df, "shard")
    slot_col = get_unused_column_name(df, "slot")
    numbered_df = number_rows_per_group(
        df.withColumn(shard_col, rendezvous_shard(column(key_col), shards, seed)),
        shard_col,
        order,
        slot_col,
    )
    passthrough_cols = map(column, get_passthrough_columns(df, ["shard", "slot"]))
    return numbered_df.select(
        *passthrough_cols, col(shard_col).alias("shard"), col(slot_col).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new ``shard=<n>`` Parquet partition per shard. Reading its files by name yields rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
