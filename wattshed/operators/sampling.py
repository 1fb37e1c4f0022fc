"""Deterministic stratified sampling with an exact sample size per group."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, shiftright, xxhash64

from wattshed.operators.joins import skew_aware_join
from wattshed.operators.ordered import add_running_totals
from wattshed.sources.scratch import materialize

_BAND_BITS = 8


def sample_per_group(
    df: DataFrame,
    group_col: str,
    key_col: str,
    quota: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample ``quota(group_size)`` rows from each non-null group.

    Adds ``group_size`` and ``draw_no``, which numbers each group's sampled rows in ``key_col`` order.

    The rows with the smallest hashes of their unique key are selected, so the sample does not depend on the data
    layout. Row counts per hash band give the band in which each quota is reached; only the rows up to that band are
    shuffled and ranked.
    """
    hashed = df.withColumn("_lot", xxhash64(lit(seed), key_col))
    band = shiftright("_lot", 64 - _BAND_BITS)
    group_window = Window.partitionBy(group_col)
    cutoffs = (
        hashed.groupBy(group_col, band.alias("_band"))
        .count()
        .withColumn("group_size", F.sum("count").over(group_window))
        .withColumn("_reached", F.sum("count").over(group_window.orderBy("_band")))
        .withColumn("_quota", least(quota(col("group_size")), "group_size"))
        .filter(col("_reached") >= col("_quota"))
        .groupBy(group_col, "group_size", "_quota")
        .agg(F.min("_band").alias("_last_band"))
    )
    candidates = skew_aware_join(
        hashed, materialize(cutoffs, "cutoffs"), [group_col]
    ).filter(band <= col("_last_band"))
    ranked = add_running_totals(
        candidates, [group_col], ["_lot", key_col], totals={"_rank": lit(1)}
    )
    sampled = ranked.filter(col("_rank") <= col("_quota")).select(
        *df.columns, "group_size"
    )
    return add_running_totals(
        sampled, [group_col], [key_col], totals={"draw_no": lit(1)}
    )
