"""Top-k and latest rows per group. Each input task prunes its own rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark applies the limit both before and after the shuffle (for ``k`` up to its window group limit, 1000 by
    default), so each input task shuffles at most ``k`` rows per group regardless of the group's size.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``. Uses an aggregation, so it also works on streams."""
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    latest = df.groupBy(*key_cols).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(*key_cols, "_latest.*").select(*df.columns)
