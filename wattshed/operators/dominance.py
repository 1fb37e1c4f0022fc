"""Pareto tiers (non-dominated sorting) over three criteria, using sorted sweeps instead of pairwise comparison.

A point dominates another if it is at least as good in all three criteria and strictly better in one. Two criteria are
handled by a running minimum over sorted rows. The third, a small integer, is handled by divide and conquer (Kung,
Luccio and Preparata, 1975): two distinct integers have exactly one most significant differing bit, so one sweep per
bit and shared prefix compares every point with every point that has a greater value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    getbit,
    inline,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)


def _prune_within_grade(
    points: DataFrame, grade: str, gain: str, cost: str, tiers: int
) -> DataFrame:
    """Drop points that already fall outside the first ``tiers`` tiers within their own grade."""
    cost_window = Window.partitionBy(grade, gain).orderBy(cost)
    points = points.withColumn("_rank", row_number().over(cost_window)).filter(
        col("_rank") <= tiers
    )

    preceding_rows = (
        Window.partitionBy(grade)
        .orderBy(desc(gain), cost)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    points = points.withColumn("_open", lit(True))
    for _ in range(tiers):
        is_dominated = F.min(when(col("_open"), col(cost))).over(preceding_rows) <= col(
            cost
        )
        points = points.withColumn(
            "_open", col("_open") & is_dominated.eqNullSafe(True)
        )
    return points.filter(~col("_open")).select(grade, gain, cost)


def _sweeps(grade: str, num_bits: int) -> Column:
    """Build the array of sweeps a point belongs to, flagging whether it can dominate or be dominated in each."""

    def build_sweep(bit: int, is_dominator: Column, is_target: Column) -> Column:
        prefix = shiftright(grade, bit + 1).alias("_prefix")
        return struct(
            lit(bit).alias("_bit"),
            prefix,
            is_dominator.alias("_attacks"),
            is_target.alias("_defends"),
        )

    bit_flags = [getbit(grade, lit(bit)) == 1 for bit in range(num_bits)]
    same_grade_sweep = build_sweep(-1, lit(True), lit(True))
    return array(
        same_grade_sweep,
        *[build_sweep(bit, is_set, ~is_set) for bit, is_set in enumerate(bit_flags)]
    )


def pareto_tiers(
    df: DataFrame, grade: str, gain: str, cost: str, max_grade: int, tiers: int
) -> DataFrame:
    """Return the distinct points in the first ``tiers`` Pareto tiers, with a 1-based ``tier`` column.

    Higher ``grade``, higher ``gain`` and lower ``cost`` are better. ``grade`` is an integer from 0 to ``max_grade``.
    At most ``tiers`` points per grade and gain remain after the first shuffles, so with a bounded integer ``gain``
    the size of each sweep depends on the two value ranges rather than on the row count.
    """
    points = _prune_within_grade(
        df.select(grade, gain, cost).distinct(), grade, gain, cost, tiers
    )
    points = points.withColumn("tier", lit(None).cast("int"))
    sweeps = _sweeps(grade, max_grade.bit_length())
    preceding_rows = (
        Window.partitionBy("_bit", "_prefix")
        .orderBy(desc(gain), cost, desc("_attacks"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    min_dominator_cost = F.min(
        when(col("_attacks") & col("tier").isNull(), col(cost))
    ).over(preceding_rows)
    is_dominated = col("_defends") & (min_dominator_cost <= col(cost)).eqNullSafe(True)
    for tier in range(1, tiers + 1):
        points = (
            points.select("*", inline(sweeps))
            .withColumn("_beaten", is_dominated)
            .groupBy(grade, gain, cost)
            .agg(coalesce(F.min("tier"), when(~bool_or("_beaten"), tier)).alias("tier"))
        )
    return points.filter(col("tier").isNotNull())
