"""Earliest-deadline-first (EDF) scheduling for any number of lanes, using sorts and running sums.

Blocks are ranked by deadline and lane. A block never waits for a lower-priority block, so the higher-priority half
can be scheduled independently: it takes every slot at which its queue is non-empty. With a running count of +1 per
release in that half and -1 per slot, the idle slots are those where the count reaches a new minimum. They are assigned
to the lower-priority half. Each half is then bisected recursively with its own slots until every block has one slot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    getbit,
    least,
    lit,
    sequence,
    zeroifnull,
)

from wattshed.llm.pfair import deadline, integer_divide, release, count_released_blocks
from wattshed.operators.joins import get_shuffle_partitions
from wattshed.operators.ordered import number_rows
from wattshed.sources.scratch import materialize

SLICE_ROWS = 2**15


def _rank_blocks(
    lanes_df: DataFrame, total_shares: int, num_slots: int, slice_rows: int
) -> DataFrame:
    """Return every block released before ``num_slots``, with its ``release`` and ``rank``."""
    share = col("share")
    first_block = col("first")
    block = col("block")
    last_block = count_released_blocks(lit(num_slots), share, total_shares) - 1
    chunks_df = lanes_df.select(
        "lane",
        share,
        explode(sequence(lit(0), last_block, lit(slice_rows))).alias("first"),
    )
    chunks_df = chunks_df.repartition(
        get_shuffle_partitions(lanes_df.sparkSession), "lane", "first"
    )
    blocks_df = chunks_df.withColumn(
        "block",
        explode(sequence(first_block, least(first_block + slice_rows - 1, last_block))),
    )
    time_bounds = release(block, share, total_shares).alias("release"), deadline(
        block, share, total_shares
    ).alias("deadline")
    return number_rows(
        blocks_df.select("lane", block, *time_bounds),
        ["deadline", "lane"],
        "rank",
        after=-1,
    )


def _get_priority_half(level: int) -> Column:
    """Return 0 for a block in the higher-priority half of its group, 1 for any other block, and null for a slot."""
    return getbit("rank", lit(level))


def _with_running_count(events_df: DataFrame, level: int) -> DataFrame:
    """Add the running count per slice and group as ``queue``, and its minimum over preceding rows as ``low``."""
    window = Window.partitionBy("slice", "group").orderBy("turn")
    return (
        events_df.withColumn("step", coalesce(1 - _get_priority_half(level), lit(-1)))
        .withColumn(
            "queue",
            F.sum("step").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn(
            "low",
            F.min("queue").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
    )


def _compute_slice_floors(counts_df: DataFrame) -> DataFrame:
    """Compute ``floor``, the group's minimum running count before each slice, relative to the count at its start."""
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slices_df = counts_df.groupBy("slice", "group").agg(
        F.sum("step").alias("steps"), F.min("queue").alias("low")
    )
    slices_df = slices_df.withColumn(
        "start", zeroifnull(F.sum("steps").over(preceding_window))
    )
    preceding_min = least(
        lit(0), F.min(col("start") + col("low")).over(preceding_window)
    )
    return slices_df.select(
        "slice", "group", (preceding_min - col("start")).alias("floor")
    )


def _bisect_groups(counts_df: DataFrame, level: int, floor: Column) -> DataFrame:
    is_idle_slot = col("queue") < least("low", floor)
    group = 2 * col("group") + coalesce(
        _get_priority_half(level), is_idle_slot.cast("int")
    )
    return counts_df.select(
        "slice", group.alias("group"), "turn", "rank", "lane", "block", "slot"
    )


def schedule_by_halving(
    lanes_df: DataFrame, total_shares: int, num_slots: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Assign a ``lane`` and ``block`` to each ``slot`` below ``num_slots``, which must be positive.

    ``lanes_df`` holds each ``lane`` and its integer ``share`` of ``total_shares``. The result matches
    ``Pfair.schedule``, at a cost per slot that is logarithmic in the number of blocks. Each window partition holds at
    most ``2 * slice_rows`` blocks and slots.
    """
    spark = lanes_df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    blocks_df = _rank_blocks(lanes_df, total_shares, num_slots, slice_rows)
    num_blocks = blocks_df.count()
    releases_df = blocks_df.select(
        "rank", "lane", "block", col("release").alias("time")
    )
    slots_df = spark.range(num_blocks).select(
        col("id").alias("time"), col("id").alias("slot")
    )
    # Release events have a null slot, so they sort before the slot event with the same time.
    events_df = number_rows(
        releases_df.unionByName(slots_df, allowMissingColumns=True),
        ["time", "slot", "rank"],
        "turn",
    )
    events_df = events_df.withColumns(
        {"group": lit(0).cast("long"), "slice": integer_divide(col("turn"), slice_rows)}
    )

    levels = (num_blocks - 1).bit_length()
    while 2**levels > slice_rows:
        levels -= 1
        counts_df = _with_running_count(
            events_df.repartition(num_partitions, "slice", "group"), levels
        )
        with_floors_df = counts_df.join(
            _compute_slice_floors(counts_df).hint("shuffle_hash"), ["slice", "group"]
        )
        events_df = materialize(
            _bisect_groups(with_floors_df, levels, col("floor")), "halves"
        )

    # Each group now fits in a single slice, so the remaining levels need no further shuffles.
    events_df = events_df.withColumn("slice", col("group")).repartition(
        num_partitions, "slice"
    )
    for level in reversed(range(levels)):
        events_df = _bisect_groups(_with_running_count(events_df, level), level, lit(0))
    schedule_df = events_df.groupBy("slice", "group").agg(
        *[F.max(name).alias(name) for name in ("lane", "block", "slot")]
    )
    return schedule_df.drop("slice", "group").filter(col("slot") < num_slots)
