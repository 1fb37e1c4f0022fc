"""Exact Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996), computed in parallel with DataFrame expressions.

Lanes and blocks correspond to Pfair tasks and subtasks. Block k (zero-based) of a lane with weight w is released at
slot floor(k / w) and is due before slot ceil((k + 1) / w). Each slot is assigned to the released block with the
earliest deadline, with ties broken by lowest lane index. After any t slots, every lane has had more than wt - 1 and
fewer than wt + 1 blocks scheduled.

That rule is sequential, but the blocks pending at a given slot can be derived without simulating it. The backlog
(blocks released minus slots elapsed) depends only on the weights. A block's capacity (``room``) is the minimum backlog
since its release, which bounds how many blocks released no later than it can still be pending. Within these bounds,
the pending blocks are those with the latest deadlines. The timeline can therefore be split into frames that are
scheduled independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wattshed.llm.columns import evaluate_once
from wattshed.operators.joins import get_shuffle_partitions

FRAME_SLOTS = 256

_BLOCK_SCHEMA = "struct<deadline long, lane int, release long, number long>"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient using Spark SQL's ``div``."""
    return call_function("div", dividend, lit(divisor).cast("long"))


def _decimal_multiply(left: Column, right: Column | int) -> Column:
    return left.cast("decimal(18)") * lit(right).cast("decimal(18)")


def release(block: Column, share: Column, total: int) -> Column:
    """Return a block's earliest eligible slot in a lane with weight ``share / total``."""
    return integer_divide(_decimal_multiply(block, total), share)


def deadline(block: Column, share: Column, total: int) -> Column:
    """Return a block's exclusive deadline slot in a lane with weight ``share / total``."""
    return integer_divide(_decimal_multiply(block + 1, total) + (share - 1), share)


def count_released_blocks(slot: Column, share: Column, total: int) -> Column:
    """Count the blocks released before ``slot`` by a lane with weight ``share / total``."""
    return integer_divide(_decimal_multiply(slot, share) + (total - 1), total)


class PfairScheduler:
    """Scheduler for zero-indexed lanes weighted by positive integer ``shares``, which must sum to less than 10^18."""

    def __init__(self, shares: Sequence[int]):
        self.shares = list(shares)
        self.total = sum(shares) or 1
        self._shares = lit(self.shares).cast("array<long>")

    def release(self, lane: Column, block: Column) -> Column:
        """Return a block's earliest eligible slot."""
        return release(block, get(self._shares, lane), self.total)

    def deadline(self, lane: Column, block: Column) -> Column:
        """Return a block's exclusive deadline slot."""
        return deadline(block, get(self._shares, lane), self.total)

    def _block(self, lane: Column, number: Column) -> Column:
        return struct(
            self.deadline(lane, number), lane, self.release(lane, number), number
        ).cast(_BLOCK_SCHEMA)

    def _successor(self, block: Column) -> Column:
        return self._block(block["lane"], block["number"] + 1)

    def _released_before(self, slot: Column, share: Column) -> Column:
        return count_released_blocks(slot, share, self.total)

    def _backlogs(self, start: Column, end: Column) -> Column:
        """Return the backlog ``size`` at each ``slot`` where it can be minimal: releases in [start, end), and end."""

        def get_release_slots(first_block: Column, lane: Column) -> Column:
            end_block = self._released_before(end, self._shares[lane])
            block_numbers = array_remove(sequence(first_block, end_block), end_block)
            return transform(block_numbers, lambda number: self.release(lane, number))

        def compute_backlogs(prior_count: Column) -> Column:
            slots = array_append(
                sort_array(flatten(transform(first_blocks, get_release_slots))), end
            )
            return transform(
                slots, lambda slot, index: struct(slot, prior_count + index - slot)
            )

        first_blocks = transform(
            self._shares, lambda share: self._released_before(start, share)
        )
        released_count = aggregate(
            first_blocks, lit(0).cast("long"), lambda acc, x: acc + x
        )
        return evaluate_once(released_count, compute_backlogs).cast(
            "array<struct<slot long, size long>>"
        )

    def _latest_blocks(self, start: Column, end: Column) -> Column:
        """Return each lane's last ``block`` released before end, with its capacity (``room``) over [start, end]."""

        def get_latest_blocks(backlogs: Column) -> Column:
            def add_capacity(block: Column) -> Column:
                since_release = F.filter(
                    backlogs, lambda backlog: backlog["slot"] > block["release"]
                )
                return struct(
                    block.alias("block"), array_min(since_release["size"]).alias("room")
                )

            counts = transform(
                self._shares, lambda share: self._released_before(end, share)
            )
            return transform(
                transform(counts, lambda count, lane: self._block(lane, count - 1)),
                add_capacity,
            )

        return evaluate_once(self._backlogs(start, end), get_latest_blocks)

    def _next_blocks(self, latest_blocks: Column) -> Column:
        """Return each lane's first unscheduled block.

        Candidates are visited by descending deadline. One is pending if a backlog position within its capacity is free.
        """

        def process_candidate(state: Column, candidate: Column) -> Column:
            def update_state(position: Column) -> Column:
                block = when(
                    position.isNull(), self._successor(candidate["block"])
                ).otherwise(candidate["block"])
                free_positions = array_remove(state["free"], coalesce(position, lit(0)))
                return struct(
                    free_positions.alias("free"),
                    array_append(state["blocks"], block).alias("blocks"),
                )

            return evaluate_once(
                array_max(
                    F.filter(
                        state["free"], lambda position: position <= candidate["room"]
                    )
                ),
                update_state,
            )

        initial_state = struct(sequence(lit(1), size(self._shares)), array())
        initial_state = initial_state.cast(
            f"struct<free array<int>, blocks array<{_BLOCK_SCHEMA}>>"
        )
        return aggregate(
            sort_array(latest_blocks, asc=False), initial_state, process_candidate
        )["blocks"]

    def _served(self, next_blocks: Column, slots: Column) -> Column:
        """Return the block assigned to each slot, encoded as ``number * num_lanes + lane``."""

        def assign_slot(state: Column, slot: Column) -> Column:
            def update_state(selected: Column) -> Column:
                other_blocks = F.filter(
                    state["blocks"], lambda block: block["lane"] != selected["lane"]
                )
                served = array_append(
                    state["served"],
                    selected["number"] * len(self.shares) + selected["lane"],
                )
                return struct(
                    array_append(other_blocks, self._successor(selected)).alias(
                        "blocks"
                    ),
                    served.alias("served"),
                )

            return evaluate_once(
                array_min(
                    F.filter(state["blocks"], lambda block: block["release"] <= slot)
                ),
                update_state,
            )

        initial_state = struct(next_blocks, array()).cast(
            f"struct<blocks array<{_BLOCK_SCHEMA}>, served array<long>>"
        )
        return aggregate(slots, initial_state, assign_slot)["served"]

    def schedule(
        self, spark: SparkSession, num_slots: int, frame_slots: int = FRAME_SLOTS
    ) -> DataFrame:
        """Assign a ``lane`` and ``block`` to each ``slot`` below ``num_slots``. Per-slot cost grows with lane count."""
        num_lanes = max(1, len(self.shares))
        num_partitions = get_shuffle_partitions(spark)
        frame_slots = max(frame_slots, num_lanes)
        start = col("start")
        frames_df = spark.range(0, num_slots, frame_slots, num_partitions).toDF("start")
        latest_df = frames_df.select(
            start,
            inline(self._latest_blocks(greatest(start - frame_slots, lit(0)), start)),
        )
        latest_df = latest_df.withColumn(
            "room", F.min("room").over(Window.partitionBy("block").orderBy(start))
        )

        latest_blocks = collect_list(struct("block", "room")).alias("latest")
        frames_df = (
            latest_df.repartition(num_partitions, start)
            .groupBy(start)
            .agg(latest_blocks)
        )
        slot_range = sequence(start, least(start + frame_slots, lit(num_slots)) - 1)
        scheduled_df = frames_df.select(
            start,
            posexplode(self._served(self._next_blocks(col("latest")), slot_range)),
        )
        return scheduled_df.select(
            (col("col") % num_lanes).cast("int").alias("lane"),
            integer_divide(col("col"), num_lanes).alias("block"),
            (start + col("pos")).alias("slot"),
        )
