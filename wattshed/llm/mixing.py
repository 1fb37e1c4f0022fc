"""Mix sources to target weights with Pfair scheduling, using only DataFrame expressions.

Each source maps to a lane of the ``pfair`` schedule. Its rows are numbered in shuffled order and split into blocks,
and each block is assigned a slot by earliest-deadline-first scheduling. In every prefix of the mix, each source
deviates from its target weight by less than one block.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    rint,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from wattshed.llm.columns import column, get_passthrough_columns, get_unused_column_name
from wattshed.llm.deadlines import schedule_by_halving
from wattshed.llm.numbering import number_rows_per_group, shuffled_order
from wattshed.llm.pfair import PfairScheduler, deadline, integer_divide, release
from wattshed.operators.ordered import number_rows
from wattshed.sources.scratch import materialize
from wattshed.sources.tables import create_local_df

MAX_LANES = 1000


def _source_join_key(source: Column) -> Column:
    """Encode a source as a non-null string for use as a join key."""
    return to_json(array(source.cast("string")))


def _add_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | None, smoothing: float
) -> DataFrame:
    if weights is None:
        smoothed = F.pow("size", smoothing)
        total_rows, total_smoothed = sources.agg(F.sum("size"), F.sum(smoothed)).first()
        weighted = sources.withColumn(
            "weight", least("size", smoothed * lit(total_rows) / lit(total_smoothed))
        )
    else:
        entries = [(name, float(value)) for name, value in weights.items()]
        weights_df = create_local_df(
            sources.sparkSession, entries, "name string, weight double"
        )
        weighted = sources.join(
            weights_df.withColumn("name", _source_join_key(col("name"))), "name"
        )
    return weighted.filter(col("weight") > 0)


def _assign_lanes(sources: DataFrame, block_rows: int) -> DataFrame:
    """Assign each source a ``lane`` in name order, along with its number of full ``blocks`` and its ``share``.

    Shares are integers whose total has about twelve digits, scaled so that decimals, thirds and sixteenths are exact.
    """
    # Round so that floating-point summation order cannot change the scale when the total is near a power of ten.
    exponent = math.floor(
        round(math.log10(sources.agg(F.sum("weight")).first()[0] or 1), 9)
    )
    share = greatest(
        lit(1), rint(col("weight") * float(3600 * 10 ** (8 - exponent))).cast("long")
    )
    shares_df = sources.select(
        "name",
        integer_divide(col("size"), block_rows).alias("blocks"),
        share.alias("share"),
    )
    return number_rows(shares_df, ["name"], "lane", after=-1)


def _build_schedule(lanes: DataFrame, max_lanes: int) -> tuple[DataFrame, int]:
    """Return the schedule, truncated at the first slot whose lane has no ``blocks`` left, and the sum of the shares."""
    limiting_lane = min_by(
        struct("blocks", "share"), (col("blocks") + 1) / col("share")
    )
    n_lanes, total_share, limiting_lane = lanes.agg(
        count("*"), coalesce(F.sum("share"), lit(1)), limiting_lane
    ).first()
    n_slots = (
        -(-(limiting_lane.blocks + 1) * total_share // limiting_lane.share)
        if n_lanes
        else 0
    )
    if n_lanes > max_lanes:
        schedule = schedule_by_halving(lanes, total_share, n_slots)
    else:
        shares = [share for _, share in sorted(lanes.select("lane", "share").collect())]
        schedule = PfairScheduler(shares).schedule(lanes.sparkSession, n_slots)
    schedule = materialize(schedule, "schedule")
    unfilled_slots = schedule.join(
        lanes.withColumnRenamed("blocks", "block"), ["lane", "block"], "left_semi"
    )
    end_slot = unfilled_slots.agg(F.min("slot")).first()[0] or 0
    return schedule.filter(col("slot") < end_slot), total_share


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    source: str = "source",
    key: str = "doc_id",
    *,
    block_rows: int = 1,
    smoothing: float = 0.5,
    max_lanes: int = MAX_LANES,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a position in a weighted interleaving of the sources, shuffling each source by key and seed.

    Without ``weights``, a source's share is proportional to its size raised to ``smoothing``, capped to avoid
    repeating rows: large sources are downsampled and small ones are used in full. Any positive weight can be scheduled.
    Each source has its own lane. Up to ``max_lanes`` lanes are scheduled in frames; above that, scheduling uses
    halving. The choice affects the cost but not the result.

    Adds the scheduled ``weight``, the row's ``block`` of ``block_rows`` rows within its source, that block's
    ``release``, ``deadline`` and ``slot``, the row's ``position``, and ``in_mix``. The mix ends when a source cannot
    fill its next block, and positions are contiguous from 0. Remaining rows have a null slot and position, and rows
    with no weight also have a null block.

    Null is treated as a regular source, and weights for sources with no rows are ignored. Every row is returned; rows
    with duplicate keys are adjacent within their source, in unspecified order. Text does not affect the result and is
    shuffled once. Input columns with the same names as the added columns are replaced.
    """
    if weights is not None and (not any(weights.values()) or min(weights.values()) < 0):
        raise ValueError("Weights must be 0 or more, and at least one above 0")
    spark = docs.sparkSession
    source_sizes = docs.groupBy(_source_join_key(column(source)).alias("name")).agg(
        count("*").alias("size")
    )
    lanes = _assign_lanes(
        _add_source_weights(materialize(source_sizes, "sources"), weights, smoothing),
        block_rows,
    )
    schedule, total_share = _build_schedule(lanes, max_lanes)

    name_col, range_col, rank_col, schedule_col = (
        get_unused_column_name(docs, base_name)
        for base_name in ("name", "part", "rank", "turns")
    )
    df = docs.withColumn(name_col, _source_join_key(column(source)))
    df = number_rows_per_group(
        df, name_col, shuffled_order(spark, column(key), seed=seed), rank_col, range_col
    )

    # Numbering already partitioned the rows by source and range. Join the schedule on those keys to avoid a reshuffle.
    block = integer_divide(col(rank_col), block_rows)
    block_ranges = (
        df.groupBy(name_col, range_col)
        .agg(F.min(block), F.max(block))
        .toDF("name", "stretch", "first", "last")
    )
    required_blocks = block_ranges.join(lanes, "name").withColumn(
        "block", explode(sequence("first", "last"))
    )
    block_slots = required_blocks.join(schedule, ["lane", "block"], "left")
    range_aggs = F.min("share").alias("share"), F.min("first").alias("first")
    schedule_struct = struct(
        *range_aggs, sort_array(collect_list("slot")).alias("slots")
    )
    range_schedules = (
        block_slots.groupBy("name", "stretch")
        .agg(schedule_struct)
        .toDF(name_col, range_col, schedule_col)
    )

    share = col(schedule_col)["share"]
    slot = get(
        col(schedule_col)["slots"], (block - col(schedule_col)["first"]).cast("int")
    )
    added_cols = {
        "weight": zeroifnull(share / total_share),
        "block": when(share.isNotNull(), block),
        "release": release(block, share, total_share),
        "deadline": deadline(block, share, total_share),
        "slot": slot,
        "position": slot * block_rows + col(rank_col) % block_rows,
        "in_mix": slot.isNotNull(),
    }
    return df.join(
        range_schedules.hint("shuffle_hash"), [name_col, range_col], "left"
    ).select(
        *map(column, get_passthrough_columns(docs, added_cols)),
        *[expr.alias(name) for name, expr in added_cols.items()],
    )
