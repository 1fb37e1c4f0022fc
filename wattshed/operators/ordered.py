"""Order-dependent operators that avoid sending a whole table or group through a single task.

A plain window sorts each group in one task. These operators instead range-partition the rows into evenly sized
slices, compute within each slice, and adjust the result using a summary of the preceding slices. There is at most one
slice per shuffle partition, which bounds the size of the summaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    last,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from wattshed.operators.joins import get_shuffle_partitions
from wattshed.sources.scratch import materialize

_SLICE = "_slice"
_POSITION = "_place"
_GROUP = "_group"


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add a bigint column of consecutive row numbers starting at ``after + 1``. ``order_by`` must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced = materialize(
        sorted_df.withColumns(
            {_SLICE: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        ),
        "numbered",
    )
    slice_stats = sorted(
        sliced.groupBy(_SLICE).agg(F.min(_POSITION), count("*")).collect()
    )

    offsets = [0] * (slice_stats[-1][_SLICE] + 1 if slice_stats else 1)
    for slice_id, first_position, row_count in slice_stats:
        offsets[slice_id] = after + 1 - first_position
        after += row_count
    offset = expr("array({})".format(", ".join(f"{value}L" for value in offsets)))[
        col(_SLICE)
    ]
    return sliced.withColumn(output_col, col(_POSITION) + offset).drop(
        _SLICE, _POSITION
    )


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals and previous values per group, sorted ascending by ``order_by``.

    Each entry in ``totals`` adds the cumulative sum of its expression, including the current row. Each entry in
    ``previous`` adds its expression's last non-null value before the current row. ``order_by`` must have no ties
    within a group. A null group key is treated like any other value.
    """
    totals, previous = totals or {}, previous or {}
    sliced = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE, spark_partition_id()
        ),
        "sliced",
    )
    sliced = sliced.withColumn(_GROUP, struct(*group_by))

    # Only a slice's first and last groups can span slices, so just two rows per slice are broadcast.
    boundary_groups = sliced.groupBy(_SLICE).agg(
        array(F.min(_GROUP), F.max(_GROUP)).alias("ends")
    )
    boundary_groups = boundary_groups.select(_SLICE, explode("ends").alias(_GROUP))
    sort_key = struct(*order_by)
    summaries = (
        sliced.join(broadcast(boundary_groups), [_SLICE, _GROUP], "left_semi")
        .groupBy(_SLICE, _GROUP)
        .agg(
            *[F.sum(value).alias(name) for name, value in totals.items()],
            *[
                max_by(value, when(value.isNotNull(), sort_key)).alias(name)
                for name, value in previous.items()
            ],
        )
    )
    preceding_slices = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = summaries.select(
        _SLICE,
        _GROUP,
        struct(
            *[F.sum(name).over(preceding_slices).alias(name) for name in totals],
            *[
                last(name, ignorenulls=True).over(preceding_slices).alias(name)
                for name in previous
            ],
        ).alias("_carried"),
    )

    slice_window = Window.partitionBy(_SLICE, *group_by).orderBy(*order_by)
    cumulative_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_rows = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = col("_carried")
    repartitioned = sliced.repartitionById(
        get_shuffle_partitions(df.sparkSession), _SLICE
    )
    return repartitioned.join(broadcast(carryover_df), [_SLICE, _GROUP], "left").select(
        *df.columns,
        *[
            (
                zeroifnull(F.sum(value).over(cumulative_window))
                + zeroifnull(carryover[name])
            ).alias(name)
            for name, value in totals.items()
        ],
        *[
            coalesce(
                last(value, ignorenulls=True).over(preceding_rows), carryover[name]
            ).alias(name)
            for name, value in previous.items()
        ],
    )


def exact_quantiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute exact percentiles per group: the smallest value with at least that percent of values at or below it."""
    counts = materialize(
        df.filter(col(value_col).isNotNull()).groupBy(*group_by, value_col).count(),
        "histogram",
    )
    # Each group's size row has a null value and sorts first, so the running total propagates it to every row.
    group_sizes = counts.groupBy(*group_by).agg(F.sum("count").alias("size"))
    cumulative_counts = add_running_totals(
        counts.unionByName(group_sizes, allowMissingColumns=True),
        group_by,
        [value_col],
        totals={"at_or_below": col("count"), "group_size": col("size")},
    )
    return cumulative_counts.groupBy(*group_by).agg(
        *[
            F.min(
                when(
                    col("at_or_below") * 100 >= col("group_size") * percent,
                    col(value_col),
                )
            ).alias(name)
            for name, percent in percents.items()
        ]
    )


def as_of_join(
    events: DataFrame, states: DataFrame, on: Sequence[str], time_col: str
) -> DataFrame:
    """Join each event to the latest state at or before its time. State columns are null if there is none.

    Both sides must have the ``on`` and ``time_col`` columns and no duplicate rows. Among states with the same time,
    the one that sorts last by its other columns is used. The sides are unioned into one timeline and forward-filled,
    so no event-state pairs are generated.
    """
    shared_cols = [*on, time_col]
    event = struct(*[name for name in events.columns if name not in shared_cols]).alias(
        "_event"
    )
    state = struct(*[name for name in states.columns if name not in shared_cols]).alias(
        "_state"
    )
    timeline = events.select(*shared_cols, event).unionByName(
        states.select(*shared_cols, state), allowMissingColumns=True
    )
    filled = add_running_totals(
        timeline, on, [time_col, "_event", "_state"], previous={"_known": col("_state")}
    )
    return filled.filter(col("_event").isNotNull()).select(
        *shared_cols, "_event.*", "_known.*"
    )
