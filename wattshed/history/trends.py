"""Catalogue-level trends and drift between consecutive snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lag,
    lit,
    row_number,
    stack,
    struct,
    try_divide,
    when,
)

from wattshed.functions.specs import is_plausible, name_or_unknown
from wattshed.history.snapshots import calendar
from wattshed.operators.joins import skew_aware_join
from wattshed.operators.ordered import add_running_totals
from wattshed.reports.rankings import avg_battery, avg_speed
from wattshed.schema import CORE_MEASURES, SNAPSHOT_COL
from wattshed.sources.scratch import materialize


def compute_brand_trend(snapshots: DataFrame) -> DataFrame:
    """Compute each brand's averages and rank by average battery per snapshot, with its previous snapshot's rank."""
    averages = (
        snapshots.filter(is_plausible())
        .groupBy(SNAPSHOT_COL, name_or_unknown("brand"))
        .agg(avg_battery(), avg_speed())
    )
    rank_window = Window.partitionBy(SNAPSHOT_COL).orderBy(desc("avg_battery"), "brand")
    ranked = skew_aware_join(
        averages.withColumn("position", row_number().over(rank_window)),
        calendar(snapshots),
        [SNAPSHOT_COL],
    )

    last_ranked = lag(struct(SNAPSHOT_COL, "position")).over(
        Window.partitionBy("brand").orderBy(SNAPSHOT_COL)
    )
    previous_position = when(
        last_ranked[SNAPSHOT_COL] == col("previous_name"), last_ranked["position"]
    )
    return ranked.select(
        *averages.columns, "position", previous_position.alias("previous_position")
    )


def compute_measure_drift(snapshots: DataFrame) -> DataFrame:
    """Compare each snapshot's speed, battery and range distributions with those of the previous snapshot.

    ``mean_ratio`` is the ratio of their means and ``max_gap`` the exact Kolmogorov-Smirnov distance. Both are
    computed from counts per distinct value, so the input rows are read once and never sorted.
    """
    snapshot_calendar = calendar(snapshots)
    group_keys = [SNAPSHOT_COL, "measure"]
    measures = snapshots.filter(is_plausible()).select(
        SNAPSHOT_COL, *[col(name).cast("double") for name in CORE_MEASURES]
    )
    value_counts = (
        measures.unpivot(SNAPSHOT_COL, CORE_MEASURES, "measure", "value")
        .groupBy(*group_keys, "value")
        .count()
    )

    # Emit each count twice: as 'now' for its own snapshot and as 'before' for the next snapshot.
    count = col("count")
    zero = lit(0).cast("long")
    stacked_counts = stack(
        lit(2), SNAPSHOT_COL, count, zero, "next_name", zero, count
    ).alias(SNAPSHOT_COL, "now", "before")
    histograms = (
        skew_aware_join(value_counts, snapshot_calendar, [SNAPSHOT_COL])
        .select("measure", "value", stacked_counts)
        .dropna(subset=SNAPSHOT_COL)
    )
    histograms = histograms.groupBy(*group_keys, "value").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )
    histograms = materialize(histograms, "histograms")

    def weighted_mean(count_col: str) -> Column:
        return try_divide(F.sum(col("value") * col(count_col)), F.sum(count_col))

    totals = histograms.groupBy(*group_keys).agg(
        F.sum("now").alias("all_now"),
        F.sum("before").alias("all_before"),
        (weighted_mean("now") / weighted_mean("before")).alias("mean_ratio"),
    )
    cumulative_counts = add_running_totals(
        histograms,
        group_keys,
        ["value"],
        totals={"up_to_now": col("now"), "up_to_before": col("before")},
    )
    cdf_gap = F.abs(
        try_divide("up_to_now", "all_now") - try_divide("up_to_before", "all_before")
    )
    grouped = skew_aware_join(cumulative_counts, totals, group_keys).groupBy(
        *group_keys, "mean_ratio"
    )

    comparisons = snapshot_calendar.dropna(subset="previous_name")
    comparisons = comparisons.select(
        SNAPSHOT_COL,
        explode(lit(list(CORE_MEASURES))).alias("measure"),
        "previous_name",
    )
    return comparisons.join(
        grouped.agg(F.max(cdf_gap).alias("max_gap")), group_keys, "left"
    )
