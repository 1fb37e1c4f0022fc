"""Exact summary statistics on the distributions and correlations of vehicle measures."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    covar_pop,
    desc,
    expr,
    floor,
    inline,
    lit,
    nullif,
    try_divide,
    var_pop,
    when,
)

from wattshed.cleaning.vehicles import fill_blank_names
from wattshed.functions.numbers import is_finite
from wattshed.functions.specs import is_plausible
from wattshed.functions.stats import (
    as_decimal,
    pearson,
    rounded_ratio,
    has_multiple_values,
)
from wattshed.operators.joins import skew_aware_join
from wattshed.reports.rankings import BATTERY_PLACES, SPEED_PLACES
from wattshed.schema import BATTERY_COL, RANGE_COL, SPEED_COL, UNKNOWN, VEHICLE_KEY
from wattshed.sources.scratch import materialize
from wattshed.sources.tables import create_local_df

BATTERY_CLASS_KWH = 10


def brand_drivetrain_cube(raw_df: DataFrame) -> DataFrame:
    """Compute counts and means of plausible rows by brand and drivetrain, with subtotals and a total labelled 'ALL'."""
    avg_aliases = {
        BATTERY_COL: "avg_battery",
        SPEED_COL: "avg_speed",
        RANGE_COL: "avg_range",
    }
    plausible_df = fill_blank_names(raw_df.filter(is_plausible())).fillna(
        {"drivetrain": UNKNOWN}
    )

    # Pre-aggregate each vehicle to one row per drivetrain plus a subtotal, so row counts are distinct vehicle counts.
    vehicles_df = plausible_df.groupingSets(
        [[*VEHICLE_KEY, "drivetrain"], VEHICLE_KEY], *VEHICLE_KEY, "drivetrain"
    ).agg(
        count("*").alias("listings"),
        F.max(RANGE_COL).alias("longest"),
        *[F.sum(name).alias(name) for name in avg_aliases],
    )
    cube_df = vehicles_df.groupingSets(
        [["brand", "drivetrain"], ["drivetrain"]], "brand", "drivetrain"
    ).agg(
        F.sum("listings").alias("row_count"),
        count("*").alias("vehicles"),
        *[
            (F.sum(name) / F.sum("listings")).alias(alias)
            for name, alias in avg_aliases.items()
        ],
        F.max("longest").alias("max_range_km"),
    )
    grouped_by = concat_ws(
        "_", *[when(col(name).isNotNull(), name) for name in ("brand", "drivetrain")]
    )
    level = coalesce(nullif(grouped_by, lit("")), lit("total"))
    return cube_df.select(level.alias("level"), "*").fillna(
        "ALL", ["brand", "drivetrain"]
    )


def correlation_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in a single scan, using the rows where both measures are finite."""
    pairs = list(combinations(sorted(measures), 2))
    finite_df = df.select(
        *[
            when(is_finite(name), col(name).cast("double")).alias(name)
            for name in measures
        ]
    )
    pair_values = array(
        *[
            expr(f"struct({index} AS pair, {a} AS a, {b} AS b)")
            for index, (a, b) in enumerate(pairs)
        ]
    )
    correlations_df = (
        finite_df.select(inline(pair_values))
        .dropna()
        .groupBy("pair")
        .agg(count("*").alias("pair_count"), pearson("a", "b").alias("correlation"))
    )
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    pairs_df = create_local_df(
        df.sparkSession, indexed_pairs, "pair int, measure_a string, measure_b string"
    )
    return (
        pairs_df.join(correlations_df, "pair", "left")
        .fillna({"pair_count": 0})
        .drop("pair")
    )


def regress_range_on_battery_by_brand(vehicles_df: DataFrame) -> DataFrame:
    """Return the least-squares slope, intercept and correlation of range against battery capacity for each brand."""
    slope = when(
        has_multiple_values(BATTERY_COL),
        try_divide(covar_pop(BATTERY_COL, RANGE_COL), var_pop(BATTERY_COL)),
    )
    return (
        vehicles_df.filter(is_finite(BATTERY_COL))
        .groupBy("brand")
        .agg(
            count("*").alias("fact_count"),
            slope.alias("slope"),
            (avg(RANGE_COL) - slope * avg(BATTERY_COL)).alias("intercept"),
            pearson(BATTERY_COL, RANGE_COL).alias("correlation"),
        )
    )


def rank_in_battery_class(raw_df: DataFrame) -> DataFrame:
    """Rank plausible rows by range within their battery class and add the class's median range.

    Ranks are computed from row counts per class and range. The plausibility bounds allow only 31 classes and 1,981
    integer ranges, so the counts can be broadcast and the individual rows are never shuffled or sorted.
    """
    floored_kwh = floor(BATTERY_COL).cast("int")
    battery_class = (floored_kwh - floored_kwh % BATTERY_CLASS_KWH).alias(
        "battery_class"
    )
    plausible_df = raw_df.filter(is_plausible()).select(
        "row_id", battery_class, col(RANGE_COL).cast("int")
    )

    class_window = Window.partitionBy("battery_class")
    class_size = col("class_size")
    cumulative_count = col("at_or_above")

    def get_nth_range(n: Column) -> Column:
        return F.max(when(cumulative_count >= n, col(RANGE_COL))).over(class_window)

    ranks_df = (
        plausible_df.groupBy("battery_class", RANGE_COL)
        .count()
        .withColumn("class_size", F.sum("count").over(class_window))
        .withColumn(
            "at_or_above", F.sum("count").over(class_window.orderBy(desc(RANGE_COL)))
        )
        .withColumn("range_rank", cumulative_count - col("count") + 1)
        .withColumn(
            "class_median_km",
            (
                get_nth_range(ceil(class_size / 2))
                + get_nth_range(floor(class_size / 2) + 1)
            )
            / 2,
        )
    )
    return plausible_df.join(broadcast(ranks_df), ["battery_class", RANGE_COL]).select(
        "row_id",
        "battery_class",
        RANGE_COL,
        "range_rank",
        "class_size",
        "class_median_km",
    )


def compute_shared_name_bias(raw_df: DataFrame) -> DataFrame:
    """Compare each brand's averages over its own plausible rows with those from a star schema joined on model name.

    With model name as the only join key, a brand matches every row that shares one of its model names.
    Pre-aggregating by model name gives the same result without the join fan-out.
    """
    measures = {
        "facts": lit(1),
        "battery": as_decimal(BATTERY_COL),
        "speed": col(SPEED_COL),
    }
    by_vehicle = fill_blank_names(raw_df.filter(is_plausible())).groupBy(*VEHICLE_KEY)
    by_vehicle = materialize(
        by_vehicle.agg(
            *[F.sum(value).alias(f"own_{name}") for name, value in measures.items()]
        ),
        "sums",
    )
    model_totals_df = by_vehicle.groupBy("model").agg(
        *[F.sum(f"own_{name}").alias(f"matched_{name}") for name in measures]
    )

    def build_aggregates(prefix: str) -> list[Column]:
        fact_count = F.sum(f"{prefix}_facts")
        return [
            fact_count.alias(f"{prefix}_facts"),
            rounded_ratio(F.sum(f"{prefix}_battery"), fact_count, BATTERY_PLACES).alias(
                f"{prefix}_avg_battery"
            ),
            rounded_ratio(F.sum(f"{prefix}_speed"), fact_count, SPEED_PLACES).alias(
                f"{prefix}_avg_speed"
            ),
        ]

    joined_df = skew_aware_join(
        by_vehicle, materialize(model_totals_df, "names"), ["model"]
    )
    return joined_df.groupBy("brand").agg(
        *build_aggregates("own"), *build_aggregates("matched")
    )
