"""Learn data quality rules from the snapshots that passed the quality gate.

The manually defined bounds are wide, so an accepted snapshot can still contain bad data, such as many ranges in miles.
Each statistic is therefore computed per snapshot and aggregated with the median. A minority of bad snapshots then
neither widens the bounds nor raises the tolerances, and is still rejected by the learned rules.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    count_if,
    inline,
    lit,
    median,
    nullif,
    percentile_approx,
    when,
)

from wattshed.functions.numbers import is_finite
from wattshed.operators.joins import skew_aware_join
from wattshed.quality.rules import (
    DERIVED_MEASURES,
    GATE_RULES,
    Rule,
    between,
    in_set,
    measure,
    not_null,
    of_type,
)
from wattshed.quality.validation import validate
from wattshed.schema import FACT_MEASURES, SNAPSHOT_COL, VEHICLE_KEY
from wattshed.sources.scratch import materialize
from wattshed.sources.tables import create_local_df

MEASURES = (*FACT_MEASURES, *DERIVED_MEASURES)
CATEGORY_COLUMN = "drivetrain"

# Bounds are the median tail quantiles across snapshots, widened by a fraction of the range between them.
TAIL_QUANTILE = 0.01
BOUNDS_MARGIN = 0.1

# A category is allowed if it covers at least this fraction of rows in most snapshots. This also caps the set's size.
MIN_CATEGORY_SHARE = 0.001

# A rule's tolerance is this multiple of its median violation rate, plus this many standard errors.
TOLERANCE_MULTIPLIER = 1.25
STANDARD_ERRORS = 4


def filter_accepted_snapshots(cleaned_df: DataFrame) -> DataFrame:
    """Return the rows of the cleaned snapshots that pass ``GATE_RULES``."""
    passed_df = (
        validate(cleaned_df, GATE_RULES, by=[SNAPSHOT_COL])
        .filter("success")
        .select(SNAPSHOT_COL)
    )
    return skew_aware_join(
        cleaned_df, materialize(passed_df, "accepted"), [SNAPSHOT_COL], "left_semi"
    )


def _suggest_bound_rules(df: DataFrame) -> list[Rule]:
    finite_values = [
        when(is_finite(measure(name)), measure(name)).cast("double")
        for name in MEASURES
    ]
    quantiles_df = df.groupBy(SNAPSHOT_COL).agg(
        *[
            percentile_approx(value, [TAIL_QUANTILE, 1 - TAIL_QUANTILE], 2_000).alias(
                name
            )
            for name, value in zip(MEASURES, finite_values)
        ]
    )
    median_bounds = quantiles_df.agg(
        *[array(median(col(name)[0]), median(col(name)[1])) for name in MEASURES]
    ).first()
    return [
        between(
            name,
            round(max(min(0.0, low), low - BOUNDS_MARGIN * (high - low)), 3),
            round(high + BOUNDS_MARGIN * (high - low), 3),
        )
        for name, (low, high) in zip(MEASURES, median_bounds)
        if low is not None
    ]


def _suggest_category_rules(df: DataFrame) -> list[Rule]:
    counts_df = materialize(
        df.groupBy(SNAPSHOT_COL, CATEGORY_COLUMN).count(), "categories"
    )
    totals_df = counts_df.groupBy(SNAPSHOT_COL).agg(F.sum("count").alias("size"))
    frequent_df = skew_aware_join(counts_df.dropna(), totals_df, [SNAPSHOT_COL]).filter(
        col("count") >= MIN_CATEGORY_SHARE * col("size")
    )
    allowed_df = (
        frequent_df.groupBy(CATEGORY_COLUMN)
        .count()
        .filter(2 * col("count") > totals_df.count())
    )
    allowed_values = sorted(row[CATEGORY_COLUMN] for row in allowed_df.collect())
    return [in_set(CATEGORY_COLUMN, allowed_values)] if allowed_values else []


def _with_tolerances(df: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    medians_df = (
        validate(df, rules, by=[SNAPSHOT_COL])
        .select(inline("results"))
        .groupBy("rule_id")
        .agg(
            median(col("unexpected_count") / col("element_count")),
            median("element_count"),
        )
    )
    calibrated_rules = []
    for rule_id, violation_rate, row_count in sorted(medians_df.collect()):
        rule = rules[rule_id - 1]
        # Learned bounds are estimates, so allow for an occasional violation even if none was observed.
        std_error = math.sqrt(
            (
                max(violation_rate, 1 / row_count)
                if rule.expectation == "between"
                else violation_rate
            )
            / row_count
        )
        calibrated_rules.append(
            replace(
                rule,
                tolerance=min(
                    1.0,
                    TOLERANCE_MULTIPLIER * violation_rate + STANDARD_ERRORS * std_error,
                ),
            )
        )
    return calibrated_rules


def learn_rules(accepted_df: DataFrame) -> list[Rule]:
    """Infer not-null, range, value-set and type rules that describe a typical cleaned snapshot in the input."""
    non_null_columns = (*VEHICLE_KEY, CATEGORY_COLUMN, *FACT_MEASURES)
    strict_rules = [
        *map(not_null, non_null_columns),
        *_suggest_bound_rules(accepted_df),
        *_suggest_category_rules(accepted_df),
    ]
    column_types = dict(accepted_df.dtypes)
    return [
        *_with_tolerances(accepted_df, strict_rules),
        *[of_type(name, column_types[name]) for name in FACT_MEASURES],
    ]


def back_test(cleaned_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each rule with the number of snapshots it rejects and how many of those pass ``GATE_RULES``."""
    reports_df = validate(cleaned_df, [*rules, *GATE_RULES], by=[SNAPSHOT_COL])
    passes_gate = ~array_contains(
        F.slice("results.success", len(rules) + 1, len(GATE_RULES)), False
    )
    results_df = reports_df.select(
        SNAPSHOT_COL,
        passes_gate.alias("passes_gate"),
        inline(F.slice("results", 1, len(rules))),
    )
    is_newly_rejected = col("passes_gate") & ~col("success")
    rejections_df = results_df.groupBy("rule_id").agg(
        count_if(~col("success")).alias("refused_snapshots"),
        count_if(is_newly_rejected).alias("newly_refused_snapshots"),
        F.max(when(is_newly_rejected, col(SNAPSHOT_COL))).alias("last_newly_refused"),
    )
    rules_df = create_local_df(
        cleaned_df.sparkSession,
        [(rule_id, *astuple(rule)) for rule_id, rule in enumerate(rules, 1)],
        "rule_id int, expectation string, column_name string, lower double, upper double, "
        "allowed array<string>, tolerance double",
    )
    rules_df = rules_df.withColumn(
        "allowed", nullif(array_join("allowed", ","), lit(""))
    )
    return rules_df.join(rejections_df, "rule_id", "left").fillna(
        0, ["refused_snapshots", "newly_refused_snapshots"]
    )
