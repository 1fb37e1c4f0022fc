"""Top-ten reports and the battery-range correlation, computed from the star schema's ``vehicle_full`` view."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from wattshed.functions.numbers import is_finite
from wattshed.functions.stats import pearson, rounded_mean
from wattshed.operators.top import top_per_group
from wattshed.schema import BATTERY_COL, RANGE_COL, SPEED_COL, VEHICLE_KEY
from wattshed.sources import filesystem
from wattshed.sources.scratch import materialize
from wattshed.sources.sinks import write_csv_report

REPORT_LENGTH = 10

# Brand averages are rounded to this many decimal places before ranking.
BATTERY_PLACES = 2
SPEED_PLACES = 1


def avg_battery() -> Column:
    """Return the mean battery capacity aggregate, rounded for reporting."""
    return rounded_mean(BATTERY_COL, BATTERY_PLACES).alias("avg_battery")


def avg_speed() -> Column:
    """Return the mean top speed aggregate, rounded for reporting."""
    return rounded_mean(SPEED_COL, SPEED_PLACES).alias("avg_speed")


@dataclass(frozen=True)
class Ranking:
    """A top-N report of the rows from ``entrants`` by ``value``, with ties broken by ``names`` in code-point order."""

    name: str
    names: tuple[str, ...]
    value: str
    entrants: Callable[[DataFrame], DataFrame]

    def order(self) -> list[Column | str]:
        """Return the report's sort keys."""
        return [desc(self.value), *self.names]

    def top(self, vehicles_df: DataFrame, length: int = REPORT_LENGTH) -> DataFrame:
        """Return the top ``length`` rows. Each task keeps only its local top N, which avoids a full sort."""
        return (
            self.entrants(vehicles_df)
            .select(*self.names, self.value)
            .orderBy(*self.order())
            .limit(length)
        )

    def publish(self, vehicles_df: DataFrame, output_dir: str) -> DataFrame:
        """Overwrite ``<name>.csv`` in ``output_dir`` with the report and return its rows."""
        report_df = materialize(self.top(vehicles_df), "report")
        write_csv_report(
            report_df, filesystem.join(output_dir, f"{self.name}.csv"), self.order()
        )
        return report_df


LONGEST_RANGE = Ranking("top_longest_range", VEHICLE_KEY, RANGE_COL, lambda df: df)
LARGEST_BATTERY = Ranking(
    "avg_battery_by_brand",
    ("brand",),
    "avg_battery",
    lambda df: df.filter(is_finite(BATTERY_COL)).groupBy("brand").agg(avg_battery()),
)
HIGHEST_SPEED = Ranking(
    "avg_speed_by_brand",
    ("brand",),
    "avg_speed",
    lambda df: df.groupBy("brand").agg(avg_speed()),
)
RANKINGS = (LONGEST_RANGE, LARGEST_BATTERY, HIGHEST_SPEED)


def battery_range_correlation(vehicles_df: DataFrame) -> DataFrame:
    """Return one row with the Pearson ``correlation`` of battery and range to three decimals, or null if undefined."""
    return vehicles_df.filter(is_finite(BATTERY_COL)).agg(
        F.round(pearson(BATTERY_COL, RANGE_COL), 3).alias("correlation")
    )


def top_models_by_range(vehicles_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each brand's ``top_n`` models by range, with each model's gap to the overall maximum range."""
    models_df = vehicles_df.groupBy("brand", "model_id", "model").agg(
        F.max(RANGE_COL).alias(RANGE_COL)
    )
    top_models_df = materialize(
        top_per_group(
            models_df, ["brand"], [desc(RANGE_COL), "model", "model_id"], top_n
        ),
        "leaders",
    )
    max_range = lit(top_models_df.agg(F.max(RANGE_COL)).first()[0]).cast("long")
    return top_models_df.select(
        "brand",
        "position",
        "model_id",
        "model",
        RANGE_COL,
        (max_range - col(RANGE_COL)).alias("gap_km"),
    )
