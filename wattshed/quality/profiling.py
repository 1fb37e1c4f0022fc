"""Column and value profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    when,
)

from wattshed.sources.tables import create_local_df


def profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and exact row, null and distinct counts in a single scan.

    Rows are unpivoted into one value column per data type, which preserves each type's equality semantics (NaN equals
    NaN, -0.0 equals 0) and keeps shuffled rows small. Counts are pre-aggregated map-side, then partitioned by value.
    """
    dtypes = df.dtypes
    slots_by_type = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtype for _, dtype in dtypes))
    }

    def build_cell_struct(index: int, column_type: str) -> Column:
        fields = [
            f"c{index} AS {slot}" if dtype == column_type else f"NULL AS {slot}"
            for dtype, slot in slots_by_type.items()
        ]
        return expr(f"struct({index} AS index, {', '.join(fields)})")

    renamed_df = df.toDF(*[f"c{index}" for index in range(len(dtypes))])
    unpivoted_df = renamed_df.select(
        inline(
            array(
                *[
                    build_cell_struct(index, dtype)
                    for index, (_, dtype) in enumerate(dtypes)
                ]
            )
        )
    )
    is_not_null = coalesce(
        *[when(col(slot).isNotNull(), True) for slot in slots_by_type.values()],
        lit(False),
    )
    counts_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy("index")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(~is_not_null, col("count"))).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
        )
    )
    schema_rows = [(index, *column) for index, column in enumerate(dtypes)]
    schema_df = create_local_df(
        df.sparkSession, schema_rows, "index int, column_name string, data_type string"
    )
    return schema_df.join(counts_df, "index", "left").fillna(0).drop("index")


def profile_column_values(
    df: DataFrame, by: str, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Return a column's distinct non-null values per group, with an allowed flag, row count and first row ID."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(by, column, col(column).isin(*allowed_values).alias("allowed"))
        .agg(count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
    )
