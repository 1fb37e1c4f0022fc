"""Equi-joins of a large, possibly skewed table with a lookup table that has few rows per key."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wattshed.functions.text import quoted
from wattshed.sources.tables import create_local_df

SALT = "_salt"
ROWS_PER_SALT = 50_000

# Any key beyond this limit accounts for less than 1/10,000 of the rows and is joined unsalted.
MAX_SALTED_KEYS = 10_000

_SAMPLES_PER_SALT = 50
_BYTES_PER_FIELD = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure a DataFrame's uncompressed size and return whether it is within the session's broadcast threshold."""
    threshold = _get_broadcast_threshold(rows.sparkSession)
    if threshold <= 0:
        return False
    row_bytes = lit(_BYTES_PER_FIELD * (len(rows.columns) + 1)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(quoted(field.name)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += zeroifnull(octet_length(to_json(quoted(field.name))))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def broadcast_if_small(partners: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough, measuring it once for use in several joins.

    If it is too large, Spark's adaptive skew join splits the hot keys.
    """
    return broadcast(partners) if fits_broadcast(partners) else partners


def _row_hash(rows: DataFrame) -> Column:
    hashable_fields = [
        field
        for field in rows.schema
        if not re.search("map<|variant", field.dataType.simpleString())
    ]
    return xxhash64(*[quoted(field.name) for field in hashable_fields])


def salt_hot_keys(
    rows: DataFrame,
    partners: DataFrame,
    on: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
    spread_by: Column | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``rows`` so that none overloads a task, and return both sides and their join keys.

    Hot keys are detected by sampling. Their rows are spread across several salts, and the matching ``partners`` rows
    are replicated for each salt; other keys are unaffected. Sampling affects only load balance, never the result. By
    default, a row's salt is derived from its values and input partition, so it is stable across task retries.
    """
    spark = rows.sparkSession
    key_hash = xxhash64(
        *[col(name).try_cast(rows.schema[name].dataType) for name in on]
    )
    hot_keys = (
        rows.sample(min(1.0, _SAMPLES_PER_SALT / rows_per_salt), seed=0)
        .groupBy(key_hash)
        .count()
        .filter(col("count") > _SAMPLES_PER_SALT)
        .orderBy(desc("count"))
        .take(MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return rows, partners, list(on)

    max_salts = get_shuffle_partitions(spark)
    salt_counts = [
        (key, min(max_salts, math.ceil(sample_count / _SAMPLES_PER_SALT)))
        for key, sample_count in hot_keys
    ]
    salted_keys = broadcast(
        create_local_df(spark, salt_counts, "_key_hash long, _salts int")
    )
    num_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(salted_keys, key_hash == col("_key_hash"), "left")
        return joined.withColumn(SALT, salt).drop("_key_hash", "_salts")

    if spread_by is None:
        spread_by = pmod(_row_hash(rows), num_salts) + spark_partition_id()
    salted = with_salt(rows, pmod(spread_by, num_salts).cast("int"))
    replicated = with_salt(partners, explode(sequence(lit(0), num_salts - 1)))
    return salted, replicated, [*on, SALT]


def skew_aware_join(
    rows: DataFrame, partners: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``partners`` is small enough, and otherwise a sort-merge join with hot keys salted.

    The salt is a hash of the row, so filters on the result can still be pushed down to the scan. Exact duplicates
    share a salt and are split by Spark's adaptive skew join.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. Either side may be evaluated twice, so materialize a
    side that is expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join")
    if fits_broadcast(partners):
        return rows.join(broadcast(partners), list(on), how)
    rows, partners, join_keys = salt_hot_keys(
        rows, partners, on, spread_by=_row_hash(rows)
    )
    return rows.join(partners.hint("merge"), join_keys, how).drop(SALT)
