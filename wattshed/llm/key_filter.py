"""A Bloom filter built from Spark expressions, used to avoid shuffling wide rows when few have a matching join key."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from wattshed.llm.columns import get_unused_column_name

# Maximum number of (word index, bitmask) rows in the filter. It stays selective up to about ten keys per word.
FILTER_WORDS = 2**20

_HASHES_PER_KEY = 4


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    key_hash = xxhash64(lit("bits"), key)
    positions = [
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_HASHES_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return pmod(xxhash64(key), lit(FILTER_WORDS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the single-column ``keys_df`` and rows where it definitely is not.

    Null is treated as a regular key, and both sides must have the same key type. The broadcast is capped at
    ``FILTER_WORDS`` rows regardless of the number of keys; excess keys only increase the false positive rate.
    """
    word_col = get_unused_column_name(df, "word")
    bits_col = get_unused_column_name(df, "bits")
    key_word, key_mask = _bloom_word_and_mask(keys_df[0])
    bloom_filter = keys_df.groupBy(key_word.alias(word_col)).agg(
        bit_or(key_mask).alias(bits_col)
    )

    row_word, row_mask = _bloom_word_and_mask(key)
    probed = df.join(broadcast(bloom_filter), row_word == col(word_col), "left")
    may_match = col(bits_col).bitwiseAND(row_mask).eqNullSafe(row_mask)
    return probed.filter(may_match).drop(word_col, bits_col), probed.filter(
        ~may_match
    ).drop(word_col, bits_col)
