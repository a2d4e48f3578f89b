"""Bitsets stored as one 64-bit word per row. They are small enough to broadcast, which avoids shuffling wide rows."""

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

# About a million rows at 64 bits per row.
SIEVE_BITS = 2**26


def word_index(value: Column) -> Column:
    """Return the index of the bitset word that holds the value."""
    return shiftright(value, 6)


def bit_mask(value: Column) -> Column:
    """Return the mask for the value's bit within its word."""
    return call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def build_bitset(df: DataFrame, value: Column) -> DataFrame:
    """Build a bitset from an integer column."""
    return df.groupBy(word_index(value).alias("_word")).agg(
        bit_or(bit_mask(value)).alias("_bits")
    )


def split_by_membership(
    df: DataFrame, value: Column, bitset: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose value is in a bitset from ``build_bitset`` and all others."""
    is_member = (word_index(value) == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask(value)) != 0
    )
    return df.join(bitset, is_member, "left_semi"), df.join(
        bitset, is_member, "left_anti"
    )


def split_by_hash_filter(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``keys`` and definite non-matches, using a single-hash Bloom filter."""
    key_hash = xxhash64(
        *[col(name).cast(df.schema[name].dataType) for name in keys.columns]
    )
    bit_index = pmod(key_hash, lit(SIEVE_BITS))
    return split_by_membership(df, bit_index, broadcast(build_bitset(keys, bit_index)))
