"""Blocked Bloom filters stored as DataFrames, built with an aggregation and probed with a join.

A filter has one row per block of eight 64-bit words. Each key hashes to one block and sets one bit in
each of its words, so a membership test needs only one row. There are no false negatives. At full
capacity, the false positive rate is about 1 in 4,000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tickloom.functions.columns import ColumnOrName
from tickloom.session import get_broadcast_bytes

WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
KEYS_PER_BLOCK = 25

_BROADCAST_ROW_BYTES = 16 * (len(WORD_COLUMNS) + 1)


def required_blocks(num_keys: int) -> int:
    """Return the number of blocks needed to hold ``num_keys`` keys."""
    return max(-(-num_keys // KEYS_PER_BLOCK), 1)


def block_index(key: ColumnOrName, num_blocks: Column | int) -> Column:
    """Return the index of the block that ``key`` hashes to."""
    return pmod(xxhash64(key), lit(num_blocks))


def build_block_words(key: ColumnOrName) -> list[Column]:
    """Return the aggregate expressions that build a block's words from the keys in a group."""
    one = lit(1).cast("long")
    return [
        bit_or(call_function("shiftleft", one, bit)).alias(word)
        for word, bit in _bit_positions(key).items()
    ]


def block_might_contain(key: ColumnOrName) -> Column:
    """Check whether all of a key's bits are set in the joined block. Null if no block matched."""
    return (
        least(*(bit_get(word, bit) for word, bit in _bit_positions(key).items())) == 1
    )


def apply_bloom_filter(
    df: DataFrame, key: str, keys_df: DataFrame, capacity: int | None = None
) -> DataFrame:
    """Filter ``df`` to rows whose ``key`` might be in ``keys_df``, without shuffling ``df``.

    The filter is sized for ``capacity`` keys (default: the row count of ``keys_df``), capped at the broadcast
    limit. Overfilling it raises the false positive rate. Callers must follow up with an exact check.
    """
    max_blocks = get_broadcast_bytes(df.sparkSession) // _BROADCAST_ROW_BYTES + 1
    num_blocks = min(
        required_blocks(keys_df.count() if capacity is None else capacity), max_blocks
    )
    bloom_df = keys_df.groupBy(block_index(key, num_blocks).alias("_block")).agg(
        *build_block_words(key)
    )
    joined_df = df.join(
        broadcast(bloom_df), block_index(key, num_blocks) == col("_block")
    )
    return joined_df.filter(block_might_contain(key)).drop(*bloom_df.columns)


def _bit_positions(key: ColumnOrName) -> dict[str, Column]:
    key_hash = xxhash64(key, lit(1))
    return {
        word: shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i, word in enumerate(WORD_COLUMNS)
    }
