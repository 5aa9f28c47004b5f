"""Approximate semi-joins that prune a large table to another table's join keys before the shuffle.

Each function may produce false positives, so an exact join must follow.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.operators.partitioning import is_broadcastable, estimate_size_bytes

_NUM_KEY_RANGES = 32
# Each Bloom filter block has four 64-bit words, which gives a 1% false positive rate at 24 keys per block.
_BLOOM_WORD_INDICES = range(4)
_MIN_BLOCKS, _MAX_BLOCKS = 1 << 12, 1 << 20
_BUILD_BYTES_PER_BLOCK = 8 << 10
# A filter undersized by this factor passes nearly every row and is not worth building.
_MAX_OVERLOAD_FACTOR = 6


def key_range_predicate(df: DataFrame, key: str) -> Column:
    """Build a range predicate that covers every ``key`` value in ``df`` and can be pushed down to Parquet statistics."""
    partitioned_keys = (
        df.select(key).distinct().repartitionByRange(_NUM_KEY_RANGES, key)
    )
    ranges = (
        partitioned_keys.withColumn("part", F.spark_partition_id())
        .groupBy("part")
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_, (F.col(key).between(low, high) for _, low, high in ranges), F.lit(False)
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose keys may occur in ``keys_df``. Key types must match on both sides.

    Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007), in which a key sets one bit in each word of its
    block. The filter is built with an aggregation and applied with a broadcast semi-join. It is capped at 2 ** 20
    blocks of 32 bytes regardless of the number of keys, which is enough for 25 million keys.
    """
    num_blocks = estimate_size_bytes(keys_df) // _BUILD_BYTES_PER_BLOCK
    if num_blocks > _MAX_OVERLOAD_FACTOR * _MAX_BLOCKS:
        return df
    block_idx = F.pmod(
        F.xxhash64(*keys), F.lit(min(max(num_blocks, _MIN_BLOCKS), _MAX_BLOCKS))
    )
    # ``shiftleft`` uses only the lowest six bits of the shift amount.
    masks = [
        F.expr(f"shiftleft(1L, shiftright(hash({', '.join(keys)}), {6 * i}))")
        for i in _BLOOM_WORD_INDICES
    ]
    bloom_df = keys_df.groupBy(block_idx.alias("_block")).agg(
        *(F.bit_or(masks[i]).alias(f"_word{i}") for i in _BLOOM_WORD_INDICES)
    )
    bit_checks = (
        F.col(f"_word{i}").bitwiseAND(masks[i]) != 0 for i in _BLOOM_WORD_INDICES
    )
    return df.join(
        F.broadcast(bloom_df),
        reduce(and_, bit_checks, block_idx == F.col("_block")),
        "left_semi",
    )


def prune_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prune a table that is stored sorted by ``key`` to the rows that may match ``keys_df``.

    Only the relevant key ranges are scanned, and a Bloom filter drops nearly all non-matching rows before the shuffle.
    A small table is returned unchanged.
    """
    return (
        df
        if is_broadcastable(df)
        else apply_bloom_filter(
            df.where(key_range_predicate(keys_df, key)), keys_df, [key]
        )
    )
