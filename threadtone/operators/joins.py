"""Many-to-one and as-of joins that tolerate hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtone.operators.partitioning import is_broadcastable, estimate_size_bytes

# Hot key detection samples one in this many rows.
_PROBE_RATIO = 64
_ROWS_PER_SLICE = 256
_MAX_SALT_BUCKETS = 1 << 16
_MAX_HOT_KEYS = 10_000
_MAX_BROADCAST_BYTES_IN_LOOP = 1 << 19


def _find_hot_keys(df: DataFrame, row_id: Column) -> DataFrame:
    """Return the most frequent key hashes (``_slot``) and the number of salt buckets (``_slices``) for each.

    This only affects partitioning; an undetected hot key still joins correctly. Sampling is hash-based, so both
    sides of a join see the same result, and Catalyst pushes the sampling filter down to the scan.
    """
    sample_counts = (
        df.where(F.pmod(F.hash(row_id), F.lit(_PROBE_RATIO)) == 0)
        .groupBy("_slot")
        .count()
    )
    num_buckets = F.least(
        F.floor(F.col("count") * _PROBE_RATIO / _ROWS_PER_SLICE),
        F.lit(_MAX_SALT_BUCKETS),
    )
    hot_keys = sample_counts.select("_slot", num_buckets.alias("_slices")).where(
        F.col("_slices") > 1
    )
    return hot_keys.orderBy(F.desc("_slices"), "_slot").limit(_MAX_HOT_KEYS)


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, row_id: Column
) -> list[DataFrame]:
    """Distribute each hot key's rows across its salt buckets, and replicate its lookup row to every bucket."""
    hot_keys = F.broadcast(_find_hot_keys(df, row_id))
    num_buckets = F.coalesce("_slices", F.lit(1))
    row_salt = F.pmod(F.xxhash64(row_id), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return [
        side.join(hot_keys, "_slot", "left")
        .withColumn("_slice", salt)
        .withColumn("_slot", F.col("_slot").bitwiseXOR(F.col("_slice")))
        .drop("_slices", "_slice")
        for side, salt in ((df, row_salt), (lookup_df, all_salts))
    ]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_by: str | None = None,
    in_loop: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` many-to-one, tolerating skew on any join key, including null.

    If neither side is small enough to broadcast, two mechanisms keep a hot key from landing in a single task:

    - With ``salt_by``, a column that distinguishes rows sharing a key, the most frequent keys are salted.
    - Adaptive query execution splits any partition that is still too large. It does so only if both inputs come
      directly from a shuffle and no later step relies on the join's partitioning, which does not hold for a table
      that was just reduced to one row per key. Adding a hash of the key to the join keys meets both conditions.

    Every broadcast passes through the driver, so a repeated join (``in_loop``) broadcasts only very small tables.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    must_shuffle = (
        in_loop and estimate_size_bytes(lookup_df) > _MAX_BROADCAST_BYTES_IN_LOOP
    )
    needs_salt = (
        salt_by
        and (must_shuffle or not is_broadcastable(lookup_df))
        and not is_broadcastable(df)
    )
    key_hash = F.xxhash64(*keys)
    join_keys = ["_slot", *keys]
    df, lookup_df = df.withColumn("_slot", key_hash), lookup_df.withColumn(
        "_slot", key_hash
    )
    if needs_salt:
        df, lookup_df = _salt_hot_keys(df, lookup_df, F.col(salt_by))
    if left_types[keys[0]] == "bigint":
        # A bigint key sorts as fast as its hash, so shuffle only the hash bits that distinguish salt buckets.
        df, lookup_df = (
            side.withColumn("_slot", F.col("_slot").bitwiseAND(_MAX_SALT_BUCKETS - 1))
            for side in (df, lookup_df)
        )
        join_keys = [*keys, "_slot"]
    return df.join(
        lookup_df.hint("merge") if must_shuffle else lookup_df, join_keys, how
    ).drop("_slot")


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    order: str,
    block_bits: int = 18,
) -> DataFrame:
    """Add ``match``: the ``history_df`` row with the same keys and the highest ``order`` strictly below the row's own.

    ``order`` is an integer column that identifies a row. A range join would pair every row of a key with every
    version of that key. Instead, both sides are unioned and sorted within blocks of ``2 ** block_bits`` values of
    ``order``, and the last version from the preceding blocks is carried forward into each block.
    """
    block_keys = [*keys, "_block"]
    version = F.struct(
        order, *(name for name in history_df.columns if name not in (*keys, order))
    )
    events = df.unionByName(
        history_df.select(*keys, order, version.alias("_version")),
        allowMissingColumns=True,
    )
    events = events.withColumn("_block", F.shiftright(order, block_bits))

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_versions = (
        events.groupBy(*block_keys)
        .agg(F.max("_version").alias("_version"))
        .select(
            *block_keys,
            F.last("_version", ignorenulls=True)
            .over(preceding_blocks)
            .alias("_inherited"),
        )
        .where(F.isnotnull("_inherited"))
    )
    # On a tie in ``order``, the row sorts before the version and so does not match it.
    block_window = Window.partitionBy(*block_keys).orderBy(
        order, F.isnotnull("_version")
    )
    latest_version = F.last("_version", ignorenulls=True).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.withColumn("_nearest", latest_version)
        .where(F.isnull("_version"))
        .join(carried_versions, block_keys, "left")
        .select(*df.columns, F.coalesce("_nearest", "_inherited").alias("match"))
    )
