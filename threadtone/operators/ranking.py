"""Per-group top-N, prefix sums and percentiles that avoid processing a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from threadtone.operators.partitioning import materialize_if_large
from threadtone.storage.scratch import Workspace


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark plans this as a partial ``WindowGroupLimit`` below the shuffle (for limits up to 1,000), so each map
    task sends at most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row of each group, reduced map-side. List the most selective key first for a faster sort."""
    return top_n_per_group(df, keys, order, 1, "_position").drop("_position")


def top_row_with_totals(
    df: DataFrame, keys: Sequence[str], priority: Column, **totals: Column
) -> DataFrame:
    """Return each group's highest-``priority`` row, with the ``totals`` columns aggregated over the whole group."""
    payload = F.struct(*(name for name in df.columns if name not in (*keys, *totals)))
    aggregates = (total.alias(name) for name, total in totals.items())
    top_rows = df.groupBy(*keys).agg(
        F.max_by(payload, priority).alias("best"), *aggregates
    )
    return top_rows.select(*keys, "best.*", *totals)


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry of ``values`` with its exclusive prefix sum within the group, sorted by ``order``.

    ``block`` splits a group into ranges of ``order`` and must be non-decreasing in ``order``. Each block is summed
    independently, and only one subtotal per block is combined across the group. Keys must not be null.
    """

    def exclusive_prefix_sum(
        name: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    block_keys = [*keys, "_block"]
    df = df.withColumns({"_block": block, **values})
    subtotals = df.groupBy(*block_keys).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    offsets = subtotals.select(
        *block_keys,
        *(
            exclusive_prefix_sum(name, keys, "_block").alias(f"_{name}")
            for name in values
        ),
    )
    prefix_sums = {
        name: F.col(f"_{name}") + exclusive_prefix_sum(name, block_keys, order)
        for name in values
    }
    return (
        df.join(offsets, block_keys)
        .withColumns(prefix_sums)
        .drop("_block", *(f"_{name}" for name in values))
    )


def with_global_prefix_sums(
    df: DataFrame,
    order: Sequence[str],
    values: Mapping[str, Column],
    workspace: Workspace,
) -> DataFrame:
    """Add a column for each entry of ``values`` with its exclusive prefix sum over all rows, sorted by ``order``.

    ``order`` must be unique. Range partitioning splits the table evenly regardless of key distribution. Each partition
    is summed independently and offset by the preceding subtotals, of which there is one per shuffle partition.
    """
    partitioned_df = (
        df.withColumns(dict(values))
        .repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id())
    )
    partitioned_df = workspace.store(partitioned_df)
    subtotals = partitioned_df.groupBy("_part").agg(
        *(F.sum(name).alias(name) for name in values)
    )

    def exclusive_prefix_sum(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(name)

    offsets = subtotals.select(
        "_part",
        *(
            exclusive_prefix_sum(name, Window.orderBy("_part")).alias(f"_{name}")
            for name in values
        ),
    )
    partition_window = Window.partitionBy("_part").orderBy(*order)
    prefix_sums = {
        name: F.col(f"_{name}") + exclusive_prefix_sum(name, partition_window)
        for name in values
    }
    return (
        partitioned_df.join(F.broadcast(offsets), "_part")
        .withColumns(prefix_sums)
        .drop(*offsets.columns)
    )


def exact_percentiles(
    histogram: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``size`` and linearly interpolated percentiles from a ``value``/``count`` histogram.

    Spark's built-in ``percentile`` holds all values of a group in one buffer. Here a blocked prefix sum gives each
    distinct value its index range in sort order, and a conditional aggregate finds the two values around a percentile.
    """
    value = F.col("value")
    count = F.col("count")
    start = F.col("start")
    # Log-scale blocks are about 0.1% of the value wide: narrow where values are dense, and few in the long tail.
    block = F.floor(F.signum(value) * F.log1p(F.abs(value)) * 1000)
    group_sizes = histogram.groupBy(*keys).agg(F.sum(count).alias("size"))
    indexed_df = with_prefix_sums(
        histogram, keys, "value", block, {"start": count}
    ).join(materialize_if_large(group_sizes), list(keys))

    def value_at(index: Column) -> Column:
        return F.max(F.when((start <= index) & (index < start + count), value))

    def percentile(fraction: float) -> Column:
        position = (F.col("size") - 1) * fraction
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    percentiles = (
        percentile(fraction).alias(name) for name, fraction in fractions.items()
    )
    return indexed_df.groupBy(*keys, "size").agg(*percentiles)


def share_of_group(measure: str, *keys: str) -> Column:
    """Return each row's share of its group's total. Intended for aggregated data with few rows per group."""
    return F.col(measure) / F.sum(measure).over(Window.partitionBy(*keys))
