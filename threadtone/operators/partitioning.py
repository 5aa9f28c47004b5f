"""Size-based query planning helpers. PySpark has no API for size estimates, so they are read from the JVM plan."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from threadtone.storage.scratch import materialize

_MIN_BYTES_PER_TASK = 256 * 1024
_SMALL_TASK_BYTES = 8 << 20
# After exploding to one row per word, a shuffle is up to this many times the size of the stored texts.
_WORD_EXPLODE_FACTOR = 5
_TASK_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def _get_plan_size_estimates(df: DataFrame) -> tuple[int, int]:
    """Return Spark's size estimates, in bytes, for the DataFrame and for its largest source table."""
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    plan_size, *leaf_sizes = (
        int(str(node.stats().sizeInBytes()))
        for node in [plan, *map(leaves.apply, range(leaves.size()))]
    )
    return plan_size, max(leaf_sizes)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for the DataFrame, capped at the size of its largest source table."""
    return min(_get_plan_size_estimates(df))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the rows, or all tables they come from, are within ``spark.sql.autoBroadcastJoinThreshold``.

    The tables count as well because Spark estimates any join as the product of its sides.
    """
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame derived from large tables; small ones are faster to recompute.

    This is useful for a DataFrame that is reused, and for an aggregate that will be joined: Spark estimates an
    aggregate to be as large as its input, and would shuffle the other side before learning the actual size.
    """
    return df if is_broadcastable(df) else materialize(df)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input has too few files to use all cores.

    Large tables already have enough files and tiny ones are not worth a shuffle, so both are returned unchanged.
    """
    _, table_bytes = _get_plan_size_estimates(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        table_bytes // _MIN_BYTES_PER_TASK + 1,
    )
    # Count the files in the JVM; ``df.inputFiles()`` would fetch potentially millions of paths one at a time.
    return (
        df.repartition(num_partitions)
        if 0 < len(df._jdf.inputFiles()) < num_partitions
        else df
    )


@contextmanager
def small_tasks(texts: DataFrame) -> Iterator[None]:
    """Temporarily cap task size so that word-level processing of ``texts`` scales with more tasks, not larger ones.

    Spark sizes tasks by compressed bytes, but one row per word takes about 20 times that in a sort or hash table.
    Session settings are only ever tightened and are restored on exit, so materialize results inside the block.
    """
    spark = texts.sparkSession
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    overrides = {
        key: _SMALL_TASK_BYTES
        for key in _TASK_SIZE_CONFIG_KEYS
        if parse_bytes(spark.conf.get(key)) > _SMALL_TASK_BYTES
    }
    _, table_bytes = _get_plan_size_estimates(texts)
    is_size_known = table_bytes < spark._jconf.defaultSizeInBytes()
    num_partitions = table_bytes * _WORD_EXPLODE_FACTOR // _SMALL_TASK_BYTES
    if is_size_known and num_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)):
        overrides[_SHUFFLE_PARTITIONS_KEY] = num_partitions
    with ExitStack() as stack:
        for key, value in overrides.items():
            if (original_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, original_value)
            spark.conf.set(key, value)
        yield
