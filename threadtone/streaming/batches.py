"""Micro-batch execution and streaming deduplication."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Called with a micro-batch and its name. A batch replayed after a restart has the same rows and name.
BatchHandler = Callable[[DataFrame, str], None]

# State holds a key for every comment ever seen, which is too large for Spark's default on-heap state store.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a query copies them when it starts."""
    unset_keys = [
        name for name in _STATE_STORE_DEFAULTS if spark.conf.get(name, None) is None
    ]
    try:
        for name in unset_keys:
            spark.conf.set(name, _STATE_STORE_DEFAULTS[name])
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def run_batches(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    interval: str | None = None,
    reads_own_output: bool = False,
) -> None:
    """Process all available data and return, or keep running on a trigger ``interval`` such as ``'1 minute'``.

    With ``reads_own_output``, the query checks for new files before each batch and, unless an interval is set,
    returns once it finds none.
    """
    trigger = (
        {"processingTime": interval or "0 seconds"}
        if interval or reads_own_output
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with _apply_state_store_defaults(stream.sparkSession):
        query = writer.foreachBatch(
            lambda batch, batch_id: handler(batch, f"batch-{batch_id:09d}")
        ).start()
    try:
        if reads_own_output and not interval:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


def with_materialized_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap a stateful stream's handler to cache each batch, so the handler can read it repeatedly or not at all.

    State is committed only when a batch is fully computed, which must happen even if its output already exists.
    The handler is not called for empty batches.
    """

    def handle_cached(batch: DataFrame, batch_name: str) -> None:
        batch.persist()
        try:
            if batch.count():
                handler(batch, batch_name)
        finally:
            batch.unpersist()

    return handle_cached


def count_arrivals_by_key(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union a stream with its running counts per key, which :func:`get_first_arrivals` uses to detect new keys.

    ``dropDuplicates`` would keep an arbitrary record and shuffle all records for a key to one task. Instead, the
    state is a running count per key, which is partially aggregated and holds no comment text. A key is new if and
    only if its running count equals its count in the current batch.
    """
    running_counts = records.groupBy(*keys).agg(F.count("*").alias("ever_seen"))
    payload_columns = [name for name in records.columns if name not in keys]
    arrivals = records.select(
        *keys, F.col("seq").alias("arrival"), F.struct(payload_columns).alias("details")
    )
    return running_counts.unionByName(arrivals, allowMissingColumns=True)


def get_first_arrivals(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the record with the lowest ``seq`` for each new key in a :func:`count_arrivals_by_key` batch."""
    is_new = F.max("ever_seen") == F.count("arrival")
    per_key = batch.groupBy(*keys).agg(
        is_new.alias("is_new"), F.min_by("details", "arrival").alias("details")
    )
    return per_key.where("is_new").select(*keys, "details.*")


def for_first_arrivals(
    records: DataFrame,
    keys: Sequence[str],
    checkpoint: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> None:
    """Deduplicate a stream by key, passing ``handler`` the lowest-``seq`` record from each key's first batch."""

    def handle_new(batch: DataFrame, batch_name: str) -> None:
        with_materialized_batch(handler)(get_first_arrivals(batch, keys), batch_name)

    run_batches(count_arrivals_by_key(records, keys), checkpoint, handle_new, interval)
