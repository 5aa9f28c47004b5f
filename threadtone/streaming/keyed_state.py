"""Per-key values in Spark's state store, where each micro-batch reads only the keys it looks up.

A handler needs the state from before its batch, but a streaming aggregation emits the state after it. The handler
therefore writes its updates to a changelog, which the next batch of the same query reads along with its lookup keys.
The state is then a simple running maximum. Unlike ``applyInPandasWithState``, which costs milliseconds per key, this
stays in the JVM and is partially aggregated, so a hot key shuffles only one row per partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.sources.tables import FILE_STREAM_OPTIONS
from threadtone.storage import files
from threadtone.storage.append_tables import Table
from threadtone.streaming.batches import with_materialized_batch, run_batches
from threadtone.streaming.job import StreamJob

# Called with a micro-batch, the prior state for its lookup keys, and the batch name.
StatefulHandler = Callable[[DataFrame, DataFrame, str], None]


@dataclass(frozen=True)
class KeyedState:
    """Tracks a job's maximum ``value`` per key. The changelog table ``log`` declares the ``keys`` and ``value``."""

    job: StreamJob
    log: Table
    keys: Sequence[str]

    def run(
        self, stream: DataFrame, lookup_keys: DataFrame, handler: StatefulHandler
    ) -> None:
        """Run ``stream``, fetching prior state for ``lookup_keys``, which must be derived from the same stream."""

        def split_batch(batch: DataFrame, batch_name: str) -> None:
            prior_state = batch.where(F.isnotnull("remembered")).select("remembered.*")
            handler(
                batch.where(F.isnull("remembered")).drop("remembered"),
                prior_state,
                batch_name,
            )

        combined = stream.unionByName(
            self._answers(lookup_keys), allowMissingColumns=True
        )
        run_batches(
            combined,
            self.job.checkpoint,
            with_materialized_batch(split_batch),
            self.job.every,
            reads_own_output=True,
        )

    def remember(self, updates: DataFrame, batch_name: str) -> None:
        """Append state updates to the changelog, making them visible to all subsequent batches."""
        self.job.appended.append(self.log, updates, batch_name)

    def _answers(self, lookup_keys: DataFrame) -> DataFrame:
        spark = self.job.spark
        folder = self.job.appended.path(self.log)
        batch_time = F.current_timestamp()
        files.make_folder(spark, folder)
        reader = spark.readStream.schema(self.log.schema).options(
            **FILE_STREAM_OPTIONS, recursiveFileLookup=True
        )
        events = reader.parquet(folder).unionByName(
            lookup_keys.withColumn("asked", batch_time), allowMissingColumns=True
        )
        state = events.groupBy(*self.keys).agg(
            F.max("value").alias("value"), F.max("asked").alias("asked")
        )
        lookup_results = state.where(
            (F.col("asked") >= batch_time) & F.isnotnull("value")
        )
        return lookup_results.select(F.struct(*self.keys, "value").alias("remembered"))
