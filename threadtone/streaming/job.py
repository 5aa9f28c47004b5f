"""Base class for streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threadtone.storage.append_tables import AppendTables
from threadtone.storage.merge_table import MergeRule, MergeTable, replace_by_key
from threadtone.streaming.batches import BatchHandler, for_first_arrivals, run_batches


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its output tables and checkpoint in ``folder``.

    ``run`` processes all available data and returns, or keeps running if ``every`` is a trigger interval such as
    '1 minute'. ``read`` returns the output as of the last completed batch, at any time and from any application.
    """

    spark: SparkSession
    folder: str
    every: str | None = None

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the query's offsets and state."""
        return f"{self.folder}/checkpoint"

    def for_each_batch(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Run the stream, calling ``handler`` on each micro-batch."""
        run_batches(stream, self.checkpoint, handler, self.every)

    def for_first_arrivals(
        self, records: DataFrame, keys: Sequence[str], handler: BatchHandler
    ) -> None:
        """Run the stream with deduplication, passing ``handler`` only the first record for each key."""
        for_first_arrivals(records, keys, self.checkpoint, handler, self.every)

    @property
    def appended(self) -> AppendTables:
        """The job's append-only tables."""
        return AppendTables(self.spark, self.folder)

    def merged(
        self,
        name: str,
        schema_ddl: str,
        keys: Sequence[str],
        rule: MergeRule = replace_by_key,
    ) -> MergeTable:
        """Return the job's upsert table with the given name."""
        return MergeTable(self.spark, f"{self.folder}/{name}", schema_ddl, keys, rule)
