"""Tracks which collection runs a job has loaded, so it can resume after an interruption."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.storage import files
from threadtone.storage.scratch import materialize
from threadtone.warehouse.store import Warehouse

RUN_KEY = ["run_at", "platform_id"]

_STARTED, _COMPLETE = "started", "complete"
_COLUMNS = "run_at TIMESTAMP, platform_id INT, last_seq BIGINT, loaded_seq BIGINT"


@dataclass(frozen=True)
class RunLedger:
    """Write-ahead log of a job's loads. A load records its runs first and is marked complete after its last table write.

    Only one instance of a job may run at a time.
    """

    warehouse: Warehouse
    job: str

    def complete_runs(self) -> DataFrame:
        """Return the runs loaded into all their tables, each with its ``last_seq`` high-water mark."""
        loaded = self._runs(_COMPLETE, self._load_ids(_COMPLETE))
        return loaded.groupBy(RUN_KEY).agg(F.max("last_seq").alias("last_seq"))

    def load_new_runs(
        self, landed_records: DataFrame, write: Callable[[DataFrame, str], None]
    ) -> None:
        """Resume any interrupted load, then load all runs with a new ``seq`` in ``landed_records`` as one batch.

        ``write`` receives the load's runs and id. Each run has the ``last_seq`` to load and the ``loaded_seq``, if
        any, reached by an earlier load. A resumed load reuses the runs it originally recorded, so tables written
        before and after the interruption stay consistent even if more data has landed in between.
        """
        for interrupted_id in self._load_ids(_STARTED):
            self._finish(interrupted_id, write)
        new_runs = materialize(
            landed_records.groupBy(RUN_KEY)
            .agg(F.max("seq").alias("last_seq"))
            .join(
                self.complete_runs().withColumnRenamed("last_seq", "loaded_seq"),
                RUN_KEY,
                "left",
            )
            .where(F.isnull("loaded_seq") | (F.col("last_seq") > F.col("loaded_seq")))
        )
        if not new_runs.isEmpty():
            load_id = f"{self.job}-{len(self._load_ids(_COMPLETE)):06d}"
            files.write_once(new_runs, self._path(_STARTED, load_id))
            self._finish(load_id, write)

    def _finish(self, load_id: str, write: Callable[[DataFrame, str], None]) -> None:
        write(self._runs(_STARTED, [load_id]), load_id)
        files.rename(
            self.warehouse.spark,
            self._path(_STARTED, load_id),
            self._path(_COMPLETE, load_id),
        )

    def _path(self, *segments: str) -> str:
        return "/".join([self.warehouse.folder, "ledger", self.job, *segments])

    def _load_ids(self, state: str) -> list[str]:
        return files.list_names(self.warehouse.spark, self._path(state))

    def _runs(self, state: str, load_ids: list[str]) -> DataFrame:
        return files.read_parquet(
            self.warehouse.spark,
            _COLUMNS,
            [self._path(state, load_id) for load_id in load_ids],
        )
