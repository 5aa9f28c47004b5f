"""Incremental loading of comment runs, with fault injection to verify that an interrupted load recovers."""

from contextlib import suppress
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.operators.concurrency import WaitForTurn, at_once
from threadtone.operators.joins import lookup_join
from threadtone.operators.records import deduplicate_records, with_labels
from threadtone.storage.append_tables import Table
from threadtone.warehouse.ledger import RUN_KEY, RunLedger
from threadtone.warehouse.loading import load_comment_records
from threadtone.warehouse.runs import RunReplacement
from threadtone.warehouse.schema import COMMENT_DIM, SENTIMENT_FACT, TIME_DIM, USER_DIM
from threadtone.warehouse.store import Warehouse

COMMENT_JOB = "comments"


class SimulatedLoadFailure(RuntimeError):
    """Raised to interrupt a load during a recovery simulation."""


@dataclass(frozen=True)
class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails any load just before it writes to the ``stop_before`` table."""

    stop_before: Table

    def append(
        self,
        table: Table,
        rows: DataFrame,
        load_id: str,
        wait_for_turn: WaitForTurn = at_once,
        files_per_run: bool = False,
    ) -> None:
        """Append rows, or raise :class:`SimulatedLoadFailure` if ``table`` is ``stop_before``."""
        self._stop_at(table)
        super().append(table, rows, load_id, wait_for_turn, files_per_run)

    def replace_runs(
        self,
        table: Table,
        rows: DataFrame,
        replacement: RunReplacement,
        wait_for_turn: WaitForTurn = at_once,
    ) -> None:
        """Replace runs, or raise :class:`SimulatedLoadFailure` if ``table`` is ``stop_before``."""
        self._stop_at(table)
        super().replace_runs(table, rows, replacement, wait_for_turn)

    def _stop_at(self, table: Table) -> None:
        if table == self.stop_before:
            raise SimulatedLoadFailure(f"the load stopped before {table.name}")


def load_comment_runs(
    warehouse: Warehouse, records: DataFrame, labels: DataFrame
) -> None:
    """Resume any interrupted load, then load new runs and late-arriving records of already loaded runs."""

    def write_runs(runs: DataFrame, load_id: str) -> None:
        seq = F.col("seq")
        is_in_batch = (seq <= F.col("last_seq")) & (
            F.isnull("loaded_seq") | (seq > F.col("loaded_seq"))
        )
        batch = lookup_join(records, runs, RUN_KEY, "inner", salt_by="seq").where(
            is_in_batch
        )
        load_comment_records(warehouse, batch.select(records.columns), labels, load_id)

    RunLedger(warehouse, COMMENT_JOB).load_new_runs(records, write_runs)


def simulate_load_recovery(
    warehouse: Warehouse, records: DataFrame, labels: DataFrame
) -> None:
    """Load all runs, failing the latest labelled run between its ``time_dim`` and ``user_dim`` writes, then retry."""
    latest_run = (
        with_labels(deduplicate_records(records), labels, "inner")
        .agg(F.unix_micros(F.max("run_at")))
        .first()[0]
    )
    if latest_run is not None:
        load_comment_runs(
            warehouse, records.where(F.unix_micros("run_at") != latest_run), labels
        )
        with suppress(SimulatedLoadFailure):
            load_comment_runs(
                FaultInjectingWarehouse(warehouse.spark, warehouse.folder, USER_DIM),
                records,
                labels,
            )
    load_comment_runs(warehouse, records, labels)


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Count comment rows, fact rows, and distinct users and time ids with a dimension row, per run and platform."""
    run_keys = ["version", "platform_id"]
    comments = warehouse.read(COMMENT_DIM)

    def find_matching_keys(table: Table, *join_keys: str) -> DataFrame:
        referenced_keys = comments.select(
            *dict.fromkeys([*run_keys, *join_keys])
        ).distinct()
        return referenced_keys.join(warehouse.read(table), list(join_keys), "left_semi")

    rows_by_measure = {
        "comment_rows": comments,
        "fact_rows": warehouse.read(SENTIMENT_FACT),
        "users": find_matching_keys(USER_DIM, "username", "platform_id"),
        "seconds": find_matching_keys(TIME_DIM, "time_id"),
    }
    tagged_dfs = (
        rows.select(*run_keys, F.lit(name).alias("measure"))
        for name, rows in rows_by_measure.items()
    )
    grouped_by_run = reduce(DataFrame.unionByName, tagged_dfs).groupBy(*run_keys)
    return grouped_by_run.agg(
        *(F.count_if(F.col("measure") == name).alias(name) for name in rows_by_measure)
    )
