"""The star schema storage interface and its file-based implementation."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.operators.concurrency import WaitForTurn, at_once
from threadtone.storage import files
from threadtone.storage.append_tables import RUN_COLUMN, AppendTables, Table
from threadtone.storage.scratch import new_output_folder
from threadtone.warehouse.rows import build_platform_rows, build_sentiment_id
from threadtone.warehouse.runs import RunReplacement
from threadtone.warehouse.schema import (
    COMMENT_DIM,
    PLATFORM_DIM,
    SENTIMENT_FACT,
    STAR_SCHEMA,
    USER_DIM,
)


class StarSchemaStore(Protocol):
    """A load target: a directory, with or without a catalog, or a relational database."""

    spark: SparkSession

    def create_tables(self) -> None:
        """Create any missing star schema tables and populate ``platform_dim``."""

    def has_table(self, table: Table) -> bool:
        """Return whether the table may contain rows. False guarantees that it has none."""

    def read(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist yet."""

    def append(
        self,
        table: Table,
        rows: DataFrame,
        load_id: str,
        wait_for_turn: WaitForTurn = at_once,
    ) -> None:
        """Append rows idempotently per ``load_id``. No rows become visible until ``wait_for_turn`` unblocks."""

    def replace_runs(
        self,
        table: Table,
        rows: DataFrame,
        replacement: RunReplacement,
        wait_for_turn: WaitForTurn = at_once,
    ) -> None:
        """Overwrite a job's rows in ``table`` for the runs in ``replacement``."""


class Warehouse(AppendTables):
    """File-based storage for the six star schema tables and their auxiliary tables."""

    def create_tables(self) -> None:
        """Create any missing star schema tables, validate existing schemas, and populate ``platform_dim``."""
        for table in STAR_SCHEMA:
            ddl_path = f"{self.path(table)}/_schema.ddl"
            ddl = self._declaration(table)
            if not files.exists(self.spark, ddl_path):
                files.write_text(self.spark, ddl_path, ddl)
            elif files.read_text(self.spark, ddl_path) != ddl:
                raise ValueError(
                    f"{self.path(table)} was created with other columns than {ddl}"
                )
        if not self.load_ids(PLATFORM_DIM):
            self.append(PLATFORM_DIM, build_platform_rows(self.spark), "platforms")

    def has_table(self, table: Table) -> bool:
        """Return whether any load has written to the table."""
        return bool(self.load_ids(table))

    def replace_runs(
        self,
        table: Table,
        rows: DataFrame,
        replacement: RunReplacement,
        wait_for_turn: WaitForTurn = at_once,
    ) -> None:
        """Overwrite a job's rows in ``table`` for the runs in ``replacement``."""
        job = replacement.job
        if any(load_id.startswith(f"{job.name}-") for load_id in self.load_ids(table)):
            raise ValueError(
                f"{self.path(table)} has loads of {job.name} that are not split by run; use a new folder"
            )
        self.overwrite_runs(
            table,
            rows.withColumn(RUN_COLUMN, job.run_of_rows()),
            job.name,
            replacement.runs,
            wait_for_turn,
        )

    def keyed_comments(self) -> DataFrame:
        """Read ``comment_dim`` and add ``sentiment_id``, the join key to the fact table."""
        return self.read(COMMENT_DIM).withColumn(
            "sentiment_id", build_sentiment_id("version")
        )

    def keyed_facts(self) -> DataFrame:
        """Read ``sentiment_fact`` for joining with :meth:`keyed_comments`."""
        return self.read(SENTIMENT_FACT)

    def current_users(self) -> DataFrame:
        """Return one row per user, with the latest ``version``."""
        return (
            self.read(USER_DIM)
            .groupBy("user_id", "username", "platform_id")
            .agg(F.max("version").alias("version"))
        )

    def create_views(self) -> None:
        """Register each star schema table as a temporary view of the same name, deduplicating ``user_dim``."""
        for table in STAR_SCHEMA:
            (
                self.current_users() if table == USER_DIM else self.read(table)
            ).createOrReplaceTempView(table.name)

    def _declaration(self, table: Table) -> str:
        return table.columns


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_output_folder(spark, "warehouse"))
