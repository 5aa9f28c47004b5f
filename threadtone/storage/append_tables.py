"""Append-only tables stored as immutable Parquet folders: ``<table>/load=<load id>/``.

Rows are replaced by committing a folder that supersedes others. Readers switch to it atomically, and the superseded
folders are then moved to ``retired/<table>/``. There are two kinds of superseding folder:

- ``load=<job>@<run>@<revision>`` contains one collection run of one job and supersedes its earlier revisions. If some
  of its rows are deleted later, the rest are written to a new version of the same load, suffixed with ``~<number>``.
- ``load=rewrite-<number>`` contains several loads, listed in a manifest, and stores each row's load ID in a column.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadtone.operators.concurrency import WaitForTurn, at_once
from threadtone.storage import files

ORIGIN_LOAD_COLUMN = "origin_load"
RUN_COLUMN = "run"

_LOAD_PREFIX = "load="
_REWRITE_PREFIX = "load=rewrite-"
_LOADS_MANIFEST = "_loads"
_VERSION_SEPARATOR = "~"


@dataclass(frozen=True)
class Table:
    """A table definition: its schema, file sort key and partition columns."""

    name: str
    columns: str
    sort_key: str
    partition_by: tuple[str, ...] = ()
    # Columns that exist only on rewritten rows and that later rewrites must preserve.
    rewrite_columns: str = ""

    @property
    def schema(self) -> StructType:
        """The declared columns as a Spark schema."""
        return StructType.fromDDL(self.columns)

    @property
    def as_rewritten(self) -> "Table":
        """A copy of this table with ``rewrite_columns`` appended to the declared columns."""
        columns = ", ".join(filter(None, (self.columns, self.rewrite_columns)))
        return replace(self, columns=columns, rewrite_columns="")

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the declared columns, followed by ``extra_columns``. A missing column raises an error."""
        cast_exprs = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        return df.selectExpr(*cast_exprs, *extra_columns)


class RunLoad(NamedTuple):
    """The parsed ID of a load that contains one run of one job. ``run`` is the run timestamp in epoch microseconds."""

    job: str
    run: int
    revision: int

    @classmethod
    def parse(cls, load_id: str) -> "RunLoad | None":
        """Parse a load ID, or return None if it is not a per-run load."""
        match = re.fullmatch(r"(.+)@(-?\d+)@(\d{6})", load_id)
        return match and cls(match[1], int(match[2]), int(match[3]))

    @property
    def load_id(self) -> str:
        """The formatted load ID; the inverse of :meth:`parse`."""
        return f"{self.job}@{self.run}@{self.revision:06d}"


def _parse_load_id(folder: str) -> str:
    load_id = folder.removeprefix(_LOAD_PREFIX)
    base_id, _, _ = load_id.partition(_VERSION_SEPARATOR)
    return base_id if RunLoad.parse(base_id) else load_id


def _next_version_folder(folder: str) -> str:
    base_name, _, version = folder.partition(_VERSION_SEPARATOR)
    return f"{base_name}{_VERSION_SEPARATOR}{int(version or 0) + 1:06d}"


def _resolve_active_load_folders(
    loads_by_folder: Mapping[str, list[str]],
) -> dict[str, str]:
    """Map each active load to its folder: the latest rewrite that contains it, or else its latest version."""
    sorted_folders = sorted(
        loads_by_folder, key=lambda folder: (folder.startswith(_REWRITE_PREFIX), folder)
    )
    folder_by_load = {
        load_id: folder
        for folder in sorted_folders
        for load_id in loads_by_folder[folder]
    }
    run_loads = sorted(filter(None, map(RunLoad.parse, folder_by_load)))
    superseded = {
        earlier.load_id
        for earlier, later in pairwise(run_loads)
        if earlier[:2] == later[:2]
    }
    return {
        load_id: folder
        for load_id, folder in folder_by_load.items()
        if load_id not in superseded
    }


@dataclass(frozen=True)
class AppendTables:
    """The tables under one root folder. Appends are atomic and idempotent per table and load."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        """Return the path of a table's folder."""
        return f"{self.folder}/{table.name}"

    def load_ids(self, table: Table) -> list[str]:
        """Return the sorted IDs of a table's active loads."""
        return sorted(self._homes(table))

    def append(
        self,
        table: Table,
        df: DataFrame,
        load_id: str,
        wait_for_turn: WaitForTurn = at_once,
        files_per_run: bool = False,
    ) -> None:
        """Append rows in files sorted by the table's sort key. No-op if ``df`` is empty or the load already exists.

        ``files_per_run`` writes each ``version`` value of an unpartitioned table to separate files.
        """
        if load_id in self._homes(table):
            return
        df = table.conform(df)
        partition_columns = list(table.partition_by)
        if files_per_run:
            df = df.withColumn("run", F.unix_micros("version")).hint("rebalance", "run")
            partition_columns = ["run"]
        target = f"{self.path(table)}/{_LOAD_PREFIX}{load_id}"
        sorted_df = df.sortWithinPartitions(*partition_columns, table.sort_key)
        if files.write_once(
            sorted_df,
            target,
            partition_columns,
            save=partial(self._save, table),
            turn=wait_for_turn,
        ):
            self._announce(table)

    def overwrite_runs(
        self,
        table: Table,
        df: DataFrame,
        job: str,
        runs: Collection[int],
        wait_for_turn: WaitForTurn = at_once,
    ) -> None:
        """Overwrite a job's rows for ``runs`` with ``df``, which must have a ``run`` column. Other runs are untouched.

        This is a dynamic partition overwrite that also empties runs with no remaining rows and never deletes
        files. All partitions are written in one pass, and each atomically supersedes its previous revision.
        """
        run_loads = filter(None, map(RunLoad.parse, self._homes(table)))
        revisions = {load.run: load.revision for load in run_loads if load.job == job}
        targets = {
            run: _LOAD_PREFIX + RunLoad(job, run, revisions.get(run, 0) + 1).load_id
            for run in runs
        }
        self._write_partitions(
            table,
            table.conform(df, RUN_COLUMN),
            RUN_COLUMN,
            targets,
            revisions.keys(),
            wait_for_turn,
        )
        self.rewrite(table, [], lambda remaining_df: remaining_df)

    def read(self, table: Table, load_ids: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``load_ids``. The result is empty if the table does not exist yet."""
        return self.read_with_origin(table, load_ids).drop(ORIGIN_LOAD_COLUMN)

    def read_with_origin(
        self, table: Table, load_ids: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include the ID of the load that added each row as ``origin_load``."""
        loads_by_folder = self._holdings(table)
        folder_by_load = _resolve_active_load_folders(loads_by_folder)
        selected_ids = (
            folder_by_load.keys()
            if load_ids is None
            else folder_by_load.keys() & load_ids
        )
        folders = {folder_by_load[load_id] for load_id in selected_ids}
        paths = [f"{self.path(table)}/{name}" for name in sorted(folders)]
        options = (
            {"basePath": self.path(table)}
            if table.partition_by
            else {"recursiveFileLookup": True}
        )
        df = files.read_parquet(
            self.spark,
            f"{table.columns}, {ORIGIN_LOAD_COLUMN} STRING",
            paths,
            **options,
        )
        if paths:
            encoded_id = F.regexp_extract(
                "_metadata.file_path", rf".*/{_LOAD_PREFIX}([^/]*@\d{{6}}|[^/]*)", 1
            )
            df = df.withColumn(
                ORIGIN_LOAD_COLUMN,
                F.coalesce(
                    ORIGIN_LOAD_COLUMN,
                    F.url_decode(F.regexp_replace(encoded_id, "[+]", "%2B")),
                ),
            )
        if any(
            load_id not in selected_ids
            for name in folders
            for load_id in loads_by_folder[name]
        ):
            df = df.where(F.col(ORIGIN_LOAD_COLUMN).isin(*selected_ids))
        return df.selectExpr(*table.schema.names, ORIGIN_LOAD_COLUMN)

    def rewrite(
        self,
        table: Table,
        load_ids: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the rows of these loads, and of any loads that share their folders, with the output of ``transform``.

        ``transform`` must preserve ``origin_load``. The swap is atomic even if interrupted, and the loads still count
        as committed. No files are deleted: clean up :attr:`retired_folder` once no reader needs it.
        """
        table, loads_by_folder = table.as_rewritten, self._holdings(table)
        folder_by_load = _resolve_active_load_folders(loads_by_folder)
        # Also rewrite any folder that contains a superseded revision of a run, dropping those rows.
        replaced_folders = {folder_by_load[load_id] for load_id in load_ids} | {
            folder
            for folder in loads_by_folder
            if loads_by_folder[folder] - folder_by_load.keys()
        }
        if affected_ids := sorted(
            load_id
            for load_id, folder in folder_by_load.items()
            if folder in replaced_folders
        ):
            df = transform(self.read_with_origin(table, affected_ids)).select(
                *table.schema.names, ORIGIN_LOAD_COLUMN
            )
            names = [
                *loads_by_folder,
                *files.list_names(self.spark, f"{self.retired_folder}/{table.name}"),
            ]
            rewrite_numbers = [
                int(name.rpartition("-")[2])
                for name in names
                if name.startswith(_REWRITE_PREFIX)
            ]
            target = f"{self.path(table)}/{_REWRITE_PREFIX}{max(rewrite_numbers, default=0) + 1:06d}"
            sorted_df = df.orderBy(*table.partition_by, table.sort_key)
            metadata_files = {_LOADS_MANIFEST: "\n".join(affected_ids)}
            files.write_once(
                sorted_df,
                target,
                table.partition_by,
                metadata_files,
                True,
                partial(self._save, table),
            )
        self._announce(table)
        for name in set(files.list_names(self.spark, self.path(table))) - set(
            self.folders(table)
        ):
            self._retire(f"{table.name}/{name}")

    def edit(
        self,
        table: Table,
        load_ids: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Like :meth:`rewrite`, but keep separately stored runs in their own folders so they stay cheap to replace."""
        folder_by_load = self._homes(table)
        standalone_ids = [
            load_id
            for load_id in load_ids
            if RunLoad.parse(load_id)
            and not folder_by_load[load_id].startswith(_REWRITE_PREFIX)
        ]
        if standalone_ids:
            df = table.conform(
                transform(self.read_with_origin(table, standalone_ids)),
                ORIGIN_LOAD_COLUMN,
            )
            self._write_partitions(
                table,
                df,
                ORIGIN_LOAD_COLUMN,
                {
                    load_id: _next_version_folder(folder_by_load[load_id])
                    for load_id in standalone_ids
                },
                standalone_ids,
            )
        self.rewrite(table, set(load_ids) - set(standalone_ids), transform)

    def folders(self, table: Table) -> list[str]:
        """Return the names of a table's active folders."""
        return sorted(set(self._homes(table).values()))

    @property
    def retired_folder(self) -> str:
        """The folder to which superseded files are moved."""
        return f"{self.folder}/retired"

    def _retire(self, folder: str) -> None:
        try:
            files.rename(
                self.spark, f"{self.folder}/{folder}", f"{self.retired_folder}/{folder}"
            )
        except OSError:
            # A concurrent job loading the same table may have already moved the folder.
            if files.exists(self.spark, f"{self.folder}/{folder}"):
                raise

    def _write_partitions(
        self,
        table: Table,
        df: DataFrame,
        column: str,
        targets: Mapping,
        commit_if_empty: Collection,
        wait_for_turn: WaitForTurn = at_once,
    ) -> None:
        """Partition ``df`` by ``column`` and commit each partition to the folder that ``targets`` maps its value to."""
        partition_columns = [column, *table.partition_by]
        sorted_df = df.hint("rebalance", column).sortWithinPartitions(
            *partition_columns, table.sort_key
        )
        with files.hidden_beside(
            self.spark, f"{self.path(table)}/{_LOAD_PREFIX}"
        ) as staging_dir:
            self._save(table, sorted_df, staging_dir, partition_columns)
            written = set(files.list_names(self.spark, staging_dir))
            wait_for_turn()
            for value, target in targets.items():
                partition = f"{column}={value}"
                if partition not in written and value in commit_if_empty:
                    files.make_folder(self.spark, f"{staging_dir}/{partition}")
                if partition in written or value in commit_if_empty:
                    files.rename(
                        self.spark,
                        f"{staging_dir}/{partition}",
                        f"{self.path(table)}/{target}",
                    )

    def _save(
        self, table: Table, df: DataFrame, folder: str, partition_by: Sequence[str]
    ) -> None:
        """Write a table's rows to ``folder`` as Parquet files."""
        files.save_parquet(df, folder, partition_by)

    def _announce(self, table: Table) -> None:
        """Hook called after a table's folders change and before any of them are retired."""

    def _holdings(self, table: Table) -> dict[str, list[str]]:
        """Map each folder of a table to the IDs of the loads it contains, including superseded ones."""

        def read_load_ids(name: str) -> list[str]:
            if not name.startswith(_REWRITE_PREFIX):
                return [_parse_load_id(name)]
            return files.read_text(
                self.spark, f"{self.path(table)}/{name}/{_LOADS_MANIFEST}"
            ).split("\n")

        return {
            name: read_load_ids(name)
            for name in files.list_names(self.spark, self.path(table))
        }

    def _homes(self, table: Table) -> dict[str, str]:
        return _resolve_active_load_folders(self._holdings(table))
