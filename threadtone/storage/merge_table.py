"""Upserts on plain Parquet."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadtone.operators.partitioning import is_broadcastable
from threadtone.operators.semi_joins import key_range_predicate
from threadtone.storage import files

# Column that tells a merge rule which increment a row came from; later increments have higher numbers.
INCREMENT_NUMBER_COL = "_increment_no"

_MAX_PENDING_INCREMENTS = 32
_CHANGES, _COMPACTED = "changes", "compacted"

MergeRule = Callable[[DataFrame, Sequence[str]], DataFrame]


def replace_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rule: for each key, keep only the rows from the latest increment that contains it."""
    recency_rank = F.rank().over(
        Window.partitionBy(*keys).orderBy(F.desc(INCREMENT_NUMBER_COL))
    )
    return (
        rows.withColumn("_age", recency_rank)
        .where(F.col("_age") == 1)
        .drop("_age", INCREMENT_NUMBER_COL)
    )


def add_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rule: sum each measure by key across increments."""
    measures = [
        name for name in rows.columns if name not in (*keys, INCREMENT_NUMBER_COL)
    ]
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


class _StoredIncrement(NamedTuple):
    number: int
    kind: str
    increment_id: str
    path: str


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table that supports upserts by key.

    Each increment is written to its own folder and merged by ``rule`` at read time, so the cost of an upsert
    scales with the increment rather than the table. The table is compacted once pending increments exceed the
    base in size or become too numerous. Every operation commits one complete folder and deletes none, so a
    failure at any point leaves the previous state readable. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    columns: str
    keys: Sequence[str]
    rule: MergeRule = replace_by_key

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``among``, a DataFrame of key columns.

        Files are sorted by the first key, so scans of large tables skip key ranges that ``among`` does not cover.
        """
        parts = self._live_parts()
        scans = [
            self._scan(part.path).withColumn(INCREMENT_NUMBER_COL, F.lit(part.number))
            for part in parts
        ]
        rows = reduce(DataFrame.unionByName, scans or [self._scan()])
        if among is not None:
            if (
                parts
                and dict(rows.dtypes)[self.keys[0]] in ("string", "bigint")
                and not is_broadcastable(rows)
            ):
                rows = rows.where(key_range_predicate(among, self.keys[0]))
            rows = rows.join(among, among.columns, "left_semi")
        is_compacted = all(part.kind == _COMPACTED for part in parts)
        return (rows if is_compacted else self.rule(rows, self.keys)).select(
            self._scan().columns
        )

    def merge(self, increment_id: str, rows: DataFrame) -> None:
        """Apply an increment. This is a no-op if the increment is empty or its ID has already been applied."""
        if any(part.increment_id == increment_id for part in self._parts()):
            return
        sorted_df = rows.to(self._scan().schema).sortWithinPartitions(*self.keys)
        if (
            files.write_once(sorted_df, self._next_path(_CHANGES, increment_id))
            and self._is_due_for_compaction()
        ):
            self.compact()

    def keys_changed_by(self, increment_id: str) -> DataFrame:
        """Return the keys of the rows in a stored increment."""
        paths = [
            part.path
            for part in self._parts()
            if (part.kind, part.increment_id) == (_CHANGES, increment_id)
        ]
        return self._scan(*paths).select(*self.keys)

    def compact(self) -> None:
        """Rewrite the current rows, sorted by key, into a single folder that any Parquet reader can use."""
        parts = self._live_parts()
        if parts and parts[-1].kind != _COMPACTED:
            self._replace_all(self.read())

    def delete(self, *delete_keys: DataFrame) -> None:
        """Delete the rows that match any of the given DataFrames. The table is rewritten only if a row matches."""
        rows = self.read()
        if any(
            not rows.join(keys_df, keys_df.columns, "left_semi").isEmpty()
            for keys_df in delete_keys
        ):
            remaining = reduce(
                lambda acc, keys_df: acc.join(keys_df, keys_df.columns, "left_anti"),
                delete_keys,
                rows,
            )
            self._replace_all(remaining.select(rows.columns))

    def superseded_folders(self) -> list[str]:
        """Return the folders superseded by compaction, for a retention job to delete once their readers finish.

        The latest increment is always excluded, since a restarted stream may need to read its keys again.
        """
        live = self._live_parts()
        return [
            part.path
            for part in self._parts()
            if part not in live and part.increment_id != live[-1].increment_id
        ]

    def _replace_all(self, rows: DataFrame) -> None:
        target = self._next_path(_COMPACTED, self._parts()[-1].increment_id)
        files.write_once(rows.orderBy(*self.keys), target, even_if_empty=True)

    def _scan(self, *paths: str) -> DataFrame:
        return files.read_parquet(self.spark, self.columns, paths)

    def _parts(self) -> list[_StoredIncrement]:
        fields = {
            name: name.split("-", 2)
            for name in files.list_names(self.spark, self.folder)
        }
        return [
            _StoredIncrement(int(number), kind, increment_id, f"{self.folder}/{name}")
            for name, (number, kind, increment_id) in fields.items()
        ]

    def _live_parts(self) -> list[_StoredIncrement]:
        parts = self._parts()
        base_number = max(
            (part.number for part in parts if part.kind == _COMPACTED), default=0
        )
        return [part for part in parts if part.number >= base_number]

    def _next_path(self, kind: str, increment_id: str) -> str:
        number = max((part.number for part in self._parts()), default=0) + 1
        return f"{self.folder}/{number:09d}-{kind}-{increment_id}"

    def _is_due_for_compaction(self) -> bool:
        base_size, *pending_sizes = (
            files.size_in_bytes(self.spark, part.path) for part in self._live_parts()
        )
        return (
            sum(pending_sizes) > base_size
            or len(pending_sizes) > _MAX_PENDING_INCREMENTS
        )
