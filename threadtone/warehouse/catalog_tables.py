"""Star schema tables registered in the Spark catalog, so any session sharing the catalog can query them by name."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import is_broadcastable, estimate_size_bytes
from threadtone.operators.ranking import first_per_group
from threadtone.operators.records import COMMENT_KEY, POST_KEY
from threadtone.storage import files
from threadtone.storage.append_tables import Table
from threadtone.warehouse.rows import build_sentiment_id
from threadtone.warehouse.schema import COMMENT_DIM, SENTIMENT_FACT, STAR_SCHEMA
from threadtone.warehouse.store import Warehouse
from threadtone.warehouse.weekdays import with_weekday

CURRENT_COMMENT_COLUMNS = (
    "platform_id INT, comment_id STRING, version TIMESTAMP, platform_name STRING, post_title STRING, username STRING, "
    "comment_text STRING, language STRING, day_of_week STRING, sentiment_label STRING"
)

_BUCKET_KEY = "sentiment_id"
_BUCKETED_TABLE_NAMES = (COMMENT_DIM.name, SENTIMENT_FACT.name)
_CATALOG_TABLE_NAMES = {table.name for table in STAR_SCHEMA}
_CATALOG_METADATA_FILE = "_catalog.json"
_RECORD_BYTES_PER_BUCKET = 64 << 20
_MAX_BUCKETS_PER_TASK = 64


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_partition_clause(folder: str) -> str:
    values = (
        f"{name} = {_quote_sql_literal(value)}"
        for name, value in (segment.split("=", 1) for segment in folder.split("/"))
    )
    return f"PARTITION ({', '.join(values)})"


@dataclass(frozen=True)
class CatalogWarehouse(Warehouse):
    """A warehouse whose six tables are also registered as external Parquet tables in a catalog ``database``.

    Each load is a partition. Sessions fetch partitions from the catalog at query planning time, so they see later
    loads, repairs and purges without a refresh. ``comment_dim`` also stores the ``sentiment_id`` of each row's fact.
    Both tables use the same number of sorted ``buckets`` on that key, which is not skewed by post or author, so the
    schema's largest join needs no shuffle. Each bucket is read by one task; see :func:`estimate_bucket_count`.
    """

    database: str
    buckets: int

    def create_tables(self) -> None:
        """Create the warehouse tables and any missing catalog tables, then sync their partitions to the catalog."""
        super().create_tables()
        if not files.exists(
            self.spark, metadata_path := f"{self.folder}/{_CATALOG_METADATA_FILE}"
        ):
            files.write_text(
                self.spark,
                metadata_path,
                json.dumps({"database": self.database, "buckets": self.buckets}),
            )
        # Dropping a database deletes its location, so keep that separate from the table data.
        location = _quote_sql_literal(
            files.qualify_path(self.spark, f"{self.folder}/catalog")
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        for table in STAR_SCHEMA:
            self.spark.sql(self._definition(table))
            self._announce(table)

    def name_of(self, table: Table) -> str:
        """Return the table's database-qualified name."""
        return f"{self.database}.{table.name}"

    def keyed_comments(self) -> DataFrame:
        """Read ``comment_dim`` with its ``sentiment_id`` through the catalog, so Spark can use its bucketing."""
        return self._in_buckets(COMMENT_DIM, super().keyed_comments())

    def keyed_facts(self) -> DataFrame:
        """Read ``sentiment_fact`` through the catalog, so Spark can use its bucketing."""
        return self._in_buckets(SENTIMENT_FACT, super().keyed_facts())

    def _in_buckets(self, table: Table, unbucketed: DataFrame) -> DataFrame:
        return (
            self.spark.table(self.name_of(table)).select(unbucketed.columns)
            if self._is_listed(table)
            else unbucketed
        )

    def _is_listed(self, table: Table) -> bool:
        return table.name in _CATALOG_TABLE_NAMES and self.spark.catalog.tableExists(
            self.name_of(table)
        )

    def _declaration(self, table: Table) -> str:
        return (
            f"{table.columns} in {self.buckets} buckets"
            if table.name in _BUCKETED_TABLE_NAMES
            else table.columns
        )

    def _definition(self, table: Table) -> str:
        columns = [
            table.columns,
            *[f"{_BUCKET_KEY} STRING"] * (table == COMMENT_DIM),
            "load STRING",
        ]
        bucket_clause = f"CLUSTERED BY ({_BUCKET_KEY}) SORTED BY ({_BUCKET_KEY}) INTO {self.buckets} BUCKETS"
        return f"""
            CREATE TABLE IF NOT EXISTS {self.name_of(table)} ({", ".join(columns)}) USING parquet
            PARTITIONED BY ({", ".join(["load", *table.partition_by])}) {bucket_clause if table.name in _BUCKETED_TABLE_NAMES else ""}
            LOCATION {_quote_sql_literal(files.qualify_path(self.spark, self.path(table)))}"""

    def _save(
        self, table: Table, rows: DataFrame, folder: str, partition_by: Sequence[str]
    ) -> None:
        if table.name not in _BUCKETED_TABLE_NAMES:
            return super()._save(table, rows, folder, partition_by)
        keyed = (
            rows
            if _BUCKET_KEY in rows.columns
            else rows.withColumn(_BUCKET_KEY, build_sentiment_id("version"))
        )
        # Each task writes one file per bucket it has rows for. A shuffle is only worthwhile to avoid small files.
        if self.buckets > _MAX_BUCKETS_PER_TASK or is_broadcastable(rows):
            keyed = keyed.repartition(self.buckets, _BUCKET_KEY)
        writer = keyed.write.option("compression", "zstd").partitionBy(*partition_by)
        writer = writer.bucketBy(self.buckets, _BUCKET_KEY).sortBy(_BUCKET_KEY)
        # Bucketed writes require saveAsTable. The staging table is external, so dropping it keeps its files.
        staging_table = f"{self.database}.writing_{uuid.uuid4().hex}"
        writer.saveAsTable(
            staging_table, "parquet", path=files.qualify_path(self.spark, folder)
        )
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _announce(self, table: Table) -> None:
        if not self._is_listed(table):
            return
        name, root, expected = (
            self.name_of(table),
            files.qualify_path(self.spark, self.path(table)),
            self.folders(table),
        )
        for _ in table.partition_by:
            expected = [
                f"{parent}/{child}"
                for parent in expected
                for child in files.list_names(self.spark, f"{root}/{parent}")
            ]
        registered = {
            unquote(folder)
            for (folder,) in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        # Drop stale partitions first: readers may briefly miss their rows, but never double-count them.
        if stale := registered - set(expected):
            self.spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(_build_partition_clause, stale))}"
            )
        if missing := set(expected) - registered:
            clauses = (
                f"{_build_partition_clause(folder)} LOCATION {_quote_sql_literal(f'{root}/{folder}')}"
                for folder in missing
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")


def estimate_bucket_count(records: DataFrame) -> int:
    """Estimate a bucket count for the comment records that uses all cores and lets each bucket sort in memory."""
    return max(
        records.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(records) // _RECORD_BYTES_PER_BUCKET,
    )


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open the warehouse in ``folder``. If it was created with catalog tables, update them and keep them in sync."""
    if not files.exists(spark, metadata_path := f"{folder}/{_CATALOG_METADATA_FILE}"):
        return Warehouse(spark, folder)
    warehouse = CatalogWarehouse(
        spark, folder, **json.loads(files.read_text(spark, metadata_path))
    )
    warehouse.create_tables()
    return warehouse


def read_current_comments_from_catalog(spark: SparkSession, database: str) -> DataFrame:
    """Return each comment's latest snapshot, denormalized across all six tables, given only the database name.

    Only the comment keys are shuffled. The comment text stays bucketed and is joined last.
    """
    if not spark.catalog.databaseExists(database):
        return files.read_parquet(spark, CURRENT_COMMENT_COLUMNS, [])
    platforms, times, users, posts, comments, facts = (
        spark.table(f"{database}.{table.name}") for table in STAR_SCHEMA
    )
    snapshots = comments.select(
        _BUCKET_KEY, *COMMENT_KEY, "version", "seq", "post_id", "user_id", "time_id"
    )
    labelled = snapshots.join(facts.select(_BUCKET_KEY), _BUCKET_KEY, "left_semi").drop(
        _BUCKET_KEY
    )
    latest = with_weekday(
        first_per_group(labelled, COMMENT_KEY, F.desc("version"), F.desc("seq")),
        times,
        "comment_id",
    )
    titles = first_per_group(posts, POST_KEY, F.desc("version"), "seq").selectExpr(
        *POST_KEY, "title AS post_title"
    )
    for dimension, join_keys in (
        (users.select("user_id", "username").distinct(), ["user_id"]),
        (titles, POST_KEY),
        (platforms.select("platform_id", "platform_name").distinct(), ["platform_id"]),
    ):
        latest = lookup_join(latest, dimension, join_keys, salt_by="comment_id")
    attribute_columns = ["day_of_week", "username", "post_title", "platform_name"]
    latest_attributes = latest.select(
        build_sentiment_id("version").alias(_BUCKET_KEY), *attribute_columns
    )
    with_sentiment = comments.drop("username").join(
        facts.select(_BUCKET_KEY, "sentiment_label"), _BUCKET_KEY
    )
    # Deduplicate, since two loads may have stored the same snapshot.
    current = first_per_group(with_sentiment, [_BUCKET_KEY], "load").join(
        latest_attributes, _BUCKET_KEY
    )
    return Table("current_comments", CURRENT_COMMENT_COLUMNS, "comment_id").conform(
        current
    )
