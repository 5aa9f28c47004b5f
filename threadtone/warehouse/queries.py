"""Warehouse queries. Queries that write data use a new warehouse and return the rows read back from it."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.labelling.sentiment import LexiconScorer
from threadtone.operators.records import deduplicate_records, with_labels
from threadtone.sources.tables import read_table, read_tables
from threadtone.storage.scratch import materialize, new_output_folder
from threadtone.warehouse import (
    audits,
    compaction,
    history,
    loading,
    pruning,
    purge,
    recovery,
    rows,
    upserts,
    validation,
)
from threadtone.warehouse.catalog_tables import (
    CatalogWarehouse,
    estimate_bucket_count,
    read_current_comments_from_catalog,
)
from threadtone.warehouse.schema import (
    COMMENT_DIM,
    COMMENT_HISTORY,
    POST_DIM,
    SENTIMENT_FACT,
    TIME_DIM,
    USER_DIM,
)
from threadtone.warehouse.store import Warehouse, create_scratch_warehouse

# Cutoff for two-step loads: runs before this timestamp are loaded in the first step.
SECOND_LOAD_START = datetime(2024, 12, 16, tzinfo=UTC)

_BACKLOG_LOAD_ID = "backlog"
_BACKLOG_INCREMENTS = 3


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the post records of both platforms to ``post_dim`` and ``time_dim``."""
    warehouse = create_scratch_warehouse(spark)
    loading.load_post_records(
        warehouse, read_table(spark, data_dir, "post_records"), _BACKLOG_LOAD_ID
    )
    return warehouse.read(POST_DIM).drop("seq")


def load_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the labelled comment records of both platforms to the star schema."""
    warehouse = create_scratch_warehouse(spark)
    records, labels = read_tables(spark, data_dir, "comment_records", "comment_labels")
    loading.load_comment_records(warehouse, records, labels, _BACKLOG_LOAD_ID)
    return warehouse.read(COMMENT_DIM).drop("seq")


def late_label_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load comments labelled as of the latest run, then load the pending comments with late-arriving labels."""
    warehouse = create_scratch_warehouse(spark)
    records, labels = read_tables(spark, data_dir, "comment_records", "comment_labels")
    is_on_time = F.col("labelled_at") <= records.agg(F.max("run_at")).scalar()
    loading.load_comment_records(
        warehouse, records, labels.where(is_on_time), _BACKLOG_LOAD_ID
    )
    loading.load_pending_comments(warehouse, labels)
    return loading.summarize_label_backlog(warehouse)


def catalog_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema into catalog tables in two steps, reading them by name from another session after each."""
    posts, records, labels = read_tables(
        spark, data_dir, "post_records", "comment_records", "comment_labels"
    )
    database = f"star_{uuid.uuid4().hex}"
    warehouse = CatalogWarehouse(
        spark,
        new_output_folder(spark, "warehouse"),
        database,
        estimate_bucket_count(records),
    )
    reader_session = spark.newSession()
    snapshot_dir = new_output_folder(spark, "seen")
    is_before_cutoff = F.col("run_at") < SECOND_LOAD_START
    for step, step_filter in enumerate((is_before_cutoff, ~is_before_cutoff), 1):
        loading.load_post_records(warehouse, posts.where(step_filter), f"step-{step}")
        loading.load_comment_records(
            warehouse, records.where(step_filter), labels, f"step-{step}"
        )
        snapshot = read_current_comments_from_catalog(reader_session, database)
        snapshot.select(F.lit(step).alias("after_load"), "*").write.parquet(
            snapshot_dir, mode="append", compression="zstd"
        )
    return spark.read.parquet(snapshot_dir)


def _build_purged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    posts, records, labels = read_tables(
        spark, data_dir, "post_records", "comment_records", "comment_labels"
    )
    loading.load_post_records(warehouse, posts, _BACKLOG_LOAD_ID)
    loading.load_comment_records(warehouse, records, labels, _BACKLOG_LOAD_ID)
    purge.purge_removed(warehouse, posts, records)
    return warehouse


def removed_content_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load posts and comments, purge those removed at the source, and list the remaining items."""
    return purge.list_stored_items(_build_purged_warehouse(spark, data_dir))


def dimension_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune unreferenced dimension rows after a purge, and list the remaining user and time dimension members."""
    warehouse = _build_purged_warehouse(spark, data_dir)
    pruning.prune_dimensions(warehouse)
    return pruning.list_dimension_members(warehouse)


def time_dim_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension shared by posts and comments."""
    posts, comments = (
        deduplicate_records(records).select("created_at")
        for records in read_tables(spark, data_dir, "post_records", "comment_records")
    )
    time_rows = materialize(rows.build_time_rows(posts.unionByName(comments)))
    create_scratch_warehouse(spark).append(TIME_DIM, time_rows, _BACKLOG_LOAD_ID)
    return time_rows


def sentiment_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentiment fact table from the external model's raw labels."""
    warehouse = create_scratch_warehouse(spark)
    records, labels = read_tables(spark, data_dir, "comment_records", "comment_labels")
    warehouse.append(
        SENTIMENT_FACT,
        rows.build_fact_rows(
            with_labels(deduplicate_records(records), labels, "inner")
        ),
        _BACKLOG_LOAD_ID,
    )
    return warehouse.read(SENTIMENT_FACT)


def user_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert all comment authors, keeping one row per account with a stable id."""
    warehouse = create_scratch_warehouse(spark)
    records = read_table(spark, data_dir, "comment_records")
    for index, increment in enumerate(
        upserts.split_by_arrival(records, _BACKLOG_INCREMENTS)
    ):
        upserts.upsert_users(warehouse, increment, f"{_BACKLOG_LOAD_ID}-{index}")
    return upserts.get_user_table(warehouse).read()


def comment_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert all comment records, keeping one current row per comment."""
    warehouse = create_scratch_warehouse(spark)
    records = read_table(spark, data_dir, "comment_records")
    for index, increment in enumerate(
        upserts.split_by_arrival(records, _BACKLOG_INCREMENTS)
    ):
        upserts.upsert_comments(warehouse, increment, f"{_BACKLOG_LOAD_ID}-{index}")
    return upserts.get_comment_table(warehouse).read().drop("seq")


def post_dim_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write posts to separate files per run, then compact the small files, keeping one current row per post."""
    warehouse = create_scratch_warehouse(spark)
    posts = deduplicate_records(read_table(spark, data_dir, "post_records"))
    warehouse.append(
        POST_DIM, rows.build_post_rows(posts), _BACKLOG_LOAD_ID, files_per_run=True
    )
    compaction.compact_posts(warehouse)
    detail_columns = [
        "title",
        "description",
        "url",
        "engagement_score",
        "time_id",
        "version",
        "superseded_rows",
    ]
    return compaction.read_current_posts(warehouse).select(
        "platform_id", "post_id", *detail_columns
    )


def interrupted_load_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a comment load between two table writes, restart it, and return row counts per run and table."""
    warehouse = create_scratch_warehouse(spark)
    recovery.simulate_load_recovery(
        warehouse, *read_tables(spark, data_dir, "comment_records", "comment_labels")
    )
    return recovery.reconcile(warehouse)


def label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the external model's labels, then backfill missing and unknown labels from the lexicon."""
    warehouse = create_scratch_warehouse(spark)
    records, labels, lexicon = read_tables(
        spark, data_dir, "comment_records", "comment_labels", "sentiment_lexicon"
    )
    upserts.upsert_model_labels(warehouse, records, labels, _BACKLOG_LOAD_ID)
    upserts.backfill_labels(
        warehouse, records, LexiconScorer(lexicon), _BACKLOG_LOAD_ID
    )
    return upserts.get_sentiment_table(warehouse).read().drop("seq")


def comment_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each comment's text and score history, with validity intervals based on run time (SCD Type 2)."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.append(
        COMMENT_HISTORY,
        history.build_change_history(read_table(spark, data_dir, "comment_records")),
        _BACKLOG_LOAD_ID,
    )
    return warehouse.read(COMMENT_HISTORY)


def recollection_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the comments added, removed, edited and unchanged between consecutive collections of a post."""
    return history.diff_consecutive_collections(
        read_table(spark, data_dir, "comment_records")
    )


def declared_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that violate strict column types, load the valid records, and list the violations."""
    warehouse = create_scratch_warehouse(spark)
    validation.validate_and_load(
        warehouse,
        *read_tables(spark, data_dir, "post_records", "comment_records"),
        _BACKLOG_LOAD_ID,
    )
    return validation.read_violations(warehouse)


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments with a broken reference to their post, parent or label."""
    return audits.find_broken_references(
        *read_tables(
            spark, data_dir, "comment_records", "comment_labels", "post_records"
        )
    )


def run_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each collection run for volume, duplicates, missing data and late arrivals."""
    return audits.profile_runs(
        *read_tables(spark, data_dir, "comment_records", "comment_labels")
    )
