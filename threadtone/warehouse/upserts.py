"""Incremental upserts into tables that hold one current row per user, comment and sentiment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.labels import has_sentiment
from threadtone.labelling.context import with_model_input
from threadtone.labelling.sentiment import Scorer
from threadtone.operators.ranking import top_row_with_totals, first_per_group
from threadtone.operators.records import COMMENT_KEY, current_comments, with_labels
from threadtone.storage.merge_table import INCREMENT_NUMBER_COL, MergeTable
from threadtone.warehouse import rows
from threadtone.warehouse.store import Warehouse
from threadtone.warehouse.tombstones import exclude_purged
from threadtone.warehouse.users import UserIds

MODEL_SOURCE = "model"


def split_by_arrival(records: DataFrame, max_increments: int) -> list[DataFrame]:
    """Split records into at most ``max_increments`` contiguous ``seq`` ranges with roughly equal row counts."""
    seq = F.col("seq")
    quantiles = records.agg(
        F.percentile_approx(
            seq, [i / max_increments for i in range(1, max_increments + 1)]
        )
    ).first()[0]
    boundaries = sorted(set(quantiles or []))[:-1]
    lower_filters = [F.lit(True), *(seq > boundary for boundary in boundaries)]
    upper_filters = [*(seq <= boundary for boundary in boundaries), F.lit(True)]
    return [
        records.where(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def get_user_table(warehouse: Warehouse) -> MergeTable:
    """Return the user table: one row per account, with its earliest and latest run timestamps."""

    def merge_version_ranges(users: DataFrame, keys: Sequence[str]) -> DataFrame:
        min_version = F.min("first_version").alias("first_version")
        max_version = F.max("version").alias("version")
        return users.groupBy(*keys).agg(min_version, max_version)

    schema = "platform_id INT, username STRING, user_id BIGINT, first_version TIMESTAMP, version TIMESTAMP"
    keys = ("user_id", "platform_id", "username")
    return MergeTable(
        warehouse.spark,
        f"{warehouse.folder}/current/user_dim",
        schema,
        keys,
        merge_version_ranges,
    )


def upsert_users(warehouse: Warehouse, records: DataFrame, increment_id: str) -> None:
    """Upsert comment authors into the user table (see :func:`get_user_table`)."""
    table = get_user_table(warehouse)
    accounts = rows.build_user_rows(exclude_purged(warehouse, records))
    table.merge(increment_id, UserIds.assign(accounts, table.read()).users)


def _get_latest_snapshots(sightings: DataFrame, keys: Sequence[str]) -> DataFrame:
    return top_row_with_totals(
        sightings,
        keys,
        F.struct("version", "seq"),
        first_version=F.min("first_version"),
    )


def get_comment_table(warehouse: Warehouse) -> MergeTable:
    """Return the comment table: one row per comment, from its latest run regardless of arrival order.

    ``first_version`` holds the timestamp of the comment's earliest run.
    """
    schema = (
        "platform_id INT, comment_id STRING, post_id STRING, username STRING, parent_comment_id STRING, "
        "comment_text STRING, engagement_score BIGINT, comment_depth INT, time_id BIGINT, version TIMESTAMP, "
        "first_version TIMESTAMP, seq BIGINT"
    )
    folder = f"{warehouse.folder}/current/comment_dim"
    return MergeTable(
        warehouse.spark, folder, schema, COMMENT_KEY, _get_latest_snapshots
    )


def upsert_comments(
    warehouse: Warehouse, records: DataFrame, increment_id: str
) -> None:
    """Insert new comments and update those with a newer snapshot in ``records`` (see :func:`get_comment_table`)."""
    snapshots = rows.build_comment_rows(exclude_purged(warehouse, records)).withColumn(
        "first_version", F.col("version")
    )
    get_comment_table(warehouse).merge(
        increment_id, _get_latest_snapshots(snapshots, COMMENT_KEY)
    )


def get_sentiment_table(warehouse: Warehouse) -> MergeTable:
    """Return the sentiment table: one row per comment's latest snapshot, preferring a valid external model label."""

    def select_preferred_labels(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
        is_from_model = F.col("label_source") == MODEL_SOURCE
        sort_columns = [
            F.col("version"),
            F.col("seq"),
            has_sentiment(),
            is_from_model,
            F.col(INCREMENT_NUMBER_COL),
        ]
        return first_per_group(facts, keys, *(column.desc() for column in sort_columns))

    schema = (
        "platform_id INT, comment_id STRING, label_source STRING, sentiment_label STRING, sentiment_score DOUBLE, "
        "version TIMESTAMP, seq BIGINT"
    )
    return MergeTable(
        warehouse.spark,
        f"{warehouse.folder}/current/sentiment_fact",
        schema,
        COMMENT_KEY,
        select_preferred_labels,
    )


def _upsert_sentiments(
    warehouse: Warehouse, labelled_comments: DataFrame, source: str, increment_id: str
) -> None:
    facts = labelled_comments.withColumns(
        {"label_source": F.lit(source), "version": F.col("run_at")}
    )
    get_sentiment_table(warehouse).merge(
        f"{source}-{increment_id}", exclude_purged(warehouse, facts)
    )


def upsert_model_labels(
    warehouse: Warehouse, records: DataFrame, labels: DataFrame, increment_id: str
) -> None:
    """Upsert the external model's labels for current comments, valid or not (see :func:`get_sentiment_table`)."""
    _upsert_sentiments(
        warehouse,
        with_labels(current_comments(records), labels, "inner"),
        MODEL_SOURCE,
        increment_id,
    )


def backfill_labels(
    warehouse: Warehouse,
    records: DataFrame,
    scorer: Scorer,
    increment_id: str,
    source: str = "lexicon",
) -> None:
    """Score and upsert only current comments with a missing or unknown sentiment (see :func:`get_sentiment_table`)."""
    valid_labels = get_sentiment_table(warehouse).read().where(has_sentiment())
    unlabelled = current_comments(records).join(
        valid_labels, [*COMMENT_KEY, "seq"], "left_anti"
    )
    _upsert_sentiments(
        warehouse,
        scorer(with_model_input(unlabelled, records, parents_repeat=True)),
        source,
        increment_id,
    )
