"""Change tracking for comments across collection runs.

Records are first deduplicated to one per comment and run, so window partition sizes are bounded by the number of runs.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtone.operators.records import COMMENT_KEY, POST_KEY, latest_comments_per_run


def build_change_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of comment text and score. Each version is valid from its first run until the next version."""
    comment_window = Window.partitionBy(*COMMENT_KEY).orderBy("run_at")
    change_type = (
        F.when(F.lag("run_at").over(comment_window).isNull(), "new")
        .when(~F.col("body").eqNullSafe(F.lag("body").over(comment_window)), "text")
        .when(~F.col("score").eqNullSafe(F.lag("score").over(comment_window)), "score")
    )
    versions = (
        latest_comments_per_run(records)
        .withColumn("change", change_type)
        .where(F.isnotnull("change"))
    )
    validity_columns = [
        F.col("run_at").alias("valid_from"),
        F.lead("run_at").over(comment_window).alias("valid_to"),
    ]
    return versions.select(
        "platform_id", "comment_id", *validity_columns, "change", "body", "score"
    )


def filter_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the change history rows that were valid at ``timestamp``."""
    as_of = F.lit(timestamp)
    return history.where(
        (F.col("valid_from") <= as_of)
        & (F.isnull("valid_to") | (as_of < F.col("valid_to")))
    )


def diff_consecutive_collections(records: DataFrame) -> DataFrame:
    """Count the comments added, removed, edited and unchanged between consecutive collections of each post.

    Instead of self-joining collections, each comment is compared with its own previous snapshot. Only the counts are
    aggregated per post and run, so a megathread stays partitioned by comment and does not cause skew.
    """
    comment_window = Window.partitionBy(*COMMENT_KEY, "post_id").orderBy("run_at")
    with_previous = latest_comments_per_run(records).select(
        *POST_KEY,
        "run_at",
        F.lag("run_at").over(comment_window).alias("seen_at"),
        F.col("body").eqNullSafe(F.lag("body").over(comment_window)).alias("is_same"),
    )
    counts_by_last_seen = with_previous.groupBy(*POST_KEY, "run_at", "seen_at").agg(
        F.count("*").alias("comments"), F.count_if("is_same").alias("same")
    )
    collections = counts_by_last_seen.groupBy(*POST_KEY, "run_at").agg(
        F.sum("comments").alias("size"),
        F.max(F.struct("seen_at", "comments", "same")).alias("nearest"),
    )

    post_window = Window.partitionBy(*POST_KEY).orderBy("run_at")
    lag_columns = {
        "previous_run_at": F.lag("run_at").over(post_window),
        "previous_size": F.lag("size").over(post_window),
    }
    overlaps_previous = F.col("nearest.seen_at") == F.col("previous_run_at")
    retained, unchanged = (
        F.when(overlaps_previous, F.col(f"nearest.{name}")).otherwise(0)
        for name in ("comments", "same")
    )
    return (
        collections.withColumns(lag_columns)
        .where(F.isnotnull("previous_run_at"))
        .select(
            "platform_id",
            "post_id",
            "run_at",
            "previous_run_at",
            (F.col("size") - retained).alias("added"),
            (F.col("previous_size") - retained).alias("gone"),
            (retained - unchanged).alias("edited"),
            unchanged.alias("unchanged"),
        )
    )


def diff_stored_items(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots of ``views.stored_items``, marking each post and comment as added, retracted, changed or kept.

    The content, score and sentiment are taken from ``after``.
    """
    key = ["item_kind", "platform_id", "version", "item_id"]
    values = F.struct("content", "engagement_score", "sentiment_label")
    joined = before.select(*key, values.alias("old")).join(
        after.select(*key, values.alias("new")), key[::-1], "full"
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "retracted")
        .when(F.col("old") == F.col("new"), "kept")
        .otherwise("changed")
    )
    return joined.select(*key, change_type.alias("change"), "new.*")
