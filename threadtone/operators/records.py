"""Resolve raw records to the current version of each post or comment, and join labels and parent comments.

A record is one observation from one collection run. ``seq`` is the arrival order, and rows with the same ``seq``
are duplicates. Runs can arrive late, so the latest record is determined by ``run_at`` first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.labels import UNKNOWN, sentiment_name
from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import materialize_if_large
from threadtone.operators.ranking import first_per_group

COMMENT_KEY = ("comment_id", "platform_id")
PARENT_KEY = ("parent_id", "platform_id")
POST_KEY = ("post_id", "platform_id")
ACCOUNT_KEY = ("author", "platform_id")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate redelivered records by ``seq``."""
    return records.dropDuplicates(["seq"])


def current_comments(records: DataFrame) -> DataFrame:
    """Return each comment's last record from the latest run that contains it."""
    return first_per_group(records, COMMENT_KEY, F.desc("run_at"), F.desc("seq"))


def current_posts(records: DataFrame) -> DataFrame:
    """Return each post's first record from the latest run that contains it."""
    return first_per_group(records, POST_KEY, F.desc("run_at"), "seq")


def latest_comments_per_run(records: DataFrame) -> DataFrame:
    """Return the last record for each comment and run."""
    return first_per_group(records, [*COMMENT_KEY, "run_at"], F.desc("seq"))


def with_labels(records: DataFrame, labels: DataFrame, how: str = "left") -> DataFrame:
    """Add external model predictions: ``language``, ``sentiment_label``, ``sentiment_score`` and ``is_labelled``.

    Language and sentiment default to 'unknown' when there is no valid prediction. With ``how='inner'``, records
    without a row in ``labels`` are dropped.
    """
    return records.join(deduplicate_records(labels), "seq", how).select(
        *records.columns,
        F.coalesce("lang", F.lit(UNKNOWN)).alias("language"),
        sentiment_name("model_label").alias("sentiment_label"),
        F.col("model_score").alias("sentiment_score"),
        F.isnotnull("labelled_at").alias("is_labelled"),
    )


def select_thread_columns(comments: DataFrame, *columns: str) -> DataFrame:
    """Select the columns that link comments to parents, plus ``columns``, materializing large inputs for a self-join."""
    return materialize_if_large(
        comments.select(*COMMENT_KEY, "parent_id", "depth", *columns)
    )


def select_as_parents(comments: DataFrame, *columns: str) -> DataFrame:
    """Select comments keyed by ``PARENT_KEY`` for joining to replies, with ``columns`` prefixed by 'parent_'."""
    prefixed_cols = (
        F.col(name).alias(f"parent_{name}") for name in dict.fromkeys(columns)
    )
    return comments.select(
        F.col("comment_id").alias("parent_id"), "platform_id", *prefixed_cols
    )


def join_replies_to_parents(comments: DataFrame, *parent_columns: str) -> DataFrame:
    """Inner join current comments to their parent comments, adding ``parent_columns`` prefixed by 'parent_'.

    A parent must have a smaller depth than its reply, which rules out cycles in corrupt data.
    """
    joined_df = lookup_join(
        comments,
        select_as_parents(comments, "depth", *parent_columns),
        PARENT_KEY,
        "inner",
        salt_by="comment_id",
    )
    return joined_df.where(F.col("parent_depth") < F.col("depth"))
