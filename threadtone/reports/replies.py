"""Reports on reply sentiment and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.labels import has_sentiment
from threadtone.functions.times import MICROS_PER_SECOND, micros_between
from threadtone.operators.ranking import exact_percentiles, share_of_group
from threadtone.operators.records import (
    PARENT_KEY,
    join_replies_to_parents,
    select_thread_columns,
)
from threadtone.storage.scratch import materialize


def sentiment_transitions(comments: DataFrame) -> DataFrame:
    """Compute the distribution of reply sentiment per platform and parent comment sentiment."""
    return (
        join_replies_to_parents(
            select_thread_columns(comments.where(has_sentiment()), "sentiment_label"),
            "sentiment_label",
        )
        .groupBy(
            "platform_id",
            F.col("parent_sentiment_label").alias("parent_sentiment"),
            F.col("sentiment_label").alias("reply_sentiment"),
        )
        .agg(F.count("*").alias("replies"))
        .withColumn(
            "share", share_of_group("replies", "platform_id", "parent_sentiment")
        )
    )


def first_reply_latency(comments: DataFrame) -> DataFrame:
    """Compute answered comment counts and exact percentiles of time to first reply, per platform and sentiment.

    Replies timestamped before their parent comment are ignored.
    """
    comments = select_thread_columns(comments, "created_at", "sentiment_label")
    group_keys = ["platform_id", "sentiment_label"]
    latency_micros = micros_between("parent_created_at", "created_at")
    latency_counts = materialize(
        join_replies_to_parents(comments, "created_at", "sentiment_label")
        .where(latency_micros >= 0)
        .groupBy(*PARENT_KEY, F.col("parent_sentiment_label").alias("sentiment_label"))
        .agg((F.min(latency_micros) / MICROS_PER_SECOND).alias("value"))
        .groupBy(*group_keys, "value")
        .count()
    )
    return (
        comments.groupBy(*group_keys)
        .agg(F.count("*").alias("comments"))
        .join(
            exact_percentiles(
                latency_counts, group_keys, {"median_seconds": 0.5, "p90_seconds": 0.9}
            ),
            group_keys,
            "left",
        )
        .withColumnRenamed("size", "answered")
        .fillna({"answered": 0})
    )
