"""Reports on posts and their comments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtone.functions.labels import (
    SENTIMENTS,
    has_sentiment,
    net_sentiment,
    sentiment_counts,
)
from threadtone.functions.times import MICROS_PER_HOUR, micros_between, floor_div
from threadtone.operators.joins import lookup_join
from threadtone.operators.ranking import top_n_per_group
from threadtone.operators.records import POST_KEY
from threadtone.sources.search import match_terms, platform_terms

_COUNT_COLUMNS = ("comments", *SENTIMENTS)


def summarize_posts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Summarize comment count, authors, depth and sentiment per post. Comments are aggregated before the join."""
    comment_stats = comments.groupBy(*POST_KEY).agg(
        *sentiment_counts(),
        F.count_distinct("author").alias("authors"),
        F.max("depth").alias("max_depth"),
        F.max("created_at").alias("last_comment_at"),
    )
    joined = posts.join(comment_stats, list(POST_KEY), "left").fillna(
        0, [*_COUNT_COLUMNS, "authors"]
    )
    net_sentiment_col = net_sentiment().alias("net_sentiment")
    return joined.select(
        "platform_id",
        "post_id",
        "title",
        *_COUNT_COLUMNS,
        net_sentiment_col,
        "authors",
        "max_depth",
        "last_comment_at",
    )


def top_comments(comments: DataFrame, limit: int = 3) -> DataFrame:
    """Return the highest-scoring comments per post and sentiment. Ties go to the earlier comment."""
    order_by = [F.desc_nulls_last("score"), "created_at", "comment_id"]
    ranked = top_n_per_group(
        comments.where(has_sentiment()),
        [*POST_KEY, "sentiment_label"],
        order_by,
        limit,
        "comment_rank",
    )
    comment_columns = ["comment_id", "author", "score", "body"]
    return ranked.select(
        "platform_id", "post_id", "sentiment_label", "comment_rank", *comment_columns
    )


def sentiment_by_search_topic(
    search_terms: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Aggregate comment sentiment for the posts matching each topic's search terms. A post counts once per topic."""
    terms_with_topic = search_terms.where(F.isnotnull("topic"))
    term_topics = (
        platform_terms(terms_with_topic)
        .select("term", "platform_id", "topic")
        .distinct()
    )
    post_topics = lookup_join(
        match_terms(terms_with_topic, posts),
        term_topics,
        ["term", "platform_id"],
        "inner",
        salt_by="post_id",
    )
    return sentiment_by_origin(post_topics, comments, "platform_id", "topic")


def comments_by_post_age(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Count comments per platform and post age in hours, with the cumulative share of the platform's total."""
    post_times = posts.select(*POST_KEY, F.col("created_at").alias("posted_at"))
    age_micros = micros_between("posted_at", "created_at")
    hourly_counts = (
        lookup_join(comments, post_times, POST_KEY, "inner", salt_by="comment_id")
        .where(age_micros >= 0)
        .groupBy(
            "platform_id", floor_div(age_micros, MICROS_PER_HOUR).alias("age_hours")
        )
        .agg(F.count("*").alias("comments"), F.count_distinct("post_id").alias("posts"))
    )
    platform_window = Window.partitionBy("platform_id")
    running_total = F.sum("comments").over(platform_window.orderBy("age_hours"))
    return hourly_counts.withColumn(
        "cumulative_share", running_total / F.sum("comments").over(platform_window)
    )


def sentiment_by_origin(
    origins: DataFrame, comments: DataFrame, *group_columns: str
) -> DataFrame:
    """Aggregate comment sentiment by ``group_columns``. ``origins`` maps posts to groups and is deduplicated first."""
    return (
        origins.select(*dict.fromkeys([*POST_KEY, *group_columns]))
        .distinct()
        .join(
            comments.groupBy(*POST_KEY).agg(*sentiment_counts()), list(POST_KEY), "left"
        )
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("posts"),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS),
        )
        .withColumn("net_sentiment", net_sentiment())
    )
