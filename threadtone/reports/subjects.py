"""Reports on mentions of products and their aspects.

These reports expect comments tagged by :class:`threadtone.labelling.subjects.Subjects` with the sorted array
columns ``products``, ``aspects`` or ``subjects``. Tagging before deduplication avoids shuffling the comment text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.identifiers import REDDIT, YOUTUBE
from threadtone.functions.labels import (
    NEGATIVE,
    SENTIMENTS,
    has_sentiment,
    net_sentiment,
    sentiment_counts,
)
from threadtone.functions.times import week_start
from threadtone.operators.arrays import explode_computed
from threadtone.operators.joins import lookup_join
from threadtone.operators.ranking import share_of_group
from threadtone.operators.records import ACCOUNT_KEY, POST_KEY
from threadtone.storage.scratch import materialize


def aspect_opinions(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Aggregate sentiment per product and aspect. Comments that mention no product inherit their post's ``products``."""
    aspect_comments = comments.where(has_sentiment() & (F.size("aspects") > 0))
    counts = aspect_comments.groupBy(*POST_KEY, "products", "aspects").agg(
        *sentiment_counts()
    )
    post_products = posts.select(*POST_KEY, F.col("products").alias("post_products"))
    resolved_products = F.when(F.size("products") > 0, F.col("products")).otherwise(
        F.col("post_products")
    )
    attributed = lookup_join(counts, post_products, POST_KEY).withColumn(
        "products", resolved_products
    )
    return (
        explode_computed(
            explode_computed(attributed, "products", "product"), "aspects", "aspect"
        )
        .groupBy("product", "aspect")
        .agg(*(F.sum(name).alias(name) for name in ("comments", *SENTIMENTS)))
        .withColumn("net_sentiment", net_sentiment())
    )


def share_of_voice(comments: DataFrame) -> DataFrame:
    """Compute each product's share of all product mentions and its net sentiment, per platform and week."""
    weekly_counts = (
        explode_computed(comments, "products", "product")
        .groupBy("platform_id", week_start("created_at").alias("week_start"), "product")
        .agg(*sentiment_counts())
    )
    share = share_of_group("comments", "week_start", "platform_id").alias("share")
    net_sentiment_col = net_sentiment().alias("net_sentiment")
    return weekly_counts.select(
        "platform_id", "week_start", "product", "comments", share, net_sentiment_col
    )


def platform_gap(comments: DataFrame) -> DataFrame:
    """Compare Reddit's and YouTube's share of negative comments per aspect with a two-proportion z-test."""
    is_reddit = F.col("platform_id") == REDDIT
    is_youtube = F.col("platform_id") == YOUTUBE
    is_negative = F.col("sentiment_label") == NEGATIVE
    counts = (
        explode_computed(comments.where(has_sentiment()), "aspects", "aspect")
        .groupBy("aspect")
        .agg(
            F.count_if(is_reddit).alias("reddit_comments"),
            F.count_if(is_youtube).alias("youtube_comments"),
            F.count_if(is_reddit & is_negative).alias("reddit_negative"),
            F.count_if(is_youtube & is_negative).alias("youtube_negative"),
        )
    )
    reddit_count = F.col("reddit_comments")
    youtube_count = F.col("youtube_comments")
    reddit_share = F.col("reddit_negative") / reddit_count
    youtube_share = F.col("youtube_negative") / youtube_count
    pooled_share = (F.col("reddit_negative") + F.col("youtube_negative")) / (
        reddit_count + youtube_count
    )
    standard_error = F.sqrt(
        pooled_share * (1 - pooled_share) * (1 / reddit_count + 1 / youtube_count)
    )
    return counts.where((reddit_count > 0) & (youtube_count > 0)).select(
        "aspect",
        reddit_count,
        youtube_count,
        reddit_share.alias("reddit_negative_share"),
        youtube_share.alias("youtube_negative_share"),
        F.try_divide(reddit_share - youtube_share, standard_error).alias("z_score"),
    )


def cooccurrence(comments: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and ``lift`` for each pair of subjects mentioned in the same comment.

    Comments are pre-aggregated by subject set. Pairs are generated only within those distinct sets, whose size is
    bounded by the subject catalogue.
    """
    subject_set_counts = materialize(comments.groupBy("subjects").count())
    total_comments = subject_set_counts.agg(F.sum("count").cast("double")).scalar()
    exploded = subject_set_counts.select(
        "*", F.posexplode("subjects").alias("position", "subject_a")
    )
    remaining_subjects = F.slice("subjects", F.col("position") + 2, F.size("subjects"))
    pair_counts = (
        exploded.withColumn("subject_b", F.explode(remaining_subjects))
        .groupBy("subject_a", "subject_b")
        .agg(F.sum("count").alias("together"))
    )
    subject_counts = exploded.groupBy("subject_a").agg(F.sum("count"))
    for suffix in ("a", "b"):
        pair_counts = lookup_join(
            pair_counts,
            subject_counts.toDF(f"subject_{suffix}", f"comments_{suffix}"),
            [f"subject_{suffix}"],
        )
    lift = (
        F.col("together")
        * total_comments
        / (F.col("comments_a").cast("double") * F.col("comments_b"))
    )
    return pair_counts.select(
        "subject_a",
        "subject_b",
        "together",
        "comments_a",
        "comments_b",
        lift.alias("lift"),
    )


def opinion_shifts(comments: DataFrame) -> DataFrame:
    """Count first-to-last sentiment transitions per product, for accounts that commented on it more than once."""
    order_key = F.struct("created_at", "comment_id")
    product_mentions = explode_computed(
        comments.where(has_sentiment() & F.isnotnull("author")), "products", "product"
    )
    per_account = product_mentions.groupBy(*ACCOUNT_KEY, "product").agg(
        F.count("*").alias("comments"),
        F.min_by("sentiment_label", order_key).alias("first_sentiment"),
        F.max_by("sentiment_label", order_key).alias("last_sentiment"),
    )
    return (
        per_account.where(F.col("comments") > 1)
        .groupBy("product", "first_sentiment", "last_sentiment")
        .agg(F.count("*").alias("accounts"))
        .withColumn("share", share_of_group("accounts", "product", "first_sentiment"))
    )
