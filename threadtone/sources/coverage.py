"""Coverage and yield metrics for data collection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtone.functions.identifiers import REDDIT, YOUTUBE
from threadtone.operators.joins import lookup_join
from threadtone.sources import reddit, youtube
from threadtone.sources.reply_trees import tree_size
from threadtone.sources.responses import deduplicate_responses, item_count

_TERM_KEY = ["platform_id", "term"]


def search_grid(search_terms: DataFrame) -> DataFrame:
    """Return the cross product of each plan's subreddits and keywords, with a zero-based ``grid_pos``.

    Both lists are indexed before the join, so the full grid never needs to be sorted.
    """
    list_window = Window.partitionBy("plan_id", "kind")
    entries = (
        search_terms.groupBy("plan_id", "kind", "term")
        .agg(F.min("list_pos").alias("list_pos"))
        .withColumn(
            "index", F.row_number().over(list_window.orderBy("list_pos", "term")) - 1
        )
        .withColumn("length", F.count("*").over(list_window))
    )
    subreddits = entries.where(F.col("kind") == "subreddit").selectExpr(
        "plan_id", "term AS subreddit", "index AS row"
    )
    keywords = entries.where(F.col("kind") == "keyword").selectExpr(
        "plan_id", "term AS keyword", "index", "length"
    )
    grid_pos = (F.col("row") * F.col("length") + F.col("index")).cast("int")
    grid = lookup_join(subreddits, keywords, ["plan_id"], "inner", salt_by="subreddit")
    return grid.select("plan_id", "subreddit", "keyword", grid_pos.alias("grid_pos"))


def grid_coverage(search_terms: DataFrame, searches: DataFrame) -> DataFrame:
    """Return every planned search of each run with a ``status`` of 'ok', 'failed' or 'missing'."""
    search_key = ["run_at", "plan_id", "subreddit", "keyword"]
    runs = searches.select("run_at", "plan_id").distinct()
    expected = lookup_join(
        search_grid(search_terms), runs, ["plan_id"], "inner", salt_by="grid_pos"
    )
    actual = searches.groupBy(*search_key).agg(
        F.count_distinct("response_id").alias("responses"),
        F.bool_or(F.isnull("error_reason")).alias("answered"),
    )
    status = (
        F.when(F.isnull("responses"), "missing")
        .when(F.col("answered"), "ok")
        .otherwise("failed")
    )
    return expected.join(actual, search_key, "left").select(
        *search_key,
        "grid_pos",
        F.coalesce("responses", F.lit(0)).alias("responses"),
        status.alias("status")
    )


def _normalize_search_requests(
    searches: DataFrame, platform_id: int, term_column: str, post_ids: Column
) -> DataFrame:
    return deduplicate_responses(
        searches.select(
            "response_id",
            F.lit(platform_id).alias("platform_id"),
            F.col(term_column).alias("term"),
            F.isnotnull("error_reason").alias("failed"),
            F.when(F.isnull("error_reason"), F.array_compact(post_ids)).alias(
                "post_ids"
            ),
        )
    )


def term_yield(reddit_searches: DataFrame, youtube_searches: DataFrame) -> DataFrame:
    """Count requests, posts found, and posts that no other term found, per platform and term."""
    requests = _normalize_search_requests(
        reddit_searches, REDDIT, "keyword", F.col("items.id")
    ).unionByName(
        _normalize_search_requests(
            youtube_searches, YOUTUBE, "search_query", F.col("items.id.videoId")
        )
    )
    request_counts = requests.groupBy(*_TERM_KEY).agg(
        F.count("*").alias("requests"),
        F.count_if("failed").alias("failed_requests"),
        F.sum(item_count("post_ids")).alias("hits"),
    )
    matches = requests.select(
        *_TERM_KEY, F.explode("post_ids").alias("post_id")
    ).distinct()
    post_counts = matches.groupBy(*_TERM_KEY).agg(F.count("*").alias("posts"))
    terms_per_post = matches.groupBy("post_id", "platform_id").agg(
        F.min("term").alias("term"), F.count("*").alias("terms")
    )
    exclusive_counts = (
        terms_per_post.where(F.col("terms") == 1)
        .groupBy(*_TERM_KEY)
        .agg(F.count("*").alias("exclusive_posts"))
    )
    return (
        request_counts.join(post_counts, _TERM_KEY, "left")
        .join(exclusive_counts, _TERM_KEY, "left")
        .fillna(0)
    )


def unfetched_comments(
    trees: DataFrame, threads: DataFrame, replies: DataFrame
) -> DataFrame:
    """Count the comments ``fetched`` and those missed due to unexpanded stubs or the reply limit, per run and post."""
    reddit_counts = reddit.last_readable_trees(trees, tree_size).select(
        F.lit(REDDIT).alias("platform_id"), "run_at", "post_id", "content.*"
    )
    reply_counts = youtube.reply_lists(replies).select(
        "thread_id", "run_at", item_count("replies").alias("landed")
    )
    expected_replies = F.col("stated_replies")
    fetched_replies = F.when(
        expected_replies > 0, F.coalesce("landed", F.lit(0))
    ).otherwise(0)
    youtube_counts = (
        lookup_join(
            youtube.listed_threads(threads),
            reply_counts,
            ["thread_id", "run_at"],
            salt_by="post_id",
        )
        .groupBy("post_id", "run_at")
        .agg(
            (F.count("thread_pos") + F.sum(fetched_replies)).alias("fetched"),
            F.sum(F.greatest(expected_replies - fetched_replies, F.lit(0))).alias(
                "unfetched"
            ),
        )
    )
    return reddit_counts.unionByName(
        youtube_counts.withColumn("platform_id", F.lit(YOUTUBE))
    )
