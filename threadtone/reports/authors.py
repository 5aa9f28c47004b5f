"""Author-level reports. An account is identified by an exact match on platform and author name."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtone.functions.labels import SENTIMENTS, net_sentiment, sentiment_counts
from threadtone.functions.times import to_micros, utc_date, week_start, floor_div
from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import materialize_if_large
from threadtone.operators.ranking import with_prefix_sums
from threadtone.operators.records import ACCOUNT_KEY
from threadtone.storage.scratch import materialize

_TIME_BUCKET_MICROS = to_micros(timedelta(seconds=30))


def _filter_known_authors(comments: DataFrame) -> DataFrame:
    return comments.where(F.isnotnull("author"))


def profiles(comments: DataFrame) -> DataFrame:
    """Aggregate activity and sentiment metrics per account."""
    activity_metrics = {
        "posts": F.count_distinct("post_id"),
        "replies": F.count_if(F.col("depth") >= 1),
        "active_days": F.count_distinct(utc_date("created_at")),
        "total_score": F.coalesce(F.sum("score"), F.lit(0)),
        "first_at": F.min("created_at"),
        "last_at": F.max("created_at"),
    }
    aggregates = [
        *sentiment_counts(),
        *(aggregate.alias(name) for name, aggregate in activity_metrics.items()),
    ]
    account_stats = (
        _filter_known_authors(comments).groupBy(*ACCOUNT_KEY).agg(*aggregates)
    )
    net_sentiment_col = net_sentiment().alias("net_sentiment")
    return account_stats.select(
        "platform_id",
        "author",
        "comments",
        *SENTIMENTS,
        net_sentiment_col,
        *activity_metrics,
    )


def cohort_retention(comments: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of accounts, grouped by the week of their first comment."""
    active_weeks = (
        _filter_known_authors(comments)
        .select(*ACCOUNT_KEY, week_start("created_at").alias("week"))
        .distinct()
    )
    cohort_keys = ["platform_id", "cohort_week"]
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(*ACCOUNT_KEY))
        )
        .groupBy(
            *cohort_keys,
            (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_authors"))
        .withColumn(
            "cohort_size",
            F.first("active_authors").over(
                Window.partitionBy(*cohort_keys).orderBy("weeks_later")
            ),
        )
        .withColumn("retention", F.col("active_authors") / F.col("cohort_size"))
    )


def _filter_burst_candidates(
    comments: DataFrame, window_micros: int, min_comments: int
) -> DataFrame:
    """Return the comments that could belong to a burst, with their account's total count in ``comments``.

    Timestamps are bucketed into periods of the window's length, so a burst spans at most two adjacent periods.
    """
    bucketed = comments.withColumn(
        "period", floor_div(F.unix_micros("created_at"), window_micros)
    )
    account_window = Window.partitionBy(*ACCOUNT_KEY)
    two_period_counts = (
        F.sum("count").over(
            account_window.orderBy("period").rangeBetween(start, start + 1)
        )
        for start in (-1, 0)
    )
    candidate_periods = (
        bucketed.groupBy(*ACCOUNT_KEY, "period")
        .count()
        .withColumns(
            {
                "comments": F.sum("count").over(account_window),
                "at_most": F.greatest(*two_period_counts),
            }
        )
        .where(F.col("at_most") >= min_comments)
    )
    candidates = lookup_join(
        bucketed,
        materialize_if_large(candidate_periods),
        [*ACCOUNT_KEY, "period"],
        "inner",
        salt_by="comment_id",
    )
    return candidates.select(
        *ACCOUNT_KEY,
        "comment_id",
        "post_id",
        F.unix_micros("created_at").alias("at"),
        "comments",
    )


def _find_peak_windows(comments: DataFrame, window_micros: int) -> DataFrame:
    """Find each account's sliding window with the most comments, using a running sum of entry and exit events."""
    deltas = (
        comments.selectExpr(
            *ACCOUNT_KEY,
            f"stack(2, at, 1, at + {window_micros + 1}, -1) AS (at, change)",
        )
        .groupBy(*ACCOUNT_KEY, "at")
        .agg(F.sum("change").alias("change"))
    )
    prefix_sums = with_prefix_sums(
        deltas,
        ACCOUNT_KEY,
        "at",
        floor_div(F.col("at"), _TIME_BUCKET_MICROS),
        {"before": F.col("change")},
    )
    window_count = F.col("before") + F.col("change")
    earliest_peak_at = F.max_by("at", F.struct(window_count, -F.col("at")))
    return prefix_sums.groupBy(*ACCOUNT_KEY).agg(
        F.max(window_count).alias("peak_comments"), earliest_peak_at.alias("peak_at")
    )


def detect_flooding(
    comments: DataFrame,
    window: timedelta = timedelta(minutes=10),
    min_comments: int = 5,
) -> DataFrame:
    """Return accounts with at least ``min_comments`` within ``window``, with their largest burst (earliest on ties)."""
    window_micros = to_micros(window)
    candidates = materialize(
        _filter_burst_candidates(
            _filter_known_authors(comments), window_micros, min_comments
        )
    )
    peaks = _find_peak_windows(candidates, window_micros).where(
        F.col("peak_comments") >= min_comments
    )
    return (
        lookup_join(candidates, peaks, ACCOUNT_KEY, "inner", salt_by="comment_id")
        .where((F.col("peak_at") - F.col("at")).between(0, window_micros))
        .groupBy(
            "platform_id",
            "author",
            "peak_comments",
            F.timestamp_micros("peak_at").alias("peak_end"),
        )
        .agg(
            F.count_distinct("post_id").alias("peak_posts"),
            F.max("comments").alias("comments"),
        )
    )
