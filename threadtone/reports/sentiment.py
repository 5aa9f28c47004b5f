"""Sentiment reports over time and by language, weekday and thread depth.

Comments are aggregated first, so window functions run over daily rows rather than individual comments.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from threadtone.functions.identifiers import platform_name
from threadtone.functions.labels import (
    SENTIMENTS,
    has_sentiment,
    net_sentiment,
    polarity,
    sentiment_counts,
)
from threadtone.functions.times import (
    MICROS_PER_HOUR,
    utc_date,
    week_start,
    weekday_name,
    floor_div,
)
from threadtone.operators.ranking import share_of_group


def daily_shares(comments: DataFrame) -> DataFrame:
    """Compute comment count, share of the daily total and mean confidence per platform, day and sentiment."""
    counts = comments.groupBy(
        "platform_id", utc_date("created_at").alias("day"), "sentiment_label"
    ).agg(
        F.count("*").alias("comments"),
        F.avg("sentiment_score").alias("mean_confidence"),
    )
    return counts.select(
        "platform_id",
        "day",
        "sentiment_label",
        platform_name("platform_id").alias("platform_name"),
        weekday_name("day").alias("day_of_week"),
        "comments",
        share_of_group("comments", "day", "platform_id").alias("share"),
        "mean_confidence",
    )


def cube(comments: DataFrame) -> DataFrame:
    """Count sentiments by platform, language and weekday with all subtotals. Rolled-up dimensions are set to 'all'.

    ``rolled_up`` is the grouping ID bitmask: 4 for platform, 2 for language and 1 for weekday. The cube runs on
    pre-aggregated counts to avoid expanding every comment into its eight grouping sets.
    """
    dimensions = {
        "platform": F.coalesce(platform_name("platform_id"), F.lit("other")),
        "language": F.col("language"),
        "day_of_week": weekday_name(utc_date("created_at")),
    }
    measures = ("comments", *SENTIMENTS)
    base_counts = (
        comments.withColumns(dimensions).groupBy(*dimensions).agg(*sentiment_counts())
    )
    totals = base_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in measures),
    )
    dimension_cols = (F.coalesce(name, F.lit("all")).alias(name) for name in dimensions)
    return totals.select(
        "rolled_up", *dimension_cols, *measures, net_sentiment().alias("net_sentiment")
    )


def by_depth(comments: DataFrame) -> DataFrame:
    """Aggregate sentiment and mean score per platform and thread depth."""
    counts = comments.groupBy("platform_id", "depth").agg(
        *sentiment_counts(), F.avg("score").alias("mean_score")
    )
    net_sentiment_col = net_sentiment().alias("net_sentiment")
    return counts.select(
        "platform_id", "depth", "comments", *SENTIMENTS, net_sentiment_col, "mean_score"
    )


def _daily_sentiment_counts(comments: DataFrame) -> DataFrame:
    labelled = comments.where(has_sentiment())
    return labelled.groupBy("platform_id", utc_date("created_at").alias("day")).agg(
        *sentiment_counts()
    )


def _day_range_window(start: int, end: int) -> WindowSpec:
    return (
        Window.partitionBy("platform_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(start, end)
    )


def trend(comments: DataFrame) -> DataFrame:
    """Compute daily and pooled rolling seven-day net sentiment per platform, filling in days without comments."""
    next_active_day = F.lead("day").over(
        Window.partitionBy("platform_id").orderBy("day")
    )
    date_ranges = _daily_sentiment_counts(comments).withColumn(
        "until", F.coalesce(F.date_sub(next_active_day, 1), "day")
    )
    is_active_day = F.col("offset") == 0
    gap_filled = date_ranges.select(
        "*", F.posexplode(F.sequence("day", "until")).alias("offset", "date")
    ).select(
        "platform_id",
        F.col("date").alias("day"),
        F.when(is_active_day, F.col("comments")).otherwise(0).alias("comments"),
        F.when(is_active_day, F.col("positive") - F.col("negative"))
        .otherwise(0)
        .alias("balance"),
    )
    comments_7d, balance_7d = (
        F.sum(name).over(_day_range_window(-6, 0)) for name in ("comments", "balance")
    )
    return gap_filled.select(
        "platform_id",
        "day",
        "comments",
        F.try_divide("balance", "comments").alias("net_sentiment"),
        comments_7d.alias("comments_7d"),
        F.try_divide(balance_7d, comments_7d).alias("net_sentiment_7d"),
    )


def negative_spikes(
    comments: DataFrame, baseline_days: int = 14, min_z_score: float = 3.0
) -> DataFrame:
    """Flag spikes per platform and day, using the z-score of the negative comment count against a trailing baseline."""
    baseline_window = _day_range_window(-baseline_days, -1)
    share = F.col("baseline_share")
    total = F.col("comments")
    return (
        _daily_sentiment_counts(comments)
        .select("platform_id", "day", "comments", "negative")
        .withColumn(
            "baseline_share",
            F.sum("negative").over(baseline_window)
            / F.sum(total).over(baseline_window),
        )
        .withColumn(
            "z_score",
            F.try_divide(
                F.col("negative") - total * share, F.sqrt(total * share * (1 - share))
            ),
        )
        .withColumn(
            "is_spike", F.coalesce(F.col("z_score") >= min_z_score, F.lit(False))
        )
    )


def weighted_by_engagement(comments: DataFrame) -> DataFrame:
    """Compute weekly net sentiment, both unweighted and weighted by comment score (votes and likes)."""
    weight = F.greatest("score", F.lit(0))
    grouped_by_week = comments.where(has_sentiment()).groupBy(
        "platform_id", week_start("created_at").alias("week_start")
    )
    return grouped_by_week.agg(
        F.count("*").alias("comments"),
        F.avg(polarity()).alias("net_sentiment"),
        F.sum(weight).alias("total_weight"),
        F.try_divide(F.sum(weight * polarity()), F.sum(weight)).alias(
            "weighted_net_sentiment"
        ),
    )


def one_voice_per_account(comments: DataFrame) -> DataFrame:
    """Compute daily net sentiment per comment and per account. Weighting accounts equally limits the impact of bots."""
    daily_account_stats = (
        comments.where(has_sentiment() & F.isnotnull("author"))
        .groupBy("author", "platform_id", utc_date("created_at").alias("day"))
        .agg(F.count("*").alias("comments"), F.sum(polarity()).alias("balance"))
    )
    return daily_account_stats.groupBy("platform_id", "day").agg(
        F.sum("comments").alias("comments"),
        F.count("*").alias("accounts"),
        (F.max("comments") / F.sum("comments")).alias("loudest_share"),
        (F.sum("balance") / F.sum("comments")).alias("net_sentiment"),
        F.avg(F.col("balance") / F.col("comments")).alias("account_net_sentiment"),
    )


def activity_by_hour_of_week(comments: DataFrame) -> DataFrame:
    """Aggregate comment count, distinct authors and sentiment per platform and hour of the week."""
    hour = F.pmod(
        floor_div(F.unix_micros("created_at"), MICROS_PER_HOUR), F.lit(24)
    ).cast("int")
    weekday = weekday_name(utc_date("created_at"))
    grouped_by_hour = comments.groupBy(
        "platform_id", weekday.alias("day_of_week"), hour.alias("hour")
    )
    counts = grouped_by_hour.agg(
        F.count_distinct("author").alias("authors"), *sentiment_counts()
    )
    return counts.withColumn("net_sentiment", net_sentiment())


def restatements(comments_per_run: DataFrame, comments: DataFrame) -> DataFrame:
    """Compare each day's current metrics with those from the first run that covered the day.

    ``comments_per_run`` has one labelled row per comment and run. The difference indicates how reliable the
    initially reported metrics are.
    """
    day = utc_date("created_at").alias("day")
    metrics = [F.count("*").alias("comments"), F.avg(polarity()).alias("net_sentiment")]
    run_metrics = comments_per_run.groupBy("platform_id", day, "run_at").agg(*metrics)
    first_run_metrics = run_metrics.groupBy("platform_id", "day").agg(
        *(
            F.min_by(name, "run_at").alias(f"first_{name}")
            for name in ("run_at", "comments", "net_sentiment")
        )
    )
    joined = first_run_metrics.join(
        comments.groupBy("platform_id", day).agg(*metrics),
        ["platform_id", "day"],
        "left",
    )
    return joined.fillna({"comments": 0}).withColumn(
        "revision", F.col("net_sentiment") - F.col("first_net_sentiment")
    )
