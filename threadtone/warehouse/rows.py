"""Transformations from post and comment records to warehouse table rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.functions import identifiers
from threadtone.functions.text import or_empty
from threadtone.functions.times import utc_date, weekday_name


def build_platform_rows(spark: SparkSession) -> DataFrame:
    """Build one row per supported platform."""
    platform_id = F.explode(F.lit(list(identifiers.PLATFORM_NAMES)))
    platforms = spark.range(1, numPartitions=1).select(platform_id.alias("platform_id"))
    return platforms.withColumn(
        "platform_name", identifiers.platform_name("platform_id")
    )


def build_time_rows(records: DataFrame) -> DataFrame:
    """Build one row per distinct ``created_at`` second, with its record count as ``source_rows``."""
    counts_per_second = records.groupBy(_time_id_column()).agg(
        F.count("*").alias("source_rows")
    )
    timestamp = F.timestamp_seconds("time_id")
    day_of_week = weekday_name(utc_date(timestamp))
    return counts_per_second.select(
        "time_id",
        day_of_week.alias("day_of_week"),
        timestamp.alias("time"),
        "source_rows",
    )


def build_user_rows(comments: DataFrame) -> DataFrame:
    """Build one row per account, with its earliest and latest run timestamps."""
    return (
        comments.where(F.isnotnull("author"))
        .groupBy("platform_id", F.col("author").alias("username"))
        .agg(F.min("run_at").alias("first_version"), F.max("run_at").alias("version"))
        .withColumn("user_id", identifiers.user_id("platform_id", "username"))
    )


def build_post_rows(posts: DataFrame) -> DataFrame:
    """Build one row per post record."""
    return posts.select(
        "post_id",
        "platform_id",
        "title",
        F.col("body").alias("description"),
        "url",
        *_snapshot_columns(),
    )


def build_comment_rows(comments: DataFrame) -> DataFrame:
    """Build one row per comment record, including the ``language`` column if present."""
    return comments.select(
        "comment_id",
        "post_id",
        identifiers.user_id("platform_id", "author").alias("user_id"),
        F.col("author").alias("username"),
        "platform_id",
        or_empty("parent_id").alias("parent_comment_id"),
        or_empty("body").alias("comment_text"),
        *(["language"] if "language" in comments.columns else []),
        F.col("depth").alias("comment_depth"),
        *_snapshot_columns(),
    )


def build_fact_rows(labelled_comments: DataFrame) -> DataFrame:
    """Build one fact row per comment record. The input must include a sentiment label and score."""
    return labelled_comments.select(
        build_sentiment_id("run_at").alias("sentiment_id"),
        "comment_id",
        "platform_id",
        _time_id_column(),
        "sentiment_score",
        "sentiment_label",
        F.col("run_at").alias("version"),
    )


def build_sentiment_id(run_at_col: str) -> Column:
    """Build the fact key for a comment snapshot, reading the run timestamp from ``run_at_col``."""
    return identifiers.name_based_uuid(
        F.col("platform_id"),
        F.unix_micros(run_at_col),
        F.col("seq"),
        F.col("comment_id"),
    )


def _time_id_column() -> Column:
    return F.unix_seconds("created_at").alias("time_id")


def _snapshot_columns() -> list[Column]:
    score = F.coalesce("score", F.lit(0))
    return [
        score.alias("engagement_score"),
        _time_id_column(),
        F.col("run_at").alias("version"),
        F.col("seq"),
    ]
