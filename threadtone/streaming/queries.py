"""Query entry points for the streaming jobs. Each processes the files in a data directory and returns the final output."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.labelling.sentiment import LexiconScorer
from threadtone.labelling.subjects import PRODUCT, Subjects
from threadtone.sources.tables import read_table, read_tables, stream_table
from threadtone.storage.scratch import new_output_folder
from threadtone.streaming.comments import (
    LabelJoin,
    CommentDeduplicator,
    ParentContextEnricher,
)
from threadtone.streaming.monitors import HourlySentiment, NegativeAlerts, PostTotals
from threadtone.streaming.sessions import DiscussionSessions


def stream_new_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the comment stream, emitting each comment exactly once, on first arrival."""
    job = CommentDeduplicator(spark, new_output_folder(spark, "new-comments"))
    job.run(stream_table(spark, data_dir, "comment_records"))
    return job.read()


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label incoming comments and maintain sentiment counts per platform and event-time hour."""
    scorer = LexiconScorer(read_table(spark, data_dir, "sentiment_lexicon"))
    job = HourlySentiment(spark, new_output_folder(spark, "hourly-sentiment"))
    job.run(stream_table(spark, data_dir, "comment_records"), scorer)
    return job.read()


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when comments about a product are mostly negative within a six-hour window."""
    lexicon, subject_words = read_tables(
        spark, data_dir, "sentiment_lexicon", "subject_words"
    )
    job = NegativeAlerts(spark, new_output_folder(spark, "negative-alerts"))
    job.run(
        stream_table(spark, data_dir, "comment_records"),
        LexiconScorer(lexicon),
        Subjects(subject_words, PRODUCT),
    )
    return job.read()


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the comment and label streams, and report comments that received no label within six hours."""
    job = LabelJoin(spark, new_output_folder(spark, "label-join"))
    job.run(
        stream_table(spark, data_dir, "comment_records"),
        stream_table(spark, data_dir, "comment_labels"),
    )
    return job.read()


def stream_parent_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming reply with its parent's text, even if the parent arrived in an earlier micro-batch."""
    job = ParentContextEnricher(spark, new_output_folder(spark, "parent-context"))
    job.run(stream_table(spark, data_dir, "comment_records"))
    return job.read()


def stream_discussion_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each post's incoming comments with a 30-minute inactivity gap."""
    job = DiscussionSessions(spark, new_output_folder(spark, "discussion-sessions"))
    job.run(stream_table(spark, data_dir, "comment_records"))
    return job.read()


def stream_post_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running sentiment and score totals per post, correcting them whenever a comment is collected again."""
    scorer = LexiconScorer(read_table(spark, data_dir, "sentiment_lexicon"))
    job = PostTotals(spark, new_output_folder(spark, "post-tallies"))
    job.run(stream_table(spark, data_dir, "comment_records"), scorer)
    return job.read()
