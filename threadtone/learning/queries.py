"""Queries that train models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.labelling.context import build_model_inputs
from threadtone.learning.classifier import SentimentClassifier, evaluate
from threadtone.learning.engagement import EngagementModel, is_popular
from threadtone.learning.holdout import is_held_out
from threadtone.learning.lexicon import learn_polarities
from threadtone.learning.segments import segment_accounts
from threadtone.learning.topics import topic_mixtures
from threadtone.operators.records import with_labels
from threadtone.sources.current import read_comments, read_labelled_comments, read_posts
from threadtone.sources.tables import read_table, read_tables
from threadtone.storage.scratch import materialize, new_output_folder


def _build_labelled_examples(records: DataFrame, labels: DataFrame) -> DataFrame:
    return with_labels(build_model_inputs(records), labels, "inner")


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a lightweight sentiment classifier on the external model's labels, then score every comment."""
    records, labels = read_tables(spark, data_dir, "comment_records", "comment_labels")
    inputs = materialize(
        build_model_inputs(records).select("seq", "run_at", "model_input")
    )
    classifier = SentimentClassifier.train(
        with_labels(inputs.where(~is_held_out()), labels, "inner")
    )
    classifier.save(spark, new_output_folder(spark, "sentiment-classifier"))
    return classifier(inputs).select(
        "seq", is_held_out().alias("held_out"), "sentiment_label", "sentiment_score"
    )


def sentiment_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sentiment classifier and report precision, recall and F1 per language and label on the holdout set."""
    records, labels = read_tables(spark, data_dir, "comment_records", "comment_labels")
    classifier = SentimentClassifier.train(
        _build_labelled_examples(records.where(~is_held_out()), labels)
    )
    return evaluate(
        _build_labelled_examples(records.where(is_held_out()), labels), classifier
    )


def lexicon_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the polarity of every frequent word from labelled comments, to find words missing from the lexicon."""
    return learn_polarities(
        read_labelled_comments(spark, data_dir),
        read_table(spark, data_dir, "sentiment_lexicon"),
    )


def discussion_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's topic mixture and the top words of each topic."""
    return topic_mixtures(read_comments(spark, data_dir))


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular commenters into five segments by their shares of negative, positive and reply comments."""
    return segment_accounts(read_labelled_comments(spark, data_dir))


def engagement_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an engagement model on earlier runs, then predict each holdout comment's popularity."""
    comments = read_comments(spark, data_dir).where(F.isnotnull("score"))
    posts = read_posts(spark, data_dir)
    model = EngagementModel.train(comments.where(~is_held_out()), posts)
    model.save(new_output_folder(spark, "engagement-model"))
    predictions = model.predict(comments.where(is_held_out()), posts)
    return predictions.select(
        "platform_id", "comment_id", is_popular().alias("is_popular"), "probability"
    )
