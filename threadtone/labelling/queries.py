"""Cleaning and labelling queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.functions.text import clean_text
from threadtone.labelling import cleaning, pretrained, sentiment, stability
from threadtone.labelling.context import build_model_inputs
from threadtone.labelling.sentiment import LexiconScorer, Scorer
from threadtone.learning.holdout import is_held_out
from threadtone.operators.records import deduplicate_records
from threadtone.sources.tables import read_table, read_tables
from threadtone.storage.scratch import new_output_folder


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip links, quote marks, usernames, invisible characters and extra whitespace from each comment record."""
    records = deduplicate_records(read_table(spark, data_dir, "comment_records"))
    return records.select(
        "seq", "platform_id", "comment_id", clean_text("body").alias("clean_body")
    )


def cleaning_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many comments each cleaning rule changes and how much text it removes."""
    return cleaning.audit_rules(
        deduplicate_records(read_table(spark, data_dir, "comment_records"))
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each comment's sentiment model input from its cleaned text and its parent's, truncated to the token limit."""
    inputs = build_model_inputs(read_table(spark, data_dir, "comment_records"))
    return inputs.select("seq", "has_context", "model_input", "truncated")


def label_sentiment(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Label each comment's sentiment with parent context, using ``scorer`` or the lexicon by default."""
    scorer = scorer or LexiconScorer(read_table(spark, data_dir, "sentiment_lexicon"))
    scored = sentiment.label_records(
        read_table(spark, data_dir, "comment_records"), scorer
    )
    scorer_cols = [name for name in ("net", "model_label") if name in scored.columns]
    return scored.select(
        "seq",
        "platform_id",
        "comment_id",
        *scorer_cols,
        "sentiment_label",
        "sentiment_score"
    )


def pretrained_sentiment_inference(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Label each comment's sentiment with parent context, using the supplied pretrained model."""
    scorer = pretrained.pretrained_scorer(
        spark, pretrained.resolve_model(spark, data_dir, model_dir)
    )
    return label_sentiment(spark, data_dir, scorer)


def subword_truncation(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Truncate each comment's model input to 512 subword tokens using the supplied model's tokenizer."""
    inputs = model_inputs(spark, data_dir).select("seq", "model_input")
    truncated = pretrained.truncate_to_subwords(
        inputs, pretrained.resolve_model(spark, data_dir, model_dir)
    )
    return truncated.selectExpr(
        "seq", "model_input AS truncated_text", "tokens AS token_count", "truncated"
    )


def context_label_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often adding the parent's text changes a reply's sentiment label."""
    records, lexicon = read_tables(
        spark, data_dir, "comment_records", "sentiment_lexicon"
    )
    return sentiment.count_context_flips(records, LexiconScorer(lexicon))


def lexicon_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the lexicon and the external model, per language."""
    records, labels, lexicon = read_tables(
        spark, data_dir, "comment_records", "comment_labels", "sentiment_lexicon"
    )
    return sentiment.agreement_with_labels(records, labels, LexiconScorer(lexicon))


def label_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the external models assign a different label to a comment whose text is unchanged."""
    return stability.relabelling_changes(
        *read_tables(spark, data_dir, "comment_records", "comment_labels")
    )
