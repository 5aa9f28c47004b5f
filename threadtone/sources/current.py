"""Readers for the current posts and comments in a data directory, the input to most reports."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.operators.records import current_comments, current_posts, with_labels
from threadtone.sources.tables import read_table


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current posts, deduplicated to one row per post."""
    return current_posts(read_table(spark, data_dir, "post_records"))


def read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current comments, deduplicated to one row per comment."""
    return current_comments(read_table(spark, data_dir, "comment_records"))


def read_labelled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated comments with language and sentiment labels from external models."""
    return with_labels(
        read_comments(spark, data_dir), read_table(spark, data_dir, "comment_labels")
    )
