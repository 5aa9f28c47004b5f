"""Extraction and coverage queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.sources import coverage, landing, search
from threadtone.sources.current import read_posts
from threadtone.sources.search_index import SearchIndex, rank_posts_for_terms
from threadtone.sources.tables import FEED_SCHEMAS, read_table, read_tables
from threadtone.storage.scratch import new_output_folder
from threadtone.warehouse.schema import REJECTS
from threadtone.warehouse.store import create_scratch_warehouse


def landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into one typed table per feed, quarantine bad records, and return each line's status."""
    return landing.ingest_lines(
        read_table(spark, data_dir, "landing_lines"),
        new_output_folder(spark, "feeds"),
        "all",
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types found in raw lines to detect schema drift."""
    return landing.profile_json_keys(read_table(spark, data_dir, "landing_lines"))


def search_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run's planned Reddit searches succeeded, failed or are missing."""
    return coverage.grid_coverage(
        *read_tables(spark, data_dir, "search_terms", "reddit_search")
    )


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored posts that match each configured search term."""
    return search.match_terms(
        read_table(spark, data_dir, "search_terms"), read_posts(spark, data_dir)
    )


def ranked_post_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a search index of the posts and return the most relevant posts for each configured term."""
    index = SearchIndex.build(
        read_posts(spark, data_dir), new_output_folder(spark, "search-index")
    )
    return rank_posts_for_terms(index, read_table(spark, data_dir, "search_terms"))


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search term's request quota usage and the number of posts it found."""
    return coverage.term_yield(
        *read_tables(spark, data_dir, "reddit_search", "youtube_search")
    )


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments on each post that the collector did not fetch."""
    feeds = read_tables(
        spark, data_dir, "reddit_trees", "youtube_threads", "youtube_replies"
    )
    return coverage.unfetched_comments(*feeds)
