"""Thread and reply graph queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.graphs import threads
from threadtone.graphs.accounts import AccountGraph, reply_edges
from threadtone.graphs.communities import louvain_communities
from threadtone.graphs.components import connected_components
from threadtone.graphs.influence import pagerank
from threadtone.sources.current import read_comments, read_labelled_comments


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's top-most known ancestor and the distance to it."""
    return threads.find_roots(read_comments(spark, data_dir))


def subtree_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subtree size and sentiment counts for every comment that has replies."""
    return threads.summarize_subtrees(read_labelled_comments(spark, data_dir))


def negative_reply_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arguments, defined as reply chains of at least three consecutive negative comments."""
    return threads.find_negative_chains(read_labelled_comments(spark, data_dir))


def author_reply_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directed edges between authors, with reply counts and a reciprocity flag."""
    return reply_edges(read_comments(spark, data_dir))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's influence by its weighted PageRank in the reply graph."""
    return pagerank(AccountGraph.from_comments(read_comments(spark, data_dir)))


def author_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reply graph's connected components, which separate isolated groups from the main audience."""
    return connected_components(
        AccountGraph.from_comments(read_comments(spark, data_dir))
    )


def author_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly reply to each other."""
    return louvain_communities(
        AccountGraph.from_comments(read_comments(spark, data_dir))
    )
