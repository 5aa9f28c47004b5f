"""The directed graph of replies between accounts."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtone.operators.joins import lookup_join
from threadtone.operators.records import join_replies_to_parents
from threadtone.storage.scratch import materialize

_EDGE_KEY = ("platform_id", "from_author", "to_author")


def _replies_between_accounts(comments: DataFrame) -> DataFrame:
    """Return replies between two different accounts, excluding null authors."""
    replies = join_replies_to_parents(comments, "author").where(
        F.col("author") != F.col("parent_author")
    )
    return replies.withColumnsRenamed(
        {"author": "from_author", "parent_author": "to_author"}
    )


def reply_edges(comments: DataFrame) -> DataFrame:
    """Aggregate replies into one weighted edge per ordered pair of accounts, flagging reciprocal edges."""
    pair_window = Window.partitionBy(
        F.least(*_EDGE_KEY[1:]), F.greatest(*_EDGE_KEY[1:]), "platform_id"
    )
    return (
        _replies_between_accounts(comments)
        .groupBy(*_EDGE_KEY)
        .agg(
            F.count("*").alias("replies"),
            F.count_distinct("post_id").alias("posts"),
            F.max("created_at").alias("last_reply_at"),
        )
        .withColumn("is_mutual", F.count("*").over(pair_window) == 2)
    )


@dataclass(frozen=True)
class AccountGraph:
    """The reply graph with numeric node IDs, which are much cheaper than author names in iterative algorithms.

    ``accounts`` has ``node``, ``platform_id``, ``author`` and ``replies_received``; ``edges`` has ``platform_id``,
    ``source``, ``target`` and ``weight``. No edge crosses platforms.
    """

    accounts: DataFrame
    edges: DataFrame

    @classmethod
    def from_comments(cls, comments: DataFrame) -> "AccountGraph":
        """Build the graph with deterministic hashes as node IDs, retrying with a new salt on a hash collision."""
        author_edges = materialize(
            _replies_between_accounts(comments)
            .groupBy(*_EDGE_KEY)
            .agg(F.count("*").alias("weight"))
        )
        endpoints = author_edges.selectExpr(
            "platform_id",
            "stack(2, from_author, 0L, to_author, weight) AS (author, received)",
        )
        accounts = materialize(
            endpoints.groupBy("platform_id", "author").agg(
                F.sum("received").alias("replies_received")
            )
        )
        for salt in map(F.lit, count()):
            node, source, target = (
                F.xxhash64(salt, "platform_id", name)
                for name in ("author", *_EDGE_KEY[1:])
            )
            if accounts.groupBy(node).count().where(F.col("count") > 1).isEmpty():
                edges = author_edges.select(
                    "platform_id",
                    source.alias("source"),
                    target.alias("target"),
                    "weight",
                )
                return cls(accounts.withColumn("node", node), edges)

    def name_groups(self, assignments: DataFrame, output_col: str) -> DataFrame:
        """Label each account with the minimum author name in its node's ``group``, and add the group size."""
        members = materialize(
            self.accounts.join(assignments, "node").select(
                "platform_id", "author", "group"
            )
        )
        groups = members.groupBy("group").agg(
            F.min("author").alias(output_col), F.count("*").alias(f"{output_col}_size")
        )
        return lookup_join(members, groups, ["group"], salt_by="author").drop("group")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *other_cols
    )


def map_edges_to_groups(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace the ``node`` ID at each edge endpoint with its ``group`` ID."""
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        endpoint_groups = groups.selectExpr(
            f"node AS {endpoint}", f"group AS {endpoint}_group"
        )
        edges = lookup_join(
            edges, endpoint_groups, [endpoint], salt_by=other_endpoint, in_loop=True
        )
    return edges.drop("source", "target").withColumnsRenamed(
        {"source_group": "source", "target_group": "target"}
    )
