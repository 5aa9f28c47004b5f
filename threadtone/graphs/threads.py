"""Thread-level tree algorithms over a flat table of comments.

Reply chains have unbounded depth and a megathread does not fit in one task, so these algorithms use pointer
doubling: one join advances a comment's pointer from its n-th ancestor to its 2n-th. A chain of length d takes
log2(d) iterations, and each iteration keeps only the comments that have not yet reached their root.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.functions.labels import NEGATIVE, POSITIVE
from threadtone.operators.joins import lookup_join
from threadtone.operators.ranking import with_prefix_sums
from threadtone.operators.records import (
    COMMENT_KEY,
    PARENT_KEY,
    select_as_parents,
    join_replies_to_parents,
    select_thread_columns,
)
from threadtone.storage.scratch import Workspace, materialize

_ANCESTOR_KEY = ("ancestor_id", "platform_id")
_BLOCK_BITS = 18


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _join_ancestor(pointers: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Inner join each row to its ancestor's row in ``lookup_df``, added as the struct column ``above``."""
    ancestors = lookup_df.select(
        F.col("comment_id").alias("ancestor_id"),
        "platform_id",
        F.struct("*").alias("above"),
    )
    return lookup_join(
        pointers, ancestors, _ANCESTOR_KEY, "inner", salt_by="comment_id"
    )


def _pointer_jump(pointers: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Advance each pointer to its ancestor's ancestor. ``is_complete`` stays null until it reaches a root."""
    hops = (F.col("hops") + F.col("above.hops")).alias("hops")
    return _join_ancestor(pointers, lookup_df).select(
        *COMMENT_KEY, "above.ancestor_id", hops, "above.is_complete"
    )


def _resolve_roots(pointers: DataFrame, workspace: Workspace) -> DataFrame:
    """Repeat :func:`_pointer_jump`, summing ``hops``, until every comment points to its root. Roots point to themselves."""
    resolved, latest = [], workspace.store(pointers)
    while not (unresolved := latest.where(F.isnull("is_complete"))).isEmpty():
        all_pointers = _union_all([*resolved, latest])
        resolved.append(latest.where(F.isnotnull("is_complete")))
        # Jump twice per iteration to reduce the number of iterations.
        latest = workspace.store(
            _pointer_jump(_pointer_jump(unresolved, all_pointers), all_pointers)
        )
    return _union_all([*resolved, latest])


def find_roots(comments: DataFrame) -> DataFrame:
    """Return each comment's top-most known ancestor, the number of ``hops`` to it, and the thread size.

    ``is_complete`` is false when a missing comment breaks the chain before it reaches depth 0. Only comments with
    replies (roughly a third) are resolved iteratively; leaves take their parent's root in one final jump.
    """
    has_parent = F.coalesce(F.col("parent_depth") < F.col("depth"), F.lit(False))
    pointers = lookup_join(
        comments, select_as_parents(comments, "depth"), PARENT_KEY, salt_by="comment_id"
    ).select(
        *COMMENT_KEY,
        F.when(has_parent, F.col("parent_id"))
        .otherwise(F.col("comment_id"))
        .alias("ancestor_id"),
        has_parent.cast("int").alias("hops"),
        F.when(~has_parent, F.col("depth") == 0).alias("is_complete"),
    )
    with Workspace(comments.sparkSession) as workspace:
        pointers = workspace.store(pointers)
        roots = pointers.where(F.col("hops") == 0)
        replies = pointers.where(F.col("hops") == 1)
        parents = replies.selectExpr(
            "ancestor_id AS comment_id", "platform_id"
        ).distinct()
        resolved_parents = _resolve_roots(
            pointers.join(parents, list(COMMENT_KEY)), workspace
        )
        resolved = materialize(
            _pointer_jump(replies, resolved_parents).unionByName(roots)
        )
    thread_sizes = resolved.groupBy(*_ANCESTOR_KEY).agg(
        F.count("*").alias("thread_size")
    )
    return lookup_join(
        resolved, thread_sizes, _ANCESTOR_KEY, salt_by="comment_id"
    ).select(
        "platform_id",
        "comment_id",
        F.col("ancestor_id").alias("root_id"),
        "hops",
        "is_complete",
        "thread_size",
    )


def _aggregate_descendants(
    replies: DataFrame, counts: Mapping[str, Column], workspace: Workspace
) -> DataFrame:
    """For each comment with replies, compute ``direct_replies``, subtree ``height`` and ``counts`` over its descendants.

    At distance n, each comment holds the totals for n levels of its subtree, including itself, and sends them to its
    n-th ancestor. Every descendant is counted exactly once, without materializing ancestor-descendant pairs.
    """
    agg_exprs = [
        *(F.sum(name).alias(name) for name in counts),
        F.max("height").alias("height"),
    ]
    initial_values = [
        *(value.cast("bigint").alias(name) for name, value in counts.items()),
        F.lit(0).alias("height"),
    ]
    senders = workspace.store(
        replies.select(
            *COMMENT_KEY, F.col("parent_id").alias("ancestor_id"), *initial_values
        )
    )

    def send_to_ancestors(df: DataFrame, distance: int) -> DataFrame:
        receiver = F.col("ancestor_id").alias("comment_id")
        height = (F.col("height") + distance).alias("height")
        is_direct = F.lit(distance == 1).alias("is_direct")
        return df.select(receiver, "platform_id", *counts, height, is_direct)

    messages = [send_to_ancestors(senders, 1)]
    while not senders.isEmpty():
        advanced = _join_ancestor(senders, senders).withColumn(
            "ancestor_id", F.col("above.ancestor_id")
        )
        senders = workspace.store(
            advanced.drop("above")
            .unionByName(messages[-1], allowMissingColumns=True)
            .groupBy(*COMMENT_KEY)
            .agg(F.max("ancestor_id").alias("ancestor_id"), *agg_exprs)
            .where(F.isnotnull("ancestor_id"))
        )
        messages.append(send_to_ancestors(senders, 2 ** len(messages)))
    per_comment = _union_all(messages).groupBy("platform_id", "comment_id")
    return per_comment.agg(F.count_if("is_direct").alias("direct_replies"), *agg_exprs)


def summarize_subtrees(comments: DataFrame) -> DataFrame:
    """Return the descendant count, sentiment counts and subtree height for each comment that has replies."""
    counts = {
        "descendants": F.lit(1),
        **{name: F.col("sentiment_label") == name for name in (NEGATIVE, POSITIVE)},
    }
    with Workspace(comments.sparkSession) as workspace:
        return materialize(
            _aggregate_descendants(join_replies_to_parents(comments), counts, workspace)
        )


def _euler_tour(replies: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute each comment's entry and exit times (``enters``, ``leaves``) in an Euler tour of its tree.

    ``ancestor_id`` is the root. A reply's entry time is its parent's plus one, plus two for every comment in the
    subtrees of its earlier siblings. These offsets are summed along the path to the root.
    """
    join_keys = list(COMMENT_KEY)
    subtree_counts = _aggregate_descendants(
        replies, {"descendants": F.lit(1)}, workspace
    )
    tour_length = (2 * (F.coalesce("descendants", F.lit(0)) + 1)).alias("ticks")
    nodes = replies.join(subtree_counts, join_keys, "full").select(
        *join_keys, "parent_id", tour_length
    )
    nodes = workspace.store(nodes.withColumn("no", F.monotonically_increasing_id()))
    siblings = nodes.where(F.isnotnull("parent_id"))
    offsets = with_prefix_sums(
        siblings,
        PARENT_KEY,
        "no",
        F.shiftright("no", _BLOCK_BITS),
        {"earlier": F.col("ticks")},
    )
    pointers = offsets.selectExpr(
        *join_keys,
        "parent_id AS ancestor_id",
        "earlier + 1 AS hops",
        "boolean(NULL) AS is_complete",
    )
    roots = nodes.where(F.isnull("parent_id")).selectExpr(
        *join_keys, "comment_id", "0L", "true"
    )
    entry_times = _resolve_roots(pointers.union(roots), workspace).join(
        nodes, join_keys
    )
    return entry_times.selectExpr(
        *join_keys, "ancestor_id", "hops AS enters", "hops + ticks - 1 AS leaves"
    )


def find_negative_chains(comments: DataFrame, min_length: int = 3) -> DataFrame:
    """Find reply chains of consecutive negative comments, returning one row per chain's last comment.

    Chains are never enumerated. In an Euler tour, the open comments (entered but not yet exited) are the current
    comment's ancestors, so a prefix sum gives the chain length. Counting only comments whose author has no other
    open comment gives the number of distinct authors.
    """
    negatives = select_thread_columns(
        comments.where(F.col("sentiment_label") == NEGATIVE), "post_id", "author"
    )
    step = F.col("step")
    block = F.shiftright("tick", _BLOCK_BITS)
    with Workspace(comments.sparkSession) as workspace:
        replies = workspace.store(
            join_replies_to_parents(negatives).select(*COMMENT_KEY, "parent_id")
        )
        tour = _euler_tour(replies, workspace).join(negatives, list(COMMENT_KEY))
        events = tour.selectExpr(
            "*",
            "array(author) AS voice",
            "stack(2, enters, 1, leaves, -1) AS (tick, step)",
        )
        events = with_prefix_sums(
            workspace.store(events),
            [*_ANCESTOR_KEY, "voice"],
            "tick",
            block,
            {"own_open": step},
        )
        author_delta = F.expr(
            "if(author IS NOT NULL AND own_open + least(step, 0) = 0, step, 0)"
        )
        events = with_prefix_sums(
            workspace.store(events),
            _ANCESTOR_KEY,
            "tick",
            block,
            {"above": step, "voices": author_delta},
        )
        chains = events.where(
            f"tick + 1 = leaves AND above + 1 >= {min_length}"
        ).select(
            "platform_id",
            F.col("comment_id").alias("last_id"),
            "post_id",
            F.col("ancestor_id").alias("first_id"),
            (F.col("above") + 1).cast("int").alias("chain_length"),
            (F.col("voices") + author_delta).alias("authors"),
        )
        return materialize(chains)
