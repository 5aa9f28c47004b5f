"""Sentiment model inputs with parent context, which replies such as "same here" need to be classified."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.functions.text import (
    clean_text,
    truncate_to_tokens,
    or_empty,
    append_context,
)
from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import is_broadcastable
from threadtone.operators.records import latest_comments_per_run
from threadtone.operators.semi_joins import apply_bloom_filter

MAX_MODEL_TOKENS = 512

_COMMENT_RUN_KEY = ("comment_id", "platform_id", "run_at")


def with_model_input(
    comments: DataFrame,
    parents: DataFrame,
    max_tokens: int = MAX_MODEL_TOKENS,
    clean_fn: Callable[[Column | str], Column] = clean_text,
    row_key: str = "comment_id",
    parents_repeat: bool = False,
) -> DataFrame:
    """Add ``clean_body``, ``has_context``, ``model_input`` and ``truncated`` without changing the row count.

    ``parents`` must be unique per run, platform and comment, unless ``parents_repeat`` is set, in which case the
    latest record is used. Each reply is joined to its parent from the same run. Top-level comments bypass the shuffle,
    and a Bloom filter prunes candidate parents that have no replies. Only ``model_input`` is truncated to
    ``max_tokens``, not ``clean_body``. ``row_key`` names the column that distinguishes replies to the same parent.
    """
    join_keys = ["_sought", "platform_id", "run_at"]
    is_reply = F.coalesce(F.col("depth") >= 1, F.lit(False))
    can_broadcast = is_broadcastable(parents.select(*_COMMENT_RUN_KEY, "body"))
    if not can_broadcast:
        parent_refs = comments.where(is_reply).withColumn(
            "comment_id", F.col("parent_id")
        )
        parents = apply_bloom_filter(parents, parent_refs, _COMMENT_RUN_KEY)
    parent_lookup = (
        latest_comments_per_run(parents) if parents_repeat else parents
    ).select(*_COMMENT_RUN_KEY, or_empty("body"))
    parent_lookup = parent_lookup.toDF(*join_keys, "_parent_body")
    keyed_comments = comments.withColumn(
        "_sought", F.when(is_reply, F.col("parent_id"))
    )
    if can_broadcast:
        joined = keyed_comments.join(parent_lookup, join_keys, "left")
    else:
        replies = lookup_join(
            keyed_comments.where(is_reply), parent_lookup, join_keys, salt_by=row_key
        )
        joined = replies.unionByName(
            keyed_comments.where(~is_reply), allowMissingColumns=True
        )
    parent_text = F.when(F.col("has_context"), clean_fn("_parent_body"))
    return (
        joined.withColumns(
            {"clean_body": clean_fn("body"), "has_context": F.isnotnull("_parent_body")}
        )
        .withColumn("_whole", append_context(F.col("clean_body"), parent_text))
        .withColumn("model_input", truncate_to_tokens(F.col("_whole"), max_tokens))
        .withColumn(
            "truncated", F.octet_length("model_input") < F.octet_length("_whole")
        )
        .drop("_sought", "_parent_body", "_whole")
    )


def build_model_inputs(
    records: DataFrame, max_tokens: int = MAX_MODEL_TOKENS
) -> DataFrame:
    """Deduplicate comment records and add their model inputs, using each parent's latest record in the run."""
    # Duplicates match in every column. Including depth in the key lets the root/reply filters push down to the scan.
    deduplicated = records.dropDuplicates(["seq", "depth"])
    return with_model_input(
        deduplicated, records, max_tokens, row_key="seq", parents_repeat=True
    )
