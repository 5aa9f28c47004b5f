"""Permanent tombstones for purged content. They contain only ids and are checked by every load."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import is_broadcastable
from threadtone.operators.records import (
    COMMENT_KEY,
    POST_KEY,
    current_comments,
    current_posts,
)
from threadtone.operators.semi_joins import apply_bloom_filter
from threadtone.storage.scratch import materialize
from threadtone.warehouse.schema import TOMBSTONES
from threadtone.warehouse.store import StarSchemaStore

# Placeholders that the platforms return for a body removed by a moderator or deleted by its author.
REMOVAL_MARKERS = ("[removed]", "[deleted]")


def write_tombstones(
    warehouse: StarSchemaStore, post_records: DataFrame, comment_records: DataFrame
) -> None:
    """Append a tombstone for each post and comment whose current record is marked as removed, unless one exists."""
    is_removed = F.col("body").isin(*REMOVAL_MARKERS)
    post_keys, comment_keys = (
        get_current(records.withColumn("is_removed", is_removed))
        .where("is_removed")
        .select(*key_columns)
        for get_current, records, key_columns in (
            (current_posts, post_records, POST_KEY),
            (current_comments, comment_records, COMMENT_KEY),
        )
    )
    tombstones = TOMBSTONES.conform(
        post_keys.unionByName(comment_keys, allowMissingColumns=True)
    )
    warehouse.append(
        TOMBSTONES,
        tombstones.subtract(warehouse.read(TOMBSTONES)),
        f"purge-{uuid.uuid4().hex}",
    )


def split_tombstone_keys(tombstones: DataFrame) -> list[DataFrame]:
    """Split tombstones into ``[post_keys, comment_keys]``."""
    return [
        tombstones.select(*key_columns).dropna()
        for key_columns in (POST_KEY, COMMENT_KEY)
    ]


def read_purged_keys(warehouse: StarSchemaStore) -> list[DataFrame]:
    """Return ``[post_keys, comment_keys]`` for all content ever purged."""
    return split_tombstone_keys(warehouse.read(TOMBSTONES))


def exclude_purged(warehouse: StarSchemaStore, records: DataFrame) -> DataFrame:
    """Filter out purged posts or comments, including comments on purged posts.

    Few records in a load have a tombstone. Large tombstone sets are first reduced with a Bloom filter so that
    Spark can broadcast them and avoid shuffling the record text.
    """
    if not warehouse.has_table(TOMBSTONES):
        return records
    salt_col = "comment_id" if "comment_id" in records.columns else "seq"
    remaining = records
    for purged_keys in read_purged_keys(warehouse):
        if set(purged_keys.columns) <= set(records.columns):
            purged_keys = (
                purged_keys
                if is_broadcastable(purged_keys)
                else materialize(
                    apply_bloom_filter(purged_keys, records, purged_keys.columns)
                )
            )
            remaining = lookup_join(
                remaining,
                purged_keys,
                purged_keys.columns,
                "left_anti",
                salt_by=salt_col,
            )
    return remaining.select(records.columns)
