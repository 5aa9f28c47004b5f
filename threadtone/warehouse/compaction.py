"""Compaction of the append-only ``post_dim``: deduplicates it to one row per post and merges its small files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.operators.ranking import top_row_with_totals
from threadtone.operators.records import POST_KEY
from threadtone.warehouse.schema import COMPACTED_POSTS
from threadtone.warehouse.store import Warehouse


def _is_compacted(posts: DataFrame) -> bool:
    return posts.where(F.isnull("superseded_rows")).isEmpty()


def _collapse_post_versions(posts: DataFrame) -> DataFrame:
    latest_version_lowest_seq = F.struct("version", F.bitwise_not("seq"))
    superseded_count = F.sum(F.coalesce("superseded_rows", F.lit(0)) + 1) - 1
    return top_row_with_totals(
        posts, POST_KEY, latest_version_lowest_seq, superseded_rows=superseded_count
    )


def read_current_posts(warehouse: Warehouse) -> DataFrame:
    """Return each post's current row with its ``superseded_rows`` count. Right after compaction this is a plain scan."""
    posts = warehouse.read(COMPACTED_POSTS)
    return posts if _is_compacted(posts) else _collapse_post_versions(posts)


def compact_posts(warehouse: Warehouse) -> None:
    """Rewrite ``post_dim`` with only its current rows, in a few files sorted by post, unless it is already compacted.

    An interrupted compaction leaves the table unchanged. Later loads are appended as usual.
    """
    is_compacted = _is_compacted(warehouse.read(COMPACTED_POSTS))
    warehouse.rewrite(
        COMPACTED_POSTS,
        [] if is_compacted else warehouse.load_ids(COMPACTED_POSTS),
        _collapse_post_versions,
    )
