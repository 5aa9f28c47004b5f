"""Propagates source deletions to the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.operators.joins import lookup_join
from threadtone.operators.records import COMMENT_KEY, POST_KEY
from threadtone.storage.append_tables import ORIGIN_LOAD_COLUMN, Table
from threadtone.storage.scratch import Workspace
from threadtone.warehouse import tombstones, upserts
from threadtone.warehouse.rows import build_sentiment_id
from threadtone.warehouse.schema import (
    COMMENT_DIM,
    PENDING_COMMENTS,
    POST_DIM,
    SENTIMENT_FACT,
    USER_DIM,
)
from threadtone.warehouse.store import Warehouse

_ACCOUNT_KEY = ["username", "platform_id"]


def delete_rows(
    warehouse: Warehouse, table: Table, salt_by: str, *delete_keys: DataFrame
) -> None:
    """Delete rows that match any of the ``delete_keys`` DataFrames. Only loads containing matches are rewritten."""
    stored = warehouse.read_with_origin(table)
    affected_loads = set()
    for keys in delete_keys:
        matching = lookup_join(stored, keys, keys.columns, "left_semi", salt_by=salt_by)
        affected_loads |= {
            row[ORIGIN_LOAD_COLUMN]
            for row in matching.select(ORIGIN_LOAD_COLUMN).distinct().collect()
        }

    def drop_matching_rows(rows: DataFrame) -> DataFrame:
        for keys in delete_keys:
            rows = lookup_join(rows, keys, keys.columns, "left_anti", salt_by=salt_by)
        return rows

    warehouse.edit(table, affected_loads, drop_matching_rows)


def purge_removed(
    warehouse: Warehouse, post_records: DataFrame, comment_records: DataFrame
) -> None:
    """Delete every version of the posts and comments whose current record marks them as removed.

    The delete cascades to comments on removed posts, to the facts, pending rows and upserted rows of all deleted
    comments, and to users with no remaining comments. Replies to a removed comment are retained. Tombstones are
    written first, so no later load, repair or replay can restore the data.

    Facts are deleted before the comments used to look them up, so rerunning completes an interrupted purge and is
    otherwise a no-op. Afterwards, the table folders contain no deleted rows. To erase the remaining copies, empty
    ``warehouse.retired_folder`` and remove the ``superseded_folders`` of the upsert tables.
    """
    tombstones.write_tombstones(warehouse, post_records, comment_records)
    post_keys, comment_keys = tombstones.read_purged_keys(warehouse)
    with Workspace(warehouse.spark) as workspace:
        removed_post_comments = lookup_join(
            warehouse.read(COMMENT_DIM),
            post_keys,
            POST_KEY,
            "left_semi",
            salt_by="comment_id",
        )
        fact_keys = workspace.store(
            removed_post_comments.select(
                build_sentiment_id("version").alias("sentiment_id")
            )
        )
        delete_rows(warehouse, SENTIMENT_FACT, "sentiment_id", comment_keys, fact_keys)
        delete_rows(warehouse, COMMENT_DIM, "comment_id", comment_keys, post_keys)
        delete_rows(warehouse, PENDING_COMMENTS, "seq", comment_keys, post_keys)
        delete_rows(warehouse, POST_DIM, "seq", post_keys)

        upserted_comments = upserts.get_comment_table(warehouse)
        upserted_comments.delete(comment_keys, post_keys)
        snapshot_keys = lookup_join(
            comment_records, post_keys, POST_KEY, "left_semi", salt_by="seq"
        ).select(*COMMENT_KEY, "seq")
        upserts.get_sentiment_table(warehouse).delete(comment_keys, snapshot_keys)

        def get_accounts(*tables: DataFrame) -> DataFrame:
            return DataFrame.union(
                *(table.select(_ACCOUNT_KEY) for table in tables)
            ).distinct()

        all_accounts = get_accounts(
            warehouse.read(USER_DIM), upserts.get_user_table(warehouse).read()
        )
        orphaned = workspace.store(
            all_accounts.join(
                get_accounts(warehouse.read(COMMENT_DIM), upserted_comments.read()),
                _ACCOUNT_KEY,
                "anti",
            )
        )
        delete_rows(warehouse, USER_DIM, "user_id", orphaned)
        upserts.get_user_table(warehouse).delete(orphaned)


def list_stored_items(warehouse: Warehouse) -> DataFrame:
    """List each table's posts, comments or users as ``item_id``, with a ``stored_rows`` count (null for users)."""

    def read_items(table: Table, id_column: str) -> DataFrame:
        return warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name", "platform_id", f"{id_column} AS item_id"
        )

    items = read_items(POST_DIM, "post_id").union(read_items(COMMENT_DIM, "comment_id"))
    items = items.union(read_items(SENTIMENT_FACT, "comment_id")).union(
        read_items(USER_DIM, "username")
    )
    stored_rows = F.when(F.col("table_name") != USER_DIM.name, F.count("*"))
    return items.groupBy(items.columns).agg(stored_rows.alias("stored_rows"))
