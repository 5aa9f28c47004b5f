"""Prunes dimension rows orphaned by repairs, purges and compaction.

Loads only append to ``user_dim`` and ``time_dim``, since finding unreferenced rows requires scanning all runs. This
job does that scan without reading text columns. It must not run while a load writes to the same warehouse.
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions import identifiers
from threadtone.storage.scratch import Workspace
from threadtone.warehouse import upserts
from threadtone.warehouse.purge import delete_rows
from threadtone.warehouse.schema import (
    COMMENT_DIM,
    POST_DIM,
    PRUNED_TIME_IDS,
    SENTIMENT_FACT,
    TIME_DIM,
    USER_DIM,
)
from threadtone.warehouse.store import Warehouse

_ACCOUNT_KEY = ["username", "platform_id"]
# Far more attempts than any account needs to find a collision-free 63-bit hash.
_MAX_ATTEMPTS = 8


def _read_comment_tables(warehouse: Warehouse) -> list[DataFrame]:
    return [warehouse.read(COMMENT_DIM), upserts.get_comment_table(warehouse).read()]


def _union_tables(tables: list[DataFrame], *columns: str) -> DataFrame:
    return reduce(DataFrame.union, (table.select(*columns) for table in tables))


def _get_collided_user_ids(users: DataFrame) -> DataFrame:
    """Return the ids these users collided with. Freeing one would reassign it to the colliding user on the next load."""
    hashes = [
        identifiers.user_id("platform_id", "username", attempt)
        for attempt in range(_MAX_ATTEMPTS)
    ]
    rehashed_users = users.where(F.col("user_id") != hashes[0]).withColumn(
        "hashes", F.array(hashes)
    )
    return rehashed_users.selectExpr(
        "explode(slice(hashes, 1, greatest(array_position(hashes, user_id) - 1, 0))) user_id"
    )


def _prune_users(warehouse: Warehouse, workspace: Workspace, load_id: str) -> None:
    account_versions = _union_tables(
        _read_comment_tables(warehouse), *_ACCOUNT_KEY, "version"
    )
    last_seen = account_versions.groupBy(_ACCOUNT_KEY).agg(
        F.max("version").alias("last_seen")
    )
    users = workspace.store(
        warehouse.read(USER_DIM).join(last_seen, _ACCOUNT_KEY, "left")
    )
    active = users.where(F.isnotnull("last_seen"))
    orphaned = users.where(F.isnull("last_seen"))
    invalid_versions = active.where(F.col("version") > F.col("last_seen"))

    # Append the corrected version before deleting the invalid one, so every comment always has a user row.
    corrected = invalid_versions.withColumn("version", F.col("last_seen")).subtract(
        active
    )
    warehouse.append(USER_DIM, corrected, load_id)
    to_delete = orphaned.join(
        _get_collided_user_ids(active), "user_id", "left_anti"
    ).unionByName(invalid_versions)
    delete_rows(
        warehouse,
        USER_DIM,
        "user_id",
        workspace.store(to_delete.select("user_id", "version")),
    )


def _prune_time_dim(warehouse: Warehouse, workspace: Workspace, load_id: str) -> None:
    referencing_tables = [
        warehouse.read(POST_DIM),
        warehouse.read(SENTIMENT_FACT),
        *_read_comment_tables(warehouse),
    ]
    referenced_ids = _union_tables(referencing_tables, "time_id").distinct()
    orphaned_ids = workspace.store(
        warehouse.read(TIME_DIM)
        .select("time_id")
        .join(referenced_ids, "time_id", "left_anti")
    )
    warehouse.append(PRUNED_TIME_IDS, orphaned_ids, load_id)
    delete_rows(warehouse, TIME_DIM, "time_id", orphaned_ids)


def prune_dimensions(warehouse: Warehouse) -> None:
    """Delete unreferenced user and time rows, and roll each user's version back to the last run that references them.

    Afterwards, queries see the same user and time rows as if the retracted rows had never been loaded. The exception
    is a user whose id another account collided with, who is retained to keep ids stable. Only affected loads are
    rewritten. The job is idempotent, and rerunning it completes an interrupted attempt.
    """
    load_id = f"pruning-{uuid.uuid4().hex}"
    with Workspace(warehouse.spark) as workspace:
        _prune_users(warehouse, workspace, load_id)
        _prune_time_dim(warehouse, workspace, load_id)


def list_dimension_members(warehouse: Warehouse) -> DataFrame:
    """List each user with their last run as ``instant``, and each ``time_dim`` timestamp as an ``instant`` with no user."""
    users = warehouse.current_users().selectExpr(
        "'user_dim' AS table_name", *_ACCOUNT_KEY, "version AS instant"
    )
    times = warehouse.read(TIME_DIM).selectExpr(
        "'time_dim' AS table_name", "time AS instant"
    )
    return users.unionByName(times, allowMissingColumns=True)
