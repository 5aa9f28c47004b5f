"""Loads posts and labelled comments into the star schema. Purged records are never reloaded.

Every function can be retried with the same load after an interruption. An append then writes only the tables that
the interrupted attempt did not reach; a run replacement overwrites its runs again.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.operators.concurrency import WaitForTurn, run_with_ordered_commits
from threadtone.operators.records import deduplicate_records, with_labels
from threadtone.operators.semi_joins import prune_by_keys
from threadtone.storage.append_tables import Table
from threadtone.storage.scratch import materialize
from threadtone.warehouse import rows
from threadtone.warehouse.runs import RunReplacement
from threadtone.warehouse.schema import (
    COMMENT_DIM,
    PENDING_COMMENTS,
    POST_DIM,
    SENTIMENT_FACT,
    TIME_DIM,
    USER_DIM,
)
from threadtone.warehouse.store import StarSchemaStore, Warehouse
from threadtone.warehouse.tombstones import exclude_purged
from threadtone.warehouse.users import UserIds

_LATE_LABELS_PREFIX = "late-labels-"
_SNAPSHOT_KEY = ["comment_id", "platform_id", "run_at", "seq"]

# Either the load id to append rows under, or the runs whose rows to replace.
Load = str | RunReplacement


def _write_rows(
    warehouse: StarSchemaStore,
    table: Table,
    sightings: DataFrame,
    load: Load,
    turn: WaitForTurn,
) -> None:
    if isinstance(load, RunReplacement):
        warehouse.replace_runs(table, sightings, load, turn)
    else:
        warehouse.append(table, sightings, load, turn)


def _is_noop_load(
    warehouse: StarSchemaStore, table: Table, records: DataFrame, load: Load
) -> bool:
    may_retract = isinstance(load, RunReplacement) and warehouse.has_table(table)
    return not may_retract and records.isEmpty()


def _append_new_times(
    warehouse: StarSchemaStore, records: DataFrame, load_id: str, turn: WaitForTurn
) -> None:
    time_rows = rows.build_time_rows(records)
    existing = prune_by_keys(warehouse.read(TIME_DIM), time_rows, "time_id")
    warehouse.append(
        TIME_DIM, time_rows.join(existing, "time_id", "left_anti"), load_id, turn
    )


def append_posts(warehouse: StarSchemaStore, posts: DataFrame, load: Load) -> None:
    """Write post records to ``post_dim`` and append any new timestamps to ``time_dim``."""
    posts = exclude_purged(warehouse, posts)
    if _is_noop_load(warehouse, POST_DIM, posts, load):
        return
    warehouse.create_tables()
    run_with_ordered_commits(
        warehouse.spark,
        partial(_write_rows, warehouse, POST_DIM, rows.build_post_rows(posts), load),
        partial(_append_new_times, warehouse, posts, f"{load}-posts"),
    )


def append_comments(
    warehouse: StarSchemaStore, comments: DataFrame, load: Load
) -> None:
    """Write labelled comment records to their four tables. The input is read once per table, so materialize it first.

    A returning user gets a row with the same id and a new version. The tables are written concurrently but committed
    in order, with the fact table last, so readers never see a new fact without its dimension rows.
    """
    comments = exclude_purged(warehouse, comments)
    if _is_noop_load(warehouse, COMMENT_DIM, comments, load):
        return
    warehouse.create_tables()
    user_ids = UserIds.assign(rows.build_user_rows(comments), warehouse.read(USER_DIM))
    run_with_ordered_commits(
        warehouse.spark,
        partial(
            _write_rows,
            warehouse,
            COMMENT_DIM,
            user_ids.correct(rows.build_comment_rows(comments)),
            load,
        ),
        partial(_append_new_times, warehouse, comments, f"{load}-comments"),
        partial(
            warehouse.append,
            USER_DIM,
            user_ids.users.where("is_new OR has_returned"),
            str(load),
        ),
        partial(
            _write_rows, warehouse, SENTIMENT_FACT, rows.build_fact_rows(comments), load
        ),
    )


def load_post_records(warehouse: Warehouse, records: DataFrame, load_id: str) -> None:
    """Deduplicate and load post records."""
    append_posts(warehouse, deduplicate_records(records), load_id)


def _read_stored_snapshot_keys(
    warehouse: Warehouse, load_ids: list[str] | None = None
) -> DataFrame:
    stored = warehouse.read(COMMENT_DIM, load_ids).withColumnRenamed(
        "version", "run_at"
    )
    return stored.select(*_SNAPSHOT_KEY, F.lit(True).alias("is_stored"))


def _join_labels_for_load(
    warehouse: Warehouse, records: DataFrame, labels: DataFrame, load_id: str
) -> DataFrame:
    comments = with_labels(deduplicate_records(records), labels)
    if load_id in warehouse.load_ids(COMMENT_DIM):
        # A retry must load the same records as the interrupted attempt, even if more labels have arrived since.
        with_stored_flag = comments.join(
            _read_stored_snapshot_keys(warehouse, [load_id]), _SNAPSHOT_KEY, "left"
        )
        comments = with_stored_flag.withColumn("is_labelled", F.isnotnull("is_stored"))
    return materialize(comments)


def load_comment_records(
    warehouse: Warehouse, records: DataFrame, labels: DataFrame, load_id: str
) -> None:
    """Load distinct comment records labelled by external models, and stage unlabelled ones in ``pending_comments``."""
    if records.isEmpty():
        return
    comments = _join_labels_for_load(warehouse, records, labels, load_id)
    append_comments(warehouse, comments.where("is_labelled"), load_id)
    warehouse.append(
        PENDING_COMMENTS,
        exclude_purged(warehouse, comments.where(~F.col("is_labelled"))),
        load_id,
    )


def load_pending_comments(warehouse: Warehouse, labels: DataFrame) -> None:
    """Load pending comment records whose labels have since arrived, each exactly once."""
    # Facts are committed last, so a retry reuses the load id of an interrupted attempt.
    completed_loads = [
        load_id
        for load_id in warehouse.load_ids(SENTIMENT_FACT)
        if load_id.startswith(_LATE_LABELS_PREFIX)
    ]
    load_id = f"{_LATE_LABELS_PREFIX}{len(completed_loads):06d}"
    other_loads = [
        other_id for other_id in warehouse.load_ids(COMMENT_DIM) if other_id != load_id
    ]
    pending = warehouse.read(PENDING_COMMENTS).join(
        _read_stored_snapshot_keys(warehouse, other_loads), _SNAPSHOT_KEY, "left_anti"
    )
    append_comments(
        warehouse,
        _join_labels_for_load(warehouse, pending, labels, load_id).where("is_labelled"),
        load_id,
    )


def summarize_label_backlog(warehouse: Warehouse) -> DataFrame:
    """Count the comment records loaded immediately, loaded late and still pending, per run and platform."""
    staged = deduplicate_records(warehouse.read(PENDING_COMMENTS)).withColumn(
        "has_waited", F.lit(True)
    )
    return (
        _read_stored_snapshot_keys(warehouse)
        .join(staged, _SNAPSHOT_KEY, "full")
        .groupBy("run_at", "platform_id")
        .agg(
            F.count_if(F.isnull("has_waited")).alias("loaded_at_once"),
            F.count_if(F.col("has_waited") & F.col("is_stored")).alias("loaded_late"),
            F.count_if(F.isnull("is_stored")).alias("still_waiting"),
        )
    )
