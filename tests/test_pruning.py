"""Pruned dimensions match those of a warehouse that never loaded the retracted rows. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.building import RUN_AT, add_duration, table
from tests.comparing import as_tuples, assert_same_rows, get_file_mtimes
from threadtone.functions import identifiers
from threadtone.operators.concurrency import run_concurrently
from threadtone.warehouse import loading, pruning, rows
from threadtone.warehouse.purge import delete_rows
from threadtone.warehouse.schema import COMMENT_DIM, SENTIMENT_FACT, TIME_DIM, USER_DIM
from threadtone.warehouse.store import Warehouse

NEXT_RUN_AT = add_duration(RUN_AT, days=1)
RETAINED_ROWS = [
    {
        "seq": 1,
        "comment_id": "kept",
        "author": "ann",
        "run_at": RUN_AT,
        "created_at": add_duration(RUN_AT, seconds=-1),
    }
]
RETRACTED_ROWS = [
    {
        "seq": 2,
        "comment_id": "gone",
        "author": "ann",
        "run_at": NEXT_RUN_AT,
        "created_at": add_duration(RUN_AT, seconds=-2),
    },
    {
        "seq": 3,
        "comment_id": "gone",
        "author": "al",
        "run_at": RUN_AT,
        "created_at": add_duration(RUN_AT, seconds=-1),
    },
    {
        "seq": 4,
        "comment_id": "gone",
        "author": None,
        "run_at": RUN_AT,
        "created_at": add_duration(RUN_AT, seconds=-3),
    },
]


def store(warehouse: Warehouse, records: list[dict], load_id: str = "first") -> None:
    labels = {
        "language": F.lit("en"),
        "sentiment_label": F.lit("neutral"),
        "sentiment_score": F.lit(0.5),
    }
    loading.append_comments(
        warehouse,
        table(warehouse.spark, "comment_records", records).withColumns(labels),
        load_id,
    )


def delete_retracted_comment(warehouse: Warehouse) -> None:
    for table_def in (SENTIMENT_FACT, COMMENT_DIM):
        delete_rows(
            warehouse,
            table_def,
            "comment_id",
            warehouse.spark.sql("SELECT 'gone' AS comment_id"),
        )


def test_pruning_recovers_from_failure_and_removes_orphaned_dimension_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    def simulate_failure(*args):
        raise OSError("stopped for the test")

    expected_warehouse = Warehouse(spark, f"{tmp_path}/untouched")
    run_concurrently(
        spark,
        lambda: store(warehouse, RETAINED_ROWS + RETRACTED_ROWS),
        lambda: store(expected_warehouse, RETAINED_ROWS),
    )
    delete_retracted_comment(warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(pruning, "delete_rows", simulate_failure)
        pruning.prune_dimensions(warehouse)
    pruning.prune_dimensions(warehouse)
    for table_def in (USER_DIM, TIME_DIM):
        assert_same_rows(warehouse.read(table_def), expected_warehouse.read(table_def))

    mtimes_before = get_file_mtimes(warehouse.folder)
    pruning.prune_dimensions(warehouse)
    assert get_file_mtimes(warehouse.folder) == mtimes_before


def test_user_id_is_stable_when_colliding_user_has_no_comments_left(
    warehouse, monkeypatch
):
    monkeypatch.setattr(
        identifiers,
        "user_id",
        lambda platform_id, username, attempt=0: F.lit(attempt).cast("long"),
    )
    store(warehouse, RETAINED_ROWS + RETRACTED_ROWS)
    delete_retracted_comment(warehouse)
    pruning.prune_dimensions(warehouse)
    assert as_tuples(warehouse.current_users(), "username", "user_id") == [
        ("al", 0),
        ("ann", 1),
    ]
