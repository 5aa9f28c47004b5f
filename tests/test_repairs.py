"""Late-arriving responses repair stored runs without restoring purged content. All test data is synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    append_table_file,
    add_duration,
    make_reddit_node,
    make_submission,
    table,
    make_video,
    make_youtube_reply,
    make_youtube_thread,
)
from tests.comparing import as_tuples
from threadtone.sources.landing import ingest_lines
from threadtone.sources.tables import FEED_SCHEMAS
from threadtone.storage import files
from threadtone.storage.append_tables import Table
from threadtone.warehouse.purge import list_stored_items, purge_removed
from threadtone.warehouse.schema import (
    COMMENT_DIM,
    POST_DIM,
    SENTIMENT_FACT,
)

RUN_TABLES = (POST_DIM, COMMENT_DIM, SENTIMENT_FACT)


def make_tree_payload(*nodes: dict) -> dict:
    return {"comments_json": json.dumps(nodes)}


# Two responses per request in one run. The late-arriving search was fetched first, so its version of a post is kept.
FIRST_RESPONSES = {
    "reddit_search": [
        {
            "response_id": 1,
            "items": [
                make_submission("p", title="second sighting"),
                make_submission("q"),
            ],
        }
    ],
    "reddit_trees": [
        {
            "response_id": 1,
            **make_tree_payload(
                make_reddit_node(
                    "a", make_reddit_node("b", parent="t1_a"), body="good"
                ),
                make_reddit_node("gone"),
            ),
        },
        {
            "response_id": 2,
            "post_id": "q",
            **make_tree_payload(make_reddit_node("c", author={"name": "cy"})),
        },
    ],
    "youtube_search": [
        {"response_id": 2, "items": [make_video("v", title="second sighting")]}
    ],
    "youtube_threads": [
        {
            "response_id": 1,
            "items": [
                make_youtube_thread("t", 1, textOriginal="good"),
                make_youtube_thread("u"),
            ],
        }
    ],
    "youtube_replies": [{"response_id": 1, "thread_id": "t", "error_reason": "quota"}],
}
SECOND_RESPONSES = {
    "reddit_search": [
        {
            "response_id": 2,
            "fetched_at": add_duration(),
            "items": [make_submission("p", title="first", score=3)],
        }
    ],
    "reddit_trees": [
        {
            "response_id": 3,
            **make_tree_payload(
                make_reddit_node("a", make_reddit_node("b", parent="t1_a")),
                make_reddit_node("new", author={"name": "di"}, created_utc=9),
            ),
        }
    ],
    "youtube_search": [
        {"response_id": 1, "items": [make_video("v", title="first"), make_video("w")]}
    ],
    "youtube_threads": [
        {
            "response_id": 2,
            "items": [make_youtube_thread("t", 1, textOriginal="edited", likeCount=4)],
        }
    ],
    "youtube_replies": [
        {
            "response_id": 2,
            "thread_id": "t",
            "items": [make_youtube_reply("r", authorDisplayName="ed")],
        }
    ],
}


def write_responses(
    data_dir: Path, responses_by_feed: dict, run_kind: str = "initial"
) -> str:
    for feed in FEED_SCHEMAS:
        append_table_file(
            data_dir,
            feed,
            [
                {"run_kind": run_kind, **response}
                for response in responses_by_feed.get(feed, [])
            ],
        )
    return str(data_dir)


@pytest.fixture
def removals(spark):
    """Return records that mark post 'q' as removed and comment 'a' as deleted."""
    posts_df = table(spark, "post_records", [{"post_id": "q", "body": "[removed]"}])
    return posts_df, table(
        spark, "comment_records", [{"comment_id": "a", "body": "[deleted]"}]
    )


def test_each_run_is_overwritten_atomically_even_with_no_rows(
    spark, warehouse, monkeypatch
):
    table_def = Table("notes", "note STRING", "note")
    original_rename = files.rename

    def overwrite(runs, *rows):
        warehouse.overwrite_runs(
            table_def,
            spark.createDataFrame(rows, "run BIGINT, note STRING"),
            "job",
            runs,
        )

    def fail_before_retiring(spark, source, target):
        if "retired" in target:
            raise OSError("stopped for the test")
        original_rename(spark, source, target)

    overwrite([-1, 2, 3, 4], (-1, "old"), (2, "old"), (3, "kept"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "rename", fail_before_retiring)
        overwrite([-1, 2], (-1, "new"))
    assert as_tuples(warehouse.read(table_def)) == [("kept",), ("new",)]
    overwrite([-1, 2], (-1, "new"))
    assert as_tuples(spark.read.parquet(warehouse.path(table_def)), "note") == [
        ("kept",),
        ("new",),
    ]
