"""Builders for small test input tables. Rows specify only the relevant columns; the rest get default values."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtone.sources.tables import SCHEMAS, table_path

RUN_AT = datetime(2024, 11, 20, 22, tzinfo=UTC)
NOON = datetime(2024, 11, 20, 12, tzinfo=UTC)

_COLUMN_DEFAULTS = {
    "run_at": RUN_AT,
    "fetched_at": RUN_AT,
    "labelled_at": RUN_AT,
    "created_at": NOON,
    "platform_id": 1,
    "post_id": "p",
    "video_id": "v",
    "author": "ann",
    "depth": 0,
    "run_kind": "daily",
    "plan_id": 1,
    "subreddit": "phones",
    "keyword": "battery",
    "search_query": "battery",
    "page_no": 0,
    "list_pos": 0,
}
_SEQUENCE_COLUMNS = ("seq", "response_id", "line_id", "term_id")


def add_duration(start: datetime = NOON, **duration: float) -> datetime:
    return start + timedelta(**duration)


def format_iso(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    rows_with_defaults = [
        {
            **_COLUMN_DEFAULTS,
            **dict.fromkeys(_SEQUENCE_COLUMNS, row_number),
            "comment_id": f"c{row_number}",
            **row,
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create an in-memory DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def append_table_file(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table in ``data_dir``, with a later modification time than its existing files."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    temp_path = table_dir / ".landing"
    pq.write_table(make_arrow_table(name, rows), temp_path)
    os.utime(temp_path, (add_duration(minutes=part_number).timestamp(),) * 2)
    temp_path.rename(table_dir / f"part-{part_number:03d}.parquet")


def make_reply(
    comment_id: str, parent_id: str | None, depth: int = 1, **columns
) -> dict:
    return {"comment_id": comment_id, "parent_id": parent_id, "depth": depth, **columns}


def make_submission(post_id: str | None, **fields) -> dict:
    return {"id": post_id, "created_utc": NOON.timestamp(), **fields}


def make_reddit_node(
    comment_id: str, *replies: dict, parent: str = "t3_p", **fields
) -> dict:
    """Build a node of a Reddit reply tree."""
    base_fields = {
        "id": comment_id,
        "author": {"name": "ann"},
        "created_utc": NOON.timestamp(),
        "parent_id": parent,
    }
    return {
        **base_fields,
        "body": comment_id.upper(),
        "replies": list(replies),
        **fields,
    }


def make_reply_chain_json(length: int) -> str:
    """Build the JSON for a reply tree in which each comment replies to the previous one."""
    prefixes = (
        json.dumps([make_reddit_node(f"n{depth}", parent=f"t1_n{depth - 1}")])[
            : -len("[]}]")
        ]
        for depth in range(length)
    )
    return "".join(prefixes) + "[]" + "}]" * length


def make_video(
    video_id: str | None, published: str | None = format_iso(NOON), **snippet
) -> dict:
    return {
        "id": {"videoId": video_id},
        "snippet": {"publishedAt": published, **snippet},
    }


def make_youtube_reply(
    comment_id: str | None, published: str | None = format_iso(NOON), **snippet
) -> dict:
    return {"id": comment_id, "snippet": {"publishedAt": published, **snippet}}


def make_youtube_thread(
    thread_id: str | None, total_reply_count: int | None = 0, **comment
) -> dict:
    top_level_comment = {"snippet": make_youtube_reply(thread_id, **comment)["snippet"]}
    return {
        "id": thread_id,
        "snippet": {
            "totalReplyCount": total_reply_count,
            "topLevelComment": top_level_comment,
        },
    }
