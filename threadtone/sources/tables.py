"""Schemas of the input tables, with batch and streaming readers.

Each table is stored as ``<name>.parquet`` in the data directory, either as a single file or a directory of files. Feed
tables may be partitioned by ``run_day``, the UTC date of ``run_at``, which is the layout that ingestion writes.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadtone.functions.times import MICROS_PER_DAY, is_in_timestamps
from threadtone.storage import files

RUN_DAY = "run_day"

_RESPONSE_FIELDS = (
    "response_id BIGINT, run_at TIMESTAMP, fetched_at TIMESTAMP, error_reason STRING"
)
_SEARCH_FIELDS = f"{_RESPONSE_FIELDS}, run_kind STRING, plan_id BIGINT"
_RECORD_FIELDS = "seq BIGINT, run_at TIMESTAMP, platform_id INT, post_id STRING"

# The subset of Reddit and YouTube API response fields that the pipeline uses.
_SUBMISSION_TYPE = "STRUCT<id STRING, title STRING, url STRING, created_utc DOUBLE, score BIGINT, selftext STRING>"
_VIDEO_TYPE = "STRUCT<id STRUCT<videoId STRING>, snippet STRUCT<title STRING, description STRING, publishedAt STRING>>"
_SNIPPET_FIELD = "snippet STRUCT<textOriginal STRING, authorDisplayName STRING, publishedAt STRING, likeCount BIGINT>"
_THREAD_TYPE = f"STRUCT<id STRING, snippet STRUCT<totalReplyCount BIGINT, topLevelComment STRUCT<{_SNIPPET_FIELD}>>>"
_REPLY_TYPE = f"STRUCT<id STRING, {_SNIPPET_FIELD}>"

FEED_SCHEMAS = {
    "reddit_search": f"{_SEARCH_FIELDS}, subreddit STRING, keyword STRING, items ARRAY<{_SUBMISSION_TYPE}>",
    "reddit_trees": f"{_RESPONSE_FIELDS}, post_id STRING, comments_json STRING",
    "youtube_search": f"{_SEARCH_FIELDS}, search_query STRING, page_no INT, next_page_token STRING, items ARRAY<{_VIDEO_TYPE}>",
    "youtube_threads": f"{_RESPONSE_FIELDS}, video_id STRING, items ARRAY<{_THREAD_TYPE}>",
    "youtube_replies": f"{_RESPONSE_FIELDS}, thread_id STRING, items ARRAY<{_REPLY_TYPE}>",
}

SCHEMAS = {
    **FEED_SCHEMAS,
    "landing_lines": "line_id BIGINT, feed STRING, line_text STRING",
    "post_records": f"{_RECORD_FIELDS}, title STRING, body STRING, url STRING, created_at TIMESTAMP, score BIGINT",
    "comment_records": f"{_RECORD_FIELDS}, comment_id STRING, author STRING, body STRING, score BIGINT, depth INT, "
    "parent_id STRING, created_at TIMESTAMP",
    "comment_labels": "seq BIGINT, labelled_at TIMESTAMP, lang STRING, model_label STRING, model_score DOUBLE",
    "search_terms": "term_id BIGINT, plan_id BIGINT, kind STRING, list_pos INT, term STRING, topic STRING",
    "sentiment_lexicon": "word STRING, polarity INT, lang STRING",
    "subject_words": "word STRING, kind STRING, subject STRING",
    "sentiment_model": "file_name STRING, content BINARY",
}

# By default, a file stream skips files modified more than a week before the newest file.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d"}
_MAX_BATCH_BYTES = 256 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, runs: Collection[int] | None = None
) -> DataFrame:
    """Read a table with its declared schema, optionally filtered to ``runs`` (timestamps in epoch microseconds).

    If the table is partitioned by day, partition pruning limits the scan to those runs' days, however far apart.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    if runs is not None:
        df = df.where(is_in_timestamps("run_at", runs))
    if runs and RUN_DAY in df.columns:
        days = ", ".join(
            f"date_from_unix_date({day})"
            for day in sorted({run // MICROS_PER_DAY for run in runs})
        )
        df = df.where(F.expr(f"{RUN_DAY} IN ({days})"))
    return df.selectExpr(*schema.names)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest file first. By default, each micro-batch reads up to 256 GiB."""
    path = table_path(data_dir, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    if files.is_file(spark, path):
        # A file stream requires a directory or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}.parquet}}"
    options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _MAX_BATCH_BYTES}
    )
    reader = spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS, **options)
    return reader.parquet(path).selectExpr(*schema.names)
