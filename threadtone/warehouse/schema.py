"""Warehouse table definitions.

``version`` is the timestamp of the run that collected a row. ``seq`` gives the arrival order when a run collected
the same item more than once. Scores are signed, since Reddit comments can be voted below zero.
"""

from threadtone.sources.tables import SCHEMAS
from threadtone.storage.append_tables import Table

PLATFORM_DIM = Table(
    "platform_dim", "platform_id INT, platform_name STRING", "platform_id"
)
TIME_DIM = Table(
    "time_dim", "time_id BIGINT, day_of_week STRING, time TIMESTAMP", "time_id"
)
USER_DIM = Table(
    "user_dim",
    "user_id BIGINT, username STRING, platform_id INT, version TIMESTAMP",
    "user_id",
)
POST_DIM = Table(
    "post_dim",
    "post_id STRING, platform_id INT, title STRING, description STRING, url STRING, engagement_score BIGINT, "
    "time_id BIGINT, version TIMESTAMP, seq BIGINT",
    "post_id",
    rewrite_columns="superseded_rows BIGINT",
)
# ``post_dim`` including ``superseded_rows``, which only compacted rows have.
COMPACTED_POSTS = POST_DIM.as_rewritten
COMMENT_DIM = Table(
    "comment_dim",
    "comment_id STRING, post_id STRING, user_id BIGINT, username STRING, platform_id INT, parent_comment_id STRING, "
    "comment_text STRING, language STRING, engagement_score BIGINT, comment_depth INT, time_id BIGINT, "
    "version TIMESTAMP, seq BIGINT",
    "comment_id",
)
SENTIMENT_FACT = Table(
    "sentiment_fact",
    "sentiment_id STRING, comment_id STRING, platform_id INT, time_id BIGINT, sentiment_score FLOAT, "
    "sentiment_label STRING, version TIMESTAMP",
    "sentiment_id",
    partition_by=("platform_id",),
)
STAR_SCHEMA = (PLATFORM_DIM, TIME_DIM, USER_DIM, POST_DIM, COMMENT_DIM, SENTIMENT_FACT)

REJECTS = Table(
    "rejects",
    "feed STRING, response_id BIGINT, item_pos INT, run_at TIMESTAMP, request_key STRING, reason STRING, "
    "error_reason STRING",
    "response_id",
)
# Each run's distinct response count at the time a job last loaded it.
LOADED_RUNS = Table(
    "loaded_runs",
    "platform_id INT, run_kind STRING, run BIGINT, responses BIGINT",
    "run",
)
# Keys of purged content. Each row identifies either a post or a comment.
TOMBSTONES = Table(
    "tombstones", "platform_id INT, post_id STRING, comment_id STRING", "comment_id"
)
# All time ids ever pruned from ``time_dim``. A published database may still contain them.
PRUNED_TIME_IDS = Table("pruned_seconds", "time_id BIGINT", "time_id")
PENDING_COMMENTS = Table("pending_comments", SCHEMAS["comment_records"], "seq")
QUARANTINED_RECORDS = Table(
    "quarantined_records",
    "target_table STRING, seq BIGINT, record_json STRING, "
    "violations ARRAY<STRUCT<column_name STRING, violation STRING, bad_value BIGINT>>",
    "seq",
)
COMMENT_HISTORY = Table(
    "comment_history",
    "platform_id INT, comment_id STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, change STRING, body STRING, "
    "score BIGINT",
    "comment_id",
)
