"""Gap-based sessionization of each post's comments."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtone.functions.times import to_micros, micros_between, floor_div
from threadtone.operators.records import COMMENT_KEY, POST_KEY
from threadtone.storage.merge_table import MergeTable
from threadtone.streaming.job import StreamJob

_COLUMNS = "platform_id INT, post_id STRING, first_at TIMESTAMP, last_at TIMESTAMP, comments BIGINT, replies BIGINT"


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    """Merge the spans of each post that share a ``group_key``."""
    merged = spans.groupBy(*POST_KEY, group_key.alias("group")).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("comments").alias("comments"),
        F.sum("replies").alias("replies"),
    )
    return merged.drop("group")


def build_spans(comments: DataFrame, gap: timedelta) -> DataFrame:
    """Build one span per post and non-empty time bucket of length ``gap``, whose comments always share a session.

    Comments are pre-aggregated before the shuffle, so a post's span count depends on its active time, not its comment count.
    """
    comment_spans = comments.select(
        *POST_KEY,
        F.col("created_at").alias("first_at"),
        F.col("created_at").alias("last_at"),
        F.lit(1).alias("comments"),
        (F.col("depth") >= 1).cast("int").alias("replies"),
    )
    return _merge_spans(
        comment_spans, floor_div(F.unix_micros("first_at"), to_micros(gap))
    )


def sessionize_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each post's spans that are at most ``gap`` apart into sessions, which are themselves valid spans."""
    post_window = Window.partitionBy(*POST_KEY).orderBy("first_at")
    previous_end = F.max("last_at").over(
        post_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "after_silence", micros_between(previous_end, "first_at") > to_micros(gap)
    )
    return _merge_spans(
        flagged.withColumn("session_no", F.count_if("after_silence").over(post_window)),
        F.col("session_no"),
    )


@dataclass(frozen=True)
class DiscussionSessions(StreamJob):
    """Maintains each post's sessions. A late comment can extend a session or merge two, regardless of their age.

    ``session_window`` only emits sessions closed by a watermark, so sessions are stored in a table instead. Spans can
    be merged in any order, so each micro-batch only merges its own spans into that table and never reads earlier ones.
    """

    gap: timedelta = timedelta(minutes=30)

    def run(self, records: DataFrame) -> None:
        """Consume a stream of comment records and update the sessions of posts with new comments."""

        def merge_batch(comments: DataFrame, batch_name: str) -> None:
            self._sessions().merge(batch_name, build_spans(comments, self.gap))

        self.for_first_arrivals(
            records.select(*COMMENT_KEY, "seq", "post_id", "created_at", "depth"),
            COMMENT_KEY,
            merge_batch,
        )

    def read(self) -> DataFrame:
        """Return one row per session."""
        return self._sessions().read()

    def _sessions(self) -> MergeTable:
        return self.merged(
            "spans",
            _COLUMNS,
            POST_KEY,
            lambda spans, _: sessionize_spans(spans, self.gap),
        )
