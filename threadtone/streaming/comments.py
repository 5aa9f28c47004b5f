"""Streaming jobs that output one row per comment or record."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.labels import sentiment_name
from threadtone.functions.text import clean_text
from threadtone.functions.times import to_micros, micros_between
from threadtone.operators.joins import lookup_join, as_of_join
from threadtone.operators.ranking import first_per_group
from threadtone.operators.records import COMMENT_KEY, PARENT_KEY
from threadtone.storage.append_tables import Table
from threadtone.storage.merge_table import MergeTable
from threadtone.streaming.batches import (
    count_arrivals_by_key,
    with_materialized_batch,
    get_first_arrivals,
)
from threadtone.streaming.job import StreamJob
from threadtone.streaming.keyed_state import KeyedState

_NEW_COMMENTS = Table(
    "new_comments",
    "platform_id INT, comment_id STRING, seq BIGINT, run_at TIMESTAMP, post_id STRING, author STRING, body STRING, "
    "created_at TIMESTAMP",
    "seq",
)
_REPLIES = Table(
    "replies",
    "seq BIGINT, platform_id INT, comment_id STRING, parent_seq BIGINT, parent_text STRING, other_run BOOLEAN",
    "seq",
)
_COMMENT_SNAPSHOTS = Table(
    "sightings",
    "comment_id STRING, platform_id INT, value STRUCT<seq BIGINT, run_at TIMESTAMP, body STRING>",
    "comment_id",
)


class CommentDeduplicator(StreamJob):
    """Emits each comment once, on first arrival, dropping duplicates from later collection runs or redelivery."""

    def run(self, records: DataFrame) -> None:
        """Deduplicate a stream of comment records and append the first record of each comment."""

        def append_batch(comments: DataFrame, batch_name: str) -> None:
            self.appended.append(_NEW_COMMENTS, comments, batch_name)

        self.for_first_arrivals(
            _NEW_COMMENTS.conform(records), COMMENT_KEY, append_batch
        )

    def read(self) -> DataFrame:
        """Return the first record of every comment processed so far."""
        return self.appended.read(_NEW_COMMENTS)


class ParentContextEnricher(StreamJob):
    """Enriches each reply with its parent's text as of the reply's arrival, regardless of the parent's age.

    The latest snapshot of each comment is kept in keyed state. A batch does one lookup per distinct parent, so its
    cost does not grow with history. To avoid skew, replies to the same parent are never shuffled to a single task.
    """

    def run(self, records: DataFrame) -> None:
        """Append the enriched replies from a stream of comment records and store each comment's latest snapshot."""
        projected = records.select(
            *COMMENT_KEY, "seq", "run_at", "body", "depth", "parent_id"
        )
        parent_keys = (
            projected.where(F.col("depth") >= 1).select(*PARENT_KEY).toDF(*COMMENT_KEY)
        )
        self._last_sightings().run(
            count_arrivals_by_key(projected, ["seq"]), parent_keys, self._add_batch
        )

    def read(self) -> DataFrame:
        """Return all replies processed so far. Parent columns are null if the parent had not arrived yet."""
        return self.appended.read(_REPLIES)

    def _last_sightings(self) -> KeyedState:
        return KeyedState(self, _COMMENT_SNAPSHOTS, COMMENT_KEY)

    def _add_batch(
        self, batch: DataFrame, prior_state: DataFrame, batch_name: str
    ) -> None:
        enrich_replies = partial(
            self._answer, prior_state.select(*COMMENT_KEY, "value.*")
        )
        with_materialized_batch(enrich_replies)(
            get_first_arrivals(batch, ["seq"]), batch_name
        )

    def _answer(
        self, prior_snapshots: DataFrame, records: DataFrame, batch_name: str
    ) -> None:
        snapshots = records.drop("depth", "parent_id")
        replies = records.where(F.col("depth") >= 1).select(
            "seq", "comment_id", "run_at", *PARENT_KEY
        )
        parent_keys = replies.select(
            F.col("parent_id").alias("comment_id"), "platform_id"
        ).distinct()
        batch_parents = lookup_join(
            snapshots, parent_keys, COMMENT_KEY, "left_semi", salt_by="seq"
        )
        parents = prior_snapshots.unionByName(batch_parents).withColumnRenamed(
            "comment_id", "parent_id"
        )
        context_columns = {
            "parent_seq": F.col("match.seq"),
            "parent_text": F.when(F.isnotnull("match"), clean_text("match.body")),
            "other_run": F.col("match.run_at") != F.col("run_at"),
        }
        enriched = as_of_join(replies, parents, PARENT_KEY, "seq").withColumns(
            context_columns
        )
        self.appended.append(_REPLIES, enriched, batch_name)
        latest = first_per_group(snapshots, COMMENT_KEY, F.desc("seq")).withColumn(
            "value", F.struct("seq", "run_at", "body")
        )
        self._last_sightings().remember(latest, batch_name)


@dataclass(frozen=True)
class LabelJoin(StreamJob):
    """Joins comment records to labels in either arrival order, flagging records not labelled within ``patience``.

    A stream-stream outer join requires a watermark, which would drop late runs and delay unmatched records.
    Instead, the two streams are unioned and aggregated by ``seq``, and the changed rows are upserted.
    """

    patience: timedelta = timedelta(hours=6)

    def run(self, records: DataFrame, labels: DataFrame) -> None:
        """Update the joined table from a stream of comment records and a stream of labels."""
        combined = records.select(
            "seq", "platform_id", "comment_id", "run_at"
        ).unionByName(
            labels.select("seq", "labelled_at", "model_label"), allowMissingColumns=True
        )
        joined = combined.groupBy("seq").agg(
            *(F.max(name).alias(name) for name in combined.columns if name != "seq")
        )
        on_time = F.abs(micros_between("run_at", "labelled_at")) <= to_micros(
            self.patience
        )
        labelled_records = joined.where(F.isnotnull("run_at")).withColumns(
            {
                "on_time": F.coalesce(on_time, F.lit(False)),
                "labelled_at": F.when(on_time, F.col("labelled_at")),
                "sentiment_label": F.when(on_time, sentiment_name("model_label")),
            }
        )
        upsert = with_materialized_batch(
            lambda updates, batch_name: self._joined().merge(batch_name, updates)
        )
        self.for_each_batch(labelled_records, upsert)

    def read(self) -> DataFrame:
        """Return all records processed so far. Label columns are null unless the record was labelled on time."""
        return self._joined().read()

    def _joined(self) -> MergeTable:
        schema_ddl = (
            "seq BIGINT, platform_id INT, comment_id STRING, on_time BOOLEAN, labelled_at TIMESTAMP, "
            "sentiment_label STRING"
        )
        return self.merged("labelled_records", schema_ddl, ["seq"])
