"""Streaming jobs that score incoming comments without parent context and maintain sentiment counts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.functions.labels import SENTIMENTS, sentiment_counts
from threadtone.functions.text import clean_text, words
from threadtone.labelling.sentiment import Scorer
from threadtone.labelling.subjects import Subjects
from threadtone.operators.arrays import explode_computed
from threadtone.operators.records import COMMENT_KEY, POST_KEY, current_comments
from threadtone.storage.append_tables import Table
from threadtone.storage.merge_table import MergeTable, add_by_key, replace_by_key
from threadtone.streaming.batches import with_materialized_batch
from threadtone.streaming.job import StreamJob
from threadtone.streaming.keyed_state import KeyedState

_COUNT_COLUMNS_DDL = "comments BIGINT, negative BIGINT, neutral BIGINT, positive BIGINT"
_CONTRIBUTIONS = Table(
    "contributions",
    "comment_id STRING, platform_id INT, "
    "value STRUCT<run_at TIMESTAMP, seq BIGINT, post_id STRING, sentiment_label STRING, score BIGINT>",
    "comment_id",
)


def _score_without_context(comments: DataFrame, scorer: Scorer) -> DataFrame:
    return scorer(comments.withColumn("model_input", clean_text("body")))


class HourlySentiment(StreamJob):
    """Counts sentiments per platform and event-time hour. Late comments count towards the hour they were created."""

    def run(self, records: DataFrame, scorer: Scorer) -> None:
        """Update the hourly counts with the new comments in a stream of comment records."""

        def update_counts(comments: DataFrame, batch_name: str) -> None:
            by_hour = _score_without_context(comments, scorer).groupBy(
                "platform_id", F.window("created_at", "1 hour")
            )
            counts = by_hour.agg(*sentiment_counts()).withColumn(
                "hour_start", F.col("window.start")
            )
            self._counts().merge(batch_name, counts)

        self.for_first_arrivals(
            records.select(*COMMENT_KEY, "seq", "created_at", "body"),
            COMMENT_KEY,
            update_counts,
        )

    def read(self) -> DataFrame:
        """Return the counts for each platform and hour with at least one comment."""
        return self._counts().read()

    def _counts(self) -> MergeTable:
        schema_ddl = f"platform_id INT, hour_start TIMESTAMP, {_COUNT_COLUMNS_DDL}"
        return self.merged(
            "hourly_counts", schema_ddl, ["hour_start", "platform_id"], add_by_key
        )


@dataclass(frozen=True)
class NegativeAlerts(StreamJob):
    """Alerts on each product and sliding window with at least ``min_comments`` comments and a negative majority.

    Late-arriving comments can raise or clear an alert for any past window.
    """

    window: str = "6 hours"
    slide: str = "1 hour"
    min_comments: int = 10

    _KEY = ("window_start", "window_end", "product")
    _COLUMNS = "product STRING, window_start TIMESTAMP, window_end TIMESTAMP, comments BIGINT, negative BIGINT"

    def run(self, records: DataFrame, scorer: Scorer, products: Subjects) -> None:
        """Update the counts and alerts for windows affected by new comments in a stream of comment records."""
        totals = self.merged("window_counts", self._COLUMNS, self._KEY, add_by_key)
        alerts = self._alerts()

        def update_alerts(comments: DataFrame, batch_name: str) -> None:
            tagged = products.tag(
                _score_without_context(comments, scorer),
                words("model_input"),
                "products",
            )
            counts = (
                explode_computed(tagged, "products", "product")
                .groupBy("product", F.window("created_at", self.window, self.slide))
                .agg(*sentiment_counts())
                .withColumns(
                    {
                        "window_start": F.col("window.start"),
                        "window_end": F.col("window.end"),
                    }
                )
            )
            totals.merge(batch_name, counts)
            active_alerts = alerts.read().select(
                *self._KEY, F.lit(True).alias("was_standing")
            )
            changed = totals.read(among=totals.keys_changed_by(batch_name)).join(
                active_alerts, list(self._KEY), "left"
            )
            alerts.merge(
                batch_name, changed.where(self._is_alarming() | F.col("was_standing"))
            )

        self.for_first_arrivals(
            records.select(*COMMENT_KEY, "seq", "created_at", "body"),
            COMMENT_KEY,
            update_alerts,
        )

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self._alerts().read()

    def _is_alarming(self) -> Column:
        return (F.col("comments") >= self.min_comments) & (
            2 * F.col("negative") > F.col("comments")
        )

    def _alerts(self) -> MergeTable:
        def merge_active_alerts(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
            return replace_by_key(windows, keys).where(self._is_alarming())

        return self.merged("alerts", self._COLUMNS, self._KEY, merge_active_alerts)


class PostTotals(StreamJob):
    """Maintains sentiment and score totals per post, correcting them when a comment is collected again.

    Each comment's contribution is kept in keyed state. A newer record retracts that contribution and adds its own.
    The output table sums these deltas per post, so a batch does not need to read earlier totals. Totals are also
    tracked per run, because a post's latest run can drop out when a comment moves to another post.
    """

    _MEASURES = ("comments", *SENTIMENTS, "total_score")
    _CONTRIBUTION = ("run_at", "seq", "post_id", "sentiment_label", "score")

    def run(self, records: DataFrame, scorer: Scorer) -> None:
        """Update the totals for posts affected by a stream of comment records."""

        def update_totals(
            batch: DataFrame, prior_state: DataFrame, batch_name: str
        ) -> None:
            scored = _score_without_context(current_comments(batch), scorer)
            incoming = scored.select(
                *COMMENT_KEY, F.struct(*self._CONTRIBUTION).alias("contribution")
            )
            with_materialized_batch(
                partial(self._book, prior_state.withColumnRenamed("value", "replaced"))
            )(incoming, batch_name)

        projected = records.drop("author", "depth", "parent_id", "created_at")
        self._contributions().run(
            projected, projected.select(*COMMENT_KEY), update_totals
        )

    def read(self) -> DataFrame:
        """Return the totals for each post with at least one comment."""
        return self._posts().read().drop("runs")

    def _contributions(self) -> KeyedState:
        return KeyedState(self, _CONTRIBUTIONS, COMMENT_KEY)

    def _book(
        self, prior_state: DataFrame, incoming: DataFrame, batch_name: str
    ) -> None:
        # Structs compare field by field, so contributions are ordered by run_at, then seq.
        is_newer = F.isnull("replaced") | (F.col("contribution") > F.col("replaced"))
        updates = incoming.join(prior_state, list(COMMENT_KEY), "left").where(is_newer)
        self._posts().merge(batch_name, self._per_post(self._corrections(updates)))
        self._contributions().remember(
            updates.withColumnRenamed("contribution", "value"), batch_name
        )

    @staticmethod
    def _corrections(updates: DataFrame) -> DataFrame:
        """Compute the net delta per post and run by adding new contributions and retracting replaced ones."""
        entries = updates.selectExpr(
            "platform_id",
            "explode(map(1, contribution, -1, replaced)) AS (sign, entry)",
        )
        deltas = entries.where(F.isnotnull("entry")).select(
            "platform_id", "sign", "entry.*"
        )
        sign = F.col("sign")
        return deltas.groupBy(*POST_KEY, "run_at").agg(
            F.sum(sign).alias("comments"),
            *(
                F.sum(
                    F.when(F.col("sentiment_label") == name, sign).otherwise(0)
                ).alias(name)
                for name in SENTIMENTS
            ),
            F.sum(sign * F.coalesce("score", F.lit(0))).alias("total_score"),
        )

    def _per_post(self, run_totals: DataFrame) -> DataFrame:
        return run_totals.groupBy(*POST_KEY).agg(
            *(F.sum(name).alias(name) for name in self._MEASURES),
            F.max("run_at").alias("last_run_at"),
            F.collect_list(F.struct("run_at", *self._MEASURES)).alias("runs"),
        )

    def _posts(self) -> MergeTable:
        def merge_deltas(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
            run_totals = add_by_key(
                posts.select(*keys, F.inline("runs")), [*keys, "run_at"]
            )
            return self._per_post(run_totals.where(F.col("comments") > 0))

        totals_ddl = f"{_COUNT_COLUMNS_DDL}, total_score BIGINT"
        runs_ddl = (
            f"last_run_at TIMESTAMP, runs ARRAY<STRUCT<run_at TIMESTAMP, {totals_ddl}>>"
        )
        schema_ddl = f"platform_id INT, post_id STRING, {totals_ddl}, {runs_ddl}"
        return self.merged("post_tallies", schema_ddl, POST_KEY, merge_deltas)
