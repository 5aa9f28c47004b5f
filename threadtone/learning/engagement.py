"""Predict which comments will get many votes or likes, using features available at posting time."""

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.functions.text import or_empty
from threadtone.functions.times import MICROS_PER_SECOND, micros_between
from threadtone.operators.joins import lookup_join
from threadtone.operators.records import ACCOUNT_KEY, POST_KEY
from threadtone.storage import files
from threadtone.storage.scratch import materialize

POPULAR_SCORE_THRESHOLD = 10

_NUM_FEATURES = 1 << 11


def is_popular() -> Column:
    """Return whether a comment's score reaches the popularity threshold, or null if it has no score."""
    return F.col("score") >= POPULAR_SCORE_THRESHOLD


def _log2_bucket(value: Column) -> Column:
    return F.floor(F.log2(F.greatest(value, F.lit(0)) + 1))


def _with_features(
    comments: DataFrame, posts: DataFrame, author_stats: DataFrame, label: Column
) -> DataFrame:
    """Add ``features``. A training row's ``label`` is subtracted from its author's stats to avoid target leakage."""
    post_times = posts.select(*POST_KEY, F.col("created_at").alias("posted_at"))
    with_post = lookup_join(comments, post_times, POST_KEY, salt_by="comment_id")
    enriched = lookup_join(with_post, author_stats, ACCOUNT_KEY, salt_by="comment_id")
    post_age = micros_between("posted_at", "created_at") / MICROS_PER_SECOND
    categorical_features = {
        "_place": F.concat_ws("/", "platform_id", F.least("depth", F.lit(8))),
        "_post_age": F.when(post_age.isNull(), -1).otherwise(_log2_bucket(post_age)),
        "_length": _log2_bucket(F.col("text_length")),
    }
    log_hits, log_misses = (
        F.log1p(F.coalesce(name, F.lit(0)) - F.coalesce(outcome.cast("int"), F.lit(0)))
        for name, outcome in (("hits", label), ("misses", ~label))
    )
    inputs = {
        name: value.cast("string") for name, value in categorical_features.items()
    }
    inputs.update(
        {
            "_author_odds": log_hits - log_misses,
            "_author_activity": F.least(log_hits + log_misses, F.lit(4.0)),
        }
    )
    hasher = FeatureHasher(
        inputCols=list(inputs), outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hasher.transform(enriched.withColumns(inputs)).select(
        *comments.columns, "features"
    )


def _replace_body_with_length(comments: DataFrame) -> DataFrame:
    return comments.withColumn("text_length", F.length(or_empty("body"))).drop("body")


@dataclass(frozen=True)
class EngagementModel:
    """Logistic regression on a comment's thread depth, timing, length and its author's engagement history.

    If the training data has only one class, ``regression`` is None and every prediction is the ``base_rate``.
    """

    track_records: DataFrame
    base_rate: float
    regression: LogisticRegressionModel | None

    @classmethod
    def train(cls, comments: DataFrame, posts: DataFrame) -> "EngagementModel":
        """Train on comments with a non-null score. Only the creation time of each post is used."""
        examples = materialize(
            _replace_body_with_length(comments.where(F.isnotnull("score")))
        )
        class_counts = [
            F.count_if(is_popular()).alias("hits"),
            F.count_if(~is_popular()).alias("misses"),
        ]
        author_stats = materialize(
            examples.where(F.isnotnull("author"))
            .groupBy(*ACCOUNT_KEY)
            .agg(*class_counts)
        )
        hits, misses = examples.agg(*class_counts).first()
        regression = None
        if hits and misses:
            features_df = _with_features(examples, posts, author_stats, is_popular())
            training_df = materialize(
                features_df.select("features", is_popular().cast("int").alias("label"))
            )
            regression = LogisticRegression(maxIter=20, regParam=0.005, tol=1e-4).fit(
                training_df
            )
        return cls(author_stats, (hits + 1) / (hits + misses + 2), regression)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EngagementModel":
        """Load a model written by :meth:`save`."""
        base_rate = json.loads(files.read_text(spark, f"{path}/base_rate.json"))
        has_regression = files.exists(spark, f"{path}/regression")
        regression = (
            LogisticRegressionModel.load(f"{path}/regression")
            if has_regression
            else None
        )
        return cls(spark.read.parquet(f"{path}/track_records"), base_rate, regression)

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.track_records.write.parquet(f"{path}/track_records")
        if self.regression:
            self.regression.save(f"{path}/regression")
        files.write_text(
            self.track_records.sparkSession,
            f"{path}/base_rate.json",
            json.dumps(self.base_rate),
        )

    def predict(self, comments: DataFrame, posts: DataFrame) -> DataFrame:
        """Add each comment's ``probability`` of becoming popular, and replace ``body`` with ``text_length``."""
        comments = _replace_body_with_length(comments)
        if self.regression is None:
            return comments.withColumn("probability", F.lit(self.base_rate))
        features_df = _with_features(
            comments, posts, self.track_records, F.lit(None).cast("boolean")
        )
        probability = vector_to_array(F.col("probability"))[1].alias("probability")
        return self.regression.transform(features_df).select(
            *comments.columns, probability
        )
