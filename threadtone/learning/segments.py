"""K-means clustering of accounts into audience segments, such as fans, critics and debaters."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.labels import NEGATIVE, POSITIVE, has_sentiment
from threadtone.storage.scratch import checkpoint, materialize

_FEATURE_COLUMNS = ("negative_share", "positive_share", "reply_share")
_POINTS_PER_TASK = 200_000


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*_FEATURE_COLUMNS)))


def _fit_best_kmeans(points: DataFrame, k: int, num_inits: int) -> KMeansModel:
    # The default solver fails when initialization finds fewer than k distinct points.
    estimators = (
        KMeans(k=k, seed=seed, weightCol="count", tol=1e-3, solver="row")
        for seed in range(num_inits)
    )
    return min(
        (kmeans.fit(points) for kmeans in estimators),
        key=lambda model: round(model.summary.trainingCost, 6),
    )


def segment_accounts(
    comments: DataFrame,
    num_segments: int = 5,
    min_comments: int = 3,
    num_inits: int = 3,
) -> DataFrame:
    """Return each regular account's ``segment`` and its shares of negative comments, positive comments and replies.

    Accounts with few comments often have identical shares, so the points are deduplicated and weighted by account
    count before clustering. The lowest-cost model from ``num_inits`` random initializations is used.
    """
    label = F.col("sentiment_label")
    indicators = dict(
        zip(
            _FEATURE_COLUMNS,
            (label == NEGATIVE, label == POSITIVE, F.col("depth") >= 1),
        )
    )
    accounts = materialize(
        comments.where(has_sentiment() & F.isnotnull("author"))
        .groupBy("platform_id", "author")
        .agg(
            F.count("*").alias("comments"),
            *(F.avg(col.cast("int")).alias(name) for name, col in indicators.items()),
        )
        .where(F.col("comments") >= min_comments)
        .drop("comments")
    )
    points = accounts.groupBy(*_FEATURE_COLUMNS).count()
    point_count = points.count()
    if point_count < 2 or num_segments < 2:
        return accounts.withColumn("segment", F.lit(0))
    # Random initialization depends on partitioning and row order, so repartition and sort to make it deterministic.
    sorted_df = points.repartition(
        point_count // _POINTS_PER_TASK + 1, *_FEATURE_COLUMNS
    ).sortWithinPartitions(*_FEATURE_COLUMNS)
    model = _fit_best_kmeans(
        checkpoint(_with_features(sorted_df)), num_segments, num_inits
    )
    return (
        model.transform(_with_features(accounts))
        .withColumnRenamed("prediction", "segment")
        .drop("features")
    )
