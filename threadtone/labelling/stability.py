"""Label stability: how consistently external models label the same text across runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtone.functions.labels import has_sentiment
from threadtone.operators.records import (
    COMMENT_KEY,
    latest_comments_per_run,
    with_labels,
)


def relabelling_changes(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Count, per platform, how often comments with unchanged text were relabelled and how often their labels changed.

    A re-collected comment provides a repeated measurement of label noise, which limits how well any model can agree
    with these labels. Only snapshots with a known sentiment are included; each is compared with the previous one.
    """
    run_window = Window.partitionBy(*COMMENT_KEY).orderBy("run_at")
    snapshots = with_labels(latest_comments_per_run(records), labels, "inner").where(
        has_sentiment()
    )
    previous = F.lag(
        F.struct("body", "language", "sentiment_label", "sentiment_score")
    ).over(run_window)
    return (
        snapshots.withColumn("before", previous)
        .where(F.col("body") == F.col("before.body"))
        .groupBy("platform_id")
        .agg(
            F.count("*").alias("relabelled"),
            F.count_if(F.col("language") != F.col("before.language")).alias(
                "language_changes"
            ),
            F.count_if(
                F.col("sentiment_label") != F.col("before.sentiment_label")
            ).alias("sentiment_changes"),
            F.avg(
                F.abs(F.col("sentiment_score") - F.col("before.sentiment_score"))
            ).alias("mean_confidence_change"),
        )
    )
