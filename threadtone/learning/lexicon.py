"""Learn word polarities from labelled comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.functions.labels import (
    NEGATIVE,
    POSITIVE,
    SENTIMENTS,
    has_sentiment,
    sentiment_counts,
)
from threadtone.functions.text import clean_words
from threadtone.storage.scratch import materialize

# Smoothing prior: the pseudo-count of average comments added to every word, which shrinks rare words towards 0.
_PRIOR_COMMENTS = 10


def learn_polarities(
    comments: DataFrame, lexicon: DataFrame, min_comments: int = 20
) -> DataFrame:
    """Return each frequent word's ``learned_polarity`` from -1 to 1, along with its lexicon polarity, if any.

    The polarity is P(positive | word) - P(negative | word), normalized as if all three sentiment classes had the
    same total word count.
    """
    counts = materialize(
        comments.where(has_sentiment())
        .select(
            "sentiment_label",
            F.explode(F.array_distinct(clean_words("body"))).alias("word"),
        )
        .groupBy("word")
        .agg(*sentiment_counts())
    )
    totals = counts.agg(
        *(
            F.greatest(F.sum(name), F.lit(1)).alias(name)
            for name in ("comments", *SENTIMENTS)
        )
    ).first()

    def smoothed_rate(sentiment: str) -> Column:
        return (
            F.col(sentiment) / totals[sentiment] + _PRIOR_COMMENTS / totals["comments"]
        )

    polarity = (smoothed_rate(POSITIVE) - smoothed_rate(NEGATIVE)) / sum(
        map(smoothed_rate, SENTIMENTS)
    )
    return (
        counts.where(F.col("comments") >= min_comments)
        .join(lexicon, "word", "left")
        .select(
            "word",
            "comments",
            F.col("polarity").alias("listed_polarity"),
            polarity.alias("learned_polarity"),
        )
    )
