"""Sentiment labels and the report metrics derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE, NEUTRAL, POSITIVE = SENTIMENTS = ("negative", "neutral", "positive")
UNKNOWN = "unknown"

# Maps the raw output labels of a three-class sentiment model to sentiment names.
MODEL_LABELS = {"LABEL_0": NEGATIVE, "LABEL_1": NEUTRAL, "LABEL_2": POSITIVE}


def sentiment_name(model_label: Column | str) -> Column:
    """Map a raw model label to its sentiment name, or to 'unknown' if it is null or unrecognized."""
    label_map = F.map_from_arrays(
        F.lit(list(MODEL_LABELS)), F.lit(list(MODEL_LABELS.values()))
    )
    return F.coalesce(F.try_element_at(label_map, model_label), F.lit(UNKNOWN))


def sentiment_from_sign(score: Column) -> Column:
    """Return 'negative', 'neutral' or 'positive' for a score below, equal to or above zero."""
    return F.when(score < 0, NEGATIVE).when(score > 0, POSITIVE).otherwise(NEUTRAL)


def has_sentiment() -> Column:
    """Return whether ``sentiment_label`` is known."""
    return F.col("sentiment_label") != UNKNOWN


def polarity() -> Column:
    """Map ``sentiment_label`` to -1, 0 or 1, or to null if it is unknown."""
    label = F.col("sentiment_label")
    return (
        F.when(label == NEGATIVE, -1)
        .when(label == NEUTRAL, 0)
        .when(label == POSITIVE, 1)
    )


def sentiment_counts() -> list[Column]:
    """Return the count aggregates ``comments`` (including unknown labels), ``negative``, ``neutral`` and ``positive``."""
    label_counts = [
        F.count_if(F.col("sentiment_label") == name).alias(name) for name in SENTIMENTS
    ]
    return [F.count("*").alias("comments"), *label_counts]


def net_sentiment() -> Column:
    """Compute (positive - negative) / known labels from :func:`sentiment_counts`; null if no labels are known."""
    negative, neutral, positive = (F.col(name) for name in SENTIMENTS)
    return F.try_divide(positive - negative, negative + neutral + positive)
