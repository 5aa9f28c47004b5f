"""A lightweight sentiment classifier distilled from the labels of a more expensive model.

Naive Bayes over unigrams and bigrams trains in a single counting pass and produces the same model regardless of
partitioning. Bigrams capture negations such as "not good".
"""

import json
import re
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.functions.labels import NEUTRAL, SENTIMENTS, has_sentiment
from threadtone.functions.text import CONTEXT_PREFIX, adjacent_pairs, words
from threadtone.labelling.sentiment import Scorer
from threadtone.operators.arrays import explode_computed
from threadtone.storage import files
from threadtone.storage.scratch import materialize

_NUM_FEATURES = 1 << 17
_SMOOTHING = 0.3


def _with_tokens(df: DataFrame) -> DataFrame:
    """Add ``_tokens``: unigrams, bigrams and the parent's words, hashed to make pairing and counting cheaper.

    A short reply such as "same here" depends more on its parent's sentiment than a long one does. Parent words are
    therefore crossed with the reply's log-scale length bucket, so training learns a separate weight per bucket.
    """
    unigrams = F.col("_own")
    context_words = F.array_distinct(
        words(F.get(F.split("model_input", re.escape(CONTEXT_PREFIX), 2), 1))
    )
    context_tokens = F.transform(
        context_words,
        lambda word: F.hash(F.length(F.conv(F.size(unigrams), 10, 4)), word),
    )
    body_words = words(F.substring_index("model_input", CONTEXT_PREFIX, 1))
    return (
        df.withColumn("_own", F.transform(body_words, lambda word: F.hash(word)))
        .withColumn(
            "_tokens",
            F.concat(unigrams, adjacent_pairs(unigrams, F.hash), context_tokens),
        )
        .drop("_own")
    )


def _with_features(df: DataFrame) -> DataFrame:
    return (
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=_NUM_FEATURES)
        .transform(df)
        .drop("_tokens")
    )


@dataclass(frozen=True)
class SentimentClassifier:
    """A naive Bayes scorer. ``labels`` lists the classes seen in training; with fewer than two, ``model`` is None."""

    labels: list[str]
    model: NaiveBayesModel | None = None

    @classmethod
    def train(cls, examples: DataFrame) -> "SentimentClassifier":
        """Train on the ``model_input`` of rows with a known ``sentiment_label``.

        Token counts are pre-aggregated because MLlib merges one dense vector per label from every input partition
        in a single task, and the counts have far fewer partitions than the examples.
        """
        tokens = explode_computed(
            _with_tokens(examples.where(has_sentiment())), "_tokens", "token"
        )
        counts = materialize(tokens.groupBy("token", "sentiment_label").count())
        labels = sorted(
            row.sentiment_label
            for row in counts.select("sentiment_label").distinct().collect()
        )
        if len(labels) < 2:
            return cls(labels)
        estimator = NaiveBayes(
            featuresCol="_features",
            weightCol="count",
            predictionCol="",
            probabilityCol="",
            rawPredictionCol="_evidence",
            smoothing=_SMOOTHING,
        )
        label_index = F.array_position(F.lit(labels), F.col("sentiment_label")) - 1
        training_df = counts.select(
            F.array("token").alias("_tokens"), label_index.alias("label"), "count"
        )
        return cls(labels, estimator.fit(_with_features(training_df)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentClassifier":
        """Load a classifier written by :meth:`save`."""
        labels = json.loads(files.read_text(spark, f"{path}/labels.json"))
        return cls(
            labels, NaiveBayesModel.load(f"{path}/model") if len(labels) > 1 else None
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory."""
        if self.model:
            self.model.save(f"{path}/model")
        files.write_text(spark, f"{path}/labels.json", json.dumps(self.labels))

    def __call__(self, df: DataFrame) -> DataFrame:
        """Predict the ``sentiment_label`` of each ``model_input``, with its probability as ``sentiment_score``."""
        if self.model is None:
            label, probability = (
                (self.labels[0], 1.0) if self.labels else (NEUTRAL, 1 / len(SENTIMENTS))
            )
            return df.withColumns(
                {"sentiment_label": F.lit(label), "sentiment_score": F.lit(probability)}
            )
        features_df = _with_features(
            _with_tokens(df).withColumn("_length", F.size("_tokens"))
        )
        max_logit = F.array_max("_evidence")
        label = F.element_at(
            F.lit(self.labels), F.array_position("_evidence", max_logit).cast("int")
        )
        # Tokens are not independent, so plain naive Bayes is overconfident. Temperature scaling by the square root
        # of the token count calibrates the probabilities to roughly match the observed accuracy.
        temperature = F.sqrt(F.greatest("_length", F.lit(1)))
        normalizer = F.aggregate(
            "_evidence",
            F.lit(0.0),
            lambda acc, x: acc + F.exp((x - max_logit) / temperature),
        )
        return (
            self.model.transform(features_df)
            .withColumn("_evidence", vector_to_array(F.col("_evidence")))
            .withColumns({"sentiment_label": label, "sentiment_score": 1 / normalizer})
            .drop("_length", "_features", "_evidence")
        )


def evaluate(examples: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute a scorer's precision, recall and F1 per language and label, on examples with a known label."""
    scored = scorer(
        examples.where(has_sentiment()).withColumnRenamed("sentiment_label", "truth")
    )
    confusion_matrix = scored.groupBy(
        "language", "truth", F.col("sentiment_label").alias("guess")
    ).count()
    is_actual, is_predicted = (
        F.col(name) == F.col("sentiment_label") for name in ("truth", "guess")
    )
    conditions = {
        "support": is_actual,
        "predicted": is_predicted,
        "correct": is_actual & is_predicted,
    }
    support, predicted, correct = (F.col(name) for name in conditions)
    return (
        confusion_matrix.withColumn(
            "sentiment_label", F.explode(F.lit(list(SENTIMENTS)))
        )
        .groupBy("language", "sentiment_label")
        .agg(
            *(
                F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
        .withColumn("precision", F.try_divide(correct, predicted))
        .withColumn("recall", F.try_divide(correct, support))
        .withColumn("f1", F.try_divide(2 * correct, predicted + support))
    )
