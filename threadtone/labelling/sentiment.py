"""Sentiment scorers and reports on the reliability of their labels.

A scorer takes a DataFrame with a ``model_input`` column and adds ``sentiment_label`` and ``sentiment_score``.
The score is the confidence in the label, not a polarity.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.labels import (
    NEUTRAL,
    SENTIMENTS,
    has_sentiment,
    sentiment_name,
    sentiment_from_sign,
)
from threadtone.functions.text import truncate_to_tokens, words
from threadtone.labelling.context import MAX_MODEL_TOKENS, build_model_inputs
from threadtone.operators.ranking import share_of_group
from threadtone.operators.records import with_labels
from threadtone.operators.word_list import WordList

MODEL_BATCH_SIZE = 32
_MODEL_CACHE_SIZE = 3

Scorer = Callable[[DataFrame], DataFrame]

# A loaded model that maps a batch of texts to their raw labels (such as 'LABEL_2') and confidence scores.
BatchModel = Callable[[list[str]], tuple[Sequence[str], Sequence[float]]]


class LexiconScorer:
    """Scores a text by summing the ``polarity`` of its words. Requires no model and runs entirely in the JVM."""

    def __init__(self, lexicon: DataFrame):
        self._polarities = WordList(lexicon.where(F.col("polarity") != 0), "polarity")

    def __call__(self, df: DataFrame) -> DataFrame:
        """Score ``model_input`` and also add the summed polarity as ``net``."""
        matched = self._polarities.match(df, words("model_input"), "net")
        net = F.col("net")
        confidence = F.when(net == 0, 0.5).otherwise(
            (1 + 2 * F.abs(net)) / (4 + 2 * F.abs(net))
        )
        summed = matched.withColumn(
            "net", F.aggregate(net, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
        )
        return summed.withColumns(
            {"sentiment_label": sentiment_from_sign(net), "sentiment_score": confidence}
        )


@dataclass(frozen=True)
class _ModelLoader:
    """A model loading function with a unique ``name`` that serves as a worker's cache key across tasks."""

    load: Callable[[], BatchModel] = field(compare=False)
    name: uuid.UUID = field(default_factory=uuid.uuid4)


@lru_cache(maxsize=_MODEL_CACHE_SIZE)
def _get_cached_model(source: _ModelLoader) -> BatchModel:
    return source.load()


def model_scorer(
    load_model: Callable[[], BatchModel], batch_size: int = MODEL_BATCH_SIZE
) -> Scorer:
    """Wrap a Python model as a scorer that also adds the raw ``model_label``. Each worker loads the model once."""
    loader = _ModelLoader(load_model)

    def predict_in_batches(texts: pa.Array) -> pa.Array:
        model = _get_cached_model(loader)
        labels = []
        confidences = np.empty(len(texts))
        for start in range(0, len(texts), batch_size):
            batch = texts.slice(start, batch_size).to_pylist()
            batch_labels, batch_confidences = model(batch)
            if not len(batch_labels) == len(batch_confidences) == len(batch):
                raise ValueError(
                    "a model must give one label and one confidence for each text"
                )
            labels.extend(batch_labels)
            confidences[start : start + batch_size] = batch_confidences
        fields = [
            pa.array(labels, pa.string()),
            pa.array(confidences, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(fields, ["label", "confidence"])

    def score(df: DataFrame) -> DataFrame:
        predict_udf = F.arrow_udf(predict_in_batches, "label STRING, confidence DOUBLE")
        output_cols = {
            "model_label": F.col("_raw.label"),
            "sentiment_label": sentiment_name("_raw.label"),
            "sentiment_score": F.col("_raw.confidence"),
        }
        # Each batch is padded to its longest text, so sort by length to minimize padding.
        sorted_df = df.sortWithinPartitions(F.octet_length("model_input"))
        return (
            sorted_df.withColumn("_raw", predict_udf("model_input"))
            .withColumns(output_cols)
            .drop("_raw")
        )

    return score


def label_records(records: DataFrame, scorer: Scorer) -> DataFrame:
    """Score each distinct comment record, using its parent as context."""
    return scorer(build_model_inputs(records))


def count_context_flips(records: DataFrame, scorer: Scorer) -> DataFrame:
    """Cross-tabulate the labels predicted with and without context, for replies whose parent was found."""
    scored_with_context = scorer(
        build_model_inputs(records).where("has_context")
    ).select(
        "platform_id",
        F.col("sentiment_label").alias("context_label"),
        truncate_to_tokens(F.col("clean_body"), MAX_MODEL_TOKENS).alias("model_input"),
    )
    return (
        scorer(scored_with_context)
        .groupBy(
            "platform_id", F.col("sentiment_label").alias("own_label"), "context_label"
        )
        .agg(F.count("*").alias("records"))
        .withColumn("share", share_of_group("records", "platform_id", "own_label"))
    )


def agreement_with_labels(
    records: DataFrame, labels: DataFrame, scorer: Scorer
) -> DataFrame:
    """Compute the agreement rate and Cohen's kappa between a scorer and the external model, per language."""
    predicted = F.col("scored")
    reference = F.col("sentiment_label")
    scored = label_records(records, scorer).select(
        "seq", F.col("sentiment_label").alias("scored")
    )
    total = F.count("*")
    matches = F.count_if(predicted == reference)
    chance = sum(
        (F.count_if(predicted == s) / total) * (F.count_if(reference == s) / total)
        for s in SENTIMENTS
    )
    return (
        with_labels(scored, labels, "inner")
        .where(has_sentiment())
        .groupBy("language")
        .agg(
            total.alias("records"),
            matches.alias("agreeing"),
            F.count_if(
                (predicted != reference)
                & (predicted != NEUTRAL)
                & (reference != NEUTRAL)
            ).alias("opposite"),
            (matches / total).alias("agreement"),
            chance.alias("chance"),
        )
        .withColumn(
            "kappa",
            F.try_divide(F.col("agreement") - F.col("chance"), 1 - F.col("chance")),
        )
    )
