"""Topic modelling of discussions by latent Dirichlet allocation (Blei, Ng and Jordan, 2003), with no word list.

MLlib's optimizer collapses most of these short, sparse documents into one topic, so variational EM is implemented here.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.text import clean_words
from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import (
    small_tasks,
    repartition_if_needed,
    materialize_if_large,
)
from threadtone.operators.records import COMMENT_KEY, POST_KEY
from threadtone.storage.scratch import Workspace, materialize

# Appended to every comment so that the word count aggregation also yields comment counts.
_ANY_WORD_SENTINEL = ""
_MIN_WORD_WEIGHT = 0.001
# The effective count of a word with weight 1. Scaling up lets a short discussion outweigh the model's prior.
_FULL_WEIGHT_THRESHOLD = 10
_DISCUSSION_BATCH_SIZE = 128
_NUM_PASSES = 12
_STEPS_PER_PASS = 15


def _compute_burstiness(post_word_counts: DataFrame) -> DataFrame:
    """Compute each word's ``uses``, ``rate``, and observed (``seen``) and expected (``by_chance``) in-post repeats."""
    doc_freq = F.col("holders")
    size = F.col("size")
    is_word = F.col("word") != _ANY_WORD_SENTINEL
    post_sizes = materialize_if_large(
        post_word_counts.where(~is_word).select(*POST_KEY, doc_freq.alias("size"))
    )
    rate = F.sum(doc_freq) / (post_sizes.agg(F.sum(size)).first()[0] or 1)
    by_word = lookup_join(
        post_word_counts.where(is_word), post_sizes, POST_KEY, salt_by="word"
    ).groupBy("word")
    return by_word.agg(
        F.sum(doc_freq).alias("uses"),
        rate.alias("rate"),
        F.round(F.sum(doc_freq * F.try_divide(doc_freq - 1, size - 1)), 6).alias(
            "seen"
        ),
        (F.sum(F.when(size > 1, doc_freq)) * rate).alias("by_chance"),
    )


def _compute_background_burstiness(
    comment_words: DataFrame, burstiness: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add each word's ``background``: the lift over chance co-occurrence that is explained by language alone.

    Discussions tend to use a single language, so all of its stop words are about equally bursty. The median lift of
    a comment's words estimates this effect without labels. Language explains less for a multilingual word, such as a
    brand, so the estimate is capped by the word's concentration in particular registers. A comment's ``register`` is
    a proxy for its language: its most stop-word-like word, ranked by high frequency and short length.
    """
    stop_word_score = F.when(
        F.col("word").rlike(r"\p{L}"), F.col("uses") / F.pow(F.length("word"), 3)
    )
    lift = F.when(F.col("seen") >= 1, F.col("seen") / F.col("by_chance")).alias("lift")
    word_scores = burstiness.select("word", stop_word_score.alias("ordinariness"), lift)
    scored_words = lookup_join(
        comment_words, word_scores, ["word"], salt_by="comment_id"
    )
    comments = scored_words.groupBy(*COMMENT_KEY).agg(
        F.max(F.struct("ordinariness", "word"))["word"].alias("register"),
        F.median("lift").alias("lift"),
        F.collect_list("word").alias("words"),
    )
    per_register = comments.withColumn("word", F.explode("words")).groupBy(
        "word", "register"
    )
    per_register = workspace.store(
        per_register.agg(F.count("*").alias("holders"), F.sum("lift").alias("lifts"))
    )
    sizes = materialize_if_large(
        per_register.where(F.col("word") == _ANY_WORD_SENTINEL).selectExpr(
            "register", "holders AS size"
        )
    )
    word_stats = (
        lookup_join(per_register, sizes, ["register"], salt_by="word")
        .groupBy("word")
        .agg(
            F.expr("sum(lifts) / sum(holders) AS median_lift"),
            F.expr(
                "sum(holders * (holders / size)) / sum(holders) AS rate_in_registers"
            ),
        )
    )
    return burstiness.join(word_stats, "word").withColumn(
        "background", F.expr("least(median_lift, rate_in_registers / rate)")
    )


def _compute_word_weights(word_stats: DataFrame, num_slots: int) -> DataFrame:
    """Assign each word a hash bucket (``slot``) and a ``weight`` of up to 1 for its burstiness above background.

    This down-weights stop words, which would otherwise cause topics to form around languages.
    """
    observed = F.col("seen")
    expected = F.col("by_chance") * F.col("background")
    excess = F.greatest(observed - expected - 2 * F.sqrt(expected + 1), F.lit(0))
    weight = F.greatest(
        F.round(F.pow(excess / (observed + 1), 2), 6), F.lit(_MIN_WORD_WEIGHT)
    )
    return word_stats.select(
        "word",
        "uses",
        weight.alias("weight"),
        F.pmod(F.hash("word"), F.lit(num_slots)).alias("slot"),
    )


def _build_corpus(post_word_counts: DataFrame, word_weights: DataFrame) -> DataFrame:
    """Build each non-empty discussion's bag of words as ``entries``, log-scaled so large threads do not dominate."""
    by_slot = lookup_join(
        post_word_counts, word_weights, ["word"], "inner", salt_by="post_id"
    ).groupBy(*POST_KEY, "slot")
    weighted_tf = (
        F.sum(F.col("weight") * F.col("holders"))
        / F.sum("holders")
        * (1 + F.log2(F.sum("holders")))
    )
    slots = by_slot.agg(
        F.round(_FULL_WEIGHT_THRESHOLD * weighted_tf, 6).alias("amount")
    )
    entries = slots.groupBy(*POST_KEY).agg(
        F.sort_array(F.collect_list(F.struct("slot", "amount"))).alias("entries")
    )
    return entries.withColumn("seed", F.hash(*POST_KEY))


def _digamma(values: np.ndarray) -> np.ndarray:
    return (
        np.log(values + 1.5)
        + 1 / (24 * (values + 1.5) ** 2)
        - 1 / values
        - 1 / (values + 1)
    )


def _run_e_step(
    batches: Iterator[pa.RecordBatch], counts: np.ndarray
) -> Iterator[tuple]:
    """Yield each mini-batch of discussions with its topic mixtures, slots, and expected topic counts per entry."""
    num_topics = counts.shape[1]
    exp_elog_beta = np.exp(_digamma(counts) - _digamma(counts.sum(axis=0)))
    for batch in batches:
        for start in range(0, len(batch), _DISCUSSION_BATCH_SIZE):
            mini_batch = batch.slice(start, _DISCUSSION_BATCH_SIZE)
            slots, term_weights = (
                field.to_numpy() for field in mini_batch["entries"].flatten().flatten()
            )
            lengths = mini_batch["entries"].value_lengths().to_numpy()
            batch_beta = exp_elog_beta[slots]
            mixtures = (
                1
                + np.outer(
                    mini_batch["seed"].to_numpy(), np.arange(1, num_topics + 1) ** 2
                )
                % 101
                / 300
            )
            for _ in range(_STEPS_PER_PASS):
                expected_counts = (
                    np.repeat(np.exp(_digamma(mixtures)), lengths, axis=0) * batch_beta
                )
                expected_counts *= (term_weights / expected_counts.sum(axis=1))[:, None]
                mixtures = 1 / num_topics + np.add.reduceat(
                    expected_counts, np.cumsum(lengths) - lengths
                )
            yield mini_batch, mixtures / mixtures.sum(
                axis=1, keepdims=True
            ), slots, expected_counts


def _sum_topic_counts(
    batches: Iterator[pa.RecordBatch], counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros_like(counts)
    for _, _, slots, expected_counts in _run_e_step(batches, counts):
        np.add.at(totals, slots, expected_counts)
    indices = np.flatnonzero(totals)
    yield pa.record_batch([indices, totals.flat[indices]], ["cell", "amount"])


def _train_topic_model(
    corpus: DataFrame, num_slots: int, num_topics: int
) -> np.ndarray:
    """Fit the slot-by-topic count matrix. Only this fixed-size matrix is collected to the driver."""
    counts = np.random.default_rng(0).gamma(100, 0.01, (num_slots, num_topics))
    for _ in range(_NUM_PASSES):
        partial_counts = corpus.mapInArrow(
            partial(_sum_topic_counts, counts=counts), "cell BIGINT, amount DOUBLE"
        )
        indices, totals = (
            partial_counts.groupBy("cell")
            .agg(F.round(F.sum("amount"), 6))
            .toArrow()
            .columns
        )
        counts = 1 / num_topics + np.bincount(indices, totals, counts.size).reshape(
            counts.shape
        )
    return counts


def _infer_mixtures(
    batches: Iterator[pa.RecordBatch], counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for mini_batch, mixtures, _, _ in _run_e_step(batches, counts):
        yield mini_batch.select(POST_KEY).append_column(
            "weights", pa.array(mixtures.tolist())
        )


def _describe_topics(
    counts: np.ndarray, word_weights: DataFrame, num_top_words: int
) -> list[str]:
    """Return each topic's top words, dropping stop words unless it has no others. A slot maps to its top word."""
    top_slots = np.argsort(-counts, axis=0, kind="stable")[:num_top_words].T
    by_slot = word_weights.where(
        F.col("slot").isin(top_slots.ravel().tolist())
    ).groupBy("slot")
    top_word_by_slot = dict(
        by_slot.agg(F.max(F.expr("(weight * uses, word, weight)"))).collect()
    )

    def format_topic(slots: np.ndarray) -> str:
        candidates = [
            top_word_by_slot[slot] for slot in slots if slot in top_word_by_slot
        ]
        return " ".join(
            row.word
            for row in [row for row in candidates if row.weight > _MIN_WORD_WEIGHT]
            or candidates
        )

    return list(map(format_topic, top_slots))


def topic_mixtures(
    comments: DataFrame,
    num_topics: int = 12,
    num_top_words: int = 8,
    num_slots: int = 1 << 14,
) -> DataFrame:
    """Return one row per discussion and ``topic``, with the topic's ``weight`` in the discussion and ``top_words``.

    Every pass trains on the full corpus. Each discussion's weights sum to 1; a discussion with no words gets a single
    row with nulls. Words are hashed into ``num_slots`` buckets, and the model has one parameter per slot and topic.
    """
    with Workspace(comments.sparkSession) as workspace:
        with small_tasks(comments):
            word_col = F.explode_outer(
                F.array_append(
                    F.array_distinct(clean_words("body")), _ANY_WORD_SENTINEL
                )
            )
            comment_words = workspace.store(
                comments.select(*COMMENT_KEY, "post_id", word_col.alias("word"))
            )
            post_word_counts = workspace.store(
                comment_words.groupBy("word", *POST_KEY).agg(
                    F.count("*").alias("holders")
                )
            )
            burstiness = workspace.store(_compute_burstiness(post_word_counts))
            word_weights = workspace.replace(
                comment_words,
                _compute_word_weights(
                    _compute_background_burstiness(
                        comment_words, burstiness, workspace
                    ),
                    num_slots,
                ),
            )
            corpus = repartition_if_needed(
                workspace.store(_build_corpus(post_word_counts, word_weights))
            )
        counts = _train_topic_model(corpus, num_slots, num_topics)
        schema = "post_id STRING, platform_id INT, weights ARRAY<DOUBLE>"
        posts = (
            post_word_counts.where(F.col("word") == _ANY_WORD_SENTINEL)
            .select("platform_id", "post_id")
            .distinct()
        )
        mixtures = posts.join(
            corpus.mapInArrow(partial(_infer_mixtures, counts=counts), schema),
            posts.columns,
            "left",
        )
        post_topics = mixtures.select(
            *posts.columns, F.posexplode_outer("weights").alias("topic", "weight")
        )
        topic_names = F.lit(_describe_topics(counts, word_weights, num_top_words))
        return materialize(
            post_topics.withColumn("top_words", F.get(topic_names, "topic"))
        )
