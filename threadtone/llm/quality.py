"""Quality filtering with base rules on length and repetition, plus thresholds on metrics from public tokenizers.

Low-quality text tends to tokenize into short tokens or raw bytes, or to repeat a few tokens. Every text is checked
against fixed limits for its script. An optional profile, fitted in advance on trusted texts, adds tighter limits for
each language it covers. A result therefore depends only on the document and the profile, never on other input rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtone.llm.documents import row_key, sanitized_text, exclude_keys
from threadtone.llm.text_measures import NO_SCRIPT, compute_text_metrics
from threadtone.llm.vocabularies import ByteVocabulary, SentencePieceVocabulary
from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import repartition_if_needed
from threadtone.storage.scratch import materialize

_BOUNDED_METRICS = ("chars_per_token", "fallback_share", "token_entropy")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules, and tolerances for a document's deviation from its language's medians.

    Metrics are noisier for short texts, as are medians computed from few ``texts``. Tolerances are therefore scaled by
    the factor ``sqrt(1 + noisy_tokens / n_tokens + noisy_texts / texts)``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    shorter_tokens: float = 0.12
    longer_tokens: float = 0.5
    more_fallback: float = 0.1
    less_entropy: float = 0.04
    noisy_tokens: int = 200
    noisy_texts: int = 3

    def fails_base(self) -> Column:
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive

    def broken_band(self, baseline: Column) -> Column:
        """Return the name of the first limit the document violates, or null if there is none."""
        tolerance_scale = F.sqrt(
            1
            + F.try_divide(F.lit(self.noisy_tokens), "n_tokens")
            + self.noisy_texts / baseline["texts"]
        )
        length_change = F.col("chars_per_token") / baseline["chars_per_token"] - 1
        return (
            F.when(
                F.col("fallback_share") - baseline["fallback_share"]
                > self.more_fallback * tolerance_scale,
                "byte_fallback",
            )
            .when(
                length_change < -self.shorter_tokens * tolerance_scale, "short_tokens"
            )
            .when(length_change > self.longer_tokens * tolerance_scale, "long_tokens")
            .when(
                baseline["token_entropy"] - F.col("token_entropy")
                > self.less_entropy * tolerance_scale,
                "low_entropy",
            )
        )


@dataclass(frozen=True)
class _ScriptLimits:
    """Fixed limits that are loose enough for any language written in a given script."""

    max_fallback: float
    min_chars: float
    min_entropy: float
    max_chars: float = 8.0

    def broken_band(self) -> Column:
        return (
            F.when(F.col("fallback_share") > self.max_fallback, "byte_fallback")
            .when(F.col("chars_per_token") < self.min_chars, "short_tokens")
            .when(F.col("chars_per_token") > self.max_chars, "long_tokens")
            .when(F.col("token_entropy") < self.min_entropy, "low_entropy")
        )


# The vocabularies cover Latin-script words, single letters of other alphabets, and only common CJK characters. Other
# scripts may fall back entirely to raw bytes, three per letter. Text without letters must tokenize as well as prose.
_SCRIPT_LIMITS = {
    (NO_SCRIPT,): _ScriptLimits(max_fallback=0.2, min_chars=1.8, min_entropy=0.68),
    ("Latin",): _ScriptLimits(max_fallback=0.3, min_chars=1.0, min_entropy=0.68),
    ("Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Thai"): _ScriptLimits(
        0.4, 0.5, 0.45
    ),
    ("Hangul", "Hiragana", "Han"): _ScriptLimits(0.8, 0.35, 0.5),
}
_FALLBACK_SCRIPT_LIMITS = _ScriptLimits(1.0, 0.32, 0.4)


def _violated_script_limit() -> Column:
    violation = _FALLBACK_SCRIPT_LIMITS.broken_band()
    for scripts, limits in _SCRIPT_LIMITS.items():
        violation = F.when(
            F.col("script").isin(*scripts), limits.broken_band()
        ).otherwise(violation)
    return violation


def compute_quality_metrics(
    docs: DataFrame,
    byte_vocabulary: ByteVocabulary,
    piece_vocabulary: SentencePieceVocabulary,
) -> DataFrame:
    """Return each row's ``key``, its metrics from :func:`compute_text_metrics`, and its ``language``.

    ``language`` combines the script with ``lang`` and is populated even when ``lang`` is null.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    texts = repartition_if_needed(
        docs.select(row_key(), lang.cast("string").alias("language"), sanitized_text())
    )
    language = F.format_string("%s/%s", "script", "language")
    return materialize(
        compute_text_metrics(texts, byte_vocabulary, piece_vocabulary).withColumn(
            "language", language
        )
    )


def fit_language_profile(
    trusted_metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute baseline metrics (``typical``) for each ``language`` from texts that are known to be clean.

    Baselines are the medians, to three decimals, over distinct texts that contain letters and pass the base rules.
    They are computed from histograms, so only counts are shuffled per language. Save the result to apply the same
    limits to later corpora.
    """
    eligible = trusted_metrics.where(
        ~rules.fails_base() & (F.col("script") != NO_SCRIPT)
    )
    distinct_texts = eligible.select(
        "key.variant", "language", *_BOUNDED_METRICS
    ).distinct()
    metric_map = F.create_map(
        *(
            column
            for name in _BOUNDED_METRICS
            for column in (F.lit(name), F.round(name, 3))
        )
    )
    histogram = (
        distinct_texts.select("language", F.explode(metric_map))
        .groupBy("language", "key", "value")
        .count()
    )
    metric_window = Window.partitionBy("language", "key")
    count_columns = {
        "texts": F.sum("count").over(metric_window),
        "so_far": F.sum("count").over(metric_window.orderBy("value")),
    }
    upper_half = histogram.withColumns(count_columns).where("2 * so_far >= texts")
    medians = (
        F.min(F.when(F.col("key") == name, F.col("value"))).alias(name)
        for name in _BOUNDED_METRICS
    )
    baseline = F.struct(*medians, F.max("texts").alias("texts"))
    return materialize(upper_half.groupBy("language").agg(baseline.alias("typical")))


def apply_quality_rules(
    metrics: DataFrame,
    profile: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the ``base_failed`` and ``kept`` flags and the rejection reason ``rejected_for`` to each row of metrics."""
    evaluated = metrics
    violation = _violated_script_limit()
    if profile is not None:
        evaluated = lookup_join(metrics, profile, ["language"], salt_by="key")
        violation = F.coalesce(rules.broken_band(F.col("typical")), violation)
    evaluated = evaluated.withColumn(
        "rejected_for", F.when(rules.fails_base(), "base").otherwise(violation)
    )
    result_columns = [
        rules.fails_base().alias("base_failed"),
        F.isnull("rejected_for").alias("kept"),
        "rejected_for",
    ]
    return evaluated.select(*metrics.drop("language").columns, *result_columns)


def assess_quality(
    docs: DataFrame,
    byte_vocabulary: ByteVocabulary,
    piece_vocabulary: SentencePieceVocabulary,
    profile: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Run :func:`compute_quality_metrics` and :func:`apply_quality_rules`, returning each row's ``doc_id`` and results.

    Null or empty text fails the base rules, and long texts are not truncated. Duplicate rows each get a result.
    Other columns are ignored, and empty input returns no rows.
    """
    results = apply_quality_rules(
        compute_quality_metrics(docs, byte_vocabulary, piece_vocabulary), profile, rules
    )
    return results.select("key.doc_id", *results.drop("key").columns)


def drop_rejected(docs: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Remove the rows rejected by :func:`apply_quality_rules`, preserving all columns."""
    return exclude_keys(docs, quality_results.where("NOT kept").select("key"))
