"""Test that the quality rules compute correct metrics, reject junk and keep clean text in any language."""

import math
import random
import re
import statistics
from collections import Counter

import pytest

from tests.llm.corpora import (
    row_counter,
    documents,
    piece_processor,
    generate_text,
    tiktoken_encoding,
)
from threadtone.llm import quality, queries
from threadtone.sources.tables import table_path

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _reference_quality_metrics(text: str) -> tuple:
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return (
        len(words),
        *counts,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


@pytest.fixture(scope="module")
def trusted(spark, byte_level, pieces):
    """Return quality metrics for clean texts, including many duplicates of one text."""
    rows = [
        (seed, generate_text(seed, 200)) for seed in [*range(100, 125), *[100] * 30]
    ]
    return quality.compute_quality_metrics(
        documents(spark, rows, "en"), byte_level, pieces
    )


@pytest.fixture(scope="module")
def profile(spark, trusted, tmp_path_factory):
    profile_path = f"{tmp_path_factory.mktemp('quality')}/profile"
    quality.fit_language_profile(trusted).write.parquet(profile_path)
    return spark.read.parquet(profile_path)


def test_profile_contains_medians_of_distinct_texts(trusted, profile):
    ((language, stats),), distinct_rows = (
        profile.collect(),
        trusted.distinct().collect(),
    )
    assert (language, stats.texts) == ("Latin/en", 25)
    for metric in ("chars_per_token", "fallback_share", "token_entropy"):
        assert stats[metric] == round(
            statistics.median(row[metric] for row in distinct_rows), 3
        )


@pytest.mark.parametrize("alike", [1, 10, 1_000])
def test_verdicts_are_independent_of_junk_text_count(
    spark, byte_level, pieces, profile, alike
):
    rng = random.Random(2)

    def generate_junk(alphabet):
        return [
            " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(60))
            for _ in range(alike)
        ]

    # Synthetic junk generated for this test.
    texts = [
        *generate_junk("🜁🜂🎉🚀абвгд"),
        *generate_junk("qzxjkvQZXJKV"),
        *(generate_text(seed, 200) for seed in range(5)),
    ]
    verdicts_df = quality.assess_quality(
        documents(spark, list(enumerate(texts)), "en"), byte_level, pieces, profile
    )
    rejection_reasons = [
        row.rejected_for for row in verdicts_df.orderBy("doc_id").collect()
    ]
    assert (
        rejection_reasons
        == ["byte_fallback"] * alike + ["short_tokens"] * alike + [None] * 5
    )


def test_base_metrics_match_reference_implementation(spark, byte_level, pieces, rows):
    verdicts_df = quality.assess_quality(documents(spark, rows), byte_level, pieces)
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = Counter(
        (doc_id, *_reference_quality_metrics(text or ""), False)
        for doc_id, text in rows
    )
    assert row_counter(verdicts_df, *columns, "base_failed AND kept") == expected


def test_fertility_metrics_match_reference_tokenizers(spark, byte_level, pieces):
    text = "the cat and the 𝒳 and the cat"
    ids = piece_processor().encode(text)
    row = quality.assess_quality(
        documents(spark, [(1, text)]), byte_level, pieces
    ).first()
    entropy = sum(
        count / len(ids) * math.log2(len(ids) / count)
        for count in Counter(ids).values()
    )
    assert row.chars_per_token == pytest.approx(
        2 * len(text) / (len(ids) + len(tiktoken_encoding().encode(text)))
    )
    assert row.fallback_share == pytest.approx(4 / len(ids))
    assert row.token_entropy == pytest.approx(entropy / math.log2(len(ids)))


def test_thresholds_reject_each_junk_type_and_are_script_specific(
    spark, byte_level, pieces, profile
):
    rng = random.Random(0)
    to_greek = str.maketrans("abdeghilnorstuwy", "αβδεγηιλνορστυωψ")

    def generate_junk(fragments, fragments_per_word):
        return " ".join(
            "".join(rng.choices(fragments, k=fragments_per_word)) for _ in range(400)
        )

    # Synthetic junk generated for this test.
    junk_by_reason = {
        "byte_fallback": generate_junk("𝒳𝒴𝒵🜁🜂abcdefg", 5),
        "short_tokens": generate_junk("qzxjkvQZXJKV", 6),
        "long_tokens": generate_junk(
            [
                "international",
                "responsibility",
                "understanding",
                "environment",
                "development",
            ],
            1,
        ),
        "low_entropy": generate_junk(["of", "to", "in", "is", "it"], 1),
    }
    clean_texts = [generate_text(seed, 200) for seed in range(30)] + [
        generate_text(seed, 200).translate(to_greek) for seed in range(15)
    ]
    texts = [
        *junk_by_reason.values(),
        *clean_texts,
        *[junk_by_reason["short_tokens"]] * 60,
    ]
    languages = ["en"] * 33 + ["rare"] + [None] * 15 + ["en"] * 60
    docs = documents(spark, list(enumerate(texts)), languages)
    verdicts = (
        quality.assess_quality(docs, byte_level, pieces, profile)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rejected_for for row in verdicts] == [
        *junk_by_reason,
        *[None] * len(clean_texts),
        *["short_tokens"] * 60,
    ]
    assert verdicts[40].script == "Greek"


@pytest.mark.parametrize("letterless", [1, 12])
def test_rare_scripts_and_non_alphabetic_texts_are_assessed_at_any_sample_size(
    spark, byte_level, pieces, letterless
):
    rng = random.Random(1)

    def generate_junk(fragments, fragments_per_word):
        return " ".join(
            "".join(rng.choices(fragments, k=fragments_per_word)) for _ in range(100)
        )

    # The junk and the sentences are synthetic test data.
    expected_reasons = {
        generate_junk("🜁🜂🎉🚀абвгд", 5): "byte_fallback",
        generate_junk(["и", "в", "на", "не", "с"], 1): "low_entropy",
        generate_junk(
            [
                "international",
                "responsibility",
                "understanding",
                "environment",
                "development",
            ],
            1,
        ): "long_tokens",
        generate_junk("𝒳𝒴𝒵𝒜𝒞𝒟", 6): "short_tokens",
        **{generate_junk("0123456789", 5): "short_tokens" for _ in range(letterless)},
        generate_junk("🜁🜂🎉🚀", 3): "byte_fallback",
        generate_text(0, 200): None,
        "Вчера мы гуляли вдоль реки до старого рынка, где фермеры каждое утро продают свежий хлеб, сыр и фрукты, "
        "а потом поехали домой на поезде.": None,
        "어제 우리는 강을 따라 오래된 시장까지 걸어갔는데 그곳에서는 농부들이 매일 아침 "
        "신선한 빵과 치즈와 과일을 판다 그리고 기차를 타고 집에 돌아왔다": None,
        "ትናንት በወንዙ ዳር ወደ አሮጌው ገበያ ሄድን እዚያ ገበሬዎች በየቀኑ ጠዋት ትኩስ ዳቦ አይብ እና ፍራፍሬ ይሸጣሉ ከዚያም በባቡር ወደ ቤት ተመለስን": None,
    }
    verdicts_df = quality.assess_quality(
        documents(spark, list(enumerate(expected_reasons))), byte_level, pieces
    ).orderBy("doc_id")
    assert [row.rejected_for for row in verdicts_df.collect()] == list(
        expected_reasons.values()
    )


def test_rejects_labelled_junk_and_keeps_labelled_clean_text(spark, sample_dir):
    labels_df = spark.read.parquet(table_path(sample_dir, "labels"))
    labelled_verdicts_df = (
        queries.quality_verdicts(spark, sample_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    counts = row_counter(labelled_verdicts_df, "quality", "kept")
    assert (
        counts[1, True] >= 99 * counts[1, False]
        and counts[0, False] >= 3 * counts[0, True]
        and counts[0, False]
    )
