"""Test phrase mining against a brute-force n-gram count in plain Python."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import row_counter, documents
from threadtone.llm import phrases, queries
from threadtone.llm.documents import read_documents


def brute_force_phrases(
    texts: list[tuple], max_words: int, min_count: int
) -> list[tuple]:
    """Mine ``(lang, text)`` pairs into ``(lang, phrase, count, prefix count, suffix count, score, total words)`` rows."""
    counts, word_totals = Counter(), Counter()
    for lang, text in texts:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            word_totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, *words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    subsumed = set()
    for (lang, *words), count in candidates.items():
        spans = (
            span
            for span in combinations(range(len(words) + 1), 2)
            if span != (0, len(words))
        )
        subphrases = ((lang, *words[start:end]) for start, end in spans)
        subsumed.update(key for key in subphrases if 100 * count >= 50 * counts[key])
    results = []
    for lang, *words in candidates.keys() - subsumed:
        count = counts[lang, *words]
        split_counts = [
            (counts[lang, *words[:i]], counts[lang, *words[i:]])
            for i in range(1, len(words))
        ]
        scored_splits = [
            (
                prefix_count,
                suffix_count,
                10**6 * count**2 // (prefix_count * suffix_count),
            )
            for prefix_count, suffix_count in split_counts
        ]
        results.append(
            (
                lang,
                " ".join(words),
                count,
                *min(scored_splits, key=lambda split: split[2]),
                word_totals[lang],
            )
        )
    return results


def test_phrases_match_brute_force_on_sample_and_edge_case_documents(spark, rows):
    languages = [("en", None, "und", "")[i % 4] for i in range(len(rows))]
    phrases_df = phrases.mine_phrases(
        documents(spark, rows, languages), min_count=3, block_bytes=100_000
    )
    assert row_counter(phrases_df) == Counter(
        brute_force_phrases(
            [(lang, text) for lang, (_, text) in zip(languages, rows)], 3, 3
        )
    )


@pytest.mark.parametrize("max_words", [2, 5])
def test_overlapping_tied_and_subsumed_phrases_match_brute_force(spark, max_words):
    rng = random.Random(max_words)
    fragments = [
        "a ",
        "A\t",
        "b  ",
        "É ",
        "é ",
        "\x00 ",
        "x\xa0y ",
        "new york city hall ",
        "b b b ",
        *".,\rc",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(200)
    ] + ["...", "one of a kind"]
    phrases_df = phrases.mine_phrases(
        documents(spark, list(enumerate(texts))).drop("lang"),
        max_words,
        2,
        block_bytes=900,
    )
    assert row_counter(phrases_df) == Counter(
        brute_force_phrases([(None, text) for text in texts], max_words, 2)
    )


def test_split_score_is_exact_beyond_64_bits(spark):
    cases = [
        (10**14, 10**14, 10**14 + 1),
        (333_333_333_333_333, 999_999_999_999_999, 333_333_333_333_333),
        (1, 1, 1),
    ]
    counts_df = spark.createDataFrame(cases, "count BIGINT, first BIGINT, rest BIGINT")
    scores = counts_df.select(
        phrases.split_score(*map(F.col, counts_df.columns))
    ).collect()
    assert [row[0] for row in scores] == [
        10**6 * count**2 // (prefix_count * suffix_count)
        for count, prefix_count, suffix_count in cases
    ]


def test_top_phrases_ranks_per_language_and_breaks_ties_by_count_then_byte_order(spark):
    scored_rows = [
        ("en", "z", 1, 9),
        ("en", "y", 2, 5),
        ("en", "😀", 1, 5),
        ("en", "ﬁ", 1, 5),
        ("de", "a", 1, 0),
    ]
    top_df = phrases.top_phrases(
        spark.createDataFrame(
            scored_rows, "lang STRING, phrase STRING, count INT, score INT"
        ),
        3,
    )
    assert set(row_counter(top_df, "lang", "rank", "phrase")) == {
        ("en", 1, "z"),
        ("en", 2, "y"),
        ("en", 3, "ﬁ"),
        ("de", 1, "a"),
    }


def test_collocations_query_ranks_phrases_per_language(spark, sample_dir):
    texts = read_documents(spark, sample_dir).select("lang", "text").collect()
    sorted_phrases = sorted(
        brute_force_phrases(texts, 3, 10),
        key=lambda row: (-row[5], -row[2], row[1].encode()),
    )
    expected, ranks = Counter(), Counter()
    for (
        lang,
        phrase,
        count,
        prefix_count,
        suffix_count,
        score,
        total_words,
    ) in sorted_phrases:
        ranks[lang] += 1
        expected[
            lang,
            ranks[lang],
            phrase,
            count,
            prefix_count,
            suffix_count,
            total_words,
            score,
        ] = (
            ranks[lang] <= 2000
        )
    assert row_counter(queries.collocations(spark, sample_dir)) == +expected
