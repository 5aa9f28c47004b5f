"""Test suffix array construction and repeated passage removal against brute-force references."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from tests.llm.corpora import row_counter, documents, generate_text
from threadtone.llm import queries, repeats
from threadtone.llm.suffix_array import flag_repeated_windows, suffix_array


def _brute_force(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for text in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        covered = np.zeros(len(text), bool)
        for start in (
            start
            for start, window in enumerate(doc_windows)
            if window_counts[window] > 1
        ):
            covered[start : start + length] = True
        spans = tuple(
            match.span() for match in re.finditer(b"\x01+", covered.tobytes())
        )
        results.append(
            (doc_id, spans, np.frombuffer(text, np.uint8)[~covered].tobytes())
        )
    return results


def _assert_equals_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> None:
    result = repeats.remove_repeats(documents(spark, rows), length, **options).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.repeats)), row.kept_bytes) for row in result
    )
    assert actual == Counter(_brute_force(rows, length))


@settings(max_examples=500, deadline=None)
@given(symbols=strategies.lists(strategies.integers(1, 3), max_size=60))
def test_suffixes_are_sorted(symbols):
    assert suffix_array(np.array(symbols, int)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def test_suffix_array_handles_symbols_too_large_to_pack():
    symbols = random.Random(0).choices([1, 2, 1 << 30], k=200)
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@settings(max_examples=300, deadline=None)
@given(
    text=strategies.text("ab", min_size=6, max_size=60),
    length=strategies.integers(1, 6),
)
def test_flag_repeated_windows_matches_brute_force(text, length):
    is_start = np.array(
        [i + length <= len(text) and i % 7 != 3 for i in range(len(text))]
    )
    windows = [text[i : i + length] if is_start[i] else None for i in range(len(text))]
    is_repeated, is_first = flag_repeated_windows(
        np.frombuffer(text.encode(), np.uint8), is_start, length
    )
    assert is_repeated.tolist() == [
        window is not None and windows.count(window) > 1 for window in windows
    ]
    assert is_first.tolist() == [
        window is not None and windows.index(window) == i
        for i, window in enumerate(windows)
    ]


def test_remove_repeats_matches_brute_force(spark, rows):
    _assert_equals_brute_force(spark, rows, 400)


def test_oversized_buckets_are_repartitioned_without_losing_repeats(spark):
    rng = random.Random(1)
    passage = generate_text(9, 12)
    near_threshold_texts = [
        f"{generate_text(n, 9)}{passage[rng.randrange(9) :][: rng.randint(56, 64)]}{n}"
        for n in range(150)
    ]
    low_entropy_texts = [
        "".join(rng.choices(["aaaaaaaaaaaaaaaaaa", "b", "é"], [8, 1, 1], k=20))
        for _ in range(30)
    ]
    _assert_equals_brute_force(
        spark,
        list(enumerate(near_threshold_texts + low_entropy_texts)),
        60,
        bucket_bytes=200,
    )


def test_drop_repeats_returns_valid_utf8_and_drops_documents_left_blank(spark):
    # The characters adjacent to the passage differ in only one of their two bytes, so the repeated span splits them.
    passage = generate_text(7, 90)
    rows = [
        (1, f"aé{passage}éb"),
        (2, f"cĩ{passage}èd"),
        (3, f" {passage}\n"),
        (4, None),
        (5, passage[:399]),
    ]
    docs = documents(spark, rows)
    deduplicated_df = repeats.drop_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_counter(deduplicated_df, "doc_id", "text", "repeats") == Counter(
        (*row, "extra") for row in [(1, "ab"), (2, "cd"), *rows[3:]]
    )


def _find_long_repeated_passages(texts: list[bytes]) -> list[list[tuple[int, int]]]:
    """Return each text's merged runs of repeated 101-byte windows that span at least 400 bytes or 51 whole words."""
    windows = [
        [hash(text[start : start + 101]) for start in range(len(text) - 100)]
        for text in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    word_pattern = rb"[0-9A-Za-z\x80-\xFF]*"
    punctuation_pattern = rb"[^\s0-9A-Za-z\x80-\xFF]*"
    for text, doc_windows in zip(texts, windows):
        covered = bytearray(len(text))
        for run in re.finditer(
            b"\x01+", bytes(window_counts[window] > 1 for window in doc_windows)
        ):
            start, end = run.start(), run.end() + 100
            trimmed = (b" " + text + b" ")[start : end + 2]
            for _ in "both", "ends":
                trimmed = trimmed[
                    re.match(word_pattern + punctuation_pattern, trimmed).end() :
                ][::-1]
            if end - start >= 400 or len(trimmed.split()) > 50:
                covered[start:end] = b"\x01" * (end - start)
        results.append([match.span() for match in re.finditer(b"\x01+", covered)])
    return results


def test_repeated_passages_query_summarises_byte_and_word_based_removal(
    spark, sample_dir, sample_rows
):
    texts = [text.encode() for _, text in sample_rows]
    expected = Counter()
    for text, (doc_id, spans, kept_bytes), passages in zip(
        texts, _brute_force(sample_rows, 400), _find_long_repeated_passages(texts)
    ):
        bounds = [0, *(bound for span in passages for bound in span), len(text)]
        clean_text = "".join(
            text[start:end].decode(errors="ignore")
            for start, end in zip(bounds[::2], bounds[1::2])
        )
        byte_summary = (
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        expected[
            doc_id,
            *byte_summary,
            len(passages),
            sum(end - start for start, end in passages),
            clean_text,
        ] += 1
    assert row_counter(queries.repeated_passages(spark, sample_dir)) == expected


def test_find_repeats_rejects_min_bytes_of_one(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        repeats.find_repeats(documents(spark, []), 1)
