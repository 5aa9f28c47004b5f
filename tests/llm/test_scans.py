"""Test secret and licence scanning. All credentials and copyright holders in this file are fictitious."""

import hashlib
import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import row_counter, documents
from threadtone.llm import licences, queries, secrets
from threadtone.llm.known_licences import known_licences

_KEY = "q7Zx1Lm9Kd3Vb8Nw2Rt6Yp4Hs0Gf5Jc"
_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def _find_secret_matches(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in _SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def _max_window_entropy(value: str, window: int) -> float:
    window_counts = (
        Counter(value[start : start + window]).values()
        for start in range(len(value) - window + 1)
    )
    return max(
        sum(count / window * math.log2(window / count) for count in char_counts)
        for char_counts in window_counts
    )


def _generate_texts_with_secrets() -> list[str]:
    rng = random.Random(2)
    fragments = [
        "Token",
        "api_key",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀é",
        "AKIA",
        "J4Q7ZX1",
        "0f3a9c1e",
        "x",
        _KEY,
    ]
    return ["".join(rng.choices(fragments, k=count)) for count in [*range(60), 20_000]]


def test_pattern_findings_match_reference_regexes(spark, rows):
    rows = rows and rows + list(enumerate(_generate_texts_with_secrets(), 5_000))
    result = secrets.find_secrets(documents(spark, rows)).collect()
    assert Counter(row[:2] for row in result) == Counter(rows)
    for row in result:
        assert [
            tuple(span) for span in row.secrets if span.kind in _SECRET_PATTERNS
        ] == _find_secret_matches(row.text or "")


@pytest.mark.parametrize(
    "characters", secrets.CHARACTER_CLASSES, ids=lambda characters: characters.name
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng = random.Random(4)
    values = [
        "".join(rng.choices(characters.alphabet[:size], k=characters.window + size - 1))
        for size in range(1, 70)
    ]
    df = spark.createDataFrame([[value] for value in values], "value STRING")
    for value, max_entropy in df.select(
        "value", secrets.max_window_entropy(F.col("value"), characters)
    ).collect():
        assert max_entropy == pytest.approx(
            _max_window_entropy(value, characters.window), abs=1e-6
        )


def test_detects_single_high_entropy_window_at_any_offset(spark):
    characters = secrets.CharacterClass("all_different", "0123456789abcdef", 16, 3.99)
    keys = [characters.alphabet, characters.alphabet.replace("7", "77")]
    values = [
        f"{'0' * prefix_len}{key}{'f' * suffix_len}"
        for key in keys
        for prefix_len in range(530)
        for suffix_len in (0, 300)
    ]
    df = spark.createDataFrame([[value] for value in values], "value STRING")
    for value, is_detected in df.select(
        "value", secrets.meets_entropy_threshold(F.col("value"), characters)
    ).collect():
        assert is_detected == (characters.alphabet in value)


def test_multi_megabyte_blob_yields_one_finding(spark):
    blob = "".join(random.Random(5).choices(_KEY, k=2_000_000))
    findings = (
        secrets.find_secrets(
            documents(spark, [(1, f"data: {blob} end")]), allow_list=()
        )
        .first()
        .secrets
    )
    assert [tuple(span) for span in findings if span.kind == "entropy_base64"] == [
        ("entropy_base64", 6, 6 + len(blob))
    ]


def test_detects_high_entropy_strings_unless_allow_listed(spark):
    expected = {
        f"use {_KEY} here": ["entropy_base64"],
        f"{'z' * 200}{_KEY}{'z' * 200}": ["entropy_base64"],
        "9F3A7C1E5B0D8246FA39": ["entropy_hex", "entropy_base32"],
        f"EXAMPLE{_KEY}": [],
        "3f2504e0-4f89-41d3-9a0c-b7e5682c3301": [],
        "AbstractQuickJumpingFoxWidgetFactory": [],
        "docs/guides/v2/quick-Start_4x7": [],
        "x1x1x1x1x1x1x1x1x1x1x1x1x1x1x1": [],
    }
    docs = documents(spark, list(enumerate(expected)))
    assert (
        dict(secrets.find_secrets(docs).select("text", "secrets.kind").collect())
        == expected
    )
    assert secrets.find_secrets(docs.where("doc_id = 3"), allow_list=()).first().secrets


def test_allow_list_exempts_only_matched_spans(spark):
    secret_templates = [
        "github_pat_{}",
        "é😀 https://chat.invalid/api/webhooks/1234/{} and more",
        "{}/some/words/after",
        "sample_{}",
        "0123456789{}",
        "{0}/two/words/{0}",
    ]
    benign_texts = [
        "api/users/3f2504e0-4f89-41d3-9a0c-b7e5682c3301",
        "blog/posts/2024/how-to-fix-a-quirky-widget",
        f"sha256-{_KEY}/{_KEY[:18]}",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    ]
    docs = documents(
        spark,
        [
            (doc_id, text.format(_KEY))
            for doc_id, text in enumerate(secret_templates + benign_texts)
        ],
    )
    expected = [text.format("[REDACTED]") for text in secret_templates + benign_texts]
    assert row_counter(secrets.redact_secrets(docs), "doc_id", "text") == Counter(
        enumerate(expected)
    )


def test_detects_short_mixed_case_keys_but_not_identifiers(spark):
    expected = {_KEY[:length]: ["entropy_short_base64"] for length in (16, 20, 23)}
    expected |= {
        _KEY[:24]: ["entropy_base64"],
        "ConvertUtf8ToString": [],
        "XMLHttpRequest2Handler": [],
    }
    docs = documents(spark, list(enumerate(expected)))
    assert (
        dict(secrets.find_secrets(docs).select("text", "secrets.kind").collect())
        == expected
    )


def test_redaction_replaces_exactly_the_detected_spans(spark):
    docs = documents(spark, list(enumerate([None, *_generate_texts_with_secrets()])))
    expected = {}
    for row in secrets.find_secrets(docs).collect():
        secret_offsets = {
            i for span in row.secrets for i in range(span.start, span.end)
        }
        masked = "".join(
            "\0" if i in secret_offsets else character
            for i, character in enumerate(row.text or "")
        )
        expected[row.doc_id] = row.text and re.sub("\0+", "[REDACTED]", masked)
    assert (
        dict(secrets.redact_secrets(docs).select("doc_id", "text").collect())
        == expected
    )


def test_secret_findings_query_counts_and_hashes_pattern_matches(
    spark, sample_dir, sample_rows
):
    def summarise(doc_id, text):
        spans = _find_secret_matches(text)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            *(serialised.count(kind) for kind in _SECRET_PATTERNS),
            hashlib.sha256(serialised.encode()).hexdigest(),
        )

    assert row_counter(
        queries.secret_findings(spark, sample_dir).drop("spans")
    ) == Counter(summarise(*row) for row in sample_rows)


def test_licence_matching_ignores_formatting_but_rejects_modified_terms(spark):
    full_texts = dict(
        known_licences(spark).where(F.col("text").startswith("\n")).collect()
    )
    mit_variant = (
        full_texts["MIT"]
        .replace("sublicense", "sub-licence")
        .replace("HOLDERS", "owners")
        .replace('"', "“")
    )
    commented = textwrap.indent(
        textwrap.fill(mit_variant, 16, break_long_words=False), " * "
    ).replace("\n", "\r\n")
    expected = {
        f"The MIT License (MIT)\n\nCopyright (c) 2031 Nobody & Co.\n{full_texts['MIT']}": (
            "MIT",
            ["MIT"],
        ),
        f"/* © Nobody\r\n * (C) 2031 Nobody Else\r\n{commented}\r\n */": (
            "MIT",
            ["MIT"],
        ),
        full_texts["MIT"].replace("free of charge", "for a fee"): (None, []),
        f"Copyright 2031 Nobody. All rights reserved.\n{full_texts['BSD-3-Clause']}": (
            "BSD-3-Clause",
            ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        ),
        full_texts["BSD-2-Clause"]: ("BSD-2-Clause", ["BSD-2-Clause"]),
        f"Some code.\n\n{full_texts['Apache-2.0']}\n\nMore code.\n// SPDX-License-Identifier: MIT": (
            None,
            ["Apache-2.0", "MIT"],
        ),
        "A poem.\nLICENCED UNDER CC BY-NC 4.0!": (None, ["CC-BY-NC-4.0"]),
        "It was never released under the MIT License.": (None, []),
    }
    result = (
        licences.scan_licences(documents(spark, list(enumerate(expected))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licence, row.notices) for row in result] == list(expected.values())


def test_scans_every_row_against_custom_licence_texts(spark, rows):
    licence_texts = [
        ("B", "released under the MIT licence"),
        ("A", "Released under the MIT License"),
        ("C", ""),
        ("D", None),
    ]
    result_df = licences.scan_licences(
        documents(spark, rows),
        spark.createDataFrame(licence_texts, "licence STRING, text STRING"),
    )
    expected_notices = [
        "A" * ("Released under the MIT License." in (text or "").split("\n"))
        for _, text in rows
    ]
    assert row_counter(result_df, "doc_id", "array_join(notices, '')") == Counter(
        zip((doc_id for doc_id, _ in rows), expected_notices)
    )


@pytest.mark.parametrize("query", [queries.secret_findings, queries.licence_matches])
def test_scan_query_plans_contain_no_python_udfs(spark, sample_dir, query, capsys):
    query(spark, sample_dir).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
