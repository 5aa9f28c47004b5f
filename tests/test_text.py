"""Tests for text cleaning, tokenization and truncation. All comments, usernames and addresses are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from threadtone.functions import text

CLEANING_CASES = {
    "see [the review](https://x.test/a) now": "see the review now",
    "[a](http://x.test),[b](http://y.test)": "a",
    "go https://x.test/a?b=1, ok": "go ok",
    "HTTP://X.TEST www.x.test": "HTTP://X.TEST www.x.test",
    "> quoted\nreply": "quoted reply",
    "\\> quoted": "quoted",
    "15 > 14": "15 14",
    "thanks u/bob_1!": "thanks !",
    "/u/bob-x": "/-x",
    "menu/settings": "men",
    "a\u200bb": "ab",
    "@José hi": "hi",
    "@Jose\u0301 hi": "\u0301 hi",
    "@@bob hi": "@ hi",
    "me@mail.test": "me.test",
    "@\u200bbob hi": "hi",
    "u/\u200bbob": "u/bob",
    "\u00a0a\u00a0\u2003b\t": "a b",
    " plain ": "plain",
    "[$1 \\](http://x.test)": "$1 \\",
    "https://x.test": "",
    None: "",
}

TEXT_FRAGMENTS = [
    *[
        "a",
        "É",
        "語",
        "🙂",
        "7",
        "²",
        "_",
        "u",
        "/",
        "@",
        ">",
        "\\",
        "[",
        "](",
        ")",
        "http://",
        "https:",
        ".",
        "\x00",
    ],
    *[
        " ",
        " ",
        "\t",
        "\n",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2028",
        "\u3000",
        "\u200b",
        "\u200d",
        "\u2060",
        "\u0301",
    ],
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]


def apply(spark, column_fn, values):
    df = spark.createDataFrame([(values,)], "values ARRAY<STRING>").select(
        F.explode("values").alias("text")
    )
    return [row[0] for row in df.coalesce(1).select(column_fn(F.col("text"))).collect()]


def through_every_rule(column):
    for rule in text.CLEANING_RULES:
        column = rule.apply(column)
    return column


def test_clean_text_handles_known_cases(spark):
    assert apply(spark, text.clean_text, list(CLEANING_CASES)) == list(
        CLEANING_CASES.values()
    )


def test_cleaning_fast_paths_match_applying_all_rules(spark, texts):
    assert apply(spark, text.clean_text, texts) == apply(
        spark, through_every_rule, texts
    )
    results = zip(
        texts,
        apply(spark, text.clean_text, texts),
        apply(spark, text.may_need_cleaning, texts),
    )
    assert all(raw == cleaned or is_flagged for raw, cleaned, is_flagged in results)


def test_tokenization_and_whitespace_handling_match_python(spark, texts):
    assert apply(spark, text.words, texts) == [
        re.findall(r"\w+", raw.lower()) for raw in texts
    ]
    assert all(
        cleaned == " ".join(cleaned.split())
        for cleaned in apply(spark, text.clean_text, texts)
    )


def test_clean_text_handles_very_long_input(spark):
    long_text = "é word " * 200_000
    assert (
        apply(spark, text.clean_text, [long_text + "end", long_text + "@bob end"])
        == [long_text + "end"] * 2
    )


def test_truncation_ends_at_last_allowed_token(spark):
    cases = {
        "a b c": "a b c",
        "a b c  ": "a b c  ",
        " a  b c d": " a  b c",
        "a\nb c d e\nf": "a\nb c d",
        "": "",
    }
    assert apply(
        spark, lambda column: text.truncate_to_tokens(column, 3), list(cases)
    ) == list(cases.values())


def test_truncation_handles_large_token_limit(spark):
    assert apply(
        spark, lambda column: text.truncate_to_tokens(column, 100_000), ["x " * 100_001]
    ) == ["x " * 99_999 + "x"]


def test_adjacent_pairs(spark):
    pairs = apply(
        spark,
        lambda column: text.adjacent_pairs(text.words(column), F.concat),
        ["a, b c", "a", None],
    )
    assert pairs == [["ab", "bc"], [], []]


def test_link_hosts(spark):
    links = "[x](https://WWW.Shop.test./a) http://www.www.b.test:80 HTTP://c.test http://www. http://..."
    assert apply(spark, text.link_hosts, [links, None]) == [
        ["shop.test", "www.b.test", "www"],
        [],
    ]
