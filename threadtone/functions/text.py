"""Cleaning, tokenization and truncation of comment text."""

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \w and \s match ASCII only, so the Unicode classes are listed explicitly.
WORD_PATTERN = r"[\w\p{L}\p{N}]+"
_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"
_ZERO_WIDTH_CHARS = r"\u200b-\u200d\u2060"

CONTEXT_PREFIX = " [CONTEXT: "
CONTEXT_SUFFIX = "]"


class CleaningRule(NamedTuple):
    """A named regex replacement."""

    name: str
    pattern: str
    replacement: str = ""

    def apply(self, text: Column) -> Column:
        """Replace every match of the pattern in the text."""
        return F.regexp_replace(text, self.pattern, self.replacement)


# Rules for stripping markup from comments. Order matters: each rule runs on the output of the previous one.
CLEANING_RULES = (
    CleaningRule(
        "unwrap_markdown_links",
        rf"\[([^\]]+)\]\(https?://[^{_WHITESPACE_CHARS}]+\)",
        "$1",
    ),
    CleaningRule("strip_urls", rf"https?://[^{_WHITESPACE_CHARS}]+"),
    CleaningRule("strip_quote_marks", rf"\\?>[{_WHITESPACE_CHARS}]*"),
    CleaningRule("strip_user_refs", rf"u/{WORD_PATTERN}"),
    CleaningRule("strip_zero_width", rf"[{_ZERO_WIDTH_CHARS}]"),
    CleaningRule("strip_mentions", rf"@{WORD_PATTERN}"),
    CleaningRule("strip_double_mentions", rf"@@{WORD_PATTERN}"),
    CleaningRule("replace_nbsp", r"\xa0", " "),
    CleaningRule("collapse_whitespace", rf"[{_WHITESPACE_CHARS}]+", " "),
    CleaningRule("trim_text", r"\A +| +\z"),
)

# Matches text with only visible characters and plain spaces. The first branch is a fast path that consumes
# ASCII runs without Unicode lookups.
_NO_INVISIBLE_CHARS_PATTERN = (
    rf"\A(?>[ -~]+|[^{_WHITESPACE_CHARS}{_ZERO_WIDTH_CHARS}])*+\z"
)

# Redundant rules that clean_text skips: strip_mentions already removes every '@name', U+00A0 already counts as
# whitespace, and Spark's trim is cheaper than a regex.
_IMPLIED_RULES = ("strip_double_mentions", "replace_nbsp", "trim_text")
_SPACING_RULES = ("strip_zero_width", "collapse_whitespace")


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def _may_contain_markup(text: Column) -> Column:
    return text.contains("/") | text.contains(">") | text.contains("@")


def _has_irregular_whitespace(text: Column) -> Column:
    return text.contains("  ") | ~text.rlike(_NO_INVISIBLE_CHARS_PATTERN)


def may_need_cleaning(text: Column) -> Column:
    """Return a cheap predicate that is false only if no cleaning rule would change the text."""
    return (
        _may_contain_markup(text)
        | _has_irregular_whitespace(text)
        | text.startswith(" ")
        | text.endswith(" ")
    )


def clean_text(text: Column | str) -> Column:
    """Strip links, quote markers, usernames, invisible characters and extra whitespace. Null becomes ''.

    Three in four comments need no rules at all, so cheap pre-checks select the rules that could match. Cleaning
    is not idempotent: removing one piece of markup can expose another.
    """
    text = or_empty(text)

    def apply_rules(rules: Iterable[CleaningRule]) -> Column:
        return reduce(lambda acc, rule: rule.apply(acc), rules, text)

    return F.trim(
        F.when(
            _may_contain_markup(text),
            apply_rules(
                rule for rule in CLEANING_RULES if rule.name not in _IMPLIED_RULES
            ),
        )
        .when(
            _has_irregular_whitespace(text),
            apply_rules(rule for rule in CLEANING_RULES if rule.name in _SPACING_RULES),
        )
        .otherwise(text)
    )


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters, numbers and '_', in order. Null yields an empty array."""
    return F.regexp_extract_all(F.lower(or_empty(text)), F.lit(WORD_PATTERN), 0)


def clean_words(text: Column | str) -> Column:
    """Clean and tokenize a raw comment."""
    return words(clean_text(text))


def adjacent_pairs(
    tokens: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Build bigrams by applying ``combine`` to each pair of adjacent array elements."""
    num_pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    left_tokens = F.slice(tokens, 1, num_pairs)
    right_tokens = F.slice(tokens, 2, num_pairs)
    return F.zip_with(
        left_tokens, right_tokens, lambda left, right: combine(left, right)
    )


def append_context(text: Column, parent_text: Column) -> Column:
    """Append the parent's text in brackets, or leave the text unchanged if ``parent_text`` is null."""
    return F.concat(
        text,
        or_empty(F.concat(F.lit(CONTEXT_PREFIX), parent_text, F.lit(CONTEXT_SUFFIX))),
    )


def truncate_to_tokens(text: Column, max_tokens: int) -> Column:
    """Truncate text after ``max_tokens`` space-separated tokens. Text within the limit is unchanged."""
    # The possessive quantifier keeps Java's regex matcher from recursing, however large max_tokens is.
    truncated = F.regexp_replace(
        text, rf"(?s)\A((?: *+[^ ]++){{{max_tokens}}}+) ++[^ ].*", "$1"
    )
    return F.when(F.octet_length(text) > 2 * max_tokens, truncated).otherwise(text)


def link_hosts(text: Column | str) -> Column:
    """Extract the lowercase host of every URL in raw text, stripping trailing dots and a leading 'www.'."""
    raw_hosts = F.regexp_extract_all(
        or_empty(text), F.lit(r"https?://([A-Za-z0-9.-]+)"), 1
    )
    hosts = F.transform(
        raw_hosts,
        lambda host: F.regexp_replace(
            F.rtrim(F.lower(host), F.lit(".")), r"\Awww\.", ""
        ),
    )
    return F.array_remove(hosts, "")
