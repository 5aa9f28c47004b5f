"""Detect credentials in text using known patterns and the entropy of key-like strings."""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.llm.spans import let, regex_match_spans, replace_spans
from threadtone.operators.partitioning import repartition_if_needed

# Known patterns: a value assigned to a credential-like name, a cloud access key, and a long hexadecimal number.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
SECRET_PATTERNS = {
    "assign": _ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
}

# High-entropy strings that are not secrets. Each pattern exempts only the characters it matches.
ALLOW_LIST = (
    "^[^0-9]*$",  # words, names and paths without a digit
    "^[^A-Za-z]*$",  # numbers and dates
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    "^sha(1|256|384|512)-[A-Za-z0-9+/]*",  # integrity hashes
    "(?i)(?<![a-z0-9])[a-z0-9]*(example|sample|placeholder|dummy|changeme)[a-z0-9]*[/_-]?",  # placeholder keys
    "(?i)012345678?9?|abcdefghi?j?k?l?m?n?o?p?q?r?s?t?u?v?w?x?y?z?",  # sequential digits or letters
    "(^|[/_-])([A-Z]?[a-z]{3,}[/_-]){2}(([A-Z]?[a-z]+|[0-9]+)([/_-]|$))*+",  # word-based paths and slugs
)

# Entropy cannot separate short identifiers from keys, so also require case changes that do not start a word.
_SHORT_MIXED_CASE_PATTERN = (
    "^(?!.{24})(?=.*[a-z])(?=.*[A-Z])(.*?([a-z0-9][A-Z](?![a-z]{2})|[0-9][a-z])){2}"
)

_FIXED_POINT_SCALE = 1 << 30
_WINDOWS_PER_CHUNK = 256


@dataclass(frozen=True)
class CharacterClass:
    """Flags a run of ``alphabet`` characters if any ``window`` of them reaches ``min_bits`` of entropy per character.

    Only runs that contain a match for the ``applies_to`` pattern are checked.
    """

    name: str
    alphabet: str
    window: int
    min_bits: float
    applies_to: str = ""

    @property
    def pattern(self) -> str:
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 20, 3.0),
    CharacterClass("base32", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 24, 3.9),
    CharacterClass(
        "short_base64",
        string.ascii_letters + string.digits + "+/_-",
        16,
        3.4,
        _SHORT_MIXED_CASE_PATTERN,
    ),
)


def max_window_entropy(value: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any window of a string over the class's alphabet.

    For character counts ``c``, the entropy is ``log2(window) - sum(c * log2(c)) / window``. Sliding the window changes
    two counts, so only those two terms are updated. The sum uses fixed-point integers to avoid floating-point drift.
    """
    window = char_class.window
    terms = [
        round(count * math.log2(count or 1) * _FIXED_POINT_SCALE)
        for count in range(window + 2)
    ]
    term_deltas = F.expr(
        f"array({', '.join(f'{after - before}L' for before, after in zip(terms, terms[1:]))})"
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def min_window_total(symbols: Column) -> Column:
        def slide_window(acc: Column, position: Column) -> Column:
            counts = acc["counts"]
            incoming = symbols[position]
            outgoing = F.coalesce(F.get(symbols, position - window), F.lit(-1))
            outgoing_delta = F.when(
                outgoing >= 0, term_deltas[counts[outgoing] - 1]
            ).otherwise(0)
            total = (
                acc["total"]
                - outgoing_delta
                + term_deltas[counts[incoming] - (incoming == outgoing).cast("int")]
            )
            new_counts = F.transform(
                counts,
                lambda n, i: n
                + (i == incoming).cast("int")
                - (i == outgoing).cast("int"),
            )
            return make_state(
                new_counts,
                total,
                F.when(position >= window - 1, F.least(acc["lowest"], total)),
            )

        initial_state = make_state(
            F.array_repeat(F.lit(0), len(char_class.alphabet)),
            F.expr("0L"),
            F.expr("bigint(NULL)"),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        )["lowest"]

    symbols = F.transform(
        F.split(value, ""),
        lambda character: F.instr(F.lit(char_class.alphabet), character) - 1,
    )
    return math.log2(window) - let(symbols, min_window_total) / (
        window * _FIXED_POINT_SCALE
    )


def meets_entropy_threshold(value: Column, char_class: CharacterClass) -> Column:
    """Check whether the :func:`max_window_entropy` of a string reaches the class's ``min_bits``.

    The string is split into overlapping chunks that cover each window once, so scanning an embedded blob stops at its
    first high-entropy chunk. Chunks with fewer than ``2 ** min_bits`` distinct characters cannot qualify and are skipped.
    """

    def is_high_entropy(chunk: Column) -> Column:
        has_enough_distinct = (
            F.size(F.array_distinct(F.split(chunk, ""))) >= 2**char_class.min_bits
        )
        return has_enough_distinct & (
            max_window_entropy(chunk, char_class) >= char_class.min_bits
        )

    max_chunk_length = _WINDOWS_PER_CHUNK + char_class.window - 1
    chunk_pattern = f"(?s)(?=(.{{{char_class.window},{max_chunk_length}}})).{{1,{_WINDOWS_PER_CHUNK}}}"
    return F.exists(
        F.regexp_extract_all(value, F.lit(chunk_pattern), 1), is_high_entropy
    )


def _unmatched_spans(run: Column, pattern: str) -> Column:
    """Return the spans of a run between the matches of a pattern, with the same schema as the run."""

    def make_span(value: Column, offset: Column) -> Column:
        start = run["start"] + offset
        return F.struct(
            start.alias("start"),
            (start + F.length(value)).alias("end"),
            value.alias("value"),
        )

    return F.zip_with(
        F.split(run["value"], pattern),
        F.array_prepend(regex_match_spans(run["value"], pattern)["end"], 0),
        make_span,
    )


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secrets in a non-null text as ``kind``, ``start`` and ``end`` (in code points, end exclusive).

    The kinds are the keys of ``SECRET_PATTERNS``, whose spans cover the whole match, followed by ``entropy_<class>``.
    Spans are sorted by start, then by kind in that order, and may overlap. The allow list suppresses only entropy
    findings, and only for the characters it matches: each remaining part of a run is evaluated as a separate run.
    """
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def find_entropy_spans(char_class: CharacterClass) -> Column:
        def exclude_allowed(runs: Column) -> Column:
            parts = F.flatten(
                F.transform(runs, lambda run: _unmatched_spans(run, allow_pattern))
            )
            return F.filter(
                parts, lambda part: F.length(part["value"]) >= char_class.window
            )

        def is_likely_secret(part: Column) -> Column:
            value = part["value"]
            return value.rlike(char_class.applies_to) & meets_entropy_threshold(
                value, char_class
            )

        # The second pass lets anchored patterns match a remaining part, such as a UUID at the end of a path.
        return F.filter(
            exclude_allowed(
                exclude_allowed(regex_match_spans(text, char_class.pattern))
            ),
            is_likely_secret,
        )

    def has_long_value(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment["value"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    def to_sort_keys(spans: Column, rank: int) -> Column:
        return F.transform(
            spans, lambda span: F.array(span["start"], F.lit(rank), span["end"])
        )

    def to_span_struct(sort_key: Column) -> Column:
        return F.struct(
            F.lit(list(spans_by_kind))[sort_key[1]].alias("kind"),
            sort_key[0].alias("start"),
            sort_key[2].alias("end"),
        )

    spans_by_kind = {
        kind: regex_match_spans(text, pattern)
        for kind, pattern in SECRET_PATTERNS.items()
    }
    spans_by_kind["assign"] = F.filter(spans_by_kind["assign"], has_long_value)
    spans_by_kind |= {
        f"entropy_{char_class.name}": find_entropy_spans(char_class)
        for char_class in classes
    }
    sort_keys = F.concat(
        *(
            to_sort_keys(spans, rank)
            for rank, spans in enumerate(spans_by_kind.values())
        )
    )
    return F.transform(F.sort_array(sort_keys), to_span_struct)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column computed by :func:`secret_spans`.

    Each row, including duplicates, is scanned independently and in full. Null and empty texts have no secrets, and
    empty input gives empty output.
    """
    return repartition_if_needed(docs).withColumn(
        "secrets", secret_spans(F.coalesce("text", F.lit("")), classes, allow_list)
    )


def redact_secrets(
    docs: DataFrame, replacement: str = "[REDACTED]", **options
) -> DataFrame:
    """Replace every secret that :func:`find_secrets` detects in ``text``. Other texts and nulls are unchanged."""
    spans = secret_spans(F.coalesce("text", F.lit("")), **options)
    return repartition_if_needed(docs).withColumn(
        "text",
        let(spans, lambda matches: replace_spans(F.col("text"), matches, replacement)),
    )
