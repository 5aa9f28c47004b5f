"""Licence detection by matching digests of canonicalized text."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.llm.documents import row_key, sanitized_text
from threadtone.llm.known_licences import known_digests, known_licences
from threadtone.llm.spans import let
from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import repartition_if_needed
from threadtone.storage.scratch import materialize

# Separators allowed between words: whitespace and comment-line prefixes.
_SEPARATOR_PATTERN = r"[\s*#/;:]{0,40}+"
# A copyright notice names a holder or a year, unlike a sentence that mentions "the above copyright notice".
_COPYRIGHT_MARKERS = ("copyright", "©", "(c)")
_NOTICE_START_PATTERN = rf"(?:copyright{_SEPARATOR_PATTERN}(?:\(c\)|©|\d{{4}}|[<\[{{])|©|\(c\){_SEPARATOR_PATTERN}\d{{4}})"
_SENTENCE_END_PATTERN = rf"(?<!\b\p{{L}})[.!?]\s{_SEPARATOR_PATTERN}(?!and\b)\p{{L}}"
# Phrases that start the licence text after a copyright notice with no full stop.
OPENING_PHRASES = (
    "all rights reserved",
    "distributed under",
    "everyone is permitted",
    "gnomovision comes",
    "licensed under",
    "permission is",
    "permission to use",
    "redistribution and use",
    "released under",
    "spdx-license-identifier",
    "this library",
    "this program",
    "this project",
    "this software",
    "this work",
)
_OPENING_PATTERN = "|".join(
    phrase.replace(" ", _SEPARATOR_PATTERN) for phrase in OPENING_PHRASES
)
# Match a notice up to an opening phrase regardless of line wrapping, or else to the end of its sentence or line.
_COPYRIGHT_NOTICE_PATTERN = (
    rf"(?s){_NOTICE_START_PATTERN}(?:(?:(?!{_SENTENCE_END_PATTERN}|\n[ \t\r*#/]*+\n).){{0,240}}?(?=\.?{_SEPARATOR_PATTERN}(?:{_OPENING_PATTERN}))"
    rf"|(?:(?!{_SENTENCE_END_PATTERN})[^\n]){{0,240}})"
)

# BSD licences name the copyright holder in three places, and their clause numbers are optional.
_BSD_START = "redistributionanduseinsourceandbinaryforms"
_BSD_PLACEHOLDER_PATTERN = (
    r"(?<=neitherthenameof).{1,120}?(?=northenamesof)|(?<=softwareisprovidedby).{1,120}?(?=asisandany)"
    r"|(?<=innoeventshall).{1,120}?(?=beliablefor)|\d(?=redistributions|neitherthename)"
)
_ALL_RIGHTS_RESERVED = "allrightsreserved"

# Spellings that are interchangeable in licence text, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
    "&": "and",
}


def canonical_lines(text: Column) -> Column:
    """Lowercase the text, normalize spelling, strip copyright notices, and keep only letters, digits and newlines."""

    def strip_copyright_notices(col: Column) -> Column:
        has_marker = reduce(
            or_, (col.contains(marker) for marker in _COPYRIGHT_MARKERS)
        )
        return F.when(
            has_marker, F.regexp_replace(col, _COPYRIGHT_NOTICE_PATTERN, "\n")
        ).otherwise(col)

    normalized = reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        F.lower(text),
    )
    return F.regexp_replace(
        let(normalized, strip_copyright_notices), r"[^\p{L}\p{N}\n]+", ""
    )


def _canonical_digest(lines: Column) -> Column:
    """Hash canonical lines, ignoring line wrapping. "All rights reserved" is dropped unless it is the entire text."""
    joined = F.replace(lines, F.lit("\n"))
    terms = F.when(joined == _ALL_RIGHTS_RESERVED, _ALL_RIGHTS_RESERVED).otherwise(
        F.replace(joined, F.lit(_ALL_RIGHTS_RESERVED))
    )
    normalized = F.when(
        terms.contains(_BSD_START),
        F.regexp_replace(terms, _BSD_PLACEHOLDER_PATTERN, ""),
    ).otherwise(terms)
    return F.unhex(F.sha2(normalized, 256))


def _build_digest_lookup(licence_texts: DataFrame, digests: DataFrame) -> DataFrame:
    canonical = licence_texts.select(
        "licence", canonical_lines(sanitized_text()).alias("lines")
    ).where(r"lines RLIKE '[^\n]'")
    text_digests = canonical.select(
        "licence", _canonical_digest(F.col("lines")).alias("digest")
    )
    all_digests = text_digests.union(
        digests.select("licence", F.unhex("canonical_sha256"))
    )
    return all_digests.groupBy("digest").agg(F.min("licence").alias("licence"))


def scan_licences(
    docs: DataFrame,
    licence_texts: DataFrame | None = None,
    digests: DataFrame | None = None,
) -> DataFrame:
    """Detect licences and return ``doc_id``, ``canonical_sha256``, ``licence`` and ``notices`` for each row.

    ``licence`` is the known licence matching the entire text, or null. ``notices`` is a sorted array of that licence
    and any that match an entire paragraph or line. Null or empty text matches nothing, and long texts are not
    truncated. Duplicate rows each get a result, other columns are ignored, and an empty input produces no rows.

    ``licence_texts`` has ``licence`` and ``text`` columns. ``digests`` has ``licence`` and the ``canonical_sha256``
    obtained by scanning its text. They default to :func:`known_licences` and :func:`known_digests`. If two licences
    share a digest, the first by name is used. Spark broadcasts the digest lookup table only if it is small.
    """
    spark = docs.sparkSession
    digest_lookup = _build_digest_lookup(
        known_licences(spark) if licence_texts is None else licence_texts,
        known_digests(spark) if digests is None else digests,
    )
    texts = repartition_if_needed(docs.select(row_key(), sanitized_text())).select(
        "key", canonical_lines(F.col("text")).alias("lines")
    )
    segments = F.array_remove(
        F.array_union(F.split("lines", "\n\n"), F.split("lines", "\n")), F.col("lines")
    )
    exploded = texts.select(
        "key",
        F.posexplode_outer(F.array_prepend(segments, F.col("lines"))).alias(
            "number", "unit"
        ),
    )
    hashed = exploded.select(
        "key",
        (F.col("number") == 0).alias("is_whole"),
        _canonical_digest(F.col("unit")).alias("digest"),
    )
    matched = lookup_join(hashed, materialize(digest_lookup), ["digest"], salt_by="key")
    results_by_key = (
        matched.where("is_whole OR licence IS NOT NULL")
        .groupBy("key")
        .agg(
            F.expr("lower(hex(max(if(is_whole, digest, NULL)))) AS canonical_sha256"),
            F.expr("max(if(is_whole, licence, NULL)) AS licence"),
            F.expr("sort_array(collect_set(licence)) AS notices"),
            F.expr("count_if(is_whole) AS copies"),
        )
    )
    results_by_row = results_by_key.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return results_by_row.select("key.doc_id", "canonical_sha256", "licence", "notices")
