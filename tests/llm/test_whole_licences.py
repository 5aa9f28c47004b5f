"""Test that published licences are detected regardless of line wrapping and that scans match a Python reference."""

import hashlib
import re
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from threadtone.llm import licences
from threadtone.llm.known_licences import known_digests, known_licences

# Licence files installed by Debian and its derivatives, mapped to their SPDX identifiers.
_SYSTEM_LICENCE_DIR = Path("/usr/share/common-licenses")
_SYSTEM_LICENCE_FILES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2",
    "GFDL-1.3": "GFDL-1.3",
    "GPL-1": "GPL-1.0",
    "GPL-2": "GPL-2.0",
    "GPL-3": "GPL-3.0",
    "LGPL-2": "LGPL-2.0",
    "LGPL-2.1": "LGPL-2.1",
    "LGPL-3": "LGPL-3.0",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}
_SYSTEM_LICENCE_TEXTS = {
    licence: path.read_text()
    for name, licence in _SYSTEM_LICENCE_FILES.items()
    if (path := _SYSTEM_LICENCE_DIR / name).exists()
}
_SEPARATOR_PATTERN = r"[\s*#/;:]*"


def _find_notice_end(text: str, start: int) -> int:
    """Return the end offset of a copyright notice: the next opening phrase, or else the end of its sentence or line."""
    line_end = None
    for pos in range(start, min(start + 240, len(text)) + 1):
        lookahead = text[pos : pos + 200]
        if (
            re.sub(r"[\s*#/;:]+", " ", lookahead.removeprefix("."))
            .lstrip()
            .startswith(licences.OPENING_PHRASES)
        ):
            return pos
        if lookahead.startswith("\n") and line_end is None:
            line_end = pos
        follows_initial = text[pos - 1].isalpha() and not text[pos - 2].isalnum()
        ends_sentence = not follows_initial and re.match(
            rf"[.!?]\s{_SEPARATOR_PATTERN}(?!and\b)[^\W\d_]", lookahead
        )
        if ends_sentence or re.match(r"\n[ \t\r*#/]*\n", lookahead):
            break
    return pos if line_end is None else line_end


def reference_canonical_lines(text: str) -> str:
    text, segments = text.lower(), []
    for variant, canonical in licences.EQUIVALENT_SPELLINGS.items():
        text = text.replace(variant, canonical)
    while notice := re.search(
        rf"copyright{_SEPARATOR_PATTERN}(\(c\)|©|[0-9]{{4}}|[<\[{{])|©|\(c\){_SEPARATOR_PATTERN}[0-9]{{4}}",
        text,
    ):
        segments.append(text[: notice.start()])
        text = text[_find_notice_end(text, notice.end()) :]
    return re.sub(r"[^\w\n]|_", "", "\n".join([*segments, text]))


def reference_digest(lines: str) -> str:
    terms = lines.replace("\n", "")
    terms = (
        terms
        if terms == "allrightsreserved"
        else terms.replace("allrightsreserved", "")
    )
    if "redistributionanduseinsourceandbinaryforms" in terms:
        for prefix, suffix in (
            ("nameof", "northenamesof"),
            ("providedby", "asisandany"),
            ("eventshall", "beliablefor"),
        ):
            terms = re.sub(f"{prefix}.+?{suffix}", prefix + suffix, terms)
        terms = re.sub("[0-9](redistributions|neitherthename)", r"\1", terms)
    return hashlib.sha256(terms.encode()).hexdigest()


def _layouts(text: str) -> list[str]:
    def rewrap(width: int) -> str:
        paragraphs = (
            " ".join(paragraph.split()) for paragraph in re.split(r"\n\s*\n", text)
        )
        return "\n\n".join(
            textwrap.fill(paragraph, width, break_long_words=False)
            for paragraph in paragraphs
        )

    commented = textwrap.indent(rewrap(45), " * ", lambda line: True).replace(
        "\n", "\r\n"
    )
    return [text, " ".join(text.split()), rewrap(1), rewrap(200).upper(), commented]


@pytest.mark.skipif(
    not _SYSTEM_LICENCE_TEXTS, reason="this system has no licence files"
)
def test_published_licences_match_in_any_layout_but_not_when_reworded(spark):
    rows = [
        (layout, licence)
        for licence, text in _SYSTEM_LICENCE_TEXTS.items()
        for layout in _layouts(text)
    ]
    rows += [
        (text.replace(" and ", " but not ", 1), None)
        for text in _SYSTEM_LICENCE_TEXTS.values()
    ]
    result_df = licences.scan_licences(
        documents(spark, list(enumerate(text for text, _ in rows)))
    ).orderBy("doc_id")
    assert [row.licence for row in result_df.collect()] == [
        licence for _, licence in rows
    ]


def test_strips_only_the_copyright_sentence(spark):
    mit_text = (
        known_licences(spark)
        .where("licence = 'MIT' AND length(text) > 500")
        .first()
        .text
    )
    expected = {
        "Copyright 2031 Nobody. Licensed under the MIT License.": ("MIT", ["MIT"]),
        "A poem. © J. R. Nobody, Inc. and others. Released under CC0.": (
            None,
            ["CC0-1.0"],
        ),
        f"Copyright (c) 2031 Nobody {' '.join(mit_text.split())}": ("MIT", ["MIT"]),
        f"Copyright 2031 Nobody Inc. Not for commercial use.{mit_text}": (None, []),
    }
    result = (
        licences.scan_licences(documents(spark, list(enumerate(expected))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licence, row.notices) for row in result] == list(expected.values())


def test_scan_licences_matches_python_reference(spark, sample_rows):
    published_texts = [
        layout for text in _SYSTEM_LICENCE_TEXTS.values() for layout in _layouts(text)
    ]
    rows = [*sample_rows, *EDGE_CASE_ROWS, *enumerate(published_texts, 1 << 50)]
    text_digests = [
        (licence, reference_digest(reference_canonical_lines(text)))
        for licence, text in known_licences(spark).collect()
    ]
    licence_by_digest = {
        digest: licence
        for licence, digest in sorted(
            [*text_digests, *known_digests(spark).collect()], reverse=True
        )
    }

    def reference_scan(doc_id, text):
        lines = reference_canonical_lines(text or "")
        matched_licences = {
            licence_by_digest.get(reference_digest(segment))
            for segment in [lines, *lines.split("\n\n"), *lines.split("\n")]
        }
        return (
            doc_id,
            reference_digest(lines),
            licence_by_digest.get(reference_digest(lines)),
            *sorted(matched_licences - {None}),
        )

    result = licences.scan_licences(documents(spark, rows)).collect()
    assert Counter((*row[:3], *row.notices) for row in result) == Counter(
        reference_scan(*row) for row in rows
    )
