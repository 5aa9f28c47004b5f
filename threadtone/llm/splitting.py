"""Vectorized splitting of texts into words or pre-tokens. Each splitter returns a flat array and per-text offsets."""

import re
import sys
from collections.abc import Collection, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from threadtone.llm.ragged import to_binary_array, flatten_bytes, lengths_to_offsets

# Pre-tokenization regex for byte-level vocabularies; split_byte_level produces the same matches.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CHAR_CLASS_PATTERNS = (r"\s", r"\p{L}", r"\p{N}")
_BLANK = 1

# The symbol SentencePiece uses to represent a space.
WORD_MARK = "▁"

SplitResult = tuple[pa.Array, np.ndarray]


def _split_at_offsets(
    data: np.ndarray, split_offsets: np.ndarray, text_offsets: np.ndarray
) -> SplitResult:
    return to_binary_array(data, split_offsets).view(pa.string()), np.searchsorted(
        split_offsets, text_offsets
    )


def split_words(texts: pa.Array) -> SplitResult:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def split_before_spaces(texts: pa.Array) -> SplitResult:
    """Split texts into SentencePiece words, keeping leading spaces. Non-empty texts get an extra prefix space."""
    prefixed_texts = pc.binary_join_element_wise(
        "", pc.replace_substring(texts, WORD_MARK, " "), " "
    )
    data, offsets = flatten_bytes(
        pc.if_else(pc.equal(texts, ""), texts, prefixed_texts)
    )
    is_space = data == ord(" ")
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_start[offsets] = True
    return _split_at_offsets(data, np.flatnonzero(is_start), offsets)


def classify_characters(patterns: Sequence[str] = _CHAR_CLASS_PATTERNS) -> np.ndarray:
    """Build a lookup table from code point to the 1-based index of the last matching pattern, or 0 if none match.

    Uses tiktoken's regex engine because Python and Java implement different Unicode versions.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    class_table = np.zeros(sys.maxunicode + 1, np.uint8)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for class_id, pattern in enumerate(patterns, 1):
        matcher = tiktoken.Encoding(
            "class",
            pat_str=f"{pattern}+",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        class_table[code_points(bytes(matcher.encode_ordinary(all_chars)))] = class_id
    return class_table


def code_points(utf8: bytes) -> np.ndarray:
    """Decode UTF-8 bytes into an array of code points."""
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")


def _find_special_tokens(
    raw_bytes: bytes, offsets: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True))).encode()
    )
    text_ranges = pairwise(offsets.tolist()) if special_tokens else ()
    return np.array(
        [
            match.span()
            for text_range in text_ranges
            for match in pattern.finditer(raw_bytes, *text_range)
        ],
        int,
    ).reshape(-1, 2)


def split_byte_level(
    texts: pa.Array, class_table: np.ndarray, special_tokens: Collection[str] = ()
) -> SplitResult:
    """Split texts by ``BYTE_LEVEL_PATTERN``. Each special token is a single pre-token and acts as a text boundary."""
    data, offsets = flatten_bytes(texts)
    raw_bytes = data.tobytes()
    chars = code_points(raw_bytes)
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    special_spans = np.searchsorted(
        char_offsets, _find_special_tokens(raw_bytes, offsets, special_tokens)
    )
    is_boundary = np.zeros(len(chars) + 1, bool)
    is_boundary[np.searchsorted(char_offsets, offsets)] = is_boundary[special_spans] = (
        True
    )

    char_classes = class_table[chars]
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before non-whitespace. A plain space then prefixes the next pre-token.
    is_whitespace = char_classes == _BLANK
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (chars[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((chars == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + i]]
            matches = matches[chars[matches + i] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    return _split_at_offsets(data, char_offsets[is_start], offsets)
