"""Phrase mining operations on one block of the occurrence table, which covers a few megabytes of complete texts.

A block's occurrences are rows of ``piece`` (a delimited text segment), ``position`` within it and ``code``, sorted by
the first two. The code is an index into the block's ``groups``, which list each distinct word or phrase with its count.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from threadtone.llm.ragged import to_binary_array, flatten_bytes, lengths_to_offsets

PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_SEPARATORS = b" \t"

_IS_PIECE_END, _IS_BLANK = (
    np.isin(np.arange(256), list(chars))
    for chars in (PHRASE_DELIMITERS, WORD_SEPARATORS)
)


class Occurrences(NamedTuple):
    """The sorted occurrences of a block."""

    piece: np.ndarray
    position: np.ndarray
    code: np.ndarray

    @classmethod
    def from_bytes(cls, buffer: pa.Buffer) -> "Occurrences":
        """Deserialize the output of :meth:`to_bytes`."""
        return cls(
            *(
                column.to_numpy()
                for column in pq.ParquetFile(buffer).read(use_threads=False).columns
            )
        )

    def to_bytes(self) -> bytes:
        """Serialize to Parquet, where delta encoding reduces the sorted columns to a few bits per value."""
        sink = pa.BufferOutputStream()
        table = pa.table(
            {name: column.astype(np.int32) for name, column in self._asdict().items()}
        )
        pq.write_table(
            table,
            sink,
            use_dictionary=False,
            column_encoding="DELTA_BINARY_PACKED",
            compression="zstd",
        )
        return sink.getvalue().to_pybytes()

    def take(self, indices: np.ndarray) -> "Occurrences":
        """Return the rows at the given indices."""
        return Occurrences(*(column.take(indices) for column in self))


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Dictionary-encode pairs of small integers. Return each pair's code, then each code's two values and count."""
    encoded = pa.array(first.astype(np.int64) << 32 | second).dictionary_encode()
    codes = encoded.indices.to_numpy()
    pairs = encoded.dictionary.to_numpy()
    return codes, pairs >> 32, pairs & 0xFFFFFFFF, np.bincount(codes)


def extract_word_occurrences(
    texts: pa.Array, languages: pa.Array
) -> tuple[Occurrences, pa.StructArray]:
    """Tokenize ASCII-lowercased texts into word occurrences and their groups of ``lang``, ``word`` and ``count``."""
    data, offsets = flatten_bytes(
        pc.ascii_lower(pc.binary_join_element_wise(texts, "", "\n"))
    )
    is_delimiter = _IS_PIECE_END[data]
    in_word = ~(is_delimiter | _IS_BLANK[data])
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    piece = np.cumsum(is_delimiter, dtype=np.int32)[starts]
    token_index = np.arange(len(starts))
    position = token_index - np.maximum.accumulate(
        np.where(np.diff(piece, prepend=-1), token_index, 0)
    )

    words = (
        to_binary_array(data.compress(in_word), lengths_to_offsets(ends - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    languages = languages.dictionary_encode()
    token_languages = np.repeat(
        languages.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets))
    )
    codes, language_codes, word_codes, counts = _factorize_pairs(
        token_languages, words.indices.to_numpy()
    )
    fields = {
        "lang": languages.dictionary.take(language_codes),
        "word": words.dictionary.take(word_codes),
        "count": counts,
    }
    return Occurrences(piece, position, codes), pa.StructArray.from_arrays(
        fields.values(), list(fields)
    )


def extend(
    occurrences: Occurrences, codes: np.ndarray, ids: np.ndarray
) -> tuple[Occurrences, pa.StructArray]:
    """Extend phrase occurrences by one word, given the ``codes`` of the frequent groups and their global ``ids``.

    Occurrences of frequent groups are self-joined on the same piece and consecutive positions using a merge join.
    Because they are sorted, a row can only match the next row. Each extended phrase is identified by the ids of its
    ``prefix`` and ``suffix``, which overlap in all but one word.
    """
    code_to_id = np.full(occurrences.code.max() + 1, -1)
    code_to_id[codes] = ids
    frequent = occurrences.take(np.flatnonzero(code_to_id[occurrences.code] >= 0))
    match_indices = np.flatnonzero(
        (np.diff(frequent.piece) == 0) & (np.diff(frequent.position) == 1)
    )
    codes, prefix, suffix, counts = _factorize_pairs(
        frequent.code[match_indices], frequent.code[match_indices + 1]
    )
    fields = {
        "prefix": code_to_id[prefix],
        "suffix": code_to_id[suffix],
        "count": counts,
    }
    return frequent.take(match_indices)._replace(
        code=codes
    ), pa.StructArray.from_arrays(fields.values(), list(fields))
