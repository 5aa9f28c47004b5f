"""Text metrics for the quality rules: word statistics, dominant script, and token statistics from two vocabularies."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threadtone.llm.documents import map_texts
from threadtone.llm.ragged import (
    to_python_list,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    splitmix64_mix,
    segment_sums,
    window_hashes,
)
from threadtone.llm.splitting import classify_characters, code_points, split_words
from threadtone.llm.vocabularies import (
    ByteVocabulary,
    CachingEncoder,
    SentencePieceVocabulary,
)

NO_SCRIPT = "Letterless"
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 8
_ENTROPY_CHUNK_TOKENS = 128
_SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Hangul",
    "Hiragana",
    "Han",
)

_COLUMNS = """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    script STRING, n_tokens BIGINT, chars_per_token DOUBLE, fallback_share DOUBLE, token_entropy DOUBLE"""


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats in that text. N-grams are compared by hash."""
    text_indices = segment_ids(offsets)
    word_keys = text_indices << 32 | words.dictionary_encode().indices.to_numpy()
    ngram_hashes = window_hashes(
        splitmix64_mix(word_keys.view(np.uint64) + 1), _REPEAT_WINDOW
    )
    # An n-gram spanning two texts has a unique combination of text indices and boundary position, so it never matches.
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    starts = np.concatenate([order[duplicates], order[duplicates + 1]])
    is_covered = np.zeros(len(words), bool)
    for i in range(_REPEAT_WINDOW):
        is_covered[starts + i] = True
    return segment_sums(is_covered, offsets)


def _compute_word_metrics(texts: pa.Array) -> list:
    words, offsets = split_words(texts)
    raw_texts = to_python_list(texts.cast(pa.binary()))
    return [
        np.diff(offsets),
        segment_sums(pc.utf8_length(words).to_numpy(), offsets),
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts],
        list(map(_count_repeated_lines, raw_texts)),
        _count_repeated_words(words, offsets),
    ]


def _detect_dominant_scripts(
    texts: pa.Array, lengths: np.ndarray, script_table: np.ndarray
) -> np.ndarray:
    """Return each text's most frequent script, or ``NO_SCRIPT`` if it has no letters. Ties go to the first listed."""
    script_ids = script_table[code_points(flatten_bytes(texts)[0].tobytes())]
    histograms = [
        np.bincount(ids, minlength=2)[1:]
        for ids in np.split(script_ids, lengths_to_offsets(lengths)[1:-1])
    ]
    return np.array(["Other", *_SCRIPTS, NO_SCRIPT], object)[
        [counts.argmax() if counts.any() else -1 for counts in histograms]
    ]


def _compute_token_entropies(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the normalized Shannon entropy of each text's tokens, averaged over evenly sized chunks.

    Bounding the chunk length makes long and short texts comparable.
    """
    lengths = np.diff(offsets)
    num_chunks = -(-lengths // _ENTROPY_CHUNK_TOKENS)
    chunk_offsets = lengths_to_offsets(num_chunks)
    text_indices = segment_ids(chunk_offsets)
    chunk_sizes = (
        lengths[text_indices]
        + np.arange(len(text_indices))
        - chunk_offsets[text_indices]
    ) // num_chunks[text_indices]
    chunk_token_keys, counts = np.unique(
        segment_ids(lengths_to_offsets(chunk_sizes)) << 32 | token_ids,
        return_counts=True,
    )
    probs = counts / chunk_sizes[chunk_token_keys >> 32]
    entropies = np.bincount(
        chunk_token_keys >> 32, probs * np.log2(1 / probs), len(chunk_sizes)
    )
    return np.bincount(
        text_indices,
        entropies / np.log2(np.maximum(chunk_sizes, 2)) / num_chunks[text_indices],
        len(lengths),
    )


def compute_text_metrics(
    df: DataFrame, byte_vocab: ByteVocabulary, piece_vocab: SentencePieceVocabulary
) -> DataFrame:
    """Replace ``text`` with its metric columns. All numeric metrics are 0 for an empty text.

    - ``n_words`` counts words delimited by ASCII whitespace, and ``word_chars`` counts their code points.
    - ``n_symbols`` counts the characters ``#*$%&|<>``.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once.
    - ``n_tokens``, ``token_entropy`` (0 to 1) and ``fallback_share`` (byte-fallback rate) use ``piece_vocab``.
    - ``chars_per_token`` uses the mean token count of both vocabularies, so coverage gaps in one do not dominate.
    """
    script_table = classify_characters(
        [r"\p{L}", *(rf"\p{{{name}}}" for name in _SCRIPTS)]
    )

    def init_task():
        byte_encoder = CachingEncoder(byte_vocab)
        piece_encoder = CachingEncoder(piece_vocab)

        def compute_batch_metrics(texts: pa.Array) -> list:
            lengths = pc.utf8_length(texts).to_numpy()
            byte_token_counts = np.diff(byte_encoder.encode(texts)[1])
            token_ids, offsets = piece_encoder.encode(texts)
            token_counts = np.diff(offsets)
            return [
                *_compute_word_metrics(texts),
                _detect_dominant_scripts(texts, lengths, script_table),
                token_counts,
                lengths / np.maximum((token_counts + byte_token_counts) / 2, 1),
                segment_sums(piece_vocab.is_fallback[token_ids], offsets)
                / np.maximum(token_counts, 1),
                _compute_token_entropies(token_ids, offsets),
            ]

        return compute_batch_metrics

    return map_texts(df, init_task, _COLUMNS)
