"""Public tokenizer vocabularies, applied word by word so that BPE results can be cached for repeated words.

Vocabulary files are read on the driver and shipped to the executors with the tasks.
"""

import base64
import heapq
import json
import os
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from threadtone.llm import splitting
from threadtone.llm.ragged import to_python_list

BYTE_LEVEL_RANKS = "byte_bpe_50k.tiktoken"
BYTE_LEVEL_JSON = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_END_JSON = "word_bpe_49k.json"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_MAX_FILE_BYTES = 64 << 20
_MAX_CACHE_BYTES = 24 << 20
_LONG_WORD_LENGTH = 256
# ASCII, Latin and Cyrillic characters that are unchanged by NFC normalization and lowercase to a single character.
_PLAIN_WORD_PATTERN = r"^[!-~\x{A1}-\x{12F}\x{131}-\x{17F}\x{400}-\x{45F}]+$"
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_END_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""


def bpe_encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Byte-pair encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    A heap over a linked list of symbols keeps the running time near-linear, even for multi-megabyte words.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = sorted(
        (ranks[word[i : i + 2]], i, i + 2)
        for i in range(size - 1)
        if word[i : i + 2] in ranks
    )

    def push_candidate(start: int, end: int) -> None:
        if (rank := ranks.get(word[start:end])) is not None:
            heapq.heappush(heap, (rank, start, end))

    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if 0 < middle < size and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start > 0:
                push_candidate(prev_starts[start], end)
            if end < size:
                push_candidate(start, ends[end])
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _extract_token_ranks(model: dict) -> dict[bytes, int]:
    """Map token bytes to ids for a Hugging Face ``tokenizers`` BPE model. The ids must follow merge order."""
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError("the tokenizer's ids must rise in the order of its merges")
    # The file stores visible Latin-1 bytes as is and maps all other bytes to code points starting at U+0100.
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(escaped_bytes, 0x100))
    return {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
    }


@dataclass
class ByteVocabulary:
    """A byte-level BPE vocabulary whose token ids are its merge ranks."""

    ranks: dict[bytes, int]
    specials: dict[str, int] = field(default_factory=dict)
    classes: np.ndarray = field(default_factory=splitting.classify_characters)

    @classmethod
    def from_ranks(cls, content: bytes) -> "ByteVocabulary":
        """Parse a tiktoken rank file, which has no special tokens."""
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, content.splitlines())
            }
        )

    @classmethod
    def from_json(cls, content: bytes) -> "ByteVocabulary":
        """Parse a ``tokenizers`` JSON file. Special tokens in a text map to their ids, as in that library's default."""
        config = json.loads(content)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            token: token_id
            for token, token_id in _extract_token_ranks(model).items()
            if token_id not in special_tokens.values()
        }
        return cls(ranks, special_tokens)

    @cached_property
    def _short_words(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "word", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )

    def _merge_word(self, word: str) -> list[int]:
        if word in self.specials:
            return [self.specials[word]]
        if len(word) < _LONG_WORD_LENGTH:
            return self._short_words.encode_ordinary(word)
        return bpe_encode_word(word.encode(), self.ranks)

    def strings(self) -> list[str]:
        """Return the text of each token, dropping incomplete UTF-8 sequences."""
        return [
            *(token.decode(errors="ignore") for token in self.ranks),
            *self.specials,
        ]

    def split(self, texts: pa.Array) -> splitting.SplitResult:
        """Split texts into pre-tokens. Tokens never cross a pre-token boundary."""
        return splitting.split_byte_level(texts, self.classes, self.specials)

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        return pa.array(
            map(self._merge_word, to_python_list(words)),
            _TOKEN_IDS_TYPE,
            size=len(words),
        )


@dataclass
class SentencePieceVocabulary:
    """A SentencePiece BPE model with byte fallback, identity normalization and no pieces that span words."""

    content: bytes

    def __post_init__(self) -> None:
        probe = " A  ﬁ\t"
        preserves_text = self._model.normalize(probe) == f" {probe}".replace(
            " ", splitting.WORD_MARK
        )
        if (
            not preserves_text
            or not self.is_fallback.any()
            or any(" " in piece.lstrip(" ") for piece in self.strings())
        ):
            raise ValueError(
                "only SentencePiece models that encode each word by itself, unchanged, are supported"
            )

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of the byte-fallback tokens used for out-of-vocabulary characters."""
        return np.array(
            [self._model.is_byte(token_id) for token_id in range(len(self._model))]
        )

    def strings(self) -> list[str]:
        """Return the text of each piece."""
        return [
            self._model.id_to_piece(token_id).replace(splitting.WORD_MARK, " ")
            for token_id in range(len(self._model))
        ]

    def split(self, texts: pa.Array) -> splitting.SplitResult:
        """Split texts into pre-tokens. Pieces never cross a pre-token boundary."""
        return splitting.split_before_spaces(texts)

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token. SentencePiece re-adds the stripped space, except to empty input."""
        encoded_words = self._model.encode(
            [word[1:] for word in to_python_list(words)], num_threads=1
        )
        space_ids = [self._model.piece_to_id(splitting.WORD_MARK)]
        return pa.array([ids or space_ids for ids in encoded_words], _TOKEN_IDS_TYPE)


@dataclass
class WordEndVocabulary:
    """A Hugging Face ``tokenizers`` BPE model that lowercases, drops whitespace and uses an end-of-word suffix.

    No step of its pipeline crosses whitespace, so it is applied word by word. Short words matching
    ``_PLAIN_WORD_PATTERN`` are encoded with tiktoken, which is several times faster; the rest use ``tokenizers``.
    """

    content: bytes

    def __post_init__(self) -> None:
        config = json.loads(self.content)
        pre_tokenizer, *_ = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        pipeline_steps = (config["normalizer"] or {}).get(
            "normalizers"
        ), pre_tokenizer.get("pattern")
        if pipeline_steps != (_WORD_END_NORMALIZERS, {"Regex": _WORD_END_PATTERN}):
            raise ValueError(
                "only tokenizers with word ends that compose, lower-case and split as usual are supported"
            )
        self._specials = [token["content"] for token in config["added_tokens"]]
        suffix = config["model"]["end_of_word_suffix"].encode()
        self._ranks = {
            token.replace(suffix, b" "): token_id
            for token, token_id in _extract_token_ranks(config["model"]).items()
        }

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _plain_words(self) -> tiktoken.Encoding:
        """Encoder for lines of space-terminated pre-tokens, where the space represents the end-of-word suffix."""
        return tiktoken.Encoding(
            "word ends",
            pat_str=r"[^ \n]+ |\n",
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def _merge_plain(self, words: pa.Array) -> pa.ListArray:
        suffixed_words = pc.replace_substring_regex(
            pc.utf8_lower(words), _WORD_END_PATTERN, r"\0 "
        )
        ids = self._plain_words.encode_to_numpy(
            "\n".join([*to_python_list(suffixed_words), ""])
        )
        line_ends = np.flatnonzero(ids == self._plain_words.encode_single_token("\n"))
        return pa.ListArray.from_arrays(
            np.append(0, line_ends - np.arange(len(line_ends))),
            np.delete(ids, line_ends).view(np.int32),
        )

    def strings(self) -> list[str]:
        """Return the text of each token, dropping incomplete UTF-8 sequences."""
        return [
            token.decode(errors="ignore").strip()
            for token in self._plain_words.token_byte_values()
        ]

    def split(self, texts: pa.Array) -> splitting.SplitResult:
        """Split texts into words. Tokens never cross a word boundary."""
        return splitting.split_words(texts)

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        use_fast_path = pc.and_(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN),
            pc.less(pc.binary_length(words), _LONG_WORD_LENGTH),
        )
        for special_token in self._specials:
            use_fast_path = pc.and_not(
                use_fast_path, pc.match_substring(words, special_token)
            )
        slow_path_words = to_python_list(words.filter(pc.invert(use_fast_path)))
        slow_path_ids = pa.array(
            [
                self._library.encode(word, add_special_tokens=False).ids
                for word in slow_path_words
            ],
            _TOKEN_IDS_TYPE,
        )
        ids = pa.concat_arrays(
            [slow_path_ids, self._merge_plain(words.filter(use_fast_path))]
        )
        return ids.take(pc.sort_indices(pc.sort_indices(use_fast_path)))


Vocabulary = ByteVocabulary | SentencePieceVocabulary | WordEndVocabulary


def _vocabulary_from_json(content: bytes) -> Vocabulary:
    end_of_word_suffix = json.loads(content)["model"].get("end_of_word_suffix")
    return (
        WordEndVocabulary(content)
        if end_of_word_suffix
        else ByteVocabulary.from_json(content)
    )


def load_vocabulary(file: str, folder: str | None = None) -> Vocabulary:
    """Load a ``.tiktoken``, ``.json`` or ``.model`` file. Relative paths resolve in ``folder`` or ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
    readers = {
        ".tiktoken": ByteVocabulary.from_ranks,
        ".json": _vocabulary_from_json,
        ".model": SentencePieceVocabulary,
    }
    if path.suffix not in readers or path.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(
            f"{path} must be a {', '.join(readers)} file of at most {_MAX_FILE_BYTES} bytes"
        )
    return readers[path.suffix](path.read_bytes())


class CachingEncoder:
    """A per-task encoder with a size-bounded cache of token ids for previously seen words."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        dict_encoded = words.dictionary_encode()
        cache_indices = (
            pc.index_in(dict_encoded.dictionary, self._words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_cache_miss = cache_indices < 0
        new_words = dict_encoded.dictionary.filter(is_cache_miss)
        cache_indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._vocabulary.merge(new_words)])
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices).take(dict_encoded.indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, along with per-text offsets."""
        words, offsets = self._vocabulary.split(texts)
        ids = self.encode_words(words)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]
