"""Small test corpora and the reference tokenizers whose output the operators must match."""

import base64
import os
import random
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession

from threadtone.llm.splitting import BYTE_LEVEL_PATTERN
from threadtone.llm.vocabularies import BYTE_LEVEL_JSON, BYTE_LEVEL_RANKS, PIECE_MODEL

CLASHING_COLUMNS = [
    *(
        "key",
        "row",
        "ids",
        "node",
        "size",
        "bytes",
        "kept",
        "repeats",
        "secrets",
        "_slot",
        "odd.name",
    ),
    *("place", "range", "shard", "block", "count", "phrase"),
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of synthetic words that is distinct for each seed."""
    rng = random.Random(seed)
    syllables = [
        "the",
        "an",
        "on",
        "er",
        "ing",
        "re",
        "st",
        "ou",
        "ble",
        "ti",
        "ha",
        "wh",
        "ly",
        "ed",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# All of these texts are synthetic edge cases.
_EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two words",
    "two  WORDS",
    "It's we'll they'RE 'tis ''s  'd\n'm don't 1'2 '",
    "a b   c\x85d　 e\x1c f​\x00g  \n\n  h ",
    "数据处理很重要。日本語のテキストも、少しあります。" * 30,
    "Привет, мир! Ελληνικά مرحبا 👩‍👩‍👧 é ﬁ İ ß 𝒳 ٣½",
    "before<|endoftext|> after <s> </s> <unk> <0x41> ▁ ▁▁x",
    "z" * 9_000,
    "ab " * 40_000,
    generate_text(1, 25_000),
    "same line\nsame line\n\n\nother line\nsame line",
]
EDGE_CASE_ROWS = [
    *enumerate(_EDGE_CASE_TEXTS, -len(_EDGE_CASE_TEXTS)),
    *[(1 << 62, generate_text(2, 100))] * 3,
    (1 << 40, generate_text(3, 100)),
    (1 << 40, generate_text(4, 100)),
    (None, generate_text(5, 100)),
    (None, generate_text(3, 100)),
    (None, None),
]

_FRAGMENTS = [
    *" \n\t\r'stdmé1٣.!▁ 　\x1c中😀\x00",
    "  ",
    "re",
    "ll",
    "ve",
    " the",
    "<|endoftext|>",
    "<|",
    "<s>",
]
TRICKY_TEXTS = strategies.lists(
    strategies.lists(strategies.sampled_from(_FRAGMENTS), max_size=12).map("".join)
    | strategies.text(max_size=8),
    min_size=1,
    max_size=6,
)


def documents(
    spark: SparkSession, rows: list[tuple], lang: str | list[str] | None = None
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, with extra columns whose names collide with operator columns."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(
            lang if isinstance(lang, list) else [lang] * len(rows), pa.string()
        ),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CLASHING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns))


def row_counter(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.selectExpr(*columns or "*").collect()))


def _vocabulary_path(file: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], file)


@cache
def tiktoken_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split, _vocabulary_path(BYTE_LEVEL_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def json_tokenizer(file: str = BYTE_LEVEL_JSON) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(_vocabulary_path(file)))


@cache
def piece_processor() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=str(_vocabulary_path(PIECE_MODEL))
    )
