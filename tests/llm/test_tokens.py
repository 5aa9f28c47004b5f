"""Test that encoding, decoding and token counts exactly match the reference tokenizer libraries."""

import hashlib
import json
import struct
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PySparkException

from tests.llm.corpora import (
    TRICKY_TEXTS,
    row_counter,
    documents,
    json_tokenizer,
    piece_processor,
    tiktoken_encoding,
)
from threadtone.llm import bpe, queries, vocabularies
from threadtone.llm.token_counts import count_tokens, find_single_token_words
from threadtone.llm.vocabularies import (
    ByteVocabulary,
    CachingEncoder,
    load_vocabulary,
    bpe_encode_word,
)


def _encode(encoder: CachingEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=400, deadline=None)
@given(texts=TRICKY_TEXTS)
def test_caching_encoder_matches_reference_tokenizers(
    byte_level, byte_level_with_specials, pieces, texts
):
    assert _encode(CachingEncoder(byte_level), texts) == list(
        map(tiktoken_encoding().encode_ordinary, texts)
    )
    expected = [
        json_tokenizer().encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert _encode(CachingEncoder(byte_level_with_specials), texts) == expected
    assert _encode(CachingEncoder(pieces), texts) == piece_processor().encode(texts)


@settings(max_examples=300, deadline=None)
@given(word=strategies.text("aaeinrsté中", min_size=1, max_size=400))
def test_bpe_encode_word_matches_tiktoken(byte_level, word):
    assert bpe_encode_word(
        word.encode(), byte_level.ranks
    ) == tiktoken_encoding().encode_ordinary(word)


def test_full_cache_does_not_change_token_ids(pieces, sample_rows, monkeypatch):
    monkeypatch.setattr(vocabularies, "_MAX_CACHE_BYTES", 20_000)
    encoder = CachingEncoder(pieces)
    for _, text in sample_rows[:30]:
        assert _encode(encoder, [text]) == piece_processor().encode([text])


@pytest.mark.parametrize(
    "file, supported",
    [("byte_bpe_50k.json", "byte-level"), ("word_bpe_49k.json", "word ends")],
)
def test_load_vocabulary_rejects_unsupported_tokenizer(tmp_path, file, supported):
    nfd_config = json.loads(json_tokenizer(file).to_str()) | {
        "normalizer": {"type": "NFD"}
    }
    (tmp_path / file).write_text(json.dumps(nfd_config))
    with pytest.raises(ValueError, match=supported):
        load_vocabulary(file, str(tmp_path))


@pytest.mark.parametrize("common_words", [0, 2_000])
def test_encoding_matches_tiktoken_and_round_trips(
    spark, byte_level, rows, common_words
):
    encoded_df = bpe.encode(documents(spark, rows), byte_level, common_words)
    ids_per_doc = [tiktoken_encoding().encode_ordinary(text or "") for _, text in rows]
    expected = [
        (doc_id, struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        for (doc_id, text), ids in zip(rows, ids_per_doc)
    ]
    assert row_counter(
        bpe.decode(encoded_df.withColumn("ids", encoded_df.packed_ids), byte_level)
    ) == Counter(expected)


def test_decode_accepts_null_ids_and_rejects_unknown_ids(spark, byte_level):
    def decode(*id_lists):
        packed = [
            None if ids is None else struct.pack(f"<{len(ids)}I", *ids)
            for ids in id_lists
        ]
        return bpe.decode(
            spark.createDataFrame(list(enumerate(packed)), "id INT, packed_ids BINARY"),
            byte_level,
        )

    assert row_counter(decode(None, [], [byte_level.ranks[b"\xe4"]])) == Counter(
        [(0, b""), (1, b""), (2, b"\xe4")]
    )
    with pytest.raises(PySparkException, match="no token 70000"):
        decode([1, 70_000]).collect()


def test_bpe_round_trip_query_reports_digests(spark, sample_dir, sample_rows):
    def summarise(doc_id, text):
        ids = tiktoken_encoding().encode_ordinary(text)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        return doc_id, len(ids), *digests

    assert row_counter(queries.bpe_round_trip(spark, sample_dir)) == Counter(
        summarise(*row) for row in sample_rows
    )


def test_token_counts_match_reference_tokenizers(
    spark, pieces, byte_level_with_specials, rows
):
    for vocabulary, encode in (
        (pieces, piece_processor().encode),
        (byte_level_with_specials, json_tokenizer().encode),
    ):
        expected = Counter(
            (doc_id, len((text or "").encode()), len(encode(text or "")))
            for doc_id, text in rows
        )
        assert row_counter(count_tokens(documents(spark, rows), vocabulary)) == expected


def test_invalid_utf8_counts_as_replacement_character(spark, pieces):
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(x'61ff62') AS text")
    assert count_tokens(invalid_utf8_df, pieces).first().n_tokens == len(
        piece_processor().encode("a�b")
    )


def test_single_token_words_encode_to_exactly_one_token(pieces):
    single_token_words = find_single_token_words(pieces).to_pylist()
    assert (
        len(single_token_words) > 10_000
        and " the" in single_token_words
        and " <s>" not in single_token_words
    )
    assert all(
        len(piece_processor().encode(f"a{word}")) == 2 for word in single_token_words
    )
    tiny_vocabulary = ByteVocabulary(
        {**{bytes([byte]): byte for byte in range(256)}, b"ab": 256, b"a1": 257}
    )
    assert {
        word
        for word in find_single_token_words(tiny_vocabulary).to_pylist()
        if len(word) > 1
    } == {"ab"}


def test_token_counts_query_flags_texts_over_limit(spark, sample_dir):
    flags = row_counter(
        queries.token_counts(spark, sample_dir), "over_limit", "n_tokens > 4096"
    )
    assert set(flags) == {(True, True), (False, False)}
