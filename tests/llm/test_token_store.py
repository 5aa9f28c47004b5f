"""Test that the token store round-trips token ids and that its wavelet matrix queries match a linear scan."""

import struct
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import AnalysisException

from tests.llm.corpora import (
    TRICKY_TEXTS,
    row_counter,
    documents,
    json_tokenizer,
    generate_text,
)
from threadtone.llm import parts, queries
from threadtone.llm.token_store import TokenStore
from threadtone.llm.vocabularies import WORD_END_JSON, CachingEncoder, load_vocabulary
from threadtone.llm.wavelet_matrix import BitPlane, WaveletMatrix
from threadtone.storage import files

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def word_ends():
    return load_vocabulary(WORD_END_JSON)


def library_ids(text: str | None) -> list[int]:
    return (
        json_tokenizer(WORD_END_JSON).encode(text or "", add_special_tokens=False).ids
    )


def encode_to_lists(vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = CachingEncoder(vocabulary).encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=300, deadline=None)
@given(texts=TRICKY_TEXTS)
def test_caching_encoder_matches_reference_tokenizer(word_ends, texts):
    assert encode_to_lists(word_ends, texts) == list(map(library_ids, texts))


def test_low_code_points_and_all_vocabulary_tokens_match_reference_tokenizer(word_ends):
    texts = [
        f"{char} a{char}{char}'S 1{char}é AΣ{char}" for char in map(chr, range(0x500))
    ] + word_ends.strings()
    assert encode_to_lists(word_ends, texts) == list(map(library_ids, texts))


@settings(max_examples=60, deadline=None)
@given(
    size=strategies.sampled_from([0, 1, 63, 64, 511, 512, 513, 20_000]),
    alphabet=strategies.lists(
        strategies.integers(0, 9) | strategies.integers(0, 2**32 - 1),
        min_size=1,
        max_size=6,
    ),
)
def test_wavelet_matrix_queries_match_source_array(size, alphabet):
    values = np.random.default_rng(size).choice(alphabet, size)
    matrix = WaveletMatrix(
        size,
        [
            BitPlane.from_bytes(**plane.to_bytes())
            for plane in WaveletMatrix.of(values).planes
        ],
    )
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(size)).tolist()
        == values.tolist()
    )
    bounds = np.array([0, size // 3, size // 3, size])
    for value in [*alphabet, 10, -1, 1 << 40]:
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(values == value).tolist()
        )
        assert matrix.count(value, bounds).tolist() == [
            sum(values[a:b] == value) for a, b in pairwise(bounds)
        ]


def test_documents_round_trip_in_doc_id_order(spark, word_ends, rows, tmp_path):
    store = TokenStore.write(
        documents(spark, rows),
        word_ends,
        f"{tmp_path}/store",
        EOS_TOKEN_ID,
        shard_bytes=200_000,
    )
    stored_rows = store.documents().orderBy("start").collect()
    unpacked = Counter(
        (row.doc_id, *struct.unpack(f"<{row.n_tokens}I", row.packed_ids))
        for row in stored_rows
    )
    assert unpacked == Counter(
        (doc_id, *library_ids(text), EOS_TOKEN_ID) for doc_id, text in rows
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    assert (
        not rows
        or len(list(tmp_path.glob("store/shards/*.zstd.parquet")))
        == store.manifest().count()
        > 5
    )


def test_token_occurrences_counts_and_lookups_across_shards(
    spark, word_ends, tmp_path, as_if_large
):
    rows = [(doc_id, generate_text(doc_id, 7 * doc_id)) for doc_id in range(30)]
    TokenStore.write(
        documents(spark, rows[::-1]),
        word_ends,
        str(tmp_path),
        EOS_TOKEN_ID,
        shard_bytes=2_000,
    )
    store = TokenStore(spark, str(tmp_path))
    tokens = [
        (token, doc_id, offset)
        for doc_id, text in rows
        for offset, token in enumerate([*library_ids(text), EOS_TOKEN_ID])
    ]
    query_ids = [EOS_TOKEN_ID, EOS_TOKEN_ID, *library_ids("the"), 49_405, 1 << 20]
    occurrences = Counter(
        (token, position, *location)
        for position, (token, *location) in enumerate(tokens)
        if token in query_ids
    )
    assert row_counter(store.occurrences(query_ids)) == occurrences
    counts = Counter((token, doc_id) for token, _, doc_id, _ in occurrences)
    assert row_counter(store.counts(query_ids)) == Counter(
        (*key, count) for key, count in counts.items()
    )
    valid_positions = [*range(0, len(tokens), 11), len(tokens) - 1]
    positions_df = spark.createDataFrame(
        [[position] for position in [*valid_positions, 0, None, -1, len(tokens)]],
        "position INT",
    )
    assert row_counter(store.tokens_at(positions_df)) == Counter(
        {(position, tokens[position][0]) for position in valid_positions}
    )


def test_sequence_search_matches_per_document_scan(spark, word_ends, tmp_path):
    rows = [
        *enumerate(
            [None, "", "the " * 9_000, *(generate_text(seed, 40) for seed in range(20))]
        ),
        (None, "the the"),
    ]
    store = TokenStore.write(
        documents(spark, rows),
        word_ends,
        str(tmp_path),
        EOS_TOKEN_ID,
        shard_bytes=2_000,
    )
    word_ids = library_ids("the")
    passage_ids = library_ids(generate_text(3, 40))
    sequences = [
        word_ids * 2,
        passage_ids,
        [*passage_ids[-3:], EOS_TOKEN_ID],
        passage_ids[5:9],
        [EOS_TOKEN_ID],
        [EOS_TOKEN_ID, EOS_TOKEN_ID],
        [EOS_TOKEN_ID, *word_ids],
        [*word_ids, 1 << 20],
    ]
    expected = Counter(
        (sequence_index, doc_id, offset)
        for doc_id, ids in (
            (doc_id, [*library_ids(text), EOS_TOKEN_ID]) for doc_id, text in rows
        )
        for sequence_index, sequence in enumerate(sequences)
        for offset in range(len(ids))
        if ids[offset : offset + len(sequence)] == sequence
    )
    matches_df = store.find(sequences)
    assert row_counter(matches_df, "sequence", "doc_id", "offset") == expected
    assert (
        row_counter(matches_df, "doc_id", "position - offset").keys()
        == row_counter(store.documents(), "doc_id", "start").keys()
    )
    with pytest.raises(ValueError, match="at least one id"):
        store.find([word_ids, []])


def test_shards_are_independent_of_partitioning_and_shards_per_task(
    spark, word_ends, tmp_path, monkeypatch
):
    docs = documents(
        spark,
        [(doc_id * 977 % 101, generate_text(doc_id, 60)) for doc_id in range(100)],
    )
    first_store = TokenStore.write(
        docs.coalesce(1),
        word_ends,
        f"{tmp_path}/first",
        EOS_TOKEN_ID,
        shard_bytes=3_000,
    )
    monkeypatch.setattr(parts, "_MAX_RANGES", 2)
    second_store = TokenStore.write(
        docs.repartition(37),
        word_ends,
        f"{tmp_path}/second",
        EOS_TOKEN_ID,
        shard_bytes=3_000,
    )
    assert row_counter(first_store.manifest()) == row_counter(second_store.manifest())


def test_incomplete_write_cannot_be_read(spark, word_ends, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "write_once", lambda *args, **kwargs: None)
    with pytest.raises(AnalysisException, match="manifest"):
        TokenStore.write(
            documents(spark, [(1, "text")]), word_ends, str(tmp_path), EOS_TOKEN_ID
        ).documents()


def test_stored_tokens_query_returns_document_offsets_and_checksums(
    spark, sample_dir, sample_rows
):
    expected, start = Counter(), 0
    for doc_id, text in sorted(sample_rows):
        ids = [*library_ids(text), EOS_TOKEN_ID]
        expected[
            doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        ] = 1
        start += len(ids)
    assert row_counter(queries.stored_tokens(spark, sample_dir)) == expected
