"""Test that a multi-megabyte text, larger than any batch, block or chunk, is processed without truncation."""

import pytest

from tests.llm.corpora import (
    row_counter,
    documents,
    json_tokenizer,
    piece_processor,
    generate_text,
    tiktoken_encoding,
)
from threadtone.llm import bpe, licences, packing, phrases, quality, repeats, secrets
from threadtone.llm.near_duplicates import group_near_duplicates
from threadtone.llm.token_counts import count_tokens
from threadtone.llm.token_store import TokenStore
from threadtone.llm.vocabularies import WORD_END_JSON, load_vocabulary
from threadtone.storage.scratch import materialize

# The password is a dummy test value.
_ENDING = f"{generate_text(2, 90)} password = made-up-and-useless\nReleased under the MIT License."
_TEXTS = [f"{generate_text(1, 400_000)}\n{_ENDING}", _ENDING]


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(documents(spark, list(enumerate(_TEXTS))))


def collect_per_document(df, expr: str) -> list:
    return [value for _, value in sorted(row_counter(df, "doc_id", expr))]


def test_all_tokens_are_encoded_counted_packed_and_stored(
    docs, byte_level, pieces, tmp_path
):
    lengths = [len(tiktoken_encoding().encode_ordinary(text)) for text in _TEXTS]
    assert (
        collect_per_document(bpe.encode(docs, byte_level), "length(packed_ids) DIV 4")
        == lengths
    )
    assert (
        collect_per_document(
            packing.pack(docs, byte_level).groupBy("doc_id").sum("length"),
            "`sum(length)` - 1",
        )
        == lengths
    )
    assert collect_per_document(count_tokens(docs, pieces), "n_tokens") == list(
        map(len, piece_processor().encode(_TEXTS))
    )
    store = TokenStore.write(
        docs,
        load_vocabulary(WORD_END_JSON),
        str(tmp_path),
        end_id=2,
        shard_bytes=1 << 20,
    )
    stored_ids = [
        memoryview(packed).cast("I").tolist()
        for packed in collect_per_document(store.documents(), "packed_ids")
    ]
    assert stored_ids == [
        [*encoding.ids, 2]
        for encoding in json_tokenizer(WORD_END_JSON).encode_batch(_TEXTS)
    ]


def test_secret_licence_and_quality_scans_cover_end_of_long_text(
    docs, byte_level, pieces
):
    assert collect_per_document(secrets.find_secrets(docs), "secrets[0].start") == [
        text.index("password") for text in _TEXTS
    ]
    assert collect_per_document(
        licences.scan_licences(docs), "array_join(notices, ' ')"
    ) == ["MIT", "MIT"]
    assert collect_per_document(
        quality.assess_quality(docs, byte_level, pieces), "n_words"
    ) == [len(text.split()) for text in _TEXTS]


def test_deduplication_and_phrase_mining_cover_end_of_long_text(docs):
    shingle_counts = [
        len(set(zip(*(text.split()[start:] for start in range(5))))) for text in _TEXTS
    ]
    assert (
        collect_per_document(group_near_duplicates(docs), "n_shingles")
        == shingle_counts
    )
    assert collect_per_document(repeats.remove_repeats(docs), "length(kept_text)") == [
        len(_TEXTS[0]) - len(_ENDING),
        0,
    ]
    assert row_counter(
        phrases.mine_phrases(docs, min_count=2, block_bytes=1 << 20), "phrase", "count"
    )["the mit license", 2]
