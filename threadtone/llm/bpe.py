"""Corpus-wide byte-level BPE that encodes each distinct word exactly once.

Texts are exploded into pre-tokens, which are deduplicated in one shuffle and then encoded. The token ids are joined
back and reassembled by position. Word frequencies are heavily skewed, so the join is split in two: a bounded table of
the most common words is broadcast, and only occurrences of the remaining words go through a shuffle join.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.llm.documents import (
    Batches,
    map_slices,
    map_texts,
    row_key,
    sanitized_text,
)
from threadtone.llm.ragged import (
    to_binary_array,
    to_python_list,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
)
from threadtone.llm.vocabularies import ByteVocabulary, bpe_encode_word
from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import repartition_if_needed
from threadtone.operators.ranking import first_per_group
from threadtone.storage.scratch import Workspace, materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_COMMON_WORD_BYTES = 32
_OUTLINE_BYTES_PER_SLICE = 1 << 19


def _encode_distinct_words(texts: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Return each distinct pre-token as ``word``, with its ``count`` and packed token ``ids``."""

    def count_words(parts: Batches) -> Batches:
        for batch in parts:
            yield pa.record_batch(
                vocabulary.split(batch["text"])[0].value_counts().flatten(),
                ["word", "count"],
            )

    ranks = vocabulary.ranks

    def encode_words(words: pa.Array) -> list:
        return [
            [
                np.array(
                    bpe_encode_word(word.encode(), ranks), _TOKEN_ID_DTYPE
                ).tobytes()
                for word in to_python_list(words)
            ]
        ]

    partial_counts = map_slices(
        texts.select("text"), count_words, "word STRING, count BIGINT"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return map_texts(
        word_counts.withColumn("text", F.col("word")),
        lambda: encode_words,
        "ids BINARY",
    )


def _broadcast_common_words(words: DataFrame, limit: int) -> Broadcast:
    """Broadcast at most ``limit`` short words and their token ids, most frequent first."""
    short_words = words.where(F.octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    short_words = short_words.withColumn(
        "level", F.floor(F.log2("count") * 8).cast("short")
    )
    histogram = sorted(short_words.groupBy("level").count().collect(), reverse=True)
    top_levels = [
        level
        for (level, _), total in zip(
            histogram, np.cumsum([size for _, size in histogram])
        )
        if total <= limit
    ]
    table = (
        short_words.where(F.col("level").isin(top_levels))
        .drop("count")
        .toArrow()
        .sort_by([("level", "descending")])
    )
    return words.sparkSession.sparkContext.broadcast(
        {name: table[name].combine_chunks() for name in ("word", "ids")}
    )


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle the values and compress with zstd. Shuffling groups the high-order bytes, which are mostly zero."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, _TOKEN_ID_DTYPE.itemsize).T.tobytes(), 1
    )


def _decompress(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(_TOKEN_ID_DTYPE.itemsize, -1)
        .T.ravel()
        .view(_TOKEN_ID_DTYPE)
    )


def _split_common_and_rare_words(
    texts: DataFrame, vocabulary: ByteVocabulary, common: Broadcast
) -> DataFrame:
    """Split each text into a dictionary-encoded ``outline`` and its ``rare`` words with their positions.

    For each position, the outline holds the word's 1-based index in the common word table, or 0 for a rare word.
    """

    def split_batch(batch: pa.Array) -> list:
        words, offsets = vocabulary.split(batch)
        codes = (
            pc.index_in(words, common.value["word"]).fill_null(-1).to_numpy() + 1
        ).astype(_TOKEN_ID_DTYPE)
        rare_indices = np.flatnonzero(codes == 0)
        rare_offsets = np.searchsorted(rare_indices, offsets)
        fields = [
            rare_indices - offsets[segment_ids(rare_offsets)],
            words.take(rare_indices),
        ]
        return [
            [_compress(codes[start:end]) for start, end in pairwise(offsets)],
            pa.ListArray.from_arrays(
                rare_offsets, pa.StructArray.from_arrays(fields, ["position", "word"])
            ),
        ]

    return map_texts(
        texts,
        lambda: split_batch,
        "outline BINARY, rare ARRAY<STRUCT<position INT, word STRING>>",
    )


def _reassemble_token_ids(parts: Batches, common: Broadcast) -> Batches:
    """Concatenate each document's token ids in word order. ``rare_ids`` fills the outline's zeros, in order."""
    for batch in parts:
        outlines = [
            _decompress(outline) for outline in to_python_list(batch["outline"])
        ]
        indices = np.concatenate(outlines).astype(np.int64) - 1
        rare_ids = batch["rare_ids"].flatten()
        indices[indices < 0] = len(common.value["ids"]) + np.arange(len(rare_ids))
        data, word_offsets = flatten_bytes(
            pa.concat_arrays([common.value["ids"], rare_ids]).take(indices)
        )
        ids = to_binary_array(
            data, word_offsets[lengths_to_offsets(list(map(len, outlines)))]
        )
        yield pa.record_batch([batch["doc_id"], ids], ["doc_id", "packed_ids"])


def encode(
    docs: DataFrame, vocabulary: ByteVocabulary, max_common_words: int = 1 << 19
) -> DataFrame:
    """Tokenize each row, returning its ``doc_id`` and ``packed_ids`` (little-endian unsigned 32-bit integers).

    Null or empty texts produce no ids, texts and words are never truncated, and duplicate rows are preserved. Empty
    input returns no rows. ``max_common_words`` limits the broadcast side of the join and does not affect the ids.
    """
    texts = repartition_if_needed(docs.select(row_key(), sanitized_text()))
    with Workspace(docs.sparkSession) as workspace:
        words = workspace.store(_encode_distinct_words(texts, vocabulary))
        common = _broadcast_common_words(words, max_common_words)
        split_texts = _split_common_and_rare_words(texts, vocabulary, common)
        rare_words = workspace.store(
            first_per_group(split_texts.drop("outline"), ["key"], "key")
        )
        # Only long words can still be hot keys. Both sides are read directly from files, so Spark handles any skew.
        encoded_rare = (
            rare_words.select("key", F.inline("rare"))
            .join(words, "word")
            .select("key", "position", "ids")
        )
        encoded_rare = workspace.replace(rare_words, encoded_rare)
        workspace.release(words)
        ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
        rare_ids = materialize(
            encoded_rare.repartition("key")
            .groupBy("key")
            .agg(ordered_ids.alias("rare_ids"))
        )
    joined = lookup_join(split_texts.drop("rare"), rare_ids, ["key"]).select(
        "key.doc_id", "outline", "rare_ids"
    )
    reassemble = partial(_reassemble_token_ids, common=common)
    return map_slices(
        joined,
        reassemble,
        "doc_id BIGINT, packed_ids BINARY",
        "outline",
        _OUTLINE_BYTES_PER_SLICE,
    )


def decode(encoded: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Replace ``packed_ids`` with its ``decoded`` bytes. Null decodes to empty bytes; unknown ids raise an error.

    The token lookup table is bounded in size, so it is shipped with the tasks for a map-side join.
    """
    id_to_token = {token_id: token for token, token_id in vocabulary.ranks.items()}
    id_to_token |= {
        token_id: text.encode() for text, token_id in vocabulary.specials.items()
    }
    lookup_table = pa.array(
        [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
    )

    def decode_batch(packed_ids: pa.Array) -> list:
        data, offsets = flatten_bytes(packed_ids)
        tokens = lookup_table.take(
            np.minimum(data.view(_TOKEN_ID_DTYPE), len(lookup_table) - 1)
        )
        if tokens.null_count:
            raise ValueError(
                f"the vocabulary has no token {pc.filter(data.view(_TOKEN_ID_DTYPE), tokens.is_null())[0]}"
            )
        decoded, token_offsets = flatten_bytes(tokens)
        return [
            to_binary_array(decoded, token_offsets[offsets // _TOKEN_ID_DTYPE.itemsize])
        ]

    null_filled = encoded.withColumn("packed_ids", F.coalesce("packed_ids", F.lit(b"")))
    return map_texts(null_filled, lambda: decode_batch, "decoded BINARY", "packed_ids")
