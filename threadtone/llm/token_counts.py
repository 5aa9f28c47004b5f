"""Token counting with a fast path that skips BPE merging for the many words that encode to a single token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threadtone.llm.documents import map_texts, sanitized_text
from threadtone.llm.ragged import segment_sums
from threadtone.llm.vocabularies import CachingEncoder, Vocabulary
from threadtone.operators.partitioning import repartition_if_needed


def find_single_token_words(vocabulary: Vocabulary) -> pa.Array:
    """Return the pre-tokens that encode to a single token.

    Vocabulary membership is not sufficient, because the BPE merges may never produce that token. Every pre-token
    derived from the vocabulary's strings is therefore encoded once, before any document is read.
    """
    token_strings = vocabulary.strings()
    words, _ = vocabulary.split(
        pa.array(
            [*token_strings, *(token.removeprefix(" ") for token in token_strings)]
        )
    )
    candidates = words.unique()
    return candidates.filter(pc.equal(vocabulary.merge(candidates).value_lengths(), 1))


def count_tokens(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row. Counts match the reference tokenizer library.

    No BOS or EOS token is added, so a null or empty text has zero tokens. Texts are never truncated, duplicate rows
    are preserved, and empty input returns no rows. Counting itself requires no shuffle.
    """
    single_token_words = find_single_token_words(vocabulary)

    def init_task():
        encoder = CachingEncoder(vocabulary)

        def count_batch_tokens(texts: pa.Array) -> list:
            words, offsets = vocabulary.split(texts)
            needs_merging = ~pc.is_in(words, single_token_words).to_numpy(
                zero_copy_only=False
            )
            token_counts = np.ones(len(words), np.int64)
            token_counts[needs_merging] = encoder.encode_words(
                words.filter(needs_merging)
            ).value_lengths()
            return [pc.binary_length(texts), segment_sums(token_counts, offsets)]

        return count_batch_tokens

    return map_texts(
        repartition_if_needed(docs_df.select("doc_id", sanitized_text())),
        init_task,
        "n_bytes BIGINT, n_tokens BIGINT",
    )
