"""Hierarchical packing of documents into training sequences of multiple context sizes (based on Wang et al., 2025)."""

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadtone.llm.parts import map_encoded_parts
from threadtone.llm.vocabularies import Vocabulary

_COLUMNS = """doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT, sequence_id BIGINT,
    offset BIGINT, context_size INT, step_id BIGINT, rank INT, packed_ids BINARY"""
_LENGTH = attrgetter("length")
_GAP = attrgetter("gap")


class DocumentChunk(NamedTuple):
    """A span of ``length`` tokens in a document, beginning at token offset ``start``."""

    length: int
    document: int
    start: int


@dataclass
class PackedSequence:
    """A context window of ``size`` tokens, with ``gap`` tokens of remaining capacity."""

    size: int
    gap: int
    pieces: list[DocumentChunk] = field(default_factory=list)

    def add(self, chunk: DocumentChunk) -> None:
        self.pieces.append(chunk)
        self.gap -= chunk.length

    def attention_cost(self) -> int:
        return sum(chunk.length**2 for chunk in self.pieces)


def _pack_best_fit_decreasing(
    chunks: list[DocumentChunk], context_size: int
) -> list[PackedSequence]:
    """Pack chunks (sorted by ascending length) using best-fit decreasing and return the windows, fullest first."""
    windows: list[PackedSequence] = []
    for chunk in reversed(chunks):
        index = bisect_left(windows, chunk.length, key=_GAP)
        window = (
            windows.pop(index)
            if index < len(windows)
            else PackedSequence(context_size, context_size)
        )
        window.add(chunk)
        insort(windows, window, key=_GAP)
    return windows


def _fill_remaining_capacity(
    window: PackedSequence, pending: list[DocumentChunk]
) -> None:
    """Fill the window with the longest pending chunks that fit, splitting the shortest chunk when none does."""
    while window.gap and pending:
        chunk = pending.pop(max(bisect_right(pending, window.gap, key=_LENGTH) - 1, 0))
        if chunk.length > window.gap:
            insort(
                pending,
                DocumentChunk(
                    chunk.length - window.gap, chunk.document, chunk.start + window.gap
                ),
            )
        window.add(chunk._replace(length=min(chunk.length, window.gap)))


def pack_lengths(lengths: Sequence[int], tiers: Sequence[int]) -> list[PackedSequence]:
    """Pack documents with the given token lengths into windows, leaving at most one window partially filled.

    Each document is first split into full windows of the largest tier, and its remainder is assigned to the smallest
    tier that fits it. Tiers are packed from largest to smallest. Spare capacity is filled with chunks from smaller
    tiers or, once those run out, by redistributing the chunks of the least full window.
    """
    max_size, packed, pending = tiers[-1], [], []
    for doc_index, length in enumerate(lengths):
        remainder = length % max_size
        packed += [
            PackedSequence(max_size, 0, [DocumentChunk(max_size, doc_index, start)])
            for start in range(0, length - remainder, max_size)
        ]
        pending += (
            [DocumentChunk(remainder, doc_index, length - remainder)]
            if remainder
            else []
        )
    pending.sort()
    while pending:
        tier_index = bisect_left(tiers, pending[-1].length)
        split_index = (
            bisect_right(pending, tiers[tier_index - 1], key=_LENGTH)
            if tier_index
            else 0
        )
        windows = deque(
            _pack_best_fit_decreasing(pending[split_index:], tiers[tier_index])
        )
        pending = pending[:split_index]
        while windows:
            _fill_remaining_capacity(windows[0], pending)
            if windows[0].gap and len(windows) > 1:
                pending = sorted(windows.pop().pieces)
            else:
                packed.append(windows.popleft())
    return packed


def schedule_balanced_steps(
    windows: list[PackedSequence], tiers: Sequence[int], ranks: int
) -> Iterator[list[tuple[int, PackedSequence]]]:
    """Yield training steps as lists of ``(rank, window)`` pairs, load-balanced across ranks to avoid stragglers.

    Windows in a step have the same size and similar attention cost. Each rank's token budget is the largest tier size.
    """
    snake_order = [*range(ranks), *reversed(range(ranks))]
    for context_size in tiers:
        by_cost = sorted(
            (window for window in windows if window.size == context_size),
            key=PackedSequence.attention_cost,
            reverse=True,
        )
        windows_per_step = ranks * (tiers[-1] // context_size)
        for start in range(0, len(by_cost), windows_per_step):
            step = by_cost[start : start + windows_per_step]
            yield [
                (snake_order[index % (2 * ranks)], window)
                for index, window in enumerate(step)
            ]


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    tiers: Sequence[int] = (64, 256, 1024),
    ranks: int = 8,
    end_id: int = 0,
    pool_bytes: int = 2 << 20,
) -> DataFrame:
    """Pack documents into training sequences and return one row per chunk. Every token is in exactly one chunk.

    Each document is encoded as its token ids followed by ``end_id`` (``doc_tokens`` in total), so null or empty text
    produces a single token. Duplicate rows are packed separately. Each chunk has its ``start`` in the document, its
    ``length``, its ``packed_ids`` (little-endian uint32) and their checksum ``ids_crc32``. It is placed at ``offset``
    in ``sequence_id``, which has a capacity of ``context_size`` tokens and is assigned to ``rank`` in ``step_id``.

    Documents are packed in ``doc_id`` order, in pools of about ``pool_bytes`` of text. The output is therefore
    deterministic on any cluster, and at most one sequence per pool needs padding. Very long texts span multiple
    sequences. Other columns are ignored, and empty input returns no rows.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or ranks < 1:
        raise ValueError(
            "there must be at least one tier and one rank, and tiers must be positive"
        )

    def pack_pool(
        part_id: int, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> list:
        doc_id_list = doc_ids.to_pylist()
        lengths = np.diff(offsets).tolist()
        rows = []
        sequence_ids = count(part_id)
        for step_id, step in enumerate(
            schedule_balanced_steps(pack_lengths(lengths, tiers), tiers, ranks), part_id
        ):
            for (rank, window), sequence_id in zip(step, sequence_ids):
                offset = 0
                for length, doc_index, start in window.pieces:
                    packed_ids = token_ids[offsets[doc_index] + start :][
                        :length
                    ].tobytes()
                    placement = (sequence_id, offset, window.size, step_id, rank)
                    rows.append(
                        (
                            doc_id_list[doc_index],
                            start,
                            length,
                            zlib.crc32(packed_ids),
                            lengths[doc_index],
                            *placement,
                            packed_ids,
                        )
                    )
                    offset += length
        return list(zip(*rows))

    return map_encoded_parts(docs, vocabulary, end_id, pool_bytes, pack_pool, _COLUMNS)
