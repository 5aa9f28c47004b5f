"""Test that shards are as balanced as contiguous groups allow and that packing places every token exactly once."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from tests.llm.corpora import EDGE_CASE_ROWS, row_counter, documents, json_tokenizer
from threadtone.llm import packing, queries, sharding

_LENGTH_BUCKETS = (64, 256, 1024)


def _optimal_shard_capacity(sizes: list[int], num_shards: int) -> int:
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def min_capacity(num_groups: int, shards_left: int) -> int:
        capacities = (
            max(
                min_capacity(cut, shards_left - 1),
                prefix_sums[num_groups] - prefix_sums[cut],
            )
            for cut in range(num_groups + 1)
        )
        return prefix_sums[num_groups] if shards_left == 1 else min(capacities)

    return min_capacity(len(sizes), num_shards)


@pytest.mark.parametrize(
    "sizes",
    [
        random.Random(1).choices(range(1, 500), k=120),
        [3] * 40 + [500] + [7] * 40,
        [1] * 31,
        [9, 9],
    ],
)
def test_minimax_cuts_minimize_largest_shard(spark, sizes):
    end_offsets = list(accumulate(sizes))
    cuts = sharding.minimax_cuts(
        spark.createDataFrame([[end] for end in end_offsets], "end BIGINT"),
        5,
        fan_out=8,
    )
    assert set(cuts) <= set(end_offsets) and cuts[-1] == end_offsets[-1]
    assert max(
        end - start for start, end in pairwise([0, *cuts])
    ) == _optimal_shard_capacity(sizes, 5)


def test_assign_shards_colocates_duplicate_texts_and_assigns_consecutive_slots(
    spark, rows
):
    rows = rows + [
        (10_000 + i, "a text that fills a third of the rows")
        for i in range(len(rows) // 2)
    ]
    assignments = sharding.assign_shards(documents(spark, rows)).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (key, len(text) + 1, zlib.crc32(text)) for key, text in texts
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {text for _, text in texts}
    )
    for shard in range(16):
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_balanced_shards_query_fills_all_shards_with_low_skew(spark, sample_dir):
    shards = (
        queries.balanced_shards(spark, sample_dir)
        .groupBy("shard", "law", "grown_shard")
        .sum("size")
        .collect()
    )
    assert sorted(row[:3] for row in shards) == [
        (shard, "bytes", None) for shard in range(16)
    ]
    assert 16 * max(row[3] for row in shards) < 1.05 * sum(row[3] for row in shards)


def test_write_shards_writes_documents_in_order(spark, tmp_path):
    sharding.write_shards(
        documents(spark, list(enumerate("abacdd"))), f"{tmp_path}/shards", shards=2
    )
    files_by_shard = [
        sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet")) for shard in range(2)
    ]
    actual = [
        [
            doc_id
            for path in paths
            for doc_id in pq.read_table(path)["doc_id"].to_pylist()
        ]
        for paths in files_by_shard
    ]
    assert actual == [[0, 2, 1], [3, 4, 5]]


def test_write_shards_preserves_all_rows(spark, rows, tmp_path):
    sharding.write_shards(documents(spark, rows), f"{tmp_path}/shards")
    written_df = spark.read.schema("doc_id BIGINT, text STRING").parquet(
        f"{tmp_path}/shards"
    )
    assert row_counter(written_df, "doc_id", "text") == Counter(rows)


@settings(max_examples=300, deadline=None)
@given(
    lengths=strategies.lists(
        strategies.integers(1, 70) | strategies.integers(1, 3_000), max_size=40
    )
)
def test_pack_lengths_places_every_token_once_and_pads_at_most_one_window(lengths):
    windows = packing.pack_lengths(lengths, _LENGTH_BUCKETS)
    assert all(
        sum(piece.length for piece in window.pieces) + window.gap == window.size
        for window in windows
    )
    assert sum(window.gap != 0 for window in windows) <= 1 and all(
        window.gap >= 0 for window in windows
    )
    packed_lengths = [0] * len(lengths)
    for length, doc_index, start in sorted(
        (p for window in windows for p in window.pieces), key=lambda p: p.start
    ):
        assert start == packed_lengths[doc_index] and length > 0
        packed_lengths[doc_index] += length
    assert packed_lengths == lengths


def test_pack_lengths_fills_long_windows_from_shorter_buckets():
    windows = packing.pack_lengths([900, 124, 200, 56, 40, 24], _LENGTH_BUCKETS)
    actual = [
        (window.size, [piece.length for piece in window.pieces]) for window in windows
    ]
    assert actual == [(1024, [900, 124]), (256, [200, 56]), (64, [40, 24])]


def test_steps_have_uniform_window_size_similar_costs_and_equal_tokens_per_rank():
    windows = packing.pack_lengths([1024, 512, 512] * 2 + [256] * 8, _LENGTH_BUCKETS)
    steps = packing.schedule_balanced_steps(windows, _LENGTH_BUCKETS, ranks=2)
    actual = [
        sorted((rank, window.size, len(window.pieces)) for rank, window in step)
        for step in steps
    ]
    assert actual == [
        [(0, 256, 1)] * 4 + [(1, 256, 1)] * 4,
        [(0, 1024, 1), (1, 1024, 1)],
        [(0, 1024, 2), (1, 1024, 2)],
    ]


def test_packed_pieces_reconstruct_document_token_ids(
    spark, byte_level_with_specials, rows
):
    pieces = packing.pack(
        documents(spark, rows), byte_level_with_specials, pool_bytes=300_000
    ).collect()
    tokens, sequences = Counter(), defaultdict(list)
    for piece in pieces:
        ids = struct.unpack(f"<{piece.length}I", piece.packed_ids)
        tokens.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id, piece.context_size].append(
            (piece.offset, piece.length)
        )
        assert piece.ids_crc32 == zlib.crc32(piece.packed_ids)
    encoded = [
        (doc_id, [*json_tokenizer().encode(text or "").ids, 0]) for doc_id, text in rows
    ]
    assert tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    for (_, size), spans in sequences.items():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= size
    assert tokens.total() >= 0.99 * sum(size for _, size in sequences)


def test_packing_is_deterministic(spark, sample_dir):
    assert row_counter(queries.packed_sequences(spark, sample_dir)) == row_counter(
        queries.packed_sequences(spark, sample_dir)
    )


def test_packing_is_independent_of_partitioning_and_row_order(
    spark, byte_level_with_specials, sample_rows, configure
):
    rows = sample_rows + EDGE_CASE_ROWS
    expected = row_counter(
        packing.pack(
            documents(spark, rows).coalesce(1),
            byte_level_with_specials,
            pool_bytes=300_000,
        )
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    repartitioned_df = documents(spark, rows[::-1]).repartition(200)
    assert (
        row_counter(
            packing.pack(repartitioned_df, byte_level_with_specials, pool_bytes=300_000)
        )
        == expected
    )
