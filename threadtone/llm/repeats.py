"""Exact substring deduplication: remove every passage that occurs more than once, using bucketed suffix arrays.

A global suffix array would shuffle the corpus dozens of times, yet only the order of suffixes with a common prefix
matters, so the array is built in buckets. Each suffix is bucketed by the seed (minimizer) of its first *window* of
bytes, which co-locates all suffixes with the same window. Suffixes with a unique seed cannot match and are filtered
out. Consecutive suffixes usually share a bucket and are shuffled together as one *segment* of text. Each bucket is
sorted with the difference-cover algorithm, and adjacent suffixes are compared byte by byte. A bucket too large for
one task is sorted in slices, and one occurrence of each window per slice is then re-bucketed with a longer seed.
Seeds only affect partitioning, never what is removed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.llm.documents import (
    Batches,
    join_results,
    map_texts,
    row_key,
    sanitized_text,
)
from threadtone.llm.ragged import to_python_list, lengths_to_offsets, segment_ids
from threadtone.llm.seeds import MAX_TEXT_BYTES, SeedFinder
from threadtone.llm.spans import let
from threadtone.llm.suffix_array import flag_repeated_windows
from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import repartition_if_needed
from threadtone.storage.scratch import Workspace, materialize

BUCKET_BYTES = 512 << 10
_BYTES_PER_SORT = 128 << 10
_WINDOWS_PER_CHUNK = MAX_TEXT_BYTES // 2
# A seed with at most this many runs shares a bucket with the other seeds of the first chunk that contains it.
_SMALL_RUN_COUNT = 64
# Shorter windows produce so many runs that they should be released from disk before the texts are shuffled.
_SHORT_WINDOW_BYTES = 200
_RANGES_TYPE = "ARRAY<STRUCT<start BIGINT, end BIGINT>>"
# Byte-level regex patterns. A word is a run of anything other than ASCII whitespace.
_WORD = r"\S+"
_LETTERS = r"[0-9A-Za-z\x80-\xFF]*+"
_MARKS = r"[^\s0-9A-Za-z\x80-\xFF]*+"


def _split_into_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, so that each window falls in exactly one chunk."""
    texts = docs.select(
        row_key(), sanitized_text().cast("binary").alias("bytes")
    ).where(F.length("bytes") >= window)
    starts = F.sequence(F.lit(0), F.length("bytes") - window, F.lit(_WINDOWS_PER_CHUNK))
    return texts.withColumn("offset", F.explode(starts)).select(
        F.struct("key", "offset").alias("piece"),
        F.substring(
            "bytes", F.col("offset") + 1, F.lit(_WINDOWS_PER_CHUNK + window - 1)
        ).alias("bytes"),
        F.lit(1).alias("copies"),
    )


def _merge_sorted_ranges(ranges_col: str, *match_fields: str) -> Column:
    """Merge adjacent or overlapping ranges with equal ``match_fields``. Both starts and ends must be ascending."""

    def can_merge(left: str, right: str) -> str:
        conditions = [
            f"{left}.end >= {right}.start",
            *(f"{left}.{field} = {right}.{field}" for field in match_fields),
        ]
        return f"({' AND '.join(conditions)})"

    first_ranges = f"filter({ranges_col}, (own, i) -> {can_merge(f'get({ranges_col}, i - 1)', 'own')} IS NOT TRUE)"
    last_ranges = f"filter({ranges_col}, (own, i) -> {can_merge('own', f'get({ranges_col}, i + 1)')} IS NOT TRUE)"
    return F.zip_with(
        F.expr(first_ranges),
        F.expr(last_ranges),
        lambda first, last: first.withField("end", last["end"]),
    )


def _merge_ranges_by_key(df: DataFrame) -> DataFrame:
    """Merge duplicate, adjacent and overlapping ``ranges`` into one row per ``key``."""
    ranges = F.flatten(F.collect_set("ranges"))
    # Sorting starts and ends independently preserves coverage and guarantees ascending ends.
    bounds = df.groupBy("key").agg(
        *(F.sort_array(ranges[name]).alias(name) for name in ("start", "end"))
    )
    return bounds.withColumn("ranges", F.arrays_zip("start", "end")).select(
        "key", _merge_sorted_ranges("ranges").alias("ranges")
    )


class _Segment(NamedTuple):
    bucket: int
    digest: bytes
    bytes: bytes
    copies: int
    is_sliced: bool


def _batch_by_bucket(batches: Batches) -> Iterator[list[_Segment]]:
    """Group bucket-sorted rows into lists large enough to justify a suffix array, without splitting a bucket."""
    rows = (
        row
        for batch in batches
        for row in map(
            _Segment, *(to_python_list(batch[name]) for name in _Segment._fields)
        )
    )
    buffer, buffered_bytes = [], 0
    for _, bucket in groupby(rows, attrgetter("bucket")):
        for segment in bucket:
            buffer.append(segment)
            buffered_bytes += len(segment.bytes)
        if buffered_bytes >= _BYTES_PER_SORT:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _flags_to_ranges(flags: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert byte flags to ranges per segment. A segment's last byte starts no window, so no range spans segments."""
    starts, ends = np.flatnonzero(np.diff(flags, prepend=False)).reshape(-1, 2).T
    range_offsets = np.searchsorted(starts, offsets)
    segment_starts = offsets[segment_ids(range_offsets)]
    ranges = pa.StructArray.from_arrays(
        [starts - segment_starts, ends - segment_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(range_offsets, ranges)


def _find_repeated_windows(batches: Batches, window: int) -> Batches:
    """Yield the ranges of ``repeated`` windows and of ``first`` occurrences for each distinct segment.

    A duplicated segment is sorted once and all its windows count as repeated. Only segments in sliced buckets retain
    their ``bytes``.
    """
    for rows in _batch_by_bucket(batches):
        segments = [row.bytes for row in rows]
        offsets = lengths_to_offsets(list(map(len, segments)))
        is_start = (
            np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1]) >= window
        )
        is_repeated, is_first = flag_repeated_windows(
            np.frombuffer(b"".join(segments), np.uint8), is_start, window
        )
        is_repeated |= is_start & np.repeat(
            [row.copies > 1 for row in rows], np.diff(offsets)
        )
        ranges = [_flags_to_ranges(flags, offsets) for flags in (is_repeated, is_first)]
        sliced_bytes = pa.array(
            [row.bytes if row.is_sliced else None for row in rows], pa.binary()
        )
        yield pa.record_batch(
            [[row.digest for row in rows], sliced_bytes, *ranges],
            ["digest", "bytes", "repeated", "first"],
        )


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds repeated windows in chunks with columns ``bytes``, ``copies`` and ``piece`` (a key and an offset)."""

    workspace: Workspace
    window: int
    bucket_bytes: int

    def _stretches(self, chunks: DataFrame, seed_length: int) -> DataFrame:
        """Extract the segments whose seeds occur more than once, each with its ``bucket`` and ``offset``."""
        finder_factory = partial(SeedFinder, self.window, seed_length)
        seeded = map_texts(
            repartition_if_needed(chunks), finder_factory, SeedFinder.RUNS, "bytes"
        )
        # A chunk has many runs, so shuffle them with a numeric surrogate key instead of the full key.
        seeded = self.workspace.store(
            seeded.withColumn("number", F.monotonically_increasing_id())
        )
        runs = seeded.select("number", "copies", F.inline("runs"))
        can_share_bucket = (F.count("*") <= _SMALL_RUN_COUNT) & F.lit(
            seed_length < self.window
        )
        seeds = runs.groupBy("seed").agg(
            F.sum(F.col("copies") * F.col("occurrences")).alias("occurrences"),
            F.when(can_share_bucket, F.min(F.hash("number")))
            .otherwise(F.col("seed"))
            .alias("bucket"),
        )
        repeated_seeds = self.workspace.store(
            seeds.where(F.col("occurrences") > 1).select("seed", "bucket")
        )
        bucketed_runs = lookup_join(
            runs, repeated_seeds, ["seed"], "inner", salt_by="number"
        ).groupBy("number")
        bucketed_runs = bucketed_runs.agg(
            F.sort_array(F.collect_set(F.struct("start", "end", "bucket"))).alias(
                "runs"
            )
        )
        bucketed_runs = bucketed_runs.withColumn(
            "runs", _merge_sorted_ranges("runs", "bucket")
        )
        bucketed_runs = bucketed_runs.join(
            seeded.select("number", "piece"), "number"
        ).select("piece", "runs")
        intermediates = [seeded, repeated_seeds]
        if self.window < _SHORT_WINDOW_BYTES:
            bucketed_runs = self.workspace.store(bucketed_runs)
            self.workspace.release(*intermediates)
            intermediates = [bucketed_runs]
        chunk_runs = lookup_join(chunks, bucketed_runs, ["piece"], "inner").select(
            "*", F.inline_outer("runs")
        )
        size = F.col("end") - F.col("start") + self.window - 1
        extracted = chunk_runs.withColumns(
            {"bytes": F.substring("bytes", F.col("start") + 1, size), "size": size}
        )
        columns = [
            "piece",
            "start AS offset",
            "bucket",
            "copies",
            "size",
            "bytes",
            "unhex(sha2(bytes, 256)) AS digest",
        ]
        segments = self.workspace.store(extracted.selectExpr(*columns))
        self.workspace.release(*intermediates)
        return segments

    def repeated_windows(self, chunks: DataFrame, seed_length: int) -> DataFrame:
        """Return each ``key`` that has repeated windows, with the sorted ranges of their start positions."""
        segments = self._stretches(chunks, seed_length)
        bucket_sizes = (
            segments.select("bucket", "digest", "size").distinct().groupBy("bucket")
        )
        bucket_sizes = bucket_sizes.agg(
            F.ceil(F.sum("size") / self.bucket_bytes).alias("slices")
        )
        # Once the seed spans the whole window, each bucket holds one distinct window and cannot be split further.
        oversized_buckets = self.workspace.store(
            bucket_sizes.where((F.col("slices") > 1) & F.lit(seed_length < self.window))
        )
        distinct_segments = segments.groupBy("bucket", "digest", "bytes").agg(
            F.sum("copies").alias("copies")
        )
        sliced = lookup_join(
            distinct_segments, oversized_buckets, ["bucket"], salt_by="digest"
        ).withColumns(
            {
                "bucket": F.xxhash64("bucket", F.pmod(F.hash("digest"), "slices")),
                "is_sliced": F.isnotnull("slices"),
            }
        )
        partitioned = sliced.repartition("bucket").sortWithinPartitions("bucket")
        schema = f"digest BINARY, bytes BINARY, repeated {_RANGES_TYPE}, first {_RANGES_TYPE}"
        compared = self.workspace.store(
            partitioned.mapInArrow(
                partial(_find_repeated_windows, window=self.window), schema
            )
        )

        matches = compared.where(F.size("repeated") > 0).selectExpr(
            "digest AS key", "repeated AS ranges"
        )
        if not oversized_buckets.isEmpty():
            remaining = compared.where(F.isnotnull("bytes")).selectExpr(
                "digest", "bytes", "inline(first) AS (offset, end)"
            )
            bytes_expr = f"substring(bytes, offset + 1, end - offset + {self.window - 1}) AS bytes"
            remaining = self.workspace.store(
                remaining.selectExpr(
                    "(digest AS key, offset) AS piece", bytes_expr, "1 AS copies"
                )
            )
            matches = _merge_ranges_by_key(
                matches.union(
                    self.repeated_windows(
                        remaining, self.window - (self.window - seed_length) // 12
                    )
                )
            )
        segment_offsets = segments.selectExpr(
            "digest", "piece", "piece.offset + offset AS shift"
        )
        matched_segments = lookup_join(
            segment_offsets,
            matches.toDF("digest", "ranges"),
            ["digest"],
            "inner",
            salt_by="piece",
        )
        shifted_ranges = "transform(ranges, own -> (own.start + shift AS start, own.end + shift AS end)) AS ranges"
        return _merge_ranges_by_key(
            matched_segments.selectExpr("piece.key", shifted_ranges)
        )


def _count_words(padded_bytes: Column, span: Column) -> Column:
    """Count the words in a byte range of a text, given the text's bytes padded with a space on each side.

    A range often extends a few letters into the neighbouring words. Reading one extra byte on each side lets these
    partial words be detected and excluded.
    """
    extended_span = F.decode(
        F.substring(padded_bytes, span["start"] + 1, span["end"] - span["start"] + 2),
        "ISO-8859-1",
    )
    return F.regexp_count(
        F.regexp_replace(
            extended_span, rf"\A{_LETTERS}{_MARKS}|{_MARKS}{_LETTERS}\z", ""
        ),
        F.lit(_WORD),
    )


@dataclass(frozen=True)
class PassageThreshold:
    """Minimum passage length: ``min_bytes`` bytes or, if set, ``min_words`` words regardless of byte length."""

    min_bytes: int = 400
    min_words: int | None = None

    def __post_init__(self) -> None:
        if self.min_words is not None and self.min_words < 2:
            raise ValueError("min_words must be at least 2")

    @property
    def window(self) -> int:
        """The byte length of the shortest possible passage, allowing for single-byte words separated by spaces."""
        return (
            min(self.min_bytes, 2 * self.min_words - 1)
            if self.min_words
            else self.min_bytes
        )

    def among(self, spans: Column) -> Column:
        """Filter spans of a row's ``text``, each at least one window long, to those with enough bytes or words."""

        def filter_spans(padded_bytes: Column) -> Column:
            def meets_threshold(span: Column) -> Column:
                return (span["end"] - span["start"] >= self.min_bytes) | (
                    _count_words(padded_bytes, span) >= self.min_words
                )

            return F.filter(spans, meets_threshold)

        if self.window == self.min_bytes:
            return spans
        return F.when(
            spans.isNotNull(),
            let(
                F.concat(F.lit(" "), sanitized_text(), F.lit(" ")).cast("binary"),
                filter_spans,
            ),
        )


def find_repeats(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each ``key`` with repeated substrings of ``min_bytes``, and the ``ranges`` each run of them covers.

    ``bucket_bytes`` limits how much one task sorts at once and does not affect the result.
    """
    if not 2 <= min_bytes <= _WINDOWS_PER_CHUNK:
        raise ValueError(f"min_bytes must be from 2 to {_WINDOWS_PER_CHUNK}")
    with Workspace(docs.sparkSession) as workspace:
        windows = _RepeatFinder(workspace, min_bytes, bucket_bytes).repeated_windows(
            _split_into_chunks(docs, min_bytes), min_bytes // 2
        )
        byte_ranges = F.transform(
            "ranges",
            lambda start_range: start_range.withField(
                "end", start_range["end"] + min_bytes - 1
            ),
        )
        return materialize(windows.withColumn("ranges", byte_ranges))


def with_repeats(
    docs: DataFrame,
    thresholds: Mapping[str, PassageThreshold],
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add a column of maximal repeated byte ranges for each named threshold."""
    repeat_dfs = (
        find_repeats(docs, threshold.window, bucket_bytes).toDF("key", name)
        for name, threshold in thresholds.items()
    )
    df = join_results(
        docs, reduce(lambda left, right: left.join(right, "key", "full"), repeat_dfs)
    )
    for name, threshold in thresholds.items():
        df = df.withColumn(name, F.coalesce(threshold.among(F.col(name)), F.array()))
        df = df.withColumn(name, _merge_sorted_ranges(name))
    return df


def _remove_byte_ranges(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    kept_bytes, kept_texts = [], []
    for text, spans in zip(
        to_python_list(texts.cast(pa.binary())), repeats.to_pylist()
    ):
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        parts = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        kept_bytes.append(b"".join(parts))
        kept_texts.append("".join(part.decode(errors="ignore") for part in parts))
    fields = [pa.array(kept_bytes, pa.binary()), pa.array(kept_texts, pa.string())]
    return pa.StructArray.from_arrays(fields, ["bytes", "text"])


def remove_spans(spans: Column) -> tuple[Column, Column]:
    """Remove the given byte ranges from a row's ``text`` and return the remainder as bytes and as valid text."""
    has_spans = F.size(spans) > 0
    # Marking the UDF nondeterministic stops Catalyst from duplicating it, and the span computation, in a later filter.
    remove_ranges_udf = F.arrow_udf(
        _remove_byte_ranges, "bytes BINARY, text STRING"
    ).asNondeterministic()
    remainder = remove_ranges_udf(
        F.when(has_spans, sanitized_text()).otherwise(""), spans
    )
    kept_bytes = F.when(has_spans, remainder["bytes"]).otherwise(
        sanitized_text().cast("binary")
    )
    return kept_bytes, F.when(has_spans, remainder["text"]).otherwise(F.col("text"))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_bytes: int = BUCKET_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Add the repeated byte ranges as ``repeats``, and the remaining content as ``kept_bytes`` and ``kept_text``.

    A byte is removed if it is part of a substring of ``min_bytes`` UTF-8 bytes that also starts at another position, in
    the same or any other document. All occurrences are removed, including every copy in duplicate rows. Null, empty and
    shorter texts are unchanged, very long texts are searched in full, and empty input gives empty output. ``kept_text``
    also omits the leftover bytes of any character split by a range.

    If ``min_words`` is set, repeated passages of that many words are also removed, regardless of byte length. A span is
    then removed if it has enough words or bytes and each of its ``2 * min_words - 1``-byte windows is repeated. Repeats
    that overlap by nearly a full window therefore count as one passage; those that are merely adjacent do not.
    """
    df = with_repeats(
        docs, {"repeats": PassageThreshold(min_bytes, min_words)}, bucket_bytes
    )
    kept_bytes, kept_text = remove_spans(F.col("repeats"))
    return df.withColumns({"kept_bytes": kept_bytes, "kept_text": kept_text})


def drop_repeats(
    docs: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` from :func:`remove_repeats`, dropping documents that become blank."""
    other_columns = F.struct("*").withField("text", F.lit("")).alias("row")
    deduplicated = remove_repeats(
        docs.select("doc_id", "text", other_columns), min_bytes, min_words=min_words
    )
    retained = deduplicated.where(
        (F.size("repeats") == 0) | F.col("kept_text").rlike(r"\S")
    )
    return retained.select(
        F.col("row").withField("text", F.col("kept_text")).alias("row")
    ).select("row.*")
