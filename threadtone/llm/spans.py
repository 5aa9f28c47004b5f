"""Column expressions that find and replace text spans in near-linear time, without exploding or shuffling rows."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    strides = F.expr(f"array{tuple(1 << power for power in range(31))}")
    return let(
        values,
        lambda arr: F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(arr)), arr, scan_step
        ),
    )


def regex_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` (in code points) and ``value``.

    Spark has no built-in for match offsets, so they are derived from the cumulative lengths of the matches and the
    gaps between them.
    """

    def build_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = _prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            add,
        )
        return F.zip_with(values, ends, to_span)

    def to_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        matches,
        lambda values: F.when(F.size(values) > 0, build_spans(values)).otherwise(
            F.array()
        ),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each run of overlapping or adjacent spans with ``replacement``. ``spans`` must be sorted by ``start``."""

    def find_gaps(running_max_ends: Column) -> Column:
        starts = F.array_prepend(running_max_ends, 0)
        ends = F.array_append(spans["start"], F.length(text))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )
        return F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == F.size(spans)),
        )

    # Indexing by code point scans from the start of the string, so take substrings from short blocks of the text.
    def extract_substring(blocks: Column, gap: Column) -> Column:
        first_block, last_block = (
            (gap[name] / _BLOCK_SIZE).cast("int") for name in ("start", "end")
        )
        enclosing_text = F.array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        return F.substring(
            enclosing_text, gap["start"] % _BLOCK_SIZE + 1, gap["end"] - gap["start"]
        )

    def extract_gap_texts(blocks: Column) -> Column:
        return F.transform(
            find_gaps(_prefix_scan(spans["end"], F.greatest)),
            lambda gap: extract_substring(blocks, gap),
        )

    gap_texts = let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0),
        extract_gap_texts,
    )
    return F.when(F.size(spans) > 0, F.array_join(gap_texts, replacement)).otherwise(
        text
    )
