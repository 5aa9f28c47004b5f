"""Split a corpus into deterministic parts in ``doc_id`` order, independent of file layout and parallelism.

Only ids and sizes are sorted to find the boundaries. Text is shuffled once, directly to the task that handles its part.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtone.llm.documents import Batches, map_slices, sanitized_text
from threadtone.llm.vocabularies import CachingEncoder, Vocabulary
from threadtone.operators.ranking import with_global_prefix_sums
from threadtone.storage.scratch import Workspace

# Tasks process ranges of whole parts. Capping the range count keeps the broadcast boundary keys within 4 MB.
_MAX_RANGES = 1 << 18
# Added to each row's text size, so that even a part of empty texts is bounded and has fewer tokens than bytes.
_ROW_OVERHEAD_BYTES = 16
_SORT_COLUMNS = ["place", "variant"]
_MIN_DOC_ID = -(1 << 63)

# Called with the part id, its ``doc_id`` values, the flattened token ids, and each document's offset into them.
PartHandler = Callable[[int, pa.Array, np.ndarray, np.ndarray], list]


def _compute_range_boundaries(rows: DataFrame, part_bytes: int) -> pa.Table:
    """Return the first sort key of each range, in order, with its cumulative byte offset in ``before``."""
    with Workspace(rows.sparkSession) as workspace:
        sizes = workspace.store(
            rows.groupBy(_SORT_COLUMNS).agg(F.sum("size").alias("size"))
        )
        total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
        range_bytes = part_bytes * (total_bytes // (part_bytes * _MAX_RANGES) + 1)
        with_offsets = with_global_prefix_sums(
            sizes, _SORT_COLUMNS, {"before": F.col("size")}, workspace
        )
        ranges = with_offsets.groupBy(F.expr(f"before DIV {range_bytes}"))
        boundaries = ranges.agg(
            F.min(F.struct("before", *_SORT_COLUMNS)).alias("first")
        )
        return boundaries.select("first.*").toArrow().sort_by("before")


def _slice_by_part(
    batches: Batches, range_offsets: np.ndarray, part_bytes: int
) -> Iterator[tuple]:
    """Split sorted batches at part boundaries and yield ``(part_id, batch_slice)`` pairs."""
    current_range = current_part = part_id = None
    for batch in batches:
        part_ids = []
        for range_id, size in zip(
            batch["range"].to_pylist(), batch["size"].to_pylist()
        ):
            if range_id != current_range:
                current_range = range_id
                current_part = None
                byte_offset = int(range_offsets[range_id])
            if byte_offset // part_bytes != current_part:
                current_part = byte_offset // part_bytes
                part_id = byte_offset
            part_ids.append(part_id)
            byte_offset += size
        boundaries = np.flatnonzero(np.diff(part_ids, prepend=-1))
        yield from (
            (part_ids[start], batch[start:end])
            for start, end in pairwise([*boundaries, len(batch)])
        )


def map_encoded_parts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    part_bytes: int,
    handler: PartHandler,
    columns: str,
) -> DataFrame:
    """Encode documents, append ``end_id`` to each, and map each part through ``handler`` to arrays matching ``columns``.

    A part contains the documents that start in the same ``part_bytes`` interval of the corpus, so it exceeds that size
    by at most one document. Its id is its byte offset, and the gap to the next part's id exceeds its token count.
    Null document ids sort first, and ties on ``doc_id`` are broken by text hash.
    """
    if part_bytes < 1:
        raise ValueError("a part must hold at least one byte")
    spark = docs.sparkSession
    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(
        doc_id, F.coalesce(doc_id, F.lit(_MIN_DOC_ID)).alias("place"), sanitized_text()
    )
    rows = rows.withColumns(
        {
            "variant": F.xxhash64("text"),
            "size": F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES,
        }
    )
    boundaries = _compute_range_boundaries(rows, part_bytes)
    boundary_keys = spark.sparkContext.broadcast(
        np.rec.fromarrays([boundaries[name].to_numpy() for name in _SORT_COLUMNS])
    )
    range_offsets = spark.sparkContext.broadcast(boundaries["before"].to_numpy())
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf("int")
    def find_range_id(sort_ids: pa.Array, text_hashes: pa.Array) -> pa.Array:
        keys = np.rec.fromarrays([sort_ids.to_numpy(), text_hashes.to_numpy()])
        return pa.array(
            np.searchsorted(boundary_keys.value, keys, "right") - 1, pa.int32()
        )

    def process_partition(batches: Batches) -> Batches:
        encoder = CachingEncoder(vocabulary)
        for part_id, slices in groupby(
            _slice_by_part(batches, range_offsets.value, part_bytes), itemgetter(0)
        ):
            part = pa.concat_batches([batch_slice for _, batch_slice in slices])
            token_ids, offsets = encoder.encode(part["text"])
            with_end_tokens = np.insert(token_ids, offsets[1:], end_id).astype(
                "<u4"
            ), offsets + np.arange(len(offsets))
            yield pa.record_batch(
                handler(part_id, part["doc_id"], *with_end_tokens), schema=arrow_schema
            )

    num_partitions = min(
        max(len(boundaries), 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = rows.withColumn(
        "range", find_range_id(*_SORT_COLUMNS)
    ).repartitionById(num_partitions, "range")
    return map_slices(
        partitioned.sortWithinPartitions(_SORT_COLUMNS).drop(*_SORT_COLUMNS),
        process_partition,
        schema,
    )
