"""Helpers for the documents table, the input to every corpus operator: rows with a ``doc_id`` and a ``text``.

All operators follow the same conventions. Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Every row
is a document, even if its ``doc_id`` is null or duplicated. Other columns are ignored, regardless of name; an operator
that passes them through overwrites any that collide with its output columns. Long texts are never truncated, and an
empty input produces an empty result.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtone.llm.ragged import lengths_to_offsets
from threadtone.operators.joins import lookup_join
from threadtone.operators.ranking import first_per_group
from threadtone.sources.tables import table_path
from threadtone.storage import files

_SLICE_BYTES = 2 << 20
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each ``doc_id`` with ``quality`` 1 from the ``labels`` table, or return no rows if the table is missing."""
    path = table_path(data_dir, "labels")
    if not files.exists(spark, path):
        return files.read_parquet(spark, "doc_id BIGINT", [])
    return spark.read.parquet(path).where("quality = 1").select("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column as non-null, valid UTF-8."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, as the number of code points in the text."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def row_key() -> Column:
    """Return a non-null join key that identifies a row across scans of the table. Only duplicate rows share a key."""
    return (
        F.struct("doc_id", F.xxhash64("text"))
        .cast("STRUCT<doc_id BIGINT, variant BIGINT>")
        .alias("key")
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), F.struct("*").alias("row"))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results``, which must have at most one row per ``key``, onto the documents."""
    result_columns = results.drop("key").columns
    return lookup_join(
        _with_row_key(docs.drop(*result_columns)), results, ["key"]
    ).select("row.*", *result_columns)


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in ``keys``."""
    return lookup_join(_with_row_key(docs), keys, ["key"], "left_anti").select("row.*")


def select_distinct_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is in ``keys``, deduplicated by key."""
    return (
        first_per_group(_with_row_key(docs), ["key"], "key")
        .join(keys, "key", "left_semi")
        .select("row.*")
    )


def _slice_batches(batches: Batches, column: str, size: int) -> Batches:
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def map_slices(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
    column: str = "text",
    size: int = _SLICE_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` over batch slices holding about ``size`` bytes of ``column``, or one oversized value.

    Spark's default 64 MB batches would waste memory in both the JVM and the Python worker, so this also lowers the
    session's ``spark.sql.execution.arrow.maxBytesPerBatch`` unless it is already set.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_SETTING, _SLICE_BYTES)

    def process_partition(batches: Batches) -> Batches:
        yield from func(_slice_batches(batches, column, size))
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    init_task: Callable[[], Callable[[pa.Array], Sequence]],
    columns: str,
    source: str = "text",
) -> DataFrame:
    """Replace the non-null ``source`` column with ``columns`` computed from it by vectorized operations.

    Each task calls ``init_task`` once. The function it returns receives a few megabytes of complete texts per call,
    which bounds memory usage, and returns one array per new column.
    """
    added_schema = StructType.fromDDL(columns)
    df = df.drop(*added_schema.names)
    schema = StructType([*df.drop(source).schema.toNullable(), *added_schema])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Batches) -> Batches:
        compute = init_task()
        for batch in batches:
            yield pa.record_batch(
                [*batch.drop_columns(source).columns, *compute(batch[source])],
                schema=arrow_schema,
            )

    return map_slices(df, process_batches, schema, source)
