"""Sharded storage for a tokenized corpus, supporting reads, counts and searches without a separate index.

``shards/`` contains one Zstandard-compressed Parquet file per shard. Its single row holds the bit planes of a wavelet
matrix with their rank directories, plus each document's id and end offset. ``manifest/`` records each shard's global
start offset. All I/O goes through Spark, so a store can live on any file system that Spark supports.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtone.llm.documents import Batches
from threadtone.llm.parts import map_encoded_parts
from threadtone.llm.ragged import to_binary_array
from threadtone.llm.vocabularies import Vocabulary
from threadtone.llm.wavelet_matrix import BitPlane, WaveletMatrix
from threadtone.operators.ranking import with_global_prefix_sums
from threadtone.storage import files
from threadtone.storage.scratch import Workspace, materialize

SHARD_BYTES = 8 << 20

_SHARD_SCHEMA = """shard BIGINT, shard_tokens BIGINT, doc_ids ARRAY<BIGINT>, doc_ends ARRAY<BIGINT>,
    planes ARRAY<STRUCT<bits BINARY, directory BINARY>>"""
_MANIFEST_SCHEMA = "shard BIGINT, shard_tokens BIGINT, shard_start BIGINT"
# Positions are binned into chunks of 2**_CHUNK_BITS tokens so they can be matched to shards with an equi-join.
_CHUNK_BITS = 20


@dataclass(frozen=True)
class _Shard:
    """A shard loaded into task memory. Document ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    row: pa.RecordBatch
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def open(cls, row: pa.RecordBatch) -> "_Shard":
        planes = [BitPlane.from_bytes(**plane) for plane in row["planes"][0].as_py()]
        bounds = np.append(0, row["doc_ends"].flatten())
        return cls(
            row,
            row["doc_ids"].flatten(),
            bounds,
            WaveletMatrix(int(bounds[-1]), planes),
        )


def _build_shard_row(
    number: int, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> list:
    planes = [plane.to_bytes() for plane in WaveletMatrix.of(ids).planes]
    return [[number], [len(ids)], [doc_ids.to_pylist()], [offsets[1:]], [planes]]


def _map_shards(
    shards_df: DataFrame, query_fn: Callable[[_Shard], Iterator[list]], result_ddl: str
) -> DataFrame:
    """Apply ``query_fn`` to each shard and prepend ``shard``. It may yield any number of ``result_ddl`` batches."""
    schema = StructType.fromDDL(f"shard BIGINT, {result_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            for arrays in query_fn(_Shard.open(row)):
                yield pa.record_batch(
                    [pa.repeat(row["shard"][0], len(arrays[0])), *arrays],
                    schema=arrow_schema,
                )

    return shards_df.mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class TokenStore:
    """A token store rooted at ``folder``. ``position`` and ``start`` are global token offsets across all documents."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        vocabulary: Vocabulary,
        folder: str,
        end_id: int,
        shard_bytes: int = SHARD_BYTES,
    ) -> "TokenStore":
        """Tokenize the documents and write them to a new folder in ``doc_id`` order, appending ``end_id`` to each.

        Each shard covers about ``shard_bytes`` of text. Documents are never split, so a very long one produces a larger
        shard. A null or empty text is stored as just ``end_id``, null ids sort first, and duplicate rows are preserved.
        Other columns are ignored, and empty input produces an empty store. The manifest is written last and acts as
        the commit marker: a store without it is incomplete.
        """
        store = cls(docs_df.sparkSession, folder)
        shards_df = map_encoded_parts(
            docs_df, vocabulary, end_id, shard_bytes, _build_shard_row, _SHARD_SCHEMA
        )
        options = {
            "compression": "zstd",
            "maxRecordsPerFile": 1,
            "parquet.enable.dictionary": False,
        }
        shards_df.write.options(**options).parquet(f"{folder}/shards")
        with Workspace(store.spark) as workspace:
            shard_sizes_df = workspace.store(
                store._shards().select("shard", "shard_tokens")
            )
            manifest_df = with_global_prefix_sums(
                shard_sizes_df,
                ["shard"],
                {"shard_start": F.col("shard_tokens")},
                workspace,
            )
            files.write_once(manifest_df, f"{folder}/manifest", even_if_empty=True)
        return store

    def manifest(self) -> DataFrame:
        """Return each ``shard`` with its global offset (``shard_start``) and token count (``shard_tokens``)."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens``, ``packed_ids`` and the ``ids_crc32`` checksum for each document.

        Token ids are packed as little-endian unsigned 32-bit integers.
        """

        def decode_documents(shard: _Shard) -> Iterator[list]:
            packed_ids = to_binary_array(
                shard.matrix.values().astype("<u4"), 4 * shard.bounds
            )
            yield [shard.doc_ids, shard.bounds[:-1], np.diff(shard.bounds), packed_ids]

        docs_df = _map_shards(
            self._shards(),
            decode_documents,
            "doc_id BIGINT, start BIGINT, n_tokens BIGINT, packed_ids BINARY",
        )
        return self._placed(
            docs_df.withColumn("ids_crc32", F.crc32("packed_ids")), "start"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id`` per document that contains it, without decoding any shard."""

        def count_occurrences(shard: _Shard) -> Iterator[list]:
            for token_id in set(token_ids):
                counts = shard.matrix.count(token_id, shard.bounds)
                doc_indices = np.flatnonzero(counts)
                yield [
                    np.full(len(doc_indices), token_id),
                    shard.doc_ids.take(doc_indices),
                    counts[doc_indices],
                ]

        return _map_shards(
            self._shards(),
            count_occurrences,
            "token_id BIGINT, doc_id BIGINT, occurrences BIGINT",
        ).drop("shard")

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return every ``position`` of each ``token_id``, with its ``doc_id`` and ``offset``. No shard is decoded."""

        def find_occurrences(shard: _Shard) -> Iterator[list]:
            for token_id in set(token_ids):
                positions = shard.matrix.occurrences(token_id)
                doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
                yield [
                    np.full(len(positions), token_id),
                    positions,
                    shard.doc_ids.take(doc_indices),
                    positions - shard.bounds[doc_indices],
                ]

        matches_df = _map_shards(
            self._shards(),
            find_occurrences,
            "token_id BIGINT, position BIGINT, doc_id BIGINT, offset BIGINT",
        )
        return self._placed(matches_df, "position")

    def find(self, sequences: Sequence[Sequence[int]]) -> DataFrame:
        """Return the start ``position``, ``doc_id`` and in-document ``offset`` of every match of the token sequences.

        ``sequence`` is the index into ``sequences``. Matches may overlap but never cross a document boundary. The cost
        scales with the frequency of a sequence's rarest token, and no shard is decoded.
        """
        if not all(map(len, sequences)):
            raise ValueError("a sequence needs at least one id")

        def find_sequences(shard: _Shard) -> Iterator[list]:
            for sequence_index, token_ids in enumerate(sequences):
                positions = shard.matrix.find(token_ids)
                doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
                is_within_doc = (
                    positions + len(token_ids) <= shard.bounds[doc_indices + 1]
                )
                positions = positions[is_within_doc]
                doc_indices = doc_indices[is_within_doc]
                yield [
                    np.full(len(positions), sequence_index),
                    positions,
                    shard.doc_ids.take(doc_indices),
                    positions - shard.bounds[doc_indices],
                ]

        matches_df = _map_shards(
            self._shards(),
            find_sequences,
            "sequence BIGINT, position BIGINT, doc_id BIGINT, offset BIGINT",
        )
        return self._placed(matches_df, "position")

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``. Null and out-of-range positions are dropped."""

        def lookup_tokens(shard: _Shard) -> Iterator[list]:
            local_positions = shard.row["wanted"].flatten().to_numpy()
            yield [local_positions, shard.matrix.access(local_positions)]

        position = F.col("position").cast("long")
        shard_start = F.col("shard_start")
        last_position = shard_start + F.col("shard_tokens") - 1
        chunk_ids = F.sequence(
            F.shiftright(shard_start, _CHUNK_BITS),
            F.shiftright(last_position, _CHUNK_BITS),
        )
        binned_df = (
            positions_df.select(position)
            .distinct()
            .withColumn("stretch", F.shiftright(position, _CHUNK_BITS))
        )
        candidates_df = binned_df.join(
            self.manifest().withColumn("stretch", F.explode(chunk_ids)), "stretch"
        )
        grouped_by_shard = candidates_df.where(
            position.between(shard_start, last_position)
        ).groupBy("shard")
        requests_df = materialize(
            grouped_by_shard.agg(F.collect_list(position - shard_start).alias("wanted"))
        )
        tokens_df = _map_shards(
            self._shards().join(requests_df, "shard"),
            lookup_tokens,
            "position BIGINT, token_id BIGINT",
        )
        return self._placed(tokens_df, "position")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def _placed(self, results_df: DataFrame, position_col: str) -> DataFrame:
        """Convert shard-local positions to global ones. Only query results are joined, never the shard data."""
        global_df = results_df.join(self.manifest(), "shard").withColumn(
            position_col, F.col(position_col) + F.col("shard_start")
        )
        return global_df.select(results_df.drop("shard").columns)
