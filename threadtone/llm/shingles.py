"""Word shingling and exact blocking: split a corpus into blocks so that every similar pair shares a block.

Each shingle is stored as a 64-bit hash. Similar sets differ in only a few shingles, so if the shingles are hashed into
slightly more buckets than that, both sets match on several whole buckets (the pigeonhole principle), including one of
the rarest in each set. A bucket's hash is its *signature*, and sets connected by these rare signatures form a block.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.graphs.components import label_components
from threadtone.llm.documents import map_texts
from threadtone.llm.ragged import (
    to_python_list,
    lengths_to_offsets,
    splitmix64_mix,
    window_hashes,
)
from threadtone.llm.splitting import split_words
from threadtone.operators.joins import lookup_join
from threadtone.storage.scratch import Workspace


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(lengths_to_offsets(list(map(len, arrays))), values)


def _compute_signatures(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash each bucket of a sorted shingle set. Buckets are equal-width ranges of the hash space."""
    lower_bounds = np.arange(num_buckets, dtype=np.uint64) * ((1 << 64) // num_buckets)
    prefix_sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(shingles, out=prefix_sums[1:])
    return np.diff(
        prefix_sums[np.searchsorted(shingles, lower_bounds)], append=prefix_sums[-1:]
    ) + splitmix64_mix(lower_bounds + num_buckets)


@dataclass(frozen=True)
class ShingleConfig:
    """Shingles of ``words`` consecutive words. Two sets are similar if their Jaccard similarity reaches ``threshold``."""

    words: int
    threshold: Fraction

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words, offsets = split_words(pc.ascii_lower(texts))
        encoded = words.cast(pa.binary()).dictionary_encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_python_list(encoded.dictionary)), np.uint64
        )
        # Zero-pad each text so that one with too few words still yields a single shingle.
        padded = np.insert(
            hashes[encoded.indices.to_numpy()],
            np.repeat(offsets[1:], self.words - 1),
            0,
        )
        shingles = window_hashes(padded, self.words)
        shingle_sets = []
        for i, (start, end) in enumerate(pairwise(offsets.tolist())):
            padded_start = start + i * (self.words - 1)
            count = max(end - start - self.words + 1, min(end - start, 1))
            doc_shingles = np.sort(shingles[padded_start : padded_start + count])
            shingle_sets.append(
                np.concatenate(
                    [
                        doc_shingles[:1],
                        doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                    ]
                )
            )
        return shingle_sets

    def _layouts(self, size: int) -> list[tuple[int, int]]:
        """Return the bucket counts for a set of this size, each with the minimum number a similar set must match.

        Set sizes are grouped into bands, and a pair uses the bucket count of its larger set's band.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        max_candidate_size = size * denominator // numerator
        layouts = []
        band_end = 0

        def max_differences(combined_size: int) -> int:
            return (
                combined_size * (denominator - numerator) // (denominator + numerator)
            )

        while band_end < max_candidate_size:
            band_end = math.ceil(band_end * 1.5) + 8
            if band_end >= size:
                num_buckets = max_differences(2 * band_end) * 5 // 4 + 3
                layouts.append(
                    (
                        num_buckets,
                        num_buckets
                        - max_differences(size + min(band_end, max_candidate_size)),
                    )
                )
        return layouts

    def _sketch(self, texts: pa.Array) -> list:
        shingle_sets = self._sets(texts)
        layouts = [self._layouts(len(shingles)) for shingles in shingle_sets]
        signatures = [
            _compute_signatures(shingles, num_buckets)
            for shingles, doc_layouts in zip(shingle_sets, layouts)
            for num_buckets, _ in doc_layouts
        ]
        min_matches = pa.array(
            [count for doc_layouts in layouts for _, count in doc_layouts], pa.int32()
        )
        bands = pa.StructArray.from_arrays(
            [_to_list_array(signatures), min_matches], ["signatures", "unchanged"]
        )
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        return [
            list(map(len, shingle_sets)),
            digests,
            pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, layouts))), bands
            ),
        ]

    def with_sets(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with its sorted ``shingles``."""
        return map_texts(
            df,
            lambda: lambda texts: [_to_list_array(self._sets(texts))],
            "shingles ARRAY<BIGINT>",
        )

    def with_sketches(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_shingles``, a ``digest`` of the shingle set (null if empty), and its ``bands``."""
        bands_schema = "bands ARRAY<STRUCT<signatures ARRAY<BIGINT>, unchanged INT>>"
        return map_texts(
            df,
            lambda: self._sketch,
            f"n_shingles BIGINT, digest BINARY, {bands_schema}",
        )


def row_node_id() -> Column:
    """Return the node ID for a ``row`` number. Hashing a single 64-bit value is collision-free and randomizes order."""
    return F.xxhash64("row")


def _find_shared_signatures(signatures: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the rows whose ``signature`` occurs more than once, with its ``count``."""
    shared_counts = workspace.store(
        signatures.groupBy("signature").count().where(F.col("count") > 1)
    )
    return workspace.replace(
        shared_counts,
        lookup_join(signatures, shared_counts, ["signature"], "inner", salt_by="row"),
    )


def find_candidate_blocks(
    sketches: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return the ``block`` of each ``node`` that may be similar to another, given each set's ``row`` and ``bands``."""
    bands = sketches.select("row", F.posexplode("bands").alias("band", "own"))
    signatures = bands.select(
        "row", "band", "own.unchanged", F.explode("own.signatures").alias("signature")
    )
    # Lower thresholds produce more signatures. Processing them in passes keeps each shuffle no larger than the corpus.
    num_passes = max(math.ceil(10 * (1 - threshold)), 1)
    pass_results = [
        _find_shared_signatures(
            signatures.where(f"pmod(signature, {num_passes}) = {n}"), workspace
        )
        for n in range(num_passes)
    ]
    grouped = (
        reduce(DataFrame.union, pass_results)
        .repartition("row")
        .groupBy("row", "band", "unchanged")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "signature")))[
        "signature"
    ]
    # Prefix filtering: similar sets share at least ``unchanged`` signatures, so drop the ``unchanged - 1`` most frequent.
    prefix = F.slice(
        rarest_first,
        1,
        F.greatest(F.count("*") - F.col("unchanged") + 1, F.lit(0)).cast("int"),
    )
    prefix_signatures = grouped.agg(prefix.alias("own")).select(
        row_node_id().alias("source"), F.explode("own").alias("signature")
    )
    prefix_signatures = workspace.store(prefix_signatures)
    workspace.release(*pass_results)
    representatives = prefix_signatures.groupBy("signature").agg(
        F.min("source").alias("target")
    )
    edges = lookup_join(
        prefix_signatures, representatives, ["signature"], salt_by="source"
    )
    return label_components(edges.where("source != target"), workspace).toDF(
        "node", "block"
    )
