"""Exact set-similarity self-join under Jaccard distance, using recursive Voronoi partitioning (Jacox and Samet, 2008).

Each region selects a few pivots and computes every member's distance to them, which resolves all pairs involving a
pivot. The remaining members are assigned to the cell of their nearest pivot, or to an outlier cell if no pivot is
close. By the triangle inequality, a member can only have matches in another cell if it lies within a window along the
boundary, in which case it is replicated to that cell. Cells become the regions of the next level. A region that is
small, or that pivots cannot split, is joined in tiles of bounded size.

Two members are not compared if their ``settled`` bitmasks overlap. A shared bit means that both are replicas in the
cell, and so are compared elsewhere; that both link to the same pivot, and so are already connected; or that both have
too many unique shingles to match, as is typical of pages generated from one template.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.llm.ragged import lengths_to_offsets, segment_ids
from threadtone.operators.joins import lookup_join
from threadtone.operators.ranking import top_n_per_group
from threadtone.storage.scratch import Workspace

_NUM_PIVOTS = 4
_FAR_DISTANCE_THRESHOLD = 0.5
_OWN_WORDING_BIT = 62
_MAX_LEVELS = _OWN_WORDING_BIT // (_NUM_PIVOTS + 1)
_MAX_REMAINING_WORK_RATIO = 0.75
_SHINGLES_PER_TILE_SIDE = 1 << 19
_SHINGLES_PER_MATMUL = 4096


def _intersections(left: pa.ListArray, right: pa.ListArray, same: bool) -> np.ndarray:
    """Compute pairwise intersection sizes for two lists of sets by multiplying 0/1 matrices of shared shingles."""
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [len(left.flatten())])
    is_shared = (
        np.minimum(
            *(np.bincount(side, minlength=len(encoded.dictionary)) for side in codes)
        )
        > same
    )
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    width = is_shared.sum()
    rows = [
        segment_ids(lengths_to_offsets(sets.value_lengths())) for sets in (left, right)
    ]
    sides = [
        (len(left), rows[0], columns[codes[0]]),
        (len(right), rows[1], columns[codes[1]]),
    ]
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, width, _SHINGLES_PER_MATMUL):
        end = min(start + _SHINGLES_PER_MATMUL, width)
        matrices = []
        for height, row, column in sides:
            in_chunk = (start <= column) & (column < end)
            matrices.append(np.zeros((height, end - start), np.float32))
            matrices[-1][row[in_chunk], column[in_chunk] - start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes


def _min_component_labels(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest index in its connected component."""
    roots = np.arange(count)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compare_tile_members(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare the members on side -1 of a tile with those on side 1, or those on side 0 with each other."""
    nodes, copies, sides = (
        tile[name].to_numpy() for name in ("node", "copies", "side")
    )
    sets = tile["shingles"].combine_chunks()
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    overlap = _intersections(sets.take(left), sets.take(right), not sides.any())
    sizes = sets.value_lengths().to_numpy()
    union = sizes[left, None] + sizes[right] - overlap
    is_match = (overlap * threshold.denominator >= union * threshold.numerator) & (
        left[:, None] != right
    )
    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left], link_counts[right] = (
        is_match @ copies[right],
        copies[left] @ is_match,
    )
    left_idx, right_idx = np.nonzero(is_match)
    roots = _min_component_labels(len(nodes), left[left_idx], right[right_idx])
    return pa.table(
        {"source": nodes, "target": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


@dataclass(frozen=True)
class MetricJoin:
    """Similarity self-join over rows of ``region``, ``node``, ``shingles`` and ``copies`` (the node's duplicate count).

    Unless ``count_links`` is set, pairs already connected through a pivot are skipped, so a dense cluster takes linear
    time. ``leaf_size`` and ``tile_size`` only tune performance and do not affect the result.
    """

    threshold: Fraction
    count_links: bool = False
    leaf_size: int = 64
    tile_size: int = 1024

    def _measure(self, members: DataFrame, level: int) -> DataFrame:
        """Compute each member's matching pivots (``linked``), nearest cell (``home``) and assigned ``cells``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        radius = float(1 - self.threshold) + 1e-9
        sampled = top_n_per_group(
            members, ["region"], [F.xxhash64("node", F.lit(level))], _NUM_PIVOTS, "rank"
        ).groupBy("region")
        pivots = sampled.agg(
            F.expr(
                "sort_array(collect_list(struct(rank, node, copies, settled, shingles))) AS pivots"
            )
        )
        with_distances = lookup_join(
            members, pivots, ["region"], "inner", salt_by="node"
        ).selectExpr(
            "*",
            "transform(pivots, pivot -> bigint(size(array_intersect(shingles, pivot.shingles)))) AS shared",
            "zip_with(pivots, shared, (pivot, n) -> size(shingles) - n + size(pivot.shingles)) AS unions",
            f"array_append(zip_with(shared, unions, (n, total) -> 1 - n / total), {_FAR_DISTANCE_THRESHOLD}D) AS distances",
            "int(array_position(distances, array_min(distances))) - 1 AS home",
            "nullif(array_position(pivots.node, node), 0) AS own_rank",
            f"""filter(pivots, (pivot, i) -> shared[i] * {denominator} >= unions[i] * {numerator}
                    AND pivot.settled & settled = 0 AND (own_rank IS NULL OR pivot.rank < own_rank)) AS linked""",
        )
        # Replicate members only to lower-numbered cells, so that each pair is compared once.
        in_window = f"distances[cell] <= least(distances[home] + {2 * radius}D, {_FAR_DISTANCE_THRESHOLD + radius}D)"
        pivot_bits = f"aggregate(linked, settled, (bits, pivot) -> bits | 1L << {level * (_NUM_PIVOTS + 1)} + pivot.rank)"
        return with_distances.selectExpr(
            "region",
            "node",
            "copies",
            f"{'settled' if self.count_links else pivot_bits} AS settled",
            "if(own_rank IS NULL, shingles, NULL) AS shingles",
            "transform(linked, pivot -> struct(pivot.node AS pivot, pivot.copies AS pivot_copies)) AS linked",
            "home",
            f"if(own_rank IS NULL, filter(sequence(0, home), cell -> {in_window}), NULL) AS cells",
        )

    def _divide(self, measured: DataFrame, level: int) -> DataFrame:
        """Partition non-pivot members into the next level's regions, flagged with ``is_large`` and ``is_leaf``."""
        non_pivots = measured.where("cells IS NOT NULL")
        cell_sizes = ", ".join(
            f"count_if(array_contains(cells, {cell}))"
            for cell in range(_NUM_PIVOTS + 1)
        )
        split_cost = (
            f"aggregate(array({cell_sizes}), 0D, (total, size) -> total + pow(size, 2))"
        )
        region_stats = non_pivots.groupBy("region").agg(
            F.expr(f"array({cell_sizes}) AS sizes"),
            F.expr(
                f"{split_cost} <= {_MAX_REMAINING_WORK_RATIO} * pow(count(*), 2) AS divides"
            ),
        )
        assigned = lookup_join(
            non_pivots, region_stats, ["region"], "inner", salt_by="node"
        )
        assigned = assigned.selectExpr(
            "*", "explode(if(divides, cells, array(home))) AS cell"
        )
        return assigned.selectExpr(
            "xxhash64(region, if(divides, cell, -1)) AS region",
            "node",
            "copies",
            f"settled | if(cell = home, 0L, 1L << {level * (_NUM_PIVOTS + 1)}) AS settled",
            "shingles",
            f"if(divides, sizes[cell], array_max(sizes)) > {self.leaf_size} AS is_large",
            f"NOT divides OR NOT is_large OR {level + 1 == _MAX_LEVELS} AS is_leaf",
        )

    def _settle_own_wording(self, members: DataFrame) -> DataFrame:
        """Apply the prefix filter to the rarest shingles: those unique to one member of a region.

        Two sets with similarity ``t`` overlap in ``2t / (1 + t)`` of their mean size, so at least one of them shares
        that fraction of its own shingles. Members that share a smaller fraction with their entire region need not be
        compared with each other, and a member that shares less than ``t`` cannot match and is dropped.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        by_shingle = members.selectExpr(
            "explode(shingles) AS shingle", "region", "node"
        ).groupBy("shingle", "region")
        unique_shingles = by_shingle.agg(
            F.count("*").alias("holders"), F.max("node").alias("node")
        ).where("holders = 1")
        size = F.size("shingles").cast("long")
        shared_count = size - F.coalesce("count", F.lit(0))
        low_overlap_bit = F.when(
            shared_count * (denominator + numerator) < 2 * numerator * size,
            1 << _OWN_WORDING_BIT,
        ).otherwise(0)
        with_counts = members.join(
            unique_shingles.groupBy("node", "region").count(),
            ["node", "region"],
            "left",
        )
        candidates = with_counts.where(shared_count * denominator >= numerator * size)
        return candidates.withColumn(
            "settled", F.col("settled").bitwiseOR(low_overlap_bit)
        ).select(members.columns)

    def _join_leaves(self, members: DataFrame) -> DataFrame:
        """Split members into slices by region and bitmask, then join a region's slices whose masks do not overlap."""
        num_slices = f"greatest(count(*) / {self.tile_size}, sum(size(shingles)) / {_SHINGLES_PER_TILE_SIDE})"
        slice_counts = members.groupBy("region", "settled").agg(
            F.expr(f"ceil({num_slices}) AS slices")
        )
        region_masks = slice_counts.groupBy("region").agg(
            F.expr("map_from_entries(collect_list((settled, slices))) AS masks")
        )
        tiled = (
            lookup_join(members, region_masks, ["region"], "inner", salt_by="node")
            .selectExpr(
                "*",
                "array(settled, pmod(node, masks[settled])) AS own",
                "explode(masks) AS (mask, slices)",
            )
            .where("mask & settled = 0")
            .selectExpr(
                "*",
                "explode(transform(sequence(0, slices - 1), slice -> array(mask, slice))) AS other",
            )
            .selectExpr(
                "concat(array(region), least(own, other), greatest(own, other)) AS tile",
                "int(own > other) - int(own < other) AS side",
                "node",
                "copies",
                "shingles",
            )
        )
        threshold = self.threshold
        return tiled.groupBy("tile").applyInArrow(
            lambda tile: _compare_tile_members(tile, threshold),
            "source BIGINT, target BIGINT, links BIGINT",
        )

    def connections(self, members: DataFrame, workspace: Workspace) -> DataFrame:
        """Return ``source`` to ``target`` edges with the same connected components as the full similarity graph.

        With ``count_links``, summing ``links`` for a source gives the total ``copies`` of all nodes similar to it.
        """
        members = members.withColumn("settled", F.lit(0).cast("long"))
        leaves = []
        edges = []
        for level in range(_MAX_LEVELS):
            measured = workspace.store(self._measure(members, level))
            pivot_links = measured.selectExpr("node", "copies", "inline(linked)")
            edges.append(
                pivot_links.selectExpr(
                    "stack(2, node, pivot, pivot_copies, pivot, node, copies)"
                )
            )
            partitioned = workspace.store(self._divide(measured, level))
            leaves.append(partitioned.where("is_leaf"))
            members = partitioned.where("NOT is_leaf")
            if members.isEmpty():
                break
        members = reduce(DataFrame.union, leaves)
        if not (large_leaves := members.where("is_large")).isEmpty():
            members = members.where("NOT is_large").union(
                workspace.store(self._settle_own_wording(large_leaves))
            )
        return workspace.store(
            reduce(DataFrame.union, edges, self._join_leaves(members))
        )
