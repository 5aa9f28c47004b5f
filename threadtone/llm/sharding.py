"""Partition a corpus into contiguous shards, minimizing the size of the largest shard."""

from bisect import bisect_left, bisect_right
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.llm.documents import join_results, row_key, sanitized_text
from threadtone.operators.joins import lookup_join
from threadtone.operators.ranking import with_global_prefix_sums
from threadtone.storage.scratch import Workspace, materialize

# A range of byte offsets whose endpoints are group boundaries. It may contain further boundaries.
Cell = tuple[int, int]


def _find_cell(cells: list[Cell], position: int) -> Cell:
    return cells[bisect_right(cells, position, key=itemgetter(0)) - 1]


def _greedy_cuts(cells: list[Cell], capacity: int, shards: int) -> list[int]:
    """Return each shard's end offset when filled greedily, assuming a cell can be split at any position."""
    cuts = [0]
    for _ in range(shards):
        max_end = cuts[-1] + capacity
        cuts.append(min(max_end, _find_cell(cells, max_end)[1]))
    return cuts[1:]


def _subdivide_cells(
    boundaries: DataFrame, cells: set[Cell], fan_out: int
) -> set[Cell]:
    """Split each cell into at most ``fan_out`` narrower cells."""
    cells_sql = ", ".join(
        f"struct({first}L AS first, {last}L AS last)" for first, last in cells
    )
    cell_boundaries = boundaries.selectExpr(
        "end",
        f"inline(filter(array({cells_sql}), cell -> end BETWEEN cell.first AND cell.last))",
    )
    subcells = cell_boundaries.groupBy(
        "first", F.expr(f"(end - first) DIV ((last - first) DIV {fan_out} + 1)")
    )
    return {
        (row.low, row.high)
        for row in subcells.agg(
            F.min("end").alias("low"), F.max("end").alias("high")
        ).collect()
    }


def minimax_cuts(boundaries: DataFrame, shards: int, fan_out: int = 256) -> list[int]:
    """Return each shard's end offset, chosen from the ``end`` offsets of the groups.

    Binary search finds the smallest capacity at which greedy filling covers the corpus. The search sees only cells,
    not individual boundaries, so this capacity is a lower bound. Spark subdivides the cells that contain a cut until
    every cut is an actual boundary, at which point the capacity is also feasible and therefore optimal. Each pass
    collects at most ``shards * fan_out`` cells, regardless of the number of groups.
    """
    first_end, total_size = boundaries.agg(F.min("end"), F.max("end")).fillna(0).first()
    cells = [(0, 0), (first_end, total_size)]
    while True:
        capacity = bisect_left(
            range(total_size),
            True,
            key=lambda size: _greedy_cuts(cells, size, shards)[-1] == total_size,
        )
        cuts = _greedy_cuts(cells, capacity, shards)
        unresolved_cells = {
            _find_cell(cells, cut) for cut in cuts if cut not in _find_cell(cells, cut)
        }
        if not unresolved_cells:
            return cuts
        cells = sorted(
            set(cells) - unresolved_cells
            | _subdivide_cells(boundaries, unresolved_cells, fan_out)
        )


def _compute_shard_layout(docs: DataFrame, shards: int) -> DataFrame:
    if shards < 1:
        raise ValueError("there must be at least one shard")
    doc_stats = docs.select(
        row_key(), sanitized_text().cast("binary").alias("bytes")
    ).select(
        "key",
        (F.length("bytes").cast("long") + 1).alias("size"),
        F.crc32("bytes").alias("text_crc32"),
        F.unhex(F.sha2("bytes", 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    with Workspace(docs.sparkSession) as workspace:
        df = workspace.store(doc_stats)
        groups = df.groupBy("digest").agg(F.min("key.doc_id").alias("first_id"))
        df = workspace.replace(df, lookup_join(df, groups, ["digest"], salt_by="row"))
        prefix_sum_columns = {"start": F.col("size"), "position": F.lit(1)}
        with_offsets = workspace.store(
            with_global_prefix_sums(
                df, ["first_id", "digest", "key", "row"], prefix_sum_columns, workspace
            )
        )
        boundaries = workspace.store(
            with_offsets.groupBy("digest")
            .agg(F.expr("max(start + size) AS end"))
            .select("end")
        )
        cuts = F.array(*map(F.lit, minimax_cuts(boundaries, shards)))

        sharded = with_offsets.withColumn(
            "shard", F.size(F.filter(cuts, lambda cut: cut <= F.col("start")))
        )
        shard_starts = F.broadcast(
            sharded.groupBy("shard").agg(F.min("position").alias("opening"))
        )
        columns = ["key", "size", "text_crc32", "shard", "position - opening AS slot"]
        return materialize(sharded.join(shard_starts, "shard").selectExpr(*columns))


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and zero-based ``slot`` within the shard.

    ``size`` is the text's UTF-8 byte length plus one, so a null text has size 1. Identical texts, including duplicate
    rows, form a group that is never split across shards. Groups are ordered by their smallest ``doc_id``, then by text
    digest; rows within a group are ordered by ``doc_id``, nulls first. Trailing shards are empty if there are too few
    groups, or if one very large group raises the capacity enough for the rest to fit in fewer shards. Very long texts
    count at their full size, and empty input gives empty output.
    """
    return _compute_shard_layout(docs, shards).select(
        "key.doc_id", "size", "text_crc32", "shard", "slot"
    )


def write_shards(docs: DataFrame, output_dir: str, shards: int = 16) -> None:
    """Write the documents, with all their columns, to ``<output_dir>/shard=<n>/`` according to :func:`assign_shards`.

    A shard may span multiple files; reading them in filename order yields its rows in slot order.
    """
    assignments = (
        _compute_shard_layout(docs, shards)
        .groupBy("key")
        .agg(F.min(F.struct("shard", "slot")).alias("shard"))
    )
    sorted_docs = (
        join_results(docs, assignments)
        .orderBy("shard.shard", "shard.slot")
        .withColumn("shard", F.col("shard.shard"))
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)
