"""Louvain community detection (Blondel, Guillaume, Lambiotte and Lefebvre, 2008) with parallel node moves.

Weights stay integers and hashes drive all sampling and tie-breaking, so the result does not depend on partitioning.
"""

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.graphs.accounts import (
    AccountGraph,
    map_edges_to_groups,
    symmetrize_edges,
)
from threadtone.operators.concurrency import run_concurrently
from threadtone.operators.joins import lookup_join
from threadtone.storage.scratch import Workspace

# Simultaneous moves can cancel out, so a single sweep without a modularity gain does not imply convergence.
_MAX_SWEEPS_WITHOUT_GAIN = 4
# Nodes above this degree are hubs. Shuffling all of a hub's edges to one task would cause skew.
_HUB_DEGREE = 250_000


class _LouvainSearch:
    """Louvain optimization for one platform. Edges are symmetric and carry the ``degree`` of their source."""

    def __init__(self, workspace: Workspace, total_degree: int, tolerance: float):
        self._workspace = workspace
        self._total = total_degree
        self._tolerance = tolerance
        self._sweeps = count()

    def _as_graph(self, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Merge parallel edges and assign each ``node`` to a singleton ``group``. Return the edges and nodes.

        Each node gets one zero-weight self-loop, so its current group is always a candidate.
        """
        merged_edges = self._workspace.store(
            edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
        )
        degrees = merged_edges.groupBy("source").agg(F.sum("weight").alias("degree"))
        nodes = self._workspace.store(
            degrees.selectExpr("source AS node", "source AS group", "degree")
        )
        non_loop_edges = lookup_join(
            merged_edges.where("source != target"),
            degrees,
            ["source"],
            salt_by="target",
            in_loop=True,
        )
        self_loops = nodes.selectExpr(
            "node AS source", "node AS target", "0L AS weight", "degree"
        )
        # Every sweep shuffles the edges by target, and they compress far better in that order.
        sorted_edges = (
            non_loop_edges.unionByName(self_loops)
            .hint("rebalance", "target")
            .sortWithinPartitions("target")
        )
        return self._workspace.replace(merged_edges, sorted_edges), nodes

    def _weigh_options(
        self, edges: DataFrame, nodes: DataFrame, has_hub: bool
    ) -> DataFrame:
        """Return each node's current ``group`` and ``best`` candidate group, with its modularity contribution in each."""
        volumes = nodes.groupBy("group").agg(F.sum("degree").alias("volume"))
        target_groups = lookup_join(
            nodes.selectExpr("node AS target", "group"),
            volumes,
            ["group"],
            salt_by="target",
            in_loop=True,
        )
        candidates = lookup_join(
            edges, target_groups, ["target"], salt_by="source", in_loop=True
        )
        candidates = candidates.selectExpr(
            "source AS node",
            "group",
            "degree",
            "volume",
            "weight",
            "source = target AS stays",
        )
        if not has_hub:
            # Partition by node so that both aggregations share one shuffle.
            candidates = candidates.repartition("node")
        expected_weight = F.col("degree") * (
            F.expr("volume - if(stays, degree, 0)") / self._total
        )
        contribution = (F.col("weight") - expected_weight) / self._total
        return (
            candidates.groupBy("node", "group", "degree", "volume")
            .agg(F.sum("weight").alias("weight"), F.max("stays").alias("stays"))
            .groupBy("node", "degree")
            .agg(
                F.max_by("group", "stays").alias("group"),
                F.max_by(
                    "group",
                    F.struct(contribution, "stays", F.xxhash64("node", "group")),
                ).alias("best"),
                F.max_by(contribution, "stays").alias("worth"),
                F.max(contribution).alias("best_worth"),
            )
        )

    def _settle(self, edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, float]:
        """Run the local moving phase to convergence. Return the best assignment found and its modularity gain."""
        best, latest, history = None, None, []
        has_hub = (
            self._total > _HUB_DEGREE
            and not nodes.where(F.col("degree") > _HUB_DEGREE).isEmpty()
        )
        while True:
            previous = latest
            latest = self._workspace.store(self._weigh_options(edges, nodes, has_hub))
            score, potential_score = latest.agg(
                F.round(F.sum("worth"), 9), F.round(F.sum("best_worth"), 9)
            ).first()
            previous_best = best
            best = latest if score > max(history, default=-2) else best
            self._workspace.release(*{previous, previous_best} - {best, None})
            history.append(score)
            if (
                potential_score - score < self._tolerance
                or len(history) - history.index(max(history)) > _MAX_SWEEPS_WITHOUT_GAIN
            ):
                return best, max(history) - history[0]
            # Move only a sample of the nodes per sweep, or neighbours would keep swapping groups.
            should_move = f"pmod(xxhash64(node, {next(self._sweeps)}), 3) > 0"
            nodes = latest.selectExpr(
                "node", f"if({should_move}, best, group) AS group", "degree"
            )

    def communities(self, edges: DataFrame) -> DataFrame:
        """Alternate local moving on the original and contracted graphs until the modularity gain is below tolerance."""
        edges, nodes = self._as_graph(symmetrize_edges(edges))
        nodes, gain = self._settle(edges, nodes)
        while gain >= self._tolerance:
            contracted = self._as_graph(map_edges_to_groups(edges, nodes))
            merged, merge_gain = self._settle(*contracted)
            group_mapping = merged.selectExpr("node AS group", "group AS merged")
            relabelled = lookup_join(
                nodes, group_mapping, ["group"], salt_by="node", in_loop=True
            )
            relabelled = self._workspace.store(
                relabelled.selectExpr("node", "merged AS group", "degree")
            )
            refined, refinement_gain = self._settle(edges, relabelled)
            self._workspace.release(*contracted, merged, relabelled, nodes)
            nodes = refined
            gain = merge_gain + refinement_gain
        return nodes.select("node", "group")


def louvain_communities(graph: AccountGraph, tolerance: float = 0.004) -> DataFrame:
    """Assign each account to a ``community`` of accounts that reply to each other more often than expected by chance.

    Each platform is optimized independently until its modularity gain falls below ``tolerance``.
    """
    spark = graph.edges.sparkSession

    def detect_communities(platform_id: int, total_weight: int) -> DataFrame:
        edges = graph.edges.where(F.col("platform_id") == platform_id)
        return _LouvainSearch(workspace, 2 * total_weight, tolerance).communities(edges)

    with Workspace(spark) as workspace:
        jobs = [
            partial(detect_communities, *row)
            for row in graph.edges.groupBy("platform_id").sum("weight").collect()
        ]
        empty_df = graph.accounts.selectExpr("node", "node AS group").limit(0)
        return graph.name_groups(
            reduce(DataFrame.union, run_concurrently(spark, *jobs), empty_df),
            "community",
        )
