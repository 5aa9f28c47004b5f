"""Connected components by repeated local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.graphs.accounts import (
    AccountGraph,
    map_edges_to_groups,
    symmetrize_edges,
)
from threadtone.operators.joins import lookup_join
from threadtone.storage.scratch import Workspace


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def _min_node_within_two_hops(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` the minimum node ID within two hops as its ``group``."""
    symmetric_edges = symmetrize_edges(edges)
    one_hop_min = symmetric_edges.groupBy("target").agg(
        F.least("target", F.min("source")).alias("lowest")
    )
    by_node = lookup_join(
        symmetric_edges, one_hop_min, ["target"], salt_by="source"
    ).groupBy(F.col("source").alias("node"))
    return by_node.agg(F.min("lowest").alias("group"))


def label_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each ``node`` in the edge list with a ``group`` that identifies its connected component.

    Edges must not be self-loops, and node IDs must be randomly ordered numbers, such as hashes. Each iteration then
    shrinks the graph by a constant factor on average, so the iteration count is logarithmic even for a path graph.
    """
    edges = workspace.store(_to_undirected(edges))
    mappings = []
    while not edges.isEmpty():
        mappings.append(workspace.store(_min_node_within_two_hops(edges)))
        contracted_edges = map_edges_to_groups(edges, mappings[-1]).where(
            F.col("source") != F.col("target")
        )
        edges = workspace.replace(edges, _to_undirected(contracted_edges))
    groups = mappings.pop() if mappings else edges.toDF("node", "group")
    # Compose the mappings in reverse order so that the large early ones are joined only once.
    for mapping in reversed(mappings):
        composed = lookup_join(
            mapping, groups.toDF("group", "final"), ["group"], salt_by="node"
        )
        groups = workspace.replace(
            groups, composed.select("node", F.coalesce("final", "group").alias("group"))
        )
        workspace.release(mapping)
    return groups


def connected_components(graph: AccountGraph) -> DataFrame:
    """Assign each account to its weakly connected ``component`` of the reply graph."""
    with Workspace(graph.edges.sparkSession) as workspace:
        return graph.name_groups(label_components(graph.edges, workspace), "component")
