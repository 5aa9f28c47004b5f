"""Weighted PageRank over the reply graph, per platform."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.graphs.accounts import AccountGraph
from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import materialize_if_large
from threadtone.storage.scratch import materialize

_STEPS_PER_CHECKPOINT = 5


def _propagate_rank(graph: AccountGraph, num_steps: int, damping: float) -> DataFrame:
    """Propagate an initial rank of 1 per node along the edges and return each node's ``amount`` at every ``step``."""
    out_weights = graph.edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    shares = lookup_join(graph.edges, out_weights, ["source"], salt_by="target").select(
        "source", "target", share
    )
    # Catalyst would infer this filter for only some steps, which would prevent exchange reuse between them.
    transitions = materialize(shares).where(F.isnotnull("target"))

    flow = graph.accounts.select(
        "platform_id", "node", F.lit(0).alias("step"), F.lit(1.0).alias("amount")
    )
    checkpoints, pending = [flow], []
    for step in range(1, num_steps + 1):
        flow = (
            lookup_join(
                transitions,
                flow.withColumnRenamed("node", "source"),
                ["source"],
                "inner",
                salt_by="target",
            )
            .groupBy("platform_id", F.col("target").alias("node"))
            .agg(
                F.lit(step).alias("step"),
                F.sum(F.col("amount") * F.col("share")).alias("amount"),
            )
        )
        pending.append(flow)
        if len(pending) == _STEPS_PER_CHECKPOINT or step == num_steps:
            checkpoints.append(materialize(reduce(DataFrame.unionByName, pending)))
            flow = checkpoints[-1].where(F.col("step") == step)
            pending = []
    return reduce(DataFrame.unionByName, checkpoints)


def _teleport_shares(step_totals: Column, iterations: int) -> Column:
    """Return the uniform per-account teleport share of each iteration, most recent first.

    ``step_totals[k]`` is the total flow at step k, so ``step_totals[0]`` is the number of accounts. Each iteration
    distributes 1 minus the rank mass still propagating from earlier shares.
    """

    def prepend_next_share(shares: Column, _: Column) -> Column:
        propagated_mass = F.transform(
            shares,
            lambda share, i: share * F.coalesce(F.get(step_totals, i + 1), F.lit(0.0)),
        )
        return F.array_prepend(
            shares,
            (1 - F.aggregate(propagated_mass, F.lit(0.0), lambda acc, x: acc + x))
            / step_totals[0],
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(iterations)),
        F.array().cast("array<double>"),
        prepend_next_share,
    )


def pagerank(
    graph: AccountGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's ``influence`` after exactly ``iterations`` iterations. Scores sum to 1 per platform.

    In each iteration, teleportation and dangling nodes contribute the same share to every account. The update is
    linear, so the result is the sum over k of the flow after k steps times the share distributed k iterations
    before the end. Each iteration therefore needs only a join and a sum, with no blocking global aggregate.
    """
    flows = _propagate_rank(graph, iterations, damping)
    totals = flows.groupBy("platform_id", "step").agg(F.sum("amount").alias("total"))
    step_totals = F.sort_array(F.collect_list(F.struct("step", "total")))[
        "total"
    ].alias("remaining")
    share_per_step = F.posexplode(
        _teleport_shares(F.col("remaining"), iterations)
    ).alias("step", "share")
    shares = (
        totals.groupBy("platform_id")
        .agg(step_totals)
        .select("platform_id", share_per_step)
    )
    weighted_flows = lookup_join(
        flows, materialize_if_large(shares), ["step", "platform_id"], salt_by="node"
    )
    ranks = weighted_flows.groupBy("node").agg(
        F.sum(F.col("amount") * F.col("share")).alias("influence")
    )
    return graph.accounts.join(ranks, "node").select(
        "platform_id", "author", "influence", "replies_received"
    )
