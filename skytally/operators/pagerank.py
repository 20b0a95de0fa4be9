"""Weighted PageRank over multiple independent networks at once.

For a random walk that teleports uniformly, both at random and from dangling nodes, the stationary distribution is
proportional to the solution of ``visits = 1 + damping * inflow(visits)``. Iterating this equation needs no special
handling of dangling nodes. The result is normalized to sum to 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.totals import aggregate_for_skew_join
from skytally.sources.tables import broadcast_if_small
from skytally.sources.workspace import ScratchFolder, checkpoint, materialize

ITERATIONS_PER_CHECK = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``network``, ``node`` and ``score`` from edges with ``network``, ``source``, ``target`` and ``weight``.

    Weights must be positive. Iteration stops once the observed change guarantees that the L1 error of each
    network's scores is at most ``tolerance``.
    """
    with ScratchFolder(edges.sparkSession, "pagerank") as scratch_dir:
        total_weight = F.sum("weight").cast("double").alias("weight")
        merged_edges = materialize(
            edges.groupBy("network", "source", "target").agg(total_weight),
            f"{scratch_dir}/edges",
        )
        outflows = aggregate_for_skew_join(
            merged_edges, ["network", "source"], F.sum("weight").alias("outflow")
        )
        transitions = merged_edges.join(outflows, ["network", "source"]).selectExpr(
            "network",
            "source AS node",
            "target",
            f"{damping}D * weight / outflow AS passed_on",
        )
        # Add zero-weight self-loops so nodes with no incoming edges keep a row in every iteration.
        nodes = merged_edges.selectExpr(
            "network", "explode(array(source, target)) AS node"
        ).distinct()
        transitions = transitions.unionByName(
            nodes.selectExpr("*", "node AS target", "0D AS passed_on")
        )
        transitions = materialize(transitions.hint("rebalance"), f"{scratch_dir}/moves")

        visits = materialize(nodes.withColumn("visits", F.lit(1.0)), f"{scratch_dir}/0")
        node_count, check_count, contraction = (
            visits.count(),
            0,
            damping**ITERATIONS_PER_CHECK,
        )
        while True:
            previous_visits, check_count = visits, check_count + 1
            for _ in range(ITERATIONS_PER_CHECK):
                visits = _run_iteration(
                    transitions, broadcast_if_small(visits, node_count)
                )
            visits = materialize(visits, f"{scratch_dir}/{check_count}")
            # The remaining error is bounded by a geometric series of the last change; normalization may double it.
            if (
                2
                * _max_relative_change(previous_visits, visits)
                * contraction
                / (1 - contraction)
                <= tolerance
            ):
                break
        totals = aggregate_for_skew_join(
            visits, ["network"], F.sum("visits").alias("total")
        )
        return checkpoint(
            visits.join(totals, "network").selectExpr(
                "network", "node", "visits / total AS score"
            )
        )


def _run_iteration(transitions: DataFrame, visits: DataFrame) -> DataFrame:
    contributions = transitions.join(visits, ["network", "node"]).selectExpr(
        "network", "target AS node", "passed_on * visits AS flow"
    )
    return aggregate_for_skew_join(
        contributions, ["network", "node"], (1 + F.sum("flow")).alias("visits")
    )


def _max_relative_change(
    previous_visits: DataFrame, current_visits: DataFrame
) -> float:
    """Return the largest relative change in any network's visits. They never decrease, so comparing totals suffices."""
    combined_df = current_visits.withColumn("before", F.lit(0.0)).unionByName(
        previous_visits.selectExpr(
            "network", "node", "0D AS visits", "visits AS before"
        )
    )
    relative_changes = combined_df.groupBy("network").agg(
        F.expr("1 - sum(before) / sum(visits) AS growth")
    )
    return relative_changes.agg(F.max("growth")).first()[0] or 0.0
