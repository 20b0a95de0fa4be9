"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and a
chain of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.totals import aggregate_for_skew_join
from skytally.sources.workspace import ScratchFolder, checkpoint, materialize


def component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own.

    ``input_edges`` has two non-null columns of any orderable type. Edge direction and duplicates are ignored.
    """
    canonical_edges = (
        input_edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    with ScratchFolder(input_edges.sparkSession, "components") as scratch_dir:
        edges = materialize(canonical_edges.distinct(), f"{scratch_dir}/0")
        for iteration in count(1):
            merged_edges = (
                _small_star(_large_star(edges))
                .groupBy("high", "low")
                .agg(F.max("moved").alias("moved"))
            )
            edges = materialize(merged_edges, f"{scratch_dir}/{iteration}")
            if edges.where("moved").isEmpty():
                return checkpoint(edges.selectExpr("high AS node", "low AS root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["high"], F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to its smallest neighbour."""
    return edges.join(_min_neighbours(edges), "high").selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
