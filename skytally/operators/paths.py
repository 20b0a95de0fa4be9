"""Shortest paths with any number of hops, computed by iterative joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.sources.tables import broadcast_if_small
from skytally.sources.workspace import checkpoint


def find_shortest_paths(
    initial_paths: DataFrame,
    keys: Sequence[str],
    extend: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the minimum ``cost`` to reach each key and the fewest ``steps`` that achieve that cost.

    ``initial_paths`` has the keys and an integer ``cost``; ``extend`` advances such rows by one step. A cheaper path
    to a key must allow every step that a more expensive one does. Only keys improved in the last iteration are
    extended (Bellman-Ford with a frontier), and the search ends when none improve. A small frontier is broadcast to
    avoid reshuffling the edges in every iteration.
    """
    candidates = _encode_cost_and_steps(initial_paths, keys, 1)
    for step in count(1):
        best_paths = checkpoint(
            candidates.groupBy(*keys)
            .agg(F.min("rank").alias("rank"))
            .selectExpr(
                *keys,
                "int(shiftright(rank, 32)) AS cost",
                "int(rank & 2147483647) AS steps",
            )
        )
        frontier = best_paths.where(F.col("steps") == step)
        frontier_size = frontier.count()
        if not frontier_size:
            return best_paths
        extended_paths = extend(broadcast_if_small(frontier, frontier_size))
        candidates = _encode_cost_and_steps(best_paths, keys, "steps").unionByName(
            _encode_cost_and_steps(extended_paths, keys, step + 1)
        )


def _encode_cost_and_steps(
    paths: DataFrame, keys: Sequence[str], steps: int | str
) -> DataFrame:
    """Pack cost and steps into one bigint so a hash aggregate can minimize cost, then steps, with a plain ``min``."""
    return paths.selectExpr(*keys, f"shiftleft(bigint(cost), 32) + {steps} AS rank")
