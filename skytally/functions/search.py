"""Binary search over sorted bucket boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Sequence[float]) -> Column:
    """Build an array literal with a single JVM call, regardless of its length."""
    return F.expr(f"array({', '.join(map(repr, values))})")


def find_bucket_index(
    boundaries: Sequence[int], value: Column, start: Column, count: Column
) -> Column:
    """Binary search ``count`` ascending boundaries from ``start`` for the index of the last one <= ``value``."""
    steps = literal_array(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )
    boundary_array = literal_array(boundaries)

    def advance(idx: Column, step: Column) -> Column:
        return F.when(
            (idx + step < start + count) & (F.get(boundary_array, idx + step) <= value),
            idx + step,
        ).otherwise(idx)

    return F.when(count > 1, F.aggregate(steps, start, advance)).otherwise(start)
