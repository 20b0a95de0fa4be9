"""Count the pairs that satisfy two inequality conditions without materializing the join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each size divides the next.
BLOCK_SIZES = (1, 4, 16, 48)


def count_pairs(
    probes: DataFrame, points: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Count (probe, point) pairs per key. Both inputs have ``slot`` (non-negative) and ``level`` columns.

    ``in_range`` counts pairs whose point lies within the ``width`` slots starting at the probe's slot. ``reaching``
    counts the subset where the point's level is also at least the probe's. Keys with no pairs are omitted.

    Slots are grouped into aligned blocks of several sizes, as in a range tree. Each point is assigned to its
    containing block at every size, and each probe to the few blocks that tile its range, so every pair shares exactly
    one block. A running sum by level then counts the pairs in each block. Cost scales with rows rather than pairs,
    and a hot key is distributed across its blocks.
    """
    num_sizes = len(BLOCK_SIZES)
    period = BLOCK_SIZES[-1]
    point_blocks_sql = ", ".join(
        f"(slot - slot % {size}) * {num_sizes} + {index}"
        for index, size in enumerate(BLOCK_SIZES)
    )
    probe_blocks_sql = ", ".join(
        f"array({', '.join(map(str, get_covering_blocks(start, width)))})"
        for start in range(period)
    )

    cell_counts = (
        probes.selectExpr(*keys, "slot", "level", "true AS is_probe")
        .unionByName(points.selectExpr(*keys, "slot", "level", "false AS is_probe"))
        .groupBy(*keys, "slot", "level", "is_probe")
        .count()
    )
    # Tilings are periodic in the largest block size, so precompute them for one period and apply an offset.
    block_counts = cell_counts.selectExpr(
        "*",
        f"explode(if(is_probe, array({probe_blocks_sql})[slot % {period}], array({point_blocks_sql}))) AS listed",
    ).selectExpr(
        *keys,
        f"listed + if(is_probe, (slot - slot % {period}) * {num_sizes}, 0) AS block",
        "level",
        "if(is_probe, count, 0) AS probes",
        "if(is_probe, 0, count) AS points",
    )

    running_window = Window.partitionBy("block", *keys).orderBy(F.desc("level"))
    block_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        block_counts.withColumns(
            {
                "all": F.sum("points").over(block_window),
                "high": F.sum("points").over(running_window),
            }
        )
        .where("probes > 0 AND all > 0")
        .groupBy(*keys)
        .agg(
            F.expr("sum(probes * all) AS in_range"),
            F.expr("sum(probes * high) AS reaching"),
        )
    )


def get_covering_blocks(start: int, width: int) -> list[int]:
    """Return the fewest aligned blocks tiling ``width`` slots from ``start``, as IDs encoding first slot and size."""
    block_ids, slot, end = [], start, start + width
    while slot < end:
        size = max(
            size for size in BLOCK_SIZES if slot % size == 0 and slot + size <= end
        )
        block_ids.append(slot * len(BLOCK_SIZES) + BLOCK_SIZES.index(size))
        slot += size
    return block_ids
