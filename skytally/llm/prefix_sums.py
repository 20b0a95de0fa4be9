"""Distributed prefix sums for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.ordering import SLICE, range_partition


def with_blockwise_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    block_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value`` per group, ordered by block and then ``order_cols``.

    Each window partition holds at most one block's rows, or one total per block. The group, block and value must be
    non-null; wrap a nullable group key in a struct to treat null as a regular group.
    """
    block_totals_df = df.groupBy(group_col, block_col).agg(F.sum(value).alias("_total"))
    running_total = F.sum("_total").over(
        Window.partitionBy(group_col).orderBy(block_col)
    )
    block_offsets_df = block_totals_df.select(
        group_col, block_col, (running_total - F.col("_total")).alias("_carried")
    )
    block_window = (
        Window.partitionBy(group_col, block_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = F.col("_carried") + F.sum(value).over(block_window) - value
    return df.join(block_offsets_df, [group_col, block_col]).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Apply ``with_blockwise_prefix_sum`` to data without a block column, using roughly equal range partitions."""
    partitioned_df = range_partition(df, [group_col, *order_cols])
    return with_blockwise_prefix_sum(
        partitioned_df, output_col, value, group_col, SLICE, ["_serial"]
    ).select(*df.columns, output_col)
