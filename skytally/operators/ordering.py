"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.sources.workspace import checkpoint

SLICE = "_slice"


def range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``order`` into sorted partitions of roughly equal size.

    Adds ``_slice``, the partition ID in sort order, and ``_serial``, which increases by 1 per row within a partition.
    Range boundaries are sampled, so the result is checkpointed to give all readers and retries the same partitions.
    """
    partitioned_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(
        partitioned_df.withColumns(
            {SLICE: F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
        )
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str = "row_position"
) -> DataFrame:
    """Add a 1-based global row number in ascending ``order``, nulls first. The ordering must have no ties."""
    partitioned_df = range_partition(df, order)
    partition_sizes = partitioned_df.groupBy(SLICE).agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    # There is one row per shuffle partition, which bounds the size of both this window and the broadcast.
    cumulative_count = F.sum("size").over(Window.partitionBy(F.lit(0)).orderBy(SLICE))
    offsets = partition_sizes.select(
        SLICE, (cumulative_count - F.col("last_serial")).alias("_shift")
    )
    return partitioned_df.join(F.broadcast(offsets), SLICE).select(
        *df.columns, F.expr("_serial + _shift").alias(output_col)
    )
