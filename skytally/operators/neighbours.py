"""``lag`` for window partitions that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add ``previous``: the ``value`` of the preceding row in ``order`` with the same key, or null if there is none.

    ``order`` must have no ties within a key, and ``chunk`` must split it into contiguous ranges of bounded size, such
    as months. The lag is computed within each chunk first. Only the first and last row of each chunk are then
    shuffled by key to fill in values across chunk boundaries.
    """
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    lagged_df = df.withColumns({"_chunk": chunk, "_value": value}).withColumns(
        {
            "previous": F.lag("_value").over(chunk_window),
            "_opens": F.lag("_chunk").over(chunk_window).isNull(),
            "_closes": F.lead("_chunk").over(chunk_window).isNull(),
        }
    )
    key_window = Window.partitionBy(*keys).orderBy(*order)
    boundary_df = lagged_df.where("_opens OR _closes").withColumn(
        "previous", F.lag("_value").over(key_window)
    )
    return (
        lagged_df.where("NOT _opens")
        .unionByName(boundary_df.where("_opens"))
        .select(*df.columns, "previous")
    )
