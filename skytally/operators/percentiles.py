"""Exact percentiles per group, without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.measures import all_not_null
from skytally.operators.ordering import SLICE, range_partition


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``count``, ``mean``, ``max`` and one column per quantile for each key, excluding null keys and values.

    With a group's n sorted values indexed from 0, quantile p is linearly interpolated at position p * (n - 1). Value
    counts are range-partitioned evenly (so a large group spans many partitions), and each value's positions are
    offset by the counts in the preceding partitions.
    """
    value_counts = (
        df.where(all_not_null(*keys, value_col))
        .groupBy(*keys, F.col(value_col).alias("_value"))
        .agg(F.count("*").alias("_n"))
    )
    partitioned_df = range_partition(value_counts, [*keys, "_value"])

    key_window = Window.partitionBy(*keys)
    partition_offsets = (
        partitioned_df.groupBy(*keys, SLICE)
        .agg(F.sum("_n").alias("_size"))
        .select(
            *keys,
            SLICE,
            (F.sum("_size").over(key_window.orderBy(SLICE)) - F.col("_size")).alias(
                "_offset"
            ),
            F.sum("_size").over(key_window).alias("count"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = partitioned_df.join(partition_offsets, [*keys, SLICE]).withColumn(
        "_end", F.col("_offset") + F.sum("_n").over(running_window)
    )

    return ranked_df.groupBy(*keys, "count").agg(
        F.expr("sum(_value * _n) / count AS mean"),
        F.max("_value").alias("max"),
        *(
            F.expr(_interpolation_sql(f"{quantile}D * (count - 1)")).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def _interpolation_sql(position: str) -> str:
    """Build SQL to interpolate at a fractional position, where ``_end`` is each value's exclusive end position."""
    lower, upper = (
        f"min(if(_end > {round_func}({position}), _value, NULL))"
        for round_func in ("floor", "ceil")
    )
    return f"least({lower} + ({position} - floor({position})) * ({upper} - {lower}), {upper})"
