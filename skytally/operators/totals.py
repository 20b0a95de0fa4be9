"""Aggregates that can be joined back to skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(aggregates)`` in a form that is safe to join to skewed data on ``keys``.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from a shuffle. A plain
    aggregate would be joined in the stage that computes it; returning the keys as aggregates forces a small shuffle.
    """
    group_cols = [F.col(key).alias(f"_group_{key}") for key in keys]
    aggregated_df = df.groupBy(*group_cols).agg(
        *(F.max(key).alias(key) for key in keys), *aggregates
    )
    return aggregated_df.select(*aggregated_df.columns[len(keys) :])
